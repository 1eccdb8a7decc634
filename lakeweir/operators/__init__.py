"""Table-agnostic DataFrame operators that take keys, columns and rules as arguments."""
