"""Brute-force Python reference implementations of queries SQL cannot express. Each takes a ``Lake`` and returns rows."""
