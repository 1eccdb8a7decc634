"""Readers and writers for landed files, dated batch directories and keyed tables."""
