"""Turn landed files and change events into validated, versioned tables with PySpark."""

__version__ = "0.1.0"
