"""Data lake batch jobs and reports, composed from the generic operators."""
