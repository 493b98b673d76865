"""Data quality reports."""
