"""Data quality checks to run on a dump before publishing its reports."""
