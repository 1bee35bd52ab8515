"""Batch jobs that write output: reports, conversions, exports and persisted tables."""
