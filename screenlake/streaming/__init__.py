"""Streaming jobs that incrementally update their results as files arrive.

Each job has its own folder for its checkpoint and output. ``writer`` takes a stream of raw rows
and returns a query that is ready to start, and ``read`` returns the current result.
Jobs do not use watermarks, because late rows must never be dropped. Every job tolerates restarts
and replayed batches without losing or duplicating rows.
"""
