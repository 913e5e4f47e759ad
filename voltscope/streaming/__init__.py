"""Structured Streaming jobs that incrementally update tables from the registry's change feed.

Results are unaffected by late, out-of-order or duplicate messages, by micro-batch size, and by
job restarts.
"""
