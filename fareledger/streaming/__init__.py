"""Structured Streaming jobs.

Data can arrive weeks late and bookings can change months after creation, so no job uses a watermark. Each job
converges to the same result as a batch job, regardless of micro-batch boundaries, ordering or restarts.

Each `start_` function takes a table mapping whose event logs are streaming DataFrames from any source.
"""
