"""Structured Streaming versions of the batch jobs, consuming streams of raw source rows.

Each job has `start`, which returns the running query, and `read`, which returns the current result.
Results, state and offsets are stored in the job's folder, so restarting on the same folder
preserves exactly-once processing. Late rows are never dropped.

By default a query processes all available data and stops; pass a `trigger` such as
`{"processingTime": "1 minute"}` to keep it running.
"""
