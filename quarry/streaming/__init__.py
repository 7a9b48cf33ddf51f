"""Structured Streaming jobs over landed files (payload logs, till exports).

Sinks are *batch logs*: every micro-batch writes its rows under
``<sink>/batch_id=<n>`` with overwrite, so replaying a batch after a failure
rewrites the same folder instead of adding rows.  Readers reduce the log to
the current table.
"""
