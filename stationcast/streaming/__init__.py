"""Structured Streaming jobs.

Each function returns a `DataStreamWriter` with its checkpoint configured; the caller sets a trigger
and starts it. Sinks write each micro-batch under its batch ID, so replays are idempotent.

Readings can arrive weeks late and must still be processed, which rules out watermarks. To avoid
unbounded streaming state, history is kept in tables and read back only for the affected days.
"""
