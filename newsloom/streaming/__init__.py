"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter``; the caller sets a trigger and calls ``start``. All jobs resume from their
output directory with exactly-once semantics. None uses a watermark, so late data is never dropped.
"""
