"""Structured Streaming versions of the controls and reports.

Each job module has a ``start_*`` function that takes any streaming DataFrame and returns the running query, and a
``stream_*`` job that runs it on the rows added to a stored feed since the last run and returns the result. Late
records are always processed, and duplicate deliveries are detected with no time limit.
"""
