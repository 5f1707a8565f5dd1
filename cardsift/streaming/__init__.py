"""Structured Streaming jobs.

Each ``start_`` function takes streaming DataFrames and a ``StreamRun``, and returns the running
query. A job restarted from the same checkpoint resumes without losing or duplicating rows.
"""
