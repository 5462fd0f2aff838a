"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame, its sinks and a `Run`, and returns the running
query. A query restarted from the same checkpoint resumes without losing or duplicating output.
"""
