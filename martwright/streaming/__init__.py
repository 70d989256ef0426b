"""Structured Streaming jobs. Each stores its checkpoint alongside its output and resumes from it on restart.

Every ``start_*`` function takes a trigger interval: pass a value such as ``"10 seconds"`` to keep
the query running, or ``None`` to process all available data and stop.
"""
