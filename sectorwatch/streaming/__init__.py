"""Structured Streaming jobs that incrementally update stored tables as reports arrive.

The jobs use no watermarks because late data must always be processed. Each can be stopped at any
point and restarted from the same directory without losing or duplicating rows.
"""
