"""Structured Streaming jobs that keep stored tables up to date.

The jobs use no watermarks, so late data is never dropped. Each can be stopped and restarted at
any point without losing or duplicating a micro-batch.
"""
