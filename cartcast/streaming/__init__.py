"""Structured Streaming jobs that incrementally update tables from the behavior log.

The jobs set no watermark, so late data is never dropped. The resulting tables match a batch job
over the same rows, regardless of arrival order or restarts.
"""
