"""Structured Streaming jobs that incrementally update tables, predictions and monitors.

Duplicates and missing parent rows can arrive years late, so state is never evicted by watermark.
"""
