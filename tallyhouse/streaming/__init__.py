"""Structured Streaming jobs that incrementally update tables and reports as new data arrives.

Bank records can arrive months late and must still be included, so these jobs do not use watermarks.
Results are independent of arrival order, batch size and restarts.
"""
