"""Structured Streaming jobs that incrementally update stored tables.

Claims and corrections can arrive months late and must still be processed, so no job uses a watermark.
Results depend only on which rows have arrived, not on arrival order, micro-batch boundaries or restarts.
"""
