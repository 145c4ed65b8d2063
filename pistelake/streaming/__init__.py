"""Structured Streaming jobs that incrementally update tables as log files and bronze batches arrive.

Batches can arrive days late and rows can be duplicated, so no job sets a watermark. Each job's result is
independent of arrival order and micro-batch boundaries.
"""
