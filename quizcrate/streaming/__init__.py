"""Structured Streaming jobs that update tables incrementally as rows arrive.

Rows can arrive more than a year late and must still be counted, so no job sets a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
