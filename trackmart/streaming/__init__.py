"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Pages can arrive hours late and must still be processed, so no job sets a watermark or drops late rows.
Results are independent of batch boundaries and batch order.
"""
