"""Structured Streaming jobs.

Trackers deliver data days late and resend events, and neither may cause data loss. The jobs
therefore use no watermarks, and their results are independent of arrival order, micro-batch size
and restarts.
"""
