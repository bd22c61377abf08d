"""Structured Streaming jobs that keep tables up to date while a campaign runs.

Events can arrive days late and must not be dropped, so no job sets a watermark. Each job converges
to the same table as its batch equivalent, regardless of arrival order, batch sizes or restarts.
"""
