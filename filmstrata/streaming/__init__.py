"""Structured Streaming jobs.

Late data is expected in this lake and must not be dropped, so no stream sets a watermark. Instead,
state is limited to aggregates: one row per movie, day or five-minute interval. Per-file data is
merged into a table and uses no streaming state.
"""
