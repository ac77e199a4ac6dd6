"""Structured Streaming jobs whose results are independent of micro-batch boundaries, replays and restarts.

No job uses a watermark, so late-arriving rate sheets and cells are never dropped.
"""
