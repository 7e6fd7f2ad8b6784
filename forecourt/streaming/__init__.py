"""Streaming jobs. Each consumes a streaming DataFrame and keeps a layer's tables up to date.

No job uses a watermark: late-arriving sales are always counted, and the final tables are
independent of arrival order and micro-batch boundaries.
"""
