"""Streaming jobs. Each takes a streaming DataFrame and returns a ``StreamJob`` ready to start.

Records can arrive days late and must still be counted, so no job sets a watermark. State is kept
small through the choice of grouping keys, and is stored on disk when it grows with the feed.
"""
