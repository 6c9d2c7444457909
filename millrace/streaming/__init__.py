"""Near-real-time loads with Structured Streaming.

Changes can arrive weeks late and must not be dropped, so these streams set no watermark. State
that grows with data volume is kept in tables rather than in a state store. Results do not depend
on input order, micro-batch boundaries or restarts.
"""
