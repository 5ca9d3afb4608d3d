"""Streaming jobs that update tables incrementally as Parquet files arrive.

No job here uses an event-time watermark. Old record versions can arrive weeks late and must be
compared, not dropped, so results are independent of batch boundaries, arrival order and restarts.
"""
