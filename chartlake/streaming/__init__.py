"""Streaming jobs that update tables incrementally as files arrive.

The jobs use no watermarks because late data must still be counted. A state store would therefore
grow without bound, so state is kept in day-partitioned tables, and each micro-batch touches only a
few partitions. Every step is idempotent, which gives exactly-once results across restarts.
"""
