"""Structured Streaming versions of the lake's jobs.

Rows can arrive weeks late or be future-dated, so no job uses a watermark or drops rows based on event time. Spark may
replay a micro-batch after a restart, so every job is idempotent.
"""
