"""Structured Streaming jobs that incrementally update stored tables.

Restatements can arrive years late and must still be applied, so no watermark can safely expire
state. Jobs therefore keep their state in indexed Parquet tables rather than Spark's state store.
A small micro-batch reads only the Parquet pages containing its keys and writes only what changed.
"""
