"""rivulet: keyed record streams on Apache Spark.

Records are ``(key, value)`` strings with a log position ``(topic, partition,
offset)`` and an event ``timestamp``.  The library transforms their values,
merges feeds while tagging their source, pairs records of two feeds that share
a key within a time band, validates and publishes requests, and reports on
consumer progress, all as DataFrame functions that run unchanged on batch
tables and on Structured Streaming.
"""

from rivulet.session import get_session, shared_dir, run_dir

__all__ = ["get_session", "shared_dir", "run_dir"]
