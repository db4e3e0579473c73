"""Structured Streaming jobs over the files that arrive in a source folder.

Telemetry can arrive days late and must still be processed, so these jobs have no event-time watermark. Without one,
Spark's state store would grow unbounded, so they keep long-term state in Parquet tables partitioned by day instead.
A batch reads at most the partitions that it affects, and old partitions only cost storage.

Spark replays interrupted batches, so each job's batch handler is idempotent: it can be retried after a failure at any
point without losing or duplicating data. Restart a job with the same ``output`` to resume from its checkpoint.
"""
