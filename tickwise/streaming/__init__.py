"""Structured Streaming jobs over landed extracts and payloads.

Every stream keeps its progress in a checkpoint under the shared checkpoint
folder and writes through an idempotent sink: keyed upserts, per-batch
partitions overwritten in place, or Spark's exactly-once file sink.  A
stream stopped at any point and started again from its checkpoint produces
the same result as an uninterrupted run.
"""
