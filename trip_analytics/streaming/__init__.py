"""Structured Streaming jobs over a landing folder of monthly trip files.

A landing folder receives one Parquet file per month, named like
``tripdata_hv_2021-01.parquet``. Every job reads it with the declared trip
schema, takes at most ``files_per_batch`` files per micro-batch (a file is never
split across batches), runs until it has caught up (``availableNow``) and
records its progress in a checkpoint folder, so a stopped job resumes where it
left off.

Sinks are written from ``foreachBatch`` so that a replayed batch (after a
failure between writing and committing) overwrites exactly what its first
attempt wrote: outputs are keyed by month or by batch id, never blindly
appended.
"""
