"""Structured Streaming jobs: continuous validation, upserts, windowed counts and scoring.

Every job reads its input as a file stream (``<dir>/<table>.parquet`` files,
oldest first, one file per micro-batch), keeps its progress and state in a
checkpoint under the shared output folder, and writes each micro-batch
idempotently keyed by the batch id, so a restart after a stop neither skips
nor repeats rows.
"""
