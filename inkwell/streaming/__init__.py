"""Structured Streaming jobs: labels, raw images and sample features as they land.

Each job reads a landing folder of Parquet files with ``readStream``, processes
every micro-batch with ``foreachBatch`` and writes to tables whose updates are
idempotent (an insert skips keys already stored; an append-only log is read
through a per-key aggregate).  A batch replayed after a failure or a restart
therefore neither loses nor duplicates rows, and progress lives in the
checkpoint folder.
"""
