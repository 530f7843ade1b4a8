"""Structured Streaming jobs: candidate and energy report upserts, daily arrival counts.

Each job reads a folder of landed Parquet files as a file stream, processes
every micro-batch with ``foreachBatch`` and keeps its progress in a checkpoint
folder, so a restart neither loses nor repeats a batch.
"""
