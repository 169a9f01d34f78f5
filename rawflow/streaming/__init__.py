"""Structured Streaming jobs over landed pages and extraction batches.

Every job reads a file source (a folder or a glob of Parquet files), processes each micro-batch
with `foreachBatch`, and writes the batch's output into its own `batch_id=N` folder with
overwrite.  A micro-batch that is re-run after a failure therefore replaces its own partial
output instead of adding to it, and the stream's checkpoint records which batches are done:
a restart neither loses nor repeats a batch.
"""

from rawflow.streaming.common import file_stream, run_available
from rawflow.streaming.pages import stream_ingest_pages
from rawflow.streaming.updates import (
    stream_daily_sample_counts,
    stream_dedup_updates,
    stream_upsert_updates,
)

__all__ = ["file_stream", "run_available", "stream_daily_sample_counts", "stream_dedup_updates",
           "stream_ingest_pages", "stream_upsert_updates"]
