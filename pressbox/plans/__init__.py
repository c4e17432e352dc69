"""Batch jobs that write data: ingestion, publishing, backfill, corrections and incremental merges."""
