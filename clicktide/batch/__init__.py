"""Batch jobs that write tables: bulk loads, backfills and incremental merges."""
