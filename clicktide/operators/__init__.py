"""DataFrame transformations shared by backfills and streaming micro-batches."""
