"""DataFrame building blocks: change selection, joins, deduplication, upsert, publishing."""
