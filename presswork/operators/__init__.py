"""Row-set operators: ordering, deduplication, ranks, frontier joins, samples."""
