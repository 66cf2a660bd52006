"""DataFrame-to-DataFrame building blocks: validation, dedup, ranking, statistics, graphs."""
