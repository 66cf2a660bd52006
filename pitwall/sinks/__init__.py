"""Table writers: full loads, partition overwrites and keyed upserts on plain Parquet."""
