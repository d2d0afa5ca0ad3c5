"""End-to-end jobs. Each public job takes ``(spark, tables_dir)``: the session
and a folder holding the passenger tables as parquet, and returns a lazy
DataFrame (or runs its writes and returns what it wrote)."""
