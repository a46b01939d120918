"""Named batch jobs, each taking (spark, tables_dir), with their checking statements."""
