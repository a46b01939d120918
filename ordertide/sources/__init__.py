"""Topic readers, sinks and replay staging for brokers and Parquet folders."""
