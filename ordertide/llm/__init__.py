"""Jobs that prepare training text: deduplication, filtering, mixing and token files."""
