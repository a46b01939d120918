"""ordertide: PySpark jobs for a keyed order stream.

Orders travel as JSON messages keyed by customer id.  ``functions`` holds
the data model, JSON handling and MurmurHash2; ``operators`` the DataFrame
operators; ``sources`` readers and sinks for brokers and Parquet folders;
``plans`` and ``streaming`` the named batch and streaming jobs.
"""
