"""Table readers and writers for Parquet, text files, databases and the warehouse."""
