"""Source feed readers and table writers for any Spark-supported file system."""
