"""DataFrame building blocks and Spark ML stages."""
