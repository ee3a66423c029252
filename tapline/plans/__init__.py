"""End-to-end jobs. Every job is ``job(spark, data_dir) -> DataFrame``."""
