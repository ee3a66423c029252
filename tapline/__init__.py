"""tapline: batch-quality analytics on Spark.

Lab measurements and tasting-panel votes from several plants are cleaned,
keyed by batch, reduced to a skill-weighted pass/fail verdict and joined into
one labelled row per batch. The labelled table feeds feature preparation
(null-aware scaling, sentinel fill, TF-IDF), exact reproducible sampling and
Spark ML classifiers that predict the panel verdict from lab readings.

Sub-packages:

* ``functions`` -- column expressions and name rules (no data access).
* ``sources``   -- readers and writers for the raw tables, CSV and stored tables.
* ``operators`` -- DataFrame -> DataFrame building blocks and ML stages.
* ``plans``     -- the end-to-end jobs, each ``job(spark, data_dir)``.
* ``streaming`` -- incremental versions of the batch jobs.
"""

__version__ = "0.1.0"
