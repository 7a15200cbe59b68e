"""Tocsin: classify, report on and monitor incident records with Apache Spark.

``functions``  column expressions that parse numbers and dates from manually entered text
``sources``    Parquet and CSV input, CSV export, scratch space and crash-safe table storage
``operators``  generic DataFrame transformations: cleaning, ranking, grids, distributions
``model``      vocabularies, features, training, scoring and evaluation
``reports``    report tables used for charts
``jobs``       batch jobs that read from input paths and write to output paths
``streaming``  Structured Streaming jobs for continuously arriving data
``plans``      every job and report as a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
