"""carlot: vehicle-listing analytics and price modelling on Spark.

The package turns stored listing-site pages into typed listing tables, cleans
Danish display text with native Spark expressions, de-duplicates and merges
batches and streams, reports on data quality, builds model features, and
trains, evaluates and registers price models.

Layout:

* ``carlot.functions``  column expressions (parsers, vocabularies, hashing)
* ``carlot.sources``    table scans, CSV files, image folders, model packages
* ``carlot.operators``  DataFrame -> DataFrame jobs (extraction, cleaning,
  merges, quality reports, windows, features, models, evaluation, run records)
* ``carlot.plans``      named end-to-end jobs that read a table folder
* ``carlot.streaming``  Structured Streaming ingest of stored pages
"""

__version__ = "0.1.0"
