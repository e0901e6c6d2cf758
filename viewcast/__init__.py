"""viewcast: video-popularity analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - table access, CSV encoding fallback, report and JSON readers/writers
* ``functions`` - column expressions (parsing of raw text, title/tag/description
  features) and distribution functions used for p-values
* ``operators`` - reusable distributed building blocks (skew-safe join-back,
  global ranks, seeded sampling, moments, tests, metrics, least squares)
* ``plans``     - the named jobs: each takes ``(spark, root)`` where ``root`` is the
  folder holding the Parquet tables, and returns a DataFrame
* ``streaming`` - Structured Streaming ingest, monitors and state-table upserts
"""

__version__ = "0.1.0"
