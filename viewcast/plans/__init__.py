"""The named jobs.  Each public function takes ``(spark, root)`` where ``root``
is the folder with the Parquet tables, and returns a DataFrame."""
