"""Ready-made reports over the raw tables.

Each public function takes ``(spark, base_dir)`` plus keyword parameters with
sensible defaults, reads the Parquet tables it needs from ``base_dir`` and
returns a lazy DataFrame.  The jobs in :mod:`cumulus.jobs` run the same logic
and write the results as tables.
"""
