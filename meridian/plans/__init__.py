"""End-to-end jobs. Each job takes ``(spark, tables_dir)``, where ``tables_dir``
holds one ``<name>.parquet`` per input table, and returns a DataFrame. Jobs
that also persist tables write them under a fresh folder of the session's
checkpoint directory unless an ``out_dir`` is given.
"""
