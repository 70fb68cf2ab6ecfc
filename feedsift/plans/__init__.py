"""Predefined pipelines that run each job and report against a data directory.

Each plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write output use a new
workspace under ``spark.checkpoint.dir`` and return the data read back from it.
"""
