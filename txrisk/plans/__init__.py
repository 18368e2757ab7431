"""Named jobs.  Each is a function ``(spark, data_dir) -> DataFrame`` that
reads the raw tables under ``data_dir`` and returns its result lazily."""
