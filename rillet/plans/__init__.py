"""Named jobs.  Each takes ``(spark, base_dir)`` and reads the input tables under ``base_dir``."""
