"""End-to-end jobs.  Each job function takes ``(spark, folder)`` and reads its tables from ``folder``."""
