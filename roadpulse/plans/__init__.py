"""Runnable jobs: each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as Parquet
(``speed_readings``, ``segment_roads``, ``volume_counts``, ``saved_reports``).
Modules also carry DuckDB SQL constants that state, independently of Spark,
what several of the jobs return; the tests compare both.
"""
