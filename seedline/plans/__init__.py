"""Runnable jobs, grouped by subject.

A job is a function that takes a SparkSession and ``data_dir``, the directory of input tables, and
returns a DataFrame. Jobs that write tables also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Each job cleans up its scratch data, except what its
result still depends on. Every job can be run by name from the command line.
"""
