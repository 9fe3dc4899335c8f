"""Batch jobs, grouped by subject area.

Each job takes a SparkSession and the directory of the source extracts, and returns a DataFrame. Jobs that write
output also take an ``output_dir``. Each package lists its jobs in ``__all__``.
"""
