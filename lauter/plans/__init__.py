"""Batch jobs, grouped by subject area.

Jobs take DataFrames and directory paths. Each job has a companion query function that takes
``(spark, data_dir)``, runs the job on the input tables in that directory, writes any output to a new
scratch directory, and returns the result.
"""
