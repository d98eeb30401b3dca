"""Runnable jobs: each function takes a SparkSession and the folder holding the
input tables and returns the job's result as a DataFrame (nothing is
collected). Jobs that also write tables take the output folder as an argument."""
