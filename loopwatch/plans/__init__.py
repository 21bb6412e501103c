"""Batch jobs and reports.

Each takes a SparkSession and a source (a directory of tables or a ``Plant``) and returns a DataFrame.
Jobs that write also take `store_dir`. If it is omitted, they write to a new temporary directory as a dry run.
"""
