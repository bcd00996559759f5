"""Batch jobs. Each takes a SparkSession and a tables directory, composes operators and returns the result.

Jobs that write also accept an `output` directory, which defaults to a new one under the cluster's shared directory.
"""
