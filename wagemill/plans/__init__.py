"""Batch jobs.

Each job takes a SparkSession and a `source` (see `sources.inputs`) and returns a DataFrame. Jobs that
write data also take a `warehouse`, which defaults to a private one in the scratch space.
"""
