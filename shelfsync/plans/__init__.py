"""Batch job entry points.

Each job takes a Spark session and a source (a folder of Parquet tables, a ``Database`` or a
``Catalog``) and returns a DataFrame. Dates, status rules and folders are keyword arguments.
Jobs that write output do a dry run in scratch space if no folder is given.
"""
