"""Batch jobs.

Every job takes a SparkSession and the raw data directory, and returns a DataFrame. Jobs that write
output also take ``output_dir``; if it is omitted, the output lasts only as long as the session.
"""
