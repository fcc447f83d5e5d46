"""Batch jobs.

Every job takes a session and a `source` of input tables and returns its result as a DataFrame.
Jobs that write output also take an `output_dir`, which defaults to a scratch folder.
"""
