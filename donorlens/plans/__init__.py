"""Runnable reports and jobs: each takes a SparkSession and a data folder.

Functions here read the tables they need with ``read_table`` and compose the
operators; they return lazy DataFrames (jobs also write their outputs).
"""
