"""Predefined queries over a directory that contains the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. A query that runs a
whole job writes the job's output to scratch space; call the job directly to choose the output path.

Each ``*_sql`` module provides DuckDB reference SQL used to test the corresponding query module.
"""
