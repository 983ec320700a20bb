"""Predefined queries. Each takes `(spark, data_dir)`, reads that dataset's tables and returns a DataFrame.

Queries bind the operators and jobs to a dataset and to fixed parameters. Queries that write output use a new
namespace in the shared directory and return the data read back from it.

Where a result can be expressed in SQL, the query is followed by a constant with the reference SQL, written in
DuckDB's dialect over the dataset's tables and in UTC. The tests compare the two results.
"""
