"""Predefined queries. Each takes a SparkSession and the raw input folder, and returns a DataFrame.

Every query recomputes from the raw inputs and caches nothing between calls. Queries that run a job
write its store to a scratch folder. To run many queries over the same data, build the warehouse
once and pass a `Warehouse` to the functions in `chartmill.analytics`.
"""
