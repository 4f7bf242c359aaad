"""End-to-end jobs: each reads the tables of a data folder and returns one result.

Every job is a function ``job(spark, data_dir) -> DataFrame``. Jobs whose result
is a published table write it (see :mod:`replygraph.sources.sinks`) and return
the written table. Several modules also carry DuckDB SQL that states the same
result over the raw tables; the tests compare the two.
"""
