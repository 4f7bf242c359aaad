"""replygraph: interaction-graph analytics for question-and-answer communities on Spark.

A graph is one edge table ``(from_node, to_node, edge_type[, ts])``: ``from_node``
acts (answers or comments) on a post owned by ``to_node``. Every operator takes
and returns DataFrames, so whole pipelines stay inside Catalyst and run as
ordinary Spark jobs.

Subpackages
-----------
functions  column expressions (token parsing, UTC calendar helpers)
sources    reading raw line tables and parquet tables, writing and committing tables
operators  graph and activity operators over edge tables
streaming  Structured Streaming versions of ingestion and live counters
plans      end-to-end jobs, one per report, each taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
