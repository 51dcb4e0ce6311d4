"""dealscope: sales-opportunity analytics on Spark.

Web visits, CRM snapshots, interaction counts and customer texts become
recency-bucketed feature tables, ranked opportunity classes, 1..100 quality
indexes and sentiment scores.  Every operator is a function from Spark
DataFrames to a Spark DataFrame; jobs in ``dealscope.plans`` read tables from
a folder and write their results back as tables.
"""

__version__ = "0.1.0"
