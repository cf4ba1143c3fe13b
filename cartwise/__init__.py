"""cartwise: add-on recommendation analytics on Spark.

Builds cart snapshots and labelled add-on candidates from raw food-delivery
feeds, trains and applies a boosted-tree ranker with Spark MLlib, and compares
it with a popularity ranking.  Every operator is a function from DataFrames to
DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
