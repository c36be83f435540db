"""cartcast: shopper-behaviour analytics and next-day purchase prediction on Spark.

The library turns a log of click, collect (favourite), cart and buy events plus an
item catalog into point-in-time features, behaviour analyses, imputed locations,
sampled and scaled training sets, and trained purchase models. Every operator is a
function from DataFrames to DataFrames; the ``plans`` package wires them to tables
stored as Parquet in one folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
