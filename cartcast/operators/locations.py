"""How near an item is to the places where a shopper was seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions import prefix

PAIR = ["user_id", "item_id"]
CODE_CHARS = 7  # the characters of a location code that count


def _prefixes(code: str) -> Column:
    """Every prefix of a code, with the empty one that all codes share."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.length(code)), lambda k: F.substring(F.col(code), F.lit(1), k)))


def pair_location_match(aged: DataFrame, catalog_aged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per pair of the catalog history, the longest prefix shared by a code of the user and
    one of the item, and how many of the user's located events share one of that length.

    Both are null where the user or the item has no code.
    """
    seen = aged.filter(F.col("user_geohash").isNotNull()).groupBy("user_id", prefix("user_geohash", CODE_CHARS).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    seen = seen.select("user_id", _prefixes("code").alias("place"), "rows").groupBy("user_id", "place").agg(F.sum("rows").alias("rows"))
    offered = catalog.filter(F.col("item_geohash").isNotNull()).select("item_id", prefix("item_geohash", CODE_CHARS).alias("code")).distinct()
    offered = offered.select("item_id", _prefixes("code").alias("place")).distinct()
    shared = catalog_aged.select(*PAIR).distinct().join(offered, "item_id", "left").join(seen, ["user_id", "place"], "left")
    lengths = range(CODE_CHARS, -1, -1)
    rows = shared.groupBy(*PAIR).agg(*[F.sum(F.when(F.length("place") == k, F.col("rows"))).alias(f"at_{k}") for k in lengths])
    return rows.select(
        *PAIR,
        F.coalesce(*[F.when(F.col(f"at_{k}").isNotNull(), F.lit(k)) for k in lengths]).alias("match_length"),
        F.coalesce(*[F.col(f"at_{k}") for k in lengths]).alias("near_rows"),
    )
