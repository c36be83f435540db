"""Mix document sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's target over
its size. Ordered by length, the documents' expected copies are summed up from a random
offset, and a document is taken once for each whole number that the sum crosses in it.
So the words taken stay within about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.common import WORD_PATTERN, stored, unused_name

ROW_BITS = 33


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source of ``sizes`` (source, source_size).

    ``share`` times all words is dealt out by weight; weights repeat over the sources in
    code point order, null last. No source gets over ``most`` times its size: those that
    reach this limit first are filled, and the others share the rest by weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limited = weighted.withColumn("limit", most * F.col("source_size")).withColumn("level", F.col("limit") / F.col("weight"))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    limited = (
        limited.withColumn("left", share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("even", F.col("left") / F.col("sharing"))
    )
    reached = F.max(F.when(F.col("even") <= F.col("level"), F.col("even"))).over(everyone)
    water = F.coalesce(reached, F.max("level").over(everyone))
    return limited.withColumn("target", F.least("limit", F.col("weight") * water)).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """All columns of ``docs`` (doc_id, source and text or size) and, last, the mix's.

    New columns: size (words of the text, unless ``docs`` has it), source_size, target
    and copies. Null sources form one source, a null text has no words, and rows that
    repeat each other are drawn one by one. The same rows give the same mix.
    """
    if "size" not in docs.columns:
        docs = docs.withColumn("size", word_count(F.col("text")))
    position = unused_name(docs, "position")
    tie = F.xxhash64(F.col("doc_id"), F.lit(seed))
    ordered = docs.repartitionByRange("source", "size", tie, "doc_id").sortWithinPartitions("source", "size", tie, "doc_id")
    # The number of a row's partition, then its place there: both follow the order above.
    rows = stored(ordered.withColumn(position, F.monotonically_increasing_id()), "source-mix")
    part = F.shiftright(position, ROW_BITS)
    runs = rows.groupBy("source", part.alias("part")).agg(F.min(position).alias("first"), F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = runs.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same = runs["source"].eqNullSafe(targets["source"])
    offsets = runs.join(targets, same).select(runs["source"].alias("of_source"), F.col("part").alias("of_part"), "first", "before", "source_size", "target")
    # One row for each source and for each partition that continues one.
    offsets = stored(offsets, "source-mix-offsets")
    own = rows.join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (part == F.col("of_part")))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rank = F.col("before") + F.col(position) - F.col("first")
    copies = F.floor(offset + expected * (rank + 1)) - F.floor(offset + expected * rank)
    return own.withColumn("copies", copies.cast("int")).select(*docs.columns, "source_size", "target", "copies")
