"""Labelled pairs, exact seeded sampling, feature scaling and feature screening.

A training example is a (user, item) pair with history before a cutoff on a catalog
item; its label says whether the pair is bought in the following 24 hours. Feature
tables are keyed at their own grain (pair, user or item) and are scaled there before
being joined onto the pairs, so a user's features are scaled once per user, not once
per pair.

Sampling is exact and reproducible without sorting the negatives: each row gets a
seeded 64-bit hash, which orders the rows as a uniform random permutation. Rows are
counted per hash bucket (the top bits of the hash), whole buckets below the quota are
accepted, and only the one boundary bucket per group is ranked. Taking the first k
rows of one fixed permutation also makes samples of growing size nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import count_when

PAIR = ["user_id", "item_id"]

# Hash buckets used by the sampler; the boundary bucket holds about 1/2**bits of a group.
SAMPLE_BUCKET_BITS = 16


# Labels and sampling ---------------------------------------------------------------


def label_pairs(history_pairs: DataFrame, truth: DataFrame) -> DataFrame:
    """Distinct history pairs labelled 1 when bought in the label window, else 0."""
    pairs = history_pairs.select(*PAIR).distinct()
    bought = truth.select(*PAIR).distinct().withColumn("_bought", F.lit(1))
    return pairs.join(bought, PAIR, "left").select(
        *PAIR, F.coalesce(F.col("_bought"), F.lit(0)).cast("int").alias("label")
    )


def sample_key(seed: int, cols: Sequence[str] = PAIR) -> F.Column:
    """The seeded hash that orders rows for sampling."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def first_by_hash(
    rows: DataFrame,
    quota: DataFrame,
    groups: Sequence[str] = (),
    seed: int = 7,
    key_cols: Sequence[str] = PAIR,
    bits: int = SAMPLE_BUCKET_BITS,
) -> DataFrame:
    """The first ``quota`` rows of each group in the seeded hash order.

    ``quota`` holds one row per group with a long column ``quota``; groups absent from
    it keep nothing. The bucket histogram has at most 2**bits rows per group and is the
    only thing ranked with a window over whole groups; event rows are ranked only
    inside a group's boundary bucket.
    """
    groups = list(groups)
    g = groups or ["_all"]
    h = sample_key(seed, key_cols)
    hashed = rows.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    if not groups:
        hashed = hashed.withColumn("_all", F.lit(0))
        quota = quota.withColumn("_all", F.lit(0))
    hist = hashed.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        hist.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(quota.select(*g, "quota"), g)
        .filter(F.col("_before") < F.col("quota"))
        .select(
            *g,
            "_b",
            (F.col("_before") + F.col("_n") <= F.col("quota")).alias("_whole"),
            (F.col("quota") - F.col("_before")).alias("_need"),
        )
    )
    whole = hashed.join(plan.filter("_whole").select(*g, "_b"), [*g, "_b"], "left_semi")
    order = Window.partitionBy(*g, "_b").orderBy("_h", *key_cols)
    boundary = (
        hashed.join(plan.filter(~F.col("_whole")).select(*g, "_b", "_need"), [*g, "_b"])
        .withColumn("_r", F.row_number().over(order))
        .filter(F.col("_r") <= F.col("_need"))
    )
    return whole.unionByName(boundary.drop("_need", "_r")).drop("_h", "_b", *([] if groups else ["_all"]))


def negative_sample(labelled: DataFrame, ratio: float = 1, seed: int = 7, groups: Sequence[str] = ()) -> DataFrame:
    """All positives plus ``min(ratio * P, N)`` uniformly drawn negatives per group.

    P and N are the group's positive and negative counts. The same seed gives the same
    rows, and for one seed a smaller ratio's sample is contained in a larger one's.
    """
    groups = list(groups)
    counts = (labelled.groupBy(*groups) if groups else labelled.groupBy()).agg(
        count_when(F.col("label") == 1).alias("_p"), count_when(F.col("label") == 0).alias("_n")
    )
    quota = counts.select(
        *groups, F.least(F.floor(F.col("_p") * F.lit(float(ratio))).cast("long"), F.col("_n")).alias("quota")
    )
    negatives = first_by_hash(labelled.filter(F.col("label") == 0), quota, groups, seed)
    return labelled.filter(F.col("label") == 1).unionByName(negatives)


def set_sizes(sets: DataFrame, group: str) -> DataFrame:
    """Positives and negatives per value of ``group`` in a labelled set."""
    return sets.groupBy(group).agg(
        count_when(F.col("label") == 1).alias("positives"), count_when(F.col("label") == 0).alias("negatives")
    )


# Scaling ---------------------------------------------------------------------------


def feature_columns(table: DataFrame, keys: Sequence[str]) -> list[str]:
    """Every column of ``table`` that is not a key or the label, in table order."""
    skip = set(keys) | {"label"}
    return [c for c in table.columns if c not in skip]


class RangeScaler:
    """Divides each feature by its range ``max - min`` without subtracting the minimum.

    ``fit`` runs one aggregate and keeps two numbers per column, so the fitted scaler
    can be reused on another snapshot (scoring uses the training snapshot's ranges). A
    zero range makes the scaled column null.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)
        self.ranges: dict[str, float | None] = {}
        self.gaps: dict[str, int] = {}

    def fit(self, table: DataFrame) -> "RangeScaler":
        cols = feature_columns(table, self.keys)
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [(F.max(x) - F.min(x)).alias(f"r{i}"), count_when(x.isNull() | F.isnan(x)).alias(f"g{i}")]
        stats = table.agg(*aggs).first()
        self.ranges = {c: stats[f"r{i}"] for i, c in enumerate(cols)}
        self.gaps = {c: stats[f"g{i}"] for i, c in enumerate(cols)}
        return self

    def clean_columns(self) -> list[str]:
        """Columns whose scaled values have no null or NaN: a nonzero range and no gaps."""
        return [c for c, rng in self.ranges.items() if rng not in (None, 0) and self.gaps.get(c, 0) == 0]

    def transform(self, table: DataFrame) -> DataFrame:
        def scaled(c: str) -> F.Column:
            rng = self.ranges.get(c)
            if rng is None or rng == 0:
                return F.lit(None).cast("double").alias(c)
            return (F.col(c).cast("double") / F.lit(float(rng))).alias(c)

        return table.select(*[F.col(c) if c in self.keys or c not in self.ranges else scaled(c) for c in table.columns])


class ZScoreScaler:
    """Standardises each feature by its mean and population standard deviation.

    A constant column becomes 0. Like :class:`RangeScaler`, it keeps two numbers per
    column after one aggregate.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)
        self.moments: dict[str, tuple[float | None, float | None]] = {}

    def fit(self, table: DataFrame) -> "ZScoreScaler":
        cols = feature_columns(table, self.keys)
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        stats = table.agg(*aggs).first()
        self.moments = {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in cols}
        return self

    def transform(self, table: DataFrame) -> DataFrame:
        def scaled(c: str) -> F.Column:
            mean, std = self.moments[c]
            x = F.col(c).cast("double")
            if mean is None:
                return x.alias(c)
            if not std:
                return F.when(x.isNotNull(), F.lit(0.0)).alias(c)
            return ((x - F.lit(float(mean))) / F.lit(float(std))).alias(c)

        return table.select(*[F.col(c) if c not in self.moments else scaled(c) for c in table.columns])


def range_scale(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return RangeScaler(keys).fit(table).transform(table)


def zscore_scale(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return ZScoreScaler(keys).fit(table).transform(table)


# Feature screening -----------------------------------------------------------------


def drop_null_columns(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per feature column, in order: whether it has no null and no NaN value (kept)."""
    cols = feature_columns(table, keys)
    bad = table.agg(
        *[count_when(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(f"c{i}") for i, c in enumerate(cols)]
    )
    stacked = bad.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("n_bad"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("x")
    )
    return stacked.select("x.feature", F.col("x.position").cast("int").alias("position"), (F.col("x.n_bad") == 0).alias("kept"))


def dominant_value_filter(table: DataFrame, keys: Sequence[str], limit: float = 0.95) -> DataFrame:
    """Per feature: the commonest value's share of non-null rows, kept when below ``limit``.

    The table is unpivoted to (feature, value) and counted with map-side partial
    aggregation, so a value shared by most rows costs one counter per task.
    """
    cols = feature_columns(table, keys)
    long = table.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("x")
    ).select("x.feature", "x.value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.groupBy("feature").agg((F.max("n") / F.sum("n")).alias("top_share"))
    names = table.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "feature string, position int")
    return (
        names.join(F.broadcast(shares), "feature", "left")
        .orderBy("position")
        .select(
            "feature",
            F.col("top_share").cast("double").alias("top_share"),
            F.coalesce(F.col("top_share") < F.lit(limit), F.lit(False)).alias("kept"),
        )
    )


def select_k_best(table: DataFrame, keys: Sequence[str], k: int = 4, label: str = "label") -> DataFrame:
    """Univariate regression F-score of each feature against the label; the top k selected.

    ``r`` is the Pearson correlation and ``F = r^2 / (1 - r^2) * (n - 2)``; a constant
    feature has no score and is never selected. All correlations come from one
    aggregate over the table.
    """
    cols = [c for c in feature_columns(table, keys) if c != label]
    y = F.col(label).cast("double")
    def pearson(x: F.Column) -> F.Column:
        # A constant column has no correlation: try_divide turns 0 / 0 into null.
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

    stats = table.agg(F.count(F.lit(1)).alias("n"), *[pearson(F.col(c).cast("double")).alias(f"r{i}") for i, c in enumerate(cols)])
    stacked = stats.select(
        "n",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"r{i}").alias("r")) for i, c in enumerate(cols)]
            )
        ).alias("x"),
    )
    r2 = F.col("x.r") * F.col("x.r")
    f_score = F.when(F.col("x.r").isNull() | F.isnan(F.col("x.r")), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(r2, F.lit(1.0) - r2), F.lit(float("inf"))) * (F.col("n") - F.lit(2)).cast("double")
    )
    scored = stacked.select(F.col("x.feature").alias("feature"), F.col("x.position").cast("int").alias("position"), f_score.alias("f_score"))
    best = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("position").asc())
    return (
        scored.withColumn("_rank", F.row_number().over(best))
        .select("feature", "position", "f_score", ((F.col("_rank") <= k) & F.col("f_score").isNotNull()).alias("selected"))
        .orderBy("position")
    )


# Matrices --------------------------------------------------------------------------


class FeatureAssembler:
    """Scales feature tables at their own grain and joins them onto labelled pairs.

    ``fit`` learns, per table, the range of each column and which scaled columns are
    free of nulls; ``transform`` applies exactly those decisions, so a scoring snapshot
    is scaled with the training snapshot's statistics and gets the same columns. Each
    table is joined on the keys it shares with the pairs (pair, user or item), and its
    columns are prefixed with the table's name so no two tables collide.
    """

    def __init__(self, tables: Sequence[tuple[str, Sequence[str]]]):
        self.tables = [(name, list(keys)) for name, keys in tables]
        self.scalers: dict[str, RangeScaler] = {}
        self.kept: dict[str, list[str]] = {}

    def fit(self, frames: dict[str, DataFrame]) -> "FeatureAssembler":
        for name, keys in self.tables:
            scaler = RangeScaler(keys).fit(frames[name])
            self.scalers[name] = scaler
            self.kept[name] = scaler.clean_columns()
        return self

    def columns(self) -> list[str]:
        return [f"{name}__{c}" for name, _ in self.tables for c in self.kept[name]]

    def transform(self, pairs: DataFrame, frames: dict[str, DataFrame]) -> DataFrame:
        # Each table's columns travel through the joins as one array, and those of the pairs as
        # one struct: a row of some hundred columns would be copied anew by every join.
        keyed = {key for _, keys in self.tables for key in keys}
        others = [c for c in pairs.columns if c not in keyed]
        packed = {"pairs__": [F.col("pairs__")[c].alias(c) for c in others]}
        matrix = pairs.select(*[c for c in pairs.columns if c in keyed], *([F.struct(*others).alias("pairs__")] if others else []))
        for name, keys in self.tables:
            kept, whole = self.kept[name], f"{name}__"
            scaled = self.scalers[name].transform(frames[name])
            matrix = matrix.join(scaled.select(*keys, *([F.array(*kept).alias(whole)] if kept else [])), keys, "inner")
            packed[whole] = [F.col(whole)[i].alias(f"{whole}{c}") for i, c in enumerate(kept)]
        return matrix.select(*[column for c in matrix.columns for column in packed.get(c, [F.col(c)])])

    def extend(self, matrix: DataFrame, frames: dict[str, DataFrame], tables: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
        """Fit and join more tables onto an existing matrix, leaving its columns as they are."""
        more = FeatureAssembler(tables).fit(frames)
        self.tables += more.tables
        self.scalers.update(more.scalers)
        self.kept.update(more.kept)
        return more.transform(matrix, frames)
