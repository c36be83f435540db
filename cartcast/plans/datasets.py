"""Training-set jobs: labelled pairs, samples, scaled matrices and feature screening.

The training snapshot is cut at 2014-12-17 00 and labelled with the buys of the next
24 hours; the scoring snapshot is cut one day later. Jobs that build matrices write
them below a fresh folder of the shared output root and report sizes read back from
what they wrote.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import DEFAULT_CUTOFF, TRAIN_CUTOFF
from cartcast.operators import drift, evaluate, geo, item_features, pair_features, snapshot, training, user_features
from cartcast.session import new_output_dir, prepare
from cartcast.sources import read_catalog, read_log, read_region_rules

PAIR = ["user_id", "item_id"]

# Nested training ratios (negatives per positive) of the ratio sweep.
TRAINING_RATIOS = (2, 4, 6, 8, 10, 12, 14)

# Feature tables that are built side by side.
TABLES_AT_ONCE = 4

# Labelled pairs that one task joins with all their features.
PAIRS_PER_TASK = 50_000


class Snapshot:
    """The inputs of one cutoff: whole aged history, its catalog part, and the truth."""

    def __init__(self, spark: SparkSession, folder: str, cutoff: str):
        self.spark = prepare(spark)
        self.cutoff = cutoff
        self.log = read_log(self.spark, folder)
        self.catalog = read_catalog(self.spark, folder)
        self.aged = snapshot.history(self.log, cutoff)
        self.catalog_aged = snapshot.on_catalog(self.aged, self.catalog)

    def store(self, path: str) -> None:
        """Keep what features need of the history at ``path``.

        Many tables are computed from it, which then neither read hours from strings nor
        look items up in the catalog again.
        """
        listed = self.catalog.select("item_id").distinct().withColumn("listed", F.lit(True))
        columns = ["user_id", "item_id", "item_category", "behavior_type", "age_h"]
        self.aged.select(*columns).join(listed, "item_id", "left").write.mode("overwrite").parquet(path)
        kept = self.spark.read.parquet(path)
        self.aged, self.catalog_aged = kept.select(*columns), kept.filter("listed").select(*columns)

    def truth(self) -> DataFrame:
        return evaluate.truth_set(self.log, self.catalog, self.cutoff)

    def labelled(self) -> DataFrame:
        return training.label_pairs(self.catalog_aged, self.truth())

    def pair_counts(self) -> DataFrame:
        return pair_features.pair_counts_recency(self.catalog_aged)


def _item_categories(snap: Snapshot) -> DataFrame:
    """Per item: its share of its category and the category's funnel.

    An item seen under several categories takes the one with the least id.
    """
    items = item_features.item_vs_category(snap.catalog_aged)
    first = items.groupBy("item_id").agg(F.min("item_category").alias("item_category"))
    funnel = item_features.category_funnel(snap.catalog_aged)
    funnel = funnel.select("item_category", *[F.col(c).alias(f"category_{c}") for c in funnel.columns if c != "item_category"])
    return first.join(items, ["item_id", "item_category"]).join(funnel, "item_category").drop("item_category")


# The feature tables of a training matrix: name, join keys, and how to build it.
PAIR_TABLES: list[tuple[str, list[str], Callable[[Snapshot], DataFrame]]] = [
    ("pair_counts_recency", PAIR, lambda s: pair_features.pair_counts_recency(s.catalog_aged)),
    ("pair_day_slices", PAIR, lambda s: pair_features.pair_day_slices(s.catalog_aged)),
    ("pair_span", PAIR, lambda s: pair_features.pair_span(s.catalog_aged)),
    ("pair_window_activity", PAIR, lambda s: pair_features.pair_window_activity(s.catalog_aged)),
    ("pair_affinity", PAIR, lambda s: pair_features.pair_affinity(s.catalog_aged)),
    ("pair_last_day_profile", PAIR, lambda s: pair_features.pair_last_day_profile(s.catalog_aged)),
    ("pair_hourly_cumulative", PAIR, lambda s: pair_features.pair_hourly_cumulative(s.catalog_aged)),
]
USER_ITEM_TABLES: list[tuple[str, list[str], Callable[[Snapshot], DataFrame]]] = [
    ("user_conversion", ["user_id"], lambda s: user_features.user_conversion(s.aged)),
    ("user_recency", ["user_id"], lambda s: user_features.user_recency(s.aged)),
    ("user_recent_counts", ["user_id"], lambda s: user_features.user_recent_counts(s.aged)),
    ("user_item_conversion", ["user_id"], lambda s: user_features.user_item_conversion(s.aged)),
    ("user_breadth", ["user_id"], lambda s: user_features.user_breadth(s.aged)),
    ("item_engagement", ["item_id"], lambda s: item_features.item_engagement(s.catalog_aged)),
    ("item_trend", ["item_id"], lambda s: item_features.item_trend(s.catalog_aged)),
    ("item_user_conversion", ["item_id"], lambda s: item_features.item_user_conversion(s.catalog_aged)),
    ("item_hot_level", ["item_id"], lambda s: item_features.item_hot_level(s.catalog_aged)),
    ("item_category", ["item_id"], _item_categories),
]
MATRIX_TABLES = PAIR_TABLES + USER_ITEM_TABLES


def _frames(snap: Snapshot, tables, out: str | None = None) -> dict[str, DataFrame]:
    """Each feature table computed once and written below ``out``, by default a new folder.

    Fitting the scalers reads every table and the matrix joins read them again; the
    stored tables keep both from recomputing the aggregates over the log and keep the
    join plan short. The tables do not depend on each other, so a few are built at once.
    The snapshot's history is stored first.
    """
    out = out or new_output_dir(snap.spark, "features")
    snap.store(new_output_dir(snap.spark, "history"))

    def store(table) -> DataFrame:
        name, _, build = table
        path = os.path.join(out, name)
        build(snap).write.mode("overwrite").parquet(path)
        return snap.spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=TABLES_AT_ONCE) as pool:
        return dict(zip([name for name, _, _ in tables], pool.map(store, tables)))


def _features_dir(out: str, cutoff: str) -> str:
    return os.path.join(out, "features", cutoff.replace(" ", "-"))


def _spec(tables) -> list[tuple[str, list[str]]]:
    return [(name, keys) for name, keys, _ in tables]


def training_matrix(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF, tables=MATRIX_TABLES) -> DataFrame:
    """Every labelled pair at ``cutoff`` with all scaled feature columns."""
    snap = Snapshot(spark, folder, cutoff)
    frames = _frames(snap, tables)
    return training.FeatureAssembler(_spec(tables)).fit(frames).transform(snap.labelled(), frames)


# Registered jobs -------------------------------------------------------------------


def label_pairs(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return Snapshot(spark, folder, cutoff).labelled()


def negative_sample(spark: SparkSession, folder: str, ratio: float = 1, seed: int = 7, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return training.negative_sample(Snapshot(spark, folder, cutoff).labelled(), ratio, seed)


def range_scale(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return training.range_scale(Snapshot(spark, folder, cutoff).pair_counts(), PAIR)


def zscore_scale(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return training.zscore_scale(Snapshot(spark, folder, cutoff).pair_counts(), PAIR)


def drop_null_columns(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return training.drop_null_columns(range_scale(spark, folder, cutoff), PAIR)


def dominant_value_filter(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF, limit: float = 0.95) -> DataFrame:
    return training.dominant_value_filter(Snapshot(spark, folder, cutoff).pair_counts(), PAIR, limit)


def select_k_best(spark: SparkSession, folder: str, k: int = 4, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    snap = Snapshot(spark, folder, cutoff)
    table = snap.labelled().join(snap.pair_counts(), PAIR)
    return training.select_k_best(table, PAIR, k)


def assemble_features(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """The unsampled training matrix: labelled pairs and all scaled feature tables."""
    return training_matrix(spark, folder, cutoff)


def extend_features(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """A pair-feature matrix extended with user and item tables without rescaling it."""
    snap = Snapshot(spark, folder, cutoff)
    frames = _frames(snap, PAIR_TABLES)
    base = training.FeatureAssembler(_spec(PAIR_TABLES)).fit(frames)
    matrix = base.transform(snap.labelled(), frames)
    return base.extend(matrix, _frames(snap, USER_ITEM_TABLES), _spec(USER_ITEM_TABLES))


def _drawn_at(labelled: DataFrame, ratios: tuple[int, ...], seed: int, out: str) -> DataFrame:
    """``labelled`` with the least of ``ratios`` whose sample has the pair, or 0.

    A smaller ratio's sample lies within a larger one's, so only the largest is drawn from all pairs.
    """
    spark = labelled.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(os.path.join(out, name))
        return spark.read.schema(table.schema).parquet(os.path.join(out, name))

    labelled = stored(labelled, "labelled")
    largest = stored(training.negative_sample(labelled, max(ratios), seed), "largest_sample")
    drawn = [training.negative_sample(largest, r, seed).select(*PAIR, F.lit(int(r)).alias("ratio")) for r in ratios]
    least = stored(reduce(DataFrame.unionByName, drawn).groupBy(*PAIR).agg(F.min("ratio").alias("drawn_at")), "drawn_at")
    marked = labelled.join(least, PAIR, "left").withColumn("drawn_at", F.coalesce("drawn_at", F.lit(0)))
    # The pairs are a small file, but with their features they are the largest table of the job.
    return marked.repartition(math.ceil(labelled.count() / PAIRS_PER_TASK) or 1, *PAIR)


def ratio_training_sets(
    spark: SparkSession,
    folder: str,
    ratios: tuple[int, ...] = TRAINING_RATIOS,
    seed: int = 7,
    out_dir: str | None = None,
    train_cutoff: str = TRAIN_CUTOFF,
    score_cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Nested training matrices at each ratio plus the unsampled scoring matrix.

    Scaling is fitted once on the unsampled training snapshot and reused for the
    scoring snapshot. Each cutoff's feature tables are written once, to
    ``features/<cutoff>``. The sets are drawn from the labelled pairs alone, before these get
    their features. The training matrix is written once and says in ``drawn_at`` from which
    ratio on a pair is drawn (0: never), so every ratio's set is written to
    ``sets/ratio=R`` without another join, and the scoring set to ``sets/ratio=0``.
    Returns positives and negatives per ratio, counted from the written sets.
    """
    out = out_dir or new_output_dir(spark, "ratio_training_sets")
    train = Snapshot(spark, folder, train_cutoff)
    frames = _frames(train, MATRIX_TABLES, _features_dir(out, train_cutoff))
    assembler = training.FeatureAssembler(_spec(MATRIX_TABLES)).fit(frames)
    full = os.path.join(out, "train_matrix")
    assembler.transform(_drawn_at(train.labelled(), ratios, seed, out), frames).write.mode("overwrite").parquet(full)
    drawn = spark.read.parquet(full).filter("drawn_at > 0")
    of_ratio = F.explode(F.filter(F.array(*[F.lit(int(r)) for r in ratios]), lambda r: r >= F.col("drawn_at")))
    drawn.withColumn("ratio", of_ratio).drop("drawn_at").write.mode("overwrite").partitionBy("ratio").parquet(os.path.join(out, "sets"))
    score = Snapshot(spark, folder, score_cutoff)
    frames = _frames(score, MATRIX_TABLES, _features_dir(out, score_cutoff))
    assembler.transform(score.labelled(), frames).write.mode("overwrite").parquet(
        os.path.join(out, "sets", "ratio=0")
    )
    sets = spark.read.parquet(os.path.join(out, "sets"))
    sizes = training.set_sizes(sets, "ratio").select(F.col("ratio").cast("int").alias("ratio"), "positives", "negatives")
    every = spark.createDataFrame([(int(r),) for r in (*ratios, 0)], "ratio int")
    return every.join(sizes, "ratio", "left").select(
        "ratio", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("positives", "negatives")]
    )


def region_training_sets(spark: SparkSession, folder: str, seed: int = 7, out_dir: str | None = None, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Per user region, all positive pairs and as many negatives, written one set per region."""
    out = out_dir or new_output_dir(spark, "region_training_sets")
    snap = Snapshot(spark, folder, cutoff)
    regions = geo.user_region_groups(snap.log, geo.user_home_geo(snap.log), read_region_rules(spark, folder))
    labelled = snap.labelled().join(regions, "user_id")
    sampled = training.negative_sample(labelled, 1, seed, groups=["region"])
    sampled.write.mode("overwrite").partitionBy("region").parquet(out)
    stored = spark.read.schema(sampled.schema).parquet(out)
    sizes = training.set_sizes(stored, "region")
    return labelled.select("region").distinct().join(sizes, "region", "left").select(
        F.col("region").cast("string").alias("region"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("positives", "negatives")],
    )


def feature_matrix(
    spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF, columns: list[str] | None = None
) -> DataFrame:
    """The training matrix in model form: pair keys, one ``features`` vector and the label.

    The vector holds ``columns`` in the order given, by default every scaled column of
    :func:`assemble_features` (named ``table__column``).
    """
    from cartcast.operators.models import with_features

    matrix = training_matrix(spark, folder, cutoff)
    cols = columns or [c for c in matrix.columns if "__" in c]
    return with_features(matrix, cols).select(*PAIR, "features", F.col("label").cast("double").alias("label"))


# Tables whose drift is reported besides those of the matrix, under their own keys.
CATEGORY_TABLES: list[tuple[str, list[str], Callable[[Snapshot], DataFrame]]] = [
    ("category_funnel", ["item_category"], lambda s: item_features.category_funnel(s.catalog_aged)),
    ("item_vs_category", ["item_category", "item_id"], lambda s: item_features.item_vs_category(s.catalog_aged)),
]
DRIFT_SKIPS = ("pair_hourly_cumulative", "user_breadth", "item_category")


def feature_drift_report(spark: SparkSession, folder: str, train: str = TRAIN_CUTOFF, score: str = DEFAULT_CUTOFF) -> DataFrame:
    """How far each model feature moved between the training and the scoring snapshot.

    A large drift tells that a model fitted on the one no longer suits the other.
    """
    tables = [t for t in MATRIX_TABLES if t[0] not in DRIFT_SKIPS] + CATEGORY_TABLES
    before, after = (_frames(Snapshot(spark, folder, cutoff), tables) for cutoff in (train, score))
    return drift.feature_drift({name: (before[name], after[name], keys) for name, keys, _ in tables})
