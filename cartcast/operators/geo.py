"""Location profiling, imputation and segmentation.

Location codes are opaque strings; ``geo_k`` is the first k characters (the whole
code when shorter), and prefixes act as nested regions. Every mode and ranking breaks
ties toward the smallest value. Per-user work is first reduced to bounded groups
(distinct codes or distinct hours of a user) so that a user with a huge number of
events never puts those events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import BUY, COLLECT, DEFAULT_CUTOFF, count_when, cutoff_hour, hour_index, hour_of, calendar_week_day, prefix
from cartcast.operators.neighbours import neighbour_sum, top_key
from cartcast.operators.snapshot import on_catalog
from cartcast.operators.user_features import active_day_columns, user_active_days
from cartcast.session import checkpoint_dir, path_exists

VOTING_BEHAVIORS = (COLLECT, 3, BUY)
HOME_LEVEL = (2,)


def _located(log: DataFrame) -> DataFrame:
    return log.filter(F.col("user_geohash").isNotNull())


# Catalog and log coverage ----------------------------------------------------------


def item_geo_histogram(catalog: DataFrame) -> DataFrame:
    """Per located item: catalog rows per three-character prefix, ranked by count."""
    counts = (
        catalog.filter(F.col("item_geohash").isNotNull())
        .groupBy("item_id", prefix("item_geohash", 3).alias("geo_3"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
    order = Window.partitionBy("item_id").orderBy(F.col("n_rows").desc(), F.col("geo_3").asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def item_geo_coverage(catalog: DataFrame) -> DataFrame:
    """Distinct items and categories with located rows, unlocated rows, and both."""
    located = F.col("item_geohash").isNotNull()
    keyed = catalog.select(
        F.explode(
            F.array(
                F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("key")),
                F.struct(F.lit("category").alias("kind"), F.col("item_category").alias("key")),
            )
        ).alias("k"),
        located.alias("loc"),
    )
    flags = keyed.groupBy("k.kind", "k.key").agg(F.bool_or("loc").alias("any_loc"), F.bool_or(~F.col("loc")).alias("any_unloc"))

    def cnt(kind: str, cond) -> F.Column:
        return count_when((F.col("kind") == kind) & cond)

    return flags.agg(
        cnt("item", F.col("any_loc")).alias("located_items"),
        cnt("item", F.col("any_unloc")).alias("unlocated_items"),
        cnt("item", F.col("any_loc") & F.col("any_unloc")).alias("both_items"),
        cnt("category", F.col("any_loc")).alias("located_categories"),
        cnt("category", F.col("any_unloc")).alias("unlocated_categories"),
        cnt("category", F.col("any_loc") & F.col("any_unloc")).alias("both_categories"),
    )


def user_geo_coverage(log: DataFrame) -> DataFrame:
    """Located events (repeats count) and users with at least one."""
    per_user = log.groupBy("user_id").agg(count_when(F.col("user_geohash").isNotNull()).alias("n"))
    return per_user.agg(
        F.sum("n").cast("long").alias("located_events"),
        count_when(F.col("n") > 0).alias("located_users"),
    )


def category_geo_coverage(catalog: DataFrame, share: float | None = None) -> DataFrame:
    """Per category: distinct located items and unlocated rows, optionally thresholded."""
    per_item = catalog.groupBy("item_category", "item_id").agg(
        F.bool_or(F.col("item_geohash").isNotNull()).alias("loc"),
        count_when(F.col("item_geohash").isNull()).alias("unloc_rows"),
    )
    out = per_item.groupBy("item_category").agg(
        count_when(F.col("loc")).alias("located_items"),
        F.sum("unloc_rows").cast("long").alias("unlocated_rows"),
    )
    if share is not None:
        out = out.filter(F.col("located_items") > F.lit(share) * (F.col("located_items") + F.col("unlocated_rows")))
    return out


# Homes and stability ---------------------------------------------------------------


def user_home_geo(log: DataFrame, levels: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per located user: the most frequent prefix at each level (rows weighted)."""
    deepest = max(levels)
    per_code = _located(log).groupBy("user_id", prefix("user_geohash", deepest).alias("g")).agg(
        F.count(F.lit(1)).alias("n")
    )
    exploded = per_code.select(
        "user_id",
        "n",
        F.explode(F.array(*[F.struct(F.lit(k).alias("level"), prefix("g", k).alias("geo")) for k in levels])).alias("x"),
    )
    per_level = exploded.groupBy("user_id", "x.level", "x.geo").agg(F.sum("n").alias("w"))
    best = per_level.groupBy("user_id").agg(
        *[
            F.min(F.when(F.col("level") == k, F.struct((-F.col("w")).alias("nw"), F.col("geo").alias("g")))).alias(f"b{k}")
            for k in levels
        ]
    )
    return best.select("user_id", *[F.col(f"b{k}.g").alias(f"geo_{k}") for k in levels])


def user_geo_stability(log: DataFrame, reference: str = DEFAULT_CUTOFF, levels: int = 7) -> DataFrame:
    """Per located user and level: share of the top prefix among distinct (prefix, hour) observations."""
    t = (F.lit(cutoff_hour(reference)).cast("long") - hour_index("time")).alias("t")
    # A user's codes of one hour are together, so their shorter prefixes need no shuffle of their own.
    hours = _located(log).groupBy("user_id", t).agg(F.collect_set(prefix("user_geohash", levels)).alias("codes"))
    prefixes = [F.transform("codes", lambda g: F.struct(F.lit(k).alias("level"), prefix(g, k).alias("geo"))) for k in range(1, levels + 1)]
    obs = hours.select("user_id", F.explode(F.array_distinct(F.concat(*prefixes))).alias("x")).select("user_id", "x.level", "x.geo")
    per_geo = obs.groupBy("user_id", "level", "geo").agg(F.count(F.lit(1)).alias("n"))
    per_level = per_geo.groupBy("user_id", "level").agg((F.max("n") / F.sum("n")).alias("share"))
    return per_level.groupBy("user_id").agg(
        *[F.max(F.when(F.col("level") == k, F.col("share"))).alias(f"share_{k}") for k in range(1, levels + 1)]
    )


# Item location votes ---------------------------------------------------------------


def item_geo_votes(log: DataFrame, catalog: DataFrame, homes: DataFrame) -> DataFrame:
    """For items with an unlocated catalog row and an event: their voters' home geo_3, ranked.

    Voters are distinct users with a collect, cart or buy of the item. Items whose
    voters have no home (or that have no voter) get one row with null prefix.
    """
    items = (
        catalog.filter(F.col("item_geohash").isNull())
        .select("item_id")
        .distinct()
        .join(log.select("item_id"), "item_id", "left_semi")
    )
    voters = (
        log.filter(F.col("behavior_type").isin(*VOTING_BEHAVIORS))
        .select("item_id", "user_id")
        .distinct()
        .join(items, "item_id", "left_semi")
        .join(homes.select("user_id", "geo_3"), "user_id", "left")
    )
    n_voters = voters.groupBy("item_id").agg(F.count(F.lit(1)).cast("long").alias("n_voters"))
    votes = voters.filter(F.col("geo_3").isNotNull()).groupBy("item_id", "geo_3").agg(F.count(F.lit(1)).cast("long").alias("votes"))
    ranked = votes.withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("votes").desc(), F.col("geo_3").asc())).cast("int")
    )
    return (
        items.join(n_voters, "item_id", "left")
        .join(ranked, "item_id", "left")
        .select(
            "item_id",
            F.coalesce(F.col("n_voters"), F.lit(0)).cast("long").alias("n_voters"),
            "geo_3",
            "votes",
            "rank",
        )
    )


# Filling locations -----------------------------------------------------------------


def nearest_geo_fill(log: DataFrame, levels: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Location of each unlocated row of a located user from its nearest located hour.

    A located row in the same hour wins; otherwise the nearest located hour, the earlier
    one on equal distance; within the chosen hour the smallest ``seq``. The as-of search
    runs on (user, hour) groups, not rows: each user contributes at most one row per
    hour of the log's span, so even the busiest account stays a bounded window
    partition, and the running frames look only backward (one ascending, one
    descending pass). Columns of ``log`` named in ``keep`` come last in the result.
    """
    h = hour_index("time").alias("h")
    src = (
        _located(log)
        .groupBy("user_id", h)
        .agg(F.min(F.struct("seq", "user_geohash")).alias("src"))
    )
    unlocated = log.filter(F.col("user_geohash").isNull()).select("seq", "user_id", h, *keep)
    need = unlocated.select("user_id", "h").distinct().join(src.select("user_id").distinct(), "user_id", "left_semi")
    spine = (
        src.select("user_id", "h", "src", F.lit(0).alias("need"))
        .unionByName(need.select("user_id", "h", F.lit(None).cast(src.schema["src"].dataType).alias("src"), F.lit(1).alias("need")))
    )
    tagged = F.when(F.col("src").isNotNull(), F.struct(F.col("h").alias("sh"), F.col("src").alias("s")))
    before = Window.partitionBy("user_id").orderBy(F.col("h").asc(), F.col("need").asc()).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("user_id").orderBy(F.col("h").desc(), F.col("need").asc()).rowsBetween(Window.unboundedPreceding, 0)
    nearest = (
        spine.select(
            "user_id",
            "h",
            "need",
            F.last(tagged, ignorenulls=True).over(before).alias("prev"),
            F.last(tagged, ignorenulls=True).over(after).alias("next"),
        )
        .filter(F.col("need") == 1)
        .select(
            "user_id",
            "h",
            F.when(
                F.col("next").isNull()
                | (F.col("prev").isNotNull() & ((F.col("h") - F.col("prev.sh")) <= (F.col("next.sh") - F.col("h")))),
                F.col("prev.s"),
            )
            .otherwise(F.col("next.s"))
            .alias("s"),
        )
    )
    return unlocated.join(nearest, ["user_id", "h"]).select(
        "seq",
        "user_id",
        F.col("s.seq").alias("source_seq"),
        *[prefix("s.user_geohash", k).alias(f"geo_{k}") for k in range(1, levels + 1)],
        *keep,
    )


def _catalog_edges(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return on_catalog(log.select("user_id", "item_id"), catalog).distinct()


def neighbor_geo_vote(log: DataFrame, catalog: DataFrame, levels: int = 4) -> DataFrame:
    """For never-located users: the commonest prefix per level over all located rows of
    the users sharing a catalog item with them (each neighbour counted once)."""
    checkpoint_dir(log.sparkSession)
    located_users = _located(log).select("user_id").distinct()
    targets = log.select("user_id").distinct().join(located_users, "user_id", "left_anti")
    edges = _catalog_edges(log, catalog).checkpoint()
    target_items = edges.join(targets, "user_id", "left_semi")
    voter_items = edges.join(located_users, "user_id", "left_semi").withColumnRenamed("user_id", "voter_id")
    weights = _located(log).groupBy(F.col("user_id").alias("voter_id"), prefix("user_geohash", levels).alias("geo")).agg(F.count(F.lit(1)).alias("w"))
    sums = neighbour_sum(target_items, voter_items, weights, ["geo"], tuple(range(1, levels + 1)))
    best = top_key(sums, "geo", ["level"])
    wide = best.groupBy("user_id").agg(*[F.max(F.when(F.col("level") == k, F.col("geo"))).alias(f"geo_{k}") for k in range(1, levels + 1)])
    return targets.join(wide, "user_id", "left")


COMPLETED_FROM = ("item_id", "item_category", "behavior_type", "time")


def geo_complete_log(log: DataFrame, nearest: DataFrame, neighbour: DataFrame, reference: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every log row with geo_1..geo_4 from its own code, the nearest fill or the neighbour vote.

    ``nearest`` is the output of :func:`nearest_geo_fill` that keeps ``COMPLETED_FROM``, and
    ``neighbour`` that of :func:`neighbor_geo_vote`. A row without a code belongs to a user
    of one of the two, so located rows are not shuffled, and no row is joined twice.
    """
    levels = [f"geo_{k}" for k in range(1, 5)]
    columns = ["seq", "user_id", *COMPLETED_FROM]
    own = _located(log).select(*columns, *[prefix("user_geohash", k).alias(f"geo_{k}") for k in range(1, 5)], F.lit("own").alias("geo_source"))
    near = nearest.select(*columns, *levels, F.lit("nearest").alias("geo_source"))
    # By user and hour like the nearest fill, so that both joins read the same shuffled rows.
    unlocated = log.filter(F.col("user_geohash").isNull()).select("seq", "user_id", hour_index("time").alias("h"), *COMPLETED_FROM)
    votes = unlocated.select("user_id", "h").distinct().join(neighbour, "user_id")
    source = F.when(F.col("geo_1").isNotNull(), F.lit("neighbour")).alias("geo_source")
    voted = unlocated.join(votes, ["user_id", "h"]).select(*columns, *levels, source)
    return own.unionByName(near).unionByName(voted).select(
        "seq",
        "user_id",
        "item_id",
        "item_category",
        "behavior_type",
        *levels,
        "geo_source",
        (F.lit(cutoff_hour(reference)).cast("long") - hour_index("time")).alias("time_diff"),
        hour_of("time").alias("hour"),
        calendar_week_day("time").alias("week_day"),
    )


# Home inference --------------------------------------------------------------------


def engagements(log: DataFrame) -> DataFrame:
    """Distinct (user, item, behaviour, located) combinations of the log.

    Home inference only needs to know which users engaged with which items, how, and
    whether such an event carried a location, so it runs on this far smaller table.
    """
    return log.select(
        "user_id", "item_id", "behavior_type", F.col("user_geohash").isNotNull().alias("located")
    ).distinct()


def _infer_parts(
    engaged: DataFrame,
    catalog: DataFrame,
    observed: DataFrame,
    inferred: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The threshold-free parts of one inference round.

    Returns the tier-1 top vote of every target that has voters (user_id, home, w),
    and the tier-2 and tier-3 answers of targets without tier-1 voters. Only the
    first depends on the threshold, by a filter on ``w``.
    """
    spark = engaged.sparkSession
    checkpoint_dir(spark)
    if inferred is None:
        inferred = spark.createDataFrame([], "user_id long, geo_2 string")
    inferred = inferred.select("user_id", "geo_2")
    located_users = engaged.filter(F.col("located")).select("user_id").distinct()
    homes = observed.select("user_id", "geo_2").unionByName(inferred)
    targets = (
        engaged.select("user_id").distinct().join(located_users, "user_id", "left_anti").join(inferred, "user_id", "left_anti")
    )
    target_items = (
        on_catalog(engaged.select("user_id", "item_id"), catalog).distinct().join(targets, "user_id", "left_semi").checkpoint()
    )
    voting = engaged.filter(F.col("behavior_type").isin(*VOTING_BEHAVIORS)).select("user_id", "item_id", "located")
    weights = homes.select(F.col("user_id").alias("voter_id"), F.col("geo_2").alias("home"), F.lit(1).cast("long").alias("w"))

    inferred_flag = inferred.select("user_id", F.lit(True).alias("_inf"))
    tier1_edges = (
        voting.join(inferred_flag, "user_id", "left")
        .filter(F.col("located") | F.col("_inf").isNotNull())
        .select(F.col("user_id").alias("voter_id"), "item_id")
    )
    t1 = top_key(neighbour_sum(target_items, tier1_edges, weights, ["home"], HOME_LEVEL), "home").checkpoint()

    rest = target_items.join(t1.select("user_id"), "user_id", "left_anti")
    catalog_geo = (
        catalog.filter(F.col("item_geohash").isNotNull())
        .groupBy("item_id", prefix("item_geohash", 2).alias("home"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    t2 = top_key(rest.join(catalog_geo, "item_id").groupBy("user_id", "home").agg(F.sum("n").alias("w")), "home").checkpoint()
    answered2 = t2.select("user_id", F.col("home").alias("geo_2"), F.lit(2).alias("tier"), F.col("w").alias("votes"))

    rest3 = rest.join(t2.select("user_id"), "user_id", "left_anti")
    tier3_edges = voting.select(F.col("user_id").alias("voter_id"), "item_id")
    t3 = top_key(neighbour_sum(rest3, tier3_edges, weights, ["home"], HOME_LEVEL), "home")
    answered3 = t3.select("user_id", F.col("home").alias("geo_2"), F.lit(3).alias("tier"), F.col("w").alias("votes"))
    return t1, answered2.unionByName(answered3)


def _tier1_answers(t1: DataFrame, threshold: int) -> DataFrame:
    return t1.filter(F.col("w") > threshold).select(
        "user_id", F.col("home").alias("geo_2"), F.lit(1).alias("tier"), F.col("w").alias("votes")
    )


def _typed(answers: DataFrame) -> DataFrame:
    return answers.select("user_id", "geo_2", F.col("tier").cast("int").alias("tier"), F.col("votes").cast("long").alias("votes"))


def infer_user_geo(
    engaged: DataFrame,
    catalog: DataFrame,
    observed: DataFrame,
    inferred: DataFrame | None = None,
    threshold: int = 1,
) -> DataFrame:
    """One round of two-character home inference for never-located users.

    ``engaged`` is the output of :func:`engagements`. Tier 1: distinct users with a
    collect, cart or buy on the target's catalog items vote their home (a located such
    row, or any such row of an already inferred user); the top home answers when its
    votes exceed ``threshold``, otherwise the target gets no answer. Tier 2, when there
    is no voter: the commonest geo_2 of those items' located catalog rows. Tier 3, when
    neither exists: every homed user with such a row votes, without threshold.
    ``observed`` holds (user_id, geo_2) of located users, ``inferred`` earlier answers.
    """
    t1, rest = _infer_parts(engaged, catalog, observed, inferred)
    return _typed(_tier1_answers(t1, threshold).unionByName(rest))


def remaining_targets(engaged: DataFrame, inferred: DataFrame) -> DataFrame:
    """Log users that are never located and have no inferred home yet."""
    located_users = engaged.filter(F.col("located")).select("user_id").distinct()
    return (
        engaged.select("user_id").distinct()
        .join(located_users, "user_id", "left_anti")
        .join(inferred.select("user_id"), "user_id", "left_anti")
    )


PROPAGATION_ROUNDS = 10


def propagate_user_geo(
    engaged: DataFrame,
    catalog: DataFrame,
    observed: DataFrame,
    rounds: int = PROPAGATION_ROUNDS,
    state_dir: str | None = None,
) -> DataFrame:
    """Home inference repeated at thresholds ``rounds`` down to 1.

    Round r uses threshold ``rounds + 1 - r`` and lets every earlier answer vote; answers
    accumulate and are never overwritten. The loop stops after the last round or when
    no never-located user is left. Each round's answers are written to
    ``state_dir/round=NN`` when a folder is given (a rerun resumes after the last
    finished round), otherwise checkpointed, so lineage never grows with the rounds.

    A round that answers nobody leaves the inferred set unchanged, so the next round
    sees the same voters and the same tier-1 vote table; only its threshold is lower.
    That table is therefore kept and re-filtered until a round adds answers. The only
    values brought to the driver are counts.
    """
    spark = engaged.sparkSession
    schema = "user_id long, geo_2 string, round int, tier int, votes long"
    answers = spark.createDataFrame([], schema)
    checkpoint_dir(spark)
    # Every round reads these; as checkpoints they are plain scans in each round's plan.
    engaged = engaged.checkpoint()
    observed = observed.select("user_id", "geo_2").checkpoint()
    votes: DataFrame | None = None
    for r in range(1, rounds + 1):
        path = f"{state_dir}/round={r:02d}" if state_dir else None
        if path and path_exists(spark, f"{path}/_SUCCESS"):
            answers = answers.unionByName(spark.read.schema(schema).parquet(path)).checkpoint()
            votes = None
            continue
        if remaining_targets(engaged, answers).limit(1).count() == 0:
            break
        threshold = rounds + 1 - r
        if votes is None:
            t1, rest = _infer_parts(engaged, catalog, observed, answers)
            votes = t1
            found = _typed(_tier1_answers(t1, threshold).unionByName(rest))
        else:
            found = _typed(_tier1_answers(votes, threshold).join(answers.select("user_id"), "user_id", "left_anti"))
        found = found.select("user_id", "geo_2", F.lit(r).cast("int").alias("round"), "tier", "votes")
        if path:
            found.write.mode("overwrite").parquet(path)
            found = spark.read.schema(schema).parquet(path)
        else:
            found = found.checkpoint()
        if found.limit(1).count() > 0:
            votes = None
        answers = answers.unionByName(found).checkpoint()
    return answers


def union_user_geo(observed: DataFrame, inferred: DataFrame) -> DataFrame:
    """Observed homes (geo_1..geo_3) followed by inferred homes (geo_2 only), not deduplicated."""
    return observed.select("user_id", "geo_1", "geo_2", "geo_3", F.lit("observed").alias("source")).unionByName(
        inferred.select(
            "user_id",
            F.lit(None).cast("string").alias("geo_1"),
            "geo_2",
            F.lit(None).cast("string").alias("geo_3"),
            F.lit("inferred").alias("source"),
        )
    )


# Regions ---------------------------------------------------------------------------


def locality_loss(log: DataFrame, homes: DataFrame) -> DataFrame:
    """Mean over items of the share of co-engaged user pairs split by the home regions.

    Per item, with U distinct engaged users and U_g of them in region g, the loss is
    ``(P - sum P_g) / (P + 0.1)`` with ``P = U(U-1)/2``. Pairs are counted, never listed.
    """
    region = homes.select("user_id", F.col("geo_2").alias("region"))
    users = (
        log.filter(F.col("behavior_type").isin(*VOTING_BEHAVIORS))
        .select("item_id", "user_id")
        .distinct()
        .join(region, "user_id")
    )
    per_region = users.groupBy("item_id", "region").agg(F.count(F.lit(1)).cast("double").alias("ug"))
    per_item = per_region.groupBy("item_id").agg(
        F.sum("ug").alias("u"), F.sum(F.col("ug") * (F.col("ug") - 1) / 2).alias("pg")
    )
    pairs = F.col("u") * (F.col("u") - 1) / 2
    return per_item.select(((pairs - F.col("pg")) / (pairs + F.lit(0.1))).alias("loss")).agg(
        F.avg("loss").alias("locality_loss"), F.count(F.lit(1)).cast("long").alias("n_items")
    )


NO_HOME_REGION = "4"


def user_region_groups(log: DataFrame, homes: DataFrame, rules: DataFrame, split_first: str = "9") -> DataFrame:
    """One region per log user: geo_1, or geo_2 when geo_1 is ``split_first``, merged by ``rules``.

    Users without a home get region '4'. ``rules`` maps a prefix to its region and is a
    small fixed table, so it is broadcast.
    """
    keyed = homes.select(
        "user_id", F.when(F.col("geo_1") == split_first, F.col("geo_2")).otherwise(F.col("geo_1")).alias("key")
    )
    mapped = keyed.join(F.broadcast(rules.select(F.col("prefix").alias("key"), "region")), "key", "left").select(
        "user_id", F.coalesce(F.col("region"), F.col("key")).alias("region")
    )
    everyone = log.select("user_id").distinct()
    return everyone.join(mapped, "user_id", "left").select(
        "user_id", F.coalesce(F.col("region"), F.lit(NO_HOME_REGION)).alias("region")
    )


def _rebased(completed: DataFrame, hours: int) -> DataFrame:
    """The latest row and the latest buy of each user, region and day before the cutoff.

    Active-day features depend on nothing else, so the log is read and completed once.
    """
    checkpoint_dir(completed.sparkSession)
    age = F.col("time_diff") - hours
    keys = ["user_id", F.when(F.col("behavior_type") == BUY, BUY).alias("behavior_type"), F.col("geo_2").alias("region")]
    days = completed.filter(age > 0).groupBy(*keys, F.floor(age / 24).alias("day")).agg(F.min(age).alias("age_h"))
    return days.drop("day").checkpoint()


def region_features(completed: DataFrame, hours: int = 0, min_users: int = 100) -> tuple[DataFrame, DataFrame]:
    """Active-day features per qualifying region and user, and per user over all rows (region 'all').

    Both are stored, since the profile and the relative features read them several times.
    """
    rows = _rebased(completed, hours)
    with_region = rows.filter(F.col("region").isNotNull())
    qualifying = (
        with_region.select("region", "user_id")
        .distinct()
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_users"))
        .filter(F.col("n_users") >= min_users)
    )
    regional = user_active_days(with_region.join(qualifying.select("region"), "region", "left_semi"), keys=("region", "user_id"))
    everyone = user_active_days(rows, keys=("user_id",)).withColumn("region", F.lit("all"))
    return regional.checkpoint(), everyone.checkpoint()


def region_activity_profile(regional: DataFrame, everyone: DataFrame) -> DataFrame:
    """Per qualifying region and for all users: user count and mean active-day features.

    Both tables are those of :func:`region_features`.
    """
    cols = active_day_columns()
    aggs = [F.count(F.lit(1)).cast("long").alias("n_users")] + [F.avg(c).alias(c) for c in cols]
    return regional.groupBy("region").agg(*aggs).unionByName(everyone.groupBy("region").agg(*aggs))


def region_relative_activity(regional: DataFrame, everyone: DataFrame) -> DataFrame:
    """Active-day features squashed against their region's mean: ``1 / (1 + exp(mean - x))``.

    Both tables are those of :func:`region_features`. Users without any row in a qualifying
    region are compared with the mean over all users (region 'all'). Means are a small
    per-region table joined back on region.
    """
    cols = active_day_columns()
    fallback = everyone.join(regional.select("user_id").distinct(), "user_id", "left_anti")
    means = regional.groupBy("region").agg(*[F.avg(c).alias(f"m_{c}") for c in cols]).unionByName(
        everyone.groupBy("region").agg(*[F.avg(c).alias(f"m_{c}") for c in cols])
    )
    rows = regional.unionByName(fallback.select("region", "user_id", *cols))
    return rows.join(means, "region").select(
        "region", "user_id", *[(F.lit(1.0) / (F.lit(1.0) + F.exp(F.col(f"m_{c}") - F.col(c)))).alias(c) for c in cols]
    )
