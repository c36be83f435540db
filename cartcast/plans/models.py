"""Model jobs: score next-day purchases, sweep models and ratios, cascade, select features.

Training pairs are cut at 2014-12-17 00 and labelled with the next 24 hours' buys;
every pair with history before 2014-12-18 00 is scored. Unless a job says otherwise
the features are the eight pair counts and recencies, each divided by its range over
the unsampled training pairs, and negatives are sampled at four per positive.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import BUY, DEFAULT_CUTOFF, TRAIN_CUTOFF
from cartcast.operators import daily, evaluate, geo, grouped_models, joint_models, models, snapshot, training, user_features
from cartcast.plans import datasets
from cartcast.plans.datasets import Snapshot
from cartcast.session import checkpoint_dir, new_output_dir, prepare
from cartcast.sources import read_catalog, read_log, read_region_rules

PAIR = ["user_id", "item_id"]
PAIR_FEATURES = ["n_click", "n_collect", "n_cart", "n_buy", "last_click", "last_collect", "last_cart", "last_buy"]


class ModelInputs:
    """Scaled, vectorised training sample and scoring pairs for one pair of cutoffs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratio: float = 4,
        seed: int = 7,
        features: list[str] | None = None,
        train_cutoff: str = TRAIN_CUTOFF,
        score_cutoff: str = DEFAULT_CUTOFF,
    ):
        self.features = list(features or PAIR_FEATURES)
        checkpoint_dir(spark)
        self.train_snap = Snapshot(spark, folder, train_cutoff)
        self.score_snap = Snapshot(spark, folder, score_cutoff)
        counts = self.train_snap.pair_counts().select(*PAIR, *self.features)
        self.scaler = training.RangeScaler(PAIR).fit(counts)
        self.labelled = self.train_snap.labelled().join(self.scaler.transform(counts), PAIR).checkpoint()
        self.seed = seed
        self.ratio = ratio
        score_counts = self.score_snap.pair_counts()
        self.score_counts = score_counts
        self.recency = user_features.user_recency(self.score_snap.aged)
        self.scoring = models.with_features(
            self.scaler.transform(score_counts.select(*PAIR, *self.features)), self.features
        ).select(*PAIR, "features")

    def store_scoring(self) -> None:
        """Store what each prediction needs of the scoring snapshot, for jobs that predict many times."""
        self.score_counts = self.score_counts.checkpoint()
        self.recency = self.recency.checkpoint()

    def train(self, ratio: float | None = None) -> DataFrame:
        sample = training.negative_sample(self.labelled, self.ratio if ratio is None else ratio, self.seed)
        return models.with_features(sample, self.features).select(*PAIR, "features", "label").checkpoint()

    def score(self, scorer: models.Scorer, rows: DataFrame | None = None) -> DataFrame:
        return scorer(self.scoring if rows is None else rows).select(*PAIR, F.col("score").cast("double").alias("score"))


def _scored(fit: Callable[[DataFrame], models.Scorer]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, folder: str) -> DataFrame:
        inputs = ModelInputs(spark, folder)
        return inputs.score(fit(inputs.train()))

    job.__doc__ = "Every scoring pair with the model's next-day purchase score."
    return job


logistic_score = _scored(lambda t: models.logistic_scorer(t, c=1.0))
ridge_score = _scored(lambda t: models.ridge_scorer(t, alpha=1.0))
lasso_score = _scored(lambda t: models.lasso_scorer(t, alpha=0.1))
adaboost_classify = _scored(lambda t: models.adaboost_classifier_scorer(t, rounds=100, rate=1.0))
adaboost_regress = _scored(lambda t: models.adaboost_regressor_scorer(t, rounds=50, depth=3, rate=0.05))
forest_classify = _scored(lambda t: models.forest_classifier_scorer(t, trees=20, depth=10))
forest_regress = _scored(lambda t: models.forest_regressor_scorer(t, trees=100, depth=2))
gbt_classify = _scored(lambda t: models.gbt_classifier_scorer(t, rounds=100, depth=3, step=0.1))
gbt_regress = _scored(lambda t: models.gbt_regressor_scorer(t, rounds=50, depth=2, step=0.05))


def stability_selection(spark: SparkSession, folder: str, repeats: int = 100, alpha: float = 0.1) -> DataFrame:
    inputs = ModelInputs(spark, folder)
    return models.stability_selection(inputs.train(), inputs.features, repeats, alpha)


# Prediction and evaluation ---------------------------------------------------------


def predict_top_k(inputs: ModelInputs, scored: DataFrame, k: int = 1400, candidate_hours: int = 72) -> DataFrame:
    """Recently clicked scoring pairs, top k by score, minus repurchases (no refill)."""
    counts = inputs.score_counts
    candidates = counts.filter(F.col("last_click") < candidate_hours).select(*PAIR)
    best = evaluate.top_k(scored.join(candidates, PAIR, "left_semi"), k)
    return evaluate.repurchase_filter(best, counts, inputs.recency).select(*PAIR, "score")


MODEL_GRID: list[tuple[str, str, Callable[[DataFrame], models.Scorer]]] = [
    ("logistic", "C=1", lambda t: models.logistic_scorer(t, 1.0)),
    ("forest_regress", "trees=100,depth=2", lambda t: models.forest_regressor_scorer(t)),
]
PENALTIES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 2.0]
BOOSTING_RATES = [0.05, 0.01]


def fit_together(train: joint_models.JointTraining, trees: int = 500, rounds: int = 50) -> tuple[list[joint_models.Scores], list[tuple[str, str]]]:
    """The sweep's boosted, AdaBoost and linear models for all ratios, and their settings
    in the order of the scores (each setting once for every ratio)."""
    products = train.products()
    scores = [
        joint_models.boosted_classifiers(train, products, trees),
        joint_models.adaboost_regressors(train, BOOSTING_RATES, rounds),
        joint_models.linear_models(products, PENALTIES, PENALTIES),
    ]
    settings = [("gbt_classify", f"trees={trees}"), *(("adaboost_regress", f"rate={r}") for r in BOOSTING_RATES)]
    return scores, settings + [(kind, f"alpha={a}") for kind in ("ridge", "lasso") for a in PENALTIES]


def model_sweep(
    spark: SparkSession,
    folder: str,
    ratios: tuple[int, ...] = (2, 4, 6, 8, 10, 12, 14),
    grid=None,
    k: int = 1400,
    parallel_fits: int = 8,
    together: Callable = fit_together,
) -> DataFrame:
    """Metrics of each (model, setting, ratio) on the next day's purchases.

    Models train on the written matrices of :func:`datasets.ratio_training_sets`. The
    boosted, AdaBoost and linear models are fitted side by side for all ratios by
    ``together``, over rows that are held once; the models of ``grid`` one by one, up to
    ``parallel_fits`` at a time. The candidates of the later day are stored once with
    their features, whether a prediction may keep them and whether they were bought.
    """
    out = new_output_dir(spark, "model_sweep")
    datasets.ratio_training_sets(spark, folder, ratios=ratios, out_dir=out)
    sets = spark.read.parquet(os.path.join(out, "sets"))
    names = [c for c in sets.columns if "__" in c]
    matrix = models.with_features(sets, names).select(*PAIR, "features", "label", "ratio")
    train = {r: models.in_few_parts(matrix.filter(F.col("ratio") == r).select("features", "label")) for r in ratios}

    snap = Snapshot(spark, folder, DEFAULT_CUTOFF)
    counts = snap.pair_counts()
    candidates = evaluate.recent_click_candidates(counts).select(*PAIR)
    kept = evaluate.repurchase_filter(candidates, counts, user_features.user_recency(snap.aged)).withColumn("kept", F.lit(True))
    truth = snap.truth().checkpoint()
    rows = models.in_few_parts(
        sets.filter(F.col("ratio") == 0)
        .select(*PAIR, *names)
        .join(candidates, PAIR, "left_semi")
        .join(kept, PAIR, "left")
        .join(truth.withColumn("bought", F.lit(True)), PAIR, "left")
    )

    def measure(scored: DataFrame, setting: tuple[str, str], ratio: int) -> tuple:
        best = evaluate.best_rows(scored.select(*PAIR, "kept", "bought", "score"), k)
        m = best.agg(F.count_if("kept").alias("predicted"), F.count_if(F.col("kept") & F.col("bought")).alias("hits")).first()
        return (*setting, int(ratio), m["predicted"], m["hits"])

    vectors = models.with_features(rows, names).select(*PAIR, "kept", "bought", "features")
    tasks = [(r, entry) for entry in (MODEL_GRID if grid is None else grid) for r in ratios]
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        alone = [pool.submit(lambda r, e: measure(e[2](train[r])(vectors), e[:2], r), r, e) for r, e in tasks]
        nested = sets.filter(F.col("ratio") > 0).groupBy(*PAIR).agg(F.min("ratio").alias("ratio"))
        largest = models.in_few_parts(sets.filter(F.col("ratio") == max(ratios)).drop("ratio").join(nested, PAIR))
        scores, settings = together(joint_models.JointTraining(largest, names, list(ratios)))
        scored = joint_models.add_scores(rows, names, scores).checkpoint()
        order = [(s, r) for s in settings for r in ratios]
        joint = [pool.submit(lambda i, s, r: measure(scored.withColumn("score", F.col("scores")[i]), s, r), i, s, r) for i, (s, r) in enumerate(order)]
        found = [f.result() for f in alone + joint]
    measured = spark.createDataFrame(found, "model string, setting string, ratio int, predicted long, hits long")
    return evaluate.with_rates(measured.withColumn("truth", F.lit(truth.count()))).drop("truth")


def model_cascade(
    spark: SparkSession,
    folder: str,
    penalties: tuple[float, ...] = (2.0, 1.0, 0.5),
    shortlist: int = 100_000,
    trees: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Two-stage predictions, one run per inverse penalty C of the first stage.

    A run's logistic model, trained at 1:8, scores the pairs clicked under 170 hours before
    the cutoff and passes on the ``shortlist`` best. Boosted trees trained at 1:30, the
    same in all runs, score these, and every pair above one half is predicted, minus
    repurchases. One metrics row per C is written next to the predictions.
    """
    out = out_dir or new_output_dir(spark, "model_cascade")
    inputs = ModelInputs(spark, folder)
    candidates = inputs.score_counts.filter(F.col("last_click") < 170).select(*PAIR)
    rows = inputs.scoring.join(candidates, PAIR, "left_semi").checkpoint()
    first, second = inputs.train(8), models.gbt_classifier_scorer(inputs.train(30), rounds=trees)
    final = inputs.score(second, rows).filter("score > 0.5")
    final = evaluate.repurchase_filter(final, inputs.score_counts, user_features.user_recency(inputs.score_snap.aged)).checkpoint()
    truth = inputs.score_snap.truth().checkpoint()
    for c in penalties:
        scored = inputs.score(models.logistic_scorer(first, c), rows)
        order = [F.desc("score"), F.asc("user_id"), F.asc("item_id")]
        passed = evaluate.GlobalOrder.of(scored, order).first(shortlist).select(*PAIR)
        run = final.join(passed, PAIR, "left_semi").select(*PAIR, "score")
        run.write.parquet(os.path.join(out, "predictions", f"c={c}"))
        measured = evaluate.precision_recall_f1(spark.read.schema(run.schema).parquet(os.path.join(out, "predictions", f"c={c}")), truth)
        measured.write.parquet(os.path.join(out, "metrics", f"c={c}"))
    found = spark.read.schema("user_id long, item_id long, score double, c double").parquet(os.path.join(out, "predictions"))
    return found.select("c", *PAIR, "score")


CLASSIFIERS: dict[str, Callable[[DataFrame], models.Scorer]] = {
    "logistic_score": lambda t: models.logistic_scorer(t, c=1.0),
    "adaboost_classify": lambda t: models.adaboost_classifier_scorer(t, rounds=100, rate=1.0),
    "forest_classify": lambda t: models.forest_classifier_scorer(t, trees=20, depth=10),
    "gbt_classify": lambda t: models.gbt_classifier_scorer(t, rounds=100, depth=3, step=0.1),
}


def class_predictions(spark: SparkSession, folder: str, classifiers: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Tomorrow's purchases by class: every recently clicked pair with each classifier's
    class, and whether it is kept as a prediction, which repurchases are not.

    There is no top k. Without both classes among the training pairs nothing is scored.
    One metrics row per model is written next to the predictions.
    """
    out = out_dir or new_output_dir(spark, "class_predictions")
    inputs = ModelInputs(spark, folder)
    candidates = evaluate.recent_click_candidates(inputs.score_counts).select(*PAIR)
    rows = evaluate.is_repurchase(candidates, inputs.score_counts, user_features.user_recency(inputs.score_snap.aged))
    rows = inputs.scoring.join(rows, PAIR).checkpoint()
    train, truth = inputs.train(), inputs.score_snap.truth().checkpoint()
    both = train.select("label").distinct().count() == 2
    for name, fit in (classifiers or CLASSIFIERS).items():
        scored = fit(train)(rows) if both else rows.withColumn("score", F.lit(None))
        path = os.path.join(out, "predictions", f"model={name}")
        scored.select(*PAIR, F.col("score").cast("double").alias("score"), "repurchase").write.parquet(path)
        kept = spark.read.parquet(path).filter("score > 0.5 and not repurchase")
        evaluate.precision_recall_f1(kept, truth).write.parquet(os.path.join(out, "metrics", f"model={name}"))
    found = spark.read.schema("user_id long, item_id long, score double, repurchase boolean, model string").parquet(os.path.join(out, "predictions"))
    buying = F.coalesce(F.col("score") > 0.5, F.lit(False))
    return found.select("model", *PAIR, "score", buying.cast("int").alias("predicted_class"), "repurchase", (buying & ~F.col("repurchase")).alias("kept"))


def forward_select(
    spark: SparkSession, folder: str, seed_features: int = 2, k: int = 1400
) -> DataFrame:
    """Greedy forward selection over the pair features by next-day F-measure.

    Starts from the first ``seed_features`` features, then makes one ordered pass over
    the others: each is kept when a refitted logistic model with it scores an
    F-measure at least as good as the best so far. One row per step.
    """
    inputs = ModelInputs(spark, folder)
    inputs.store_scoring()
    truth = inputs.score_snap.truth().checkpoint()
    names = inputs.features
    labelled = inputs.labelled
    sample = training.negative_sample(labelled, inputs.ratio, inputs.seed).checkpoint()
    score_rows = inputs.scaler.transform(inputs.score_counts.select(*PAIR, *names)).checkpoint()

    def f1_of(cols: list[str]) -> float:
        train = models.with_features(sample, cols).select("features", "label")
        scorer = models.logistic_scorer(train, 1.0)
        scored = inputs.score(scorer, models.with_features(score_rows, cols))
        return float(evaluate.precision_recall_f1(predict_top_k(inputs, scored, k), truth).first()["f1"])

    chosen = names[:seed_features]
    best = f1_of(chosen)
    steps = [(0, ",".join(chosen), True, best)]
    for i, name in enumerate(names[seed_features:], start=1):
        f1 = f1_of(chosen + [name])
        keep = f1 >= best
        if keep:
            chosen, best = chosen + [name], f1
        steps.append((i, name, keep, f1))
    return spark.createDataFrame(steps, "step int, feature string, kept boolean, f1 double")


def purchase_prediction_run(
    spark: SparkSession, folder: str, ratio: int = 8, k: int = 1400, out_dir: str | None = None
) -> DataFrame:
    """End to end: feature matrices, ratio training sets, a boosted model, predictions, metrics.

    Writes the feature matrices and the nested training sets (scaling fitted on the
    training snapshot only), fits gradient-boosted trees on the ``ratio`` set, scores
    the next day's recently clicked pairs, and writes the predictions and one metrics
    row. Returns the predictions.
    """
    out = out_dir or new_output_dir(spark, "purchase_prediction_run")
    datasets.ratio_training_sets(spark, folder, out_dir=os.path.join(out, "training"))
    sets = spark.read.parquet(os.path.join(out, "training", "sets"))
    feature_cols = [c for c in sets.columns if "__" in c]
    train = models.with_features(sets.filter(F.col("ratio") == ratio), feature_cols).select("features", "label")
    scoring = models.with_features(sets.filter(F.col("ratio") == 0), feature_cols).select(*PAIR, "features")
    scorer = models.gbt_classifier_scorer(train.checkpoint(), rounds=100)
    scored = scorer(scoring).select(*PAIR, "score")
    scored.write.mode("overwrite").parquet(os.path.join(out, "scored"))
    inputs_snap = Snapshot(spark, folder, DEFAULT_CUTOFF)
    counts = inputs_snap.pair_counts()
    candidates = counts.filter(F.col("last_click") < 72).select(*PAIR)
    best = evaluate.top_k(spark.read.parquet(os.path.join(out, "scored")).join(candidates, PAIR, "left_semi"), k)
    final = evaluate.repurchase_filter(best, counts, user_features.user_recency(inputs_snap.aged)).select(*PAIR, "score")
    final.write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    stored = spark.read.parquet(os.path.join(out, "predictions"))
    evaluate.precision_recall_f1(stored, inputs_snap.truth()).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return stored


# Many models at once ------------------------------------------------------------------


def region_model_run(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """A purchase model of its own for each user region, and its scores of the region's pairs.

    Each region trains on all its positive pairs and as many negatives. Regions without
    either have no model, and their pairs no score.
    """
    train, score = (Snapshot(spark, folder, cutoff) for cutoff in (TRAIN_CUTOFF, DEFAULT_CUTOFF))
    checkpoint_dir(spark)
    regions = geo.user_region_groups(train.log, geo.user_home_geo(train.log), read_region_rules(spark, folder)).checkpoint()
    labelled = train.labelled().join(train.pair_counts(), PAIR).join(regions, "user_id").checkpoint()
    sample = training.negative_sample(labelled, 1, seed, groups=["region"])
    ranges = grouped_models.feature_ranges(labelled, "region", PAIR_FEATURES)
    weights = grouped_models.fit_logistic_by_group(sample, ranges, "region", PAIR_FEATURES)
    rows = score.pair_counts().join(regions, "user_id")
    return grouped_models.score_by_group(rows, weights, "region", PAIR_FEATURES).select("region", *PAIR, "score")


def daily_backtest_run(
    spark: SparkSession, folder: str, first: str = "2014-11-20 00", last: str = DEFAULT_CUTOFF, k: int = 1400, ratio: float = 4, seed: int = 7
) -> DataFrame:
    """How well next-day predictions hold over time: one row of metrics per midnight.

    At each midnight the model trained a day earlier scores the recently clicked pairs; the
    top ``k`` are predicted, minus repurchases. The features of all midnights come from one
    pass over the log and all models are fitted together.
    """
    log, catalog = read_log(prepare(spark), folder), read_catalog(spark, folder)
    checkpoint_dir(spark)
    days = daily.daily_pair_features(snapshot.on_catalog(log, catalog), snapshot.shift_hours(first, -24), last).checkpoint()
    past = days.filter(F.col("day") < daily.day_number(last)).withColumn("day", F.col("day") + 1)
    sample = training.negative_sample(past, ratio, seed, groups=["day"])
    ranges = grouped_models.feature_ranges(past, "day", PAIR_FEATURES)
    weights = grouped_models.fit_logistic_by_group(sample, ranges, "day", PAIR_FEATURES)

    recent = days.filter((F.col("day") >= daily.day_number(first)) & (F.col("last_click") < 72))
    scored = grouped_models.score_by_group(recent, weights, "day", PAIR_FEATURES).checkpoint()
    best = evaluate.top_k_by_group(scored.filter(F.col("score").isNotNull()), "day", k)
    buyers = daily.buyers_before_midnight(log, hours=10)
    kept = best.filter("n_buy = 0").join(buyers, ["day", "user_id"], "left_anti")

    truth = snapshot.on_catalog(log.filter(F.col("behavior_type") == BUY), catalog).select(daily.event_day().alias("day"), *PAIR).distinct()
    counts = [
        truth.groupBy("day").agg(F.count(F.lit(1)).alias("truth")),
        scored.groupBy("day").agg(F.count(F.lit(1)).alias("candidates"), F.sum("label").alias("bought_candidates")),
        kept.groupBy("day").agg(F.count(F.lit(1)).alias("predicted"), F.sum("label").alias("hits")),
    ]
    found = spark.range(daily.day_number(first), daily.day_number(last) + 1).select(F.col("id").cast("int").alias("day"))
    for table in counts:
        found = found.join(table, "day", "left")
    names = ["candidates", "truth", "bought_candidates", "predicted", "hits"]
    return evaluate.with_rates(found.select(daily.midnight_of("day").alias("cutoff"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names]))
