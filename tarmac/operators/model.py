"""Late-departure model: features, repeatable split, training, scoring.

The model is a logistic regression without intercept over six raw numbers
(year, month, day of month, weekday, scheduled hour, distance) and one 0/1
slot per destination, fitted on one origin's flights. Destinations are
numbered by descending frequency, ties by code, on the training rows only;
an extra slot takes destinations training never saw.

Everything is a Spark ML ``Pipeline``: the indexer's label table and the
fitted weights are the only state, both bounded by the number of
destinations, and the L-BFGS gradient sums run distributed over the rows.

The split is a hash bucket of a row key (``split_bucket``), so it is
repeatable and independent of partitioning, unlike ``randomSplit``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Bucketizer,
    Interaction,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.columns import is_delayed, percentage, split_bucket
from tarmac.session import materialize

# Raw numeric features, in vector order.
NUMERIC_FEATURES = ["year", "month", "day_of_month", "day_of_week", "hour", "distance"]
# Seed and training share of the repeatable split.
SPLIT_SEED = 42
TRAIN_PERCENT = 70
# What-if requests describe a flight on this year and day of month.
WHAT_IF_YEAR = 2007
WHAT_IF_DAY_OF_MONTH = 2
UNSEEN_DEST = "dest=?"
# Bins in which scores are counted before they are calibrated.
CALIBRATION_BINS = 5000


def with_label(flights: DataFrame) -> DataFrame:
    """Add ``label``: 1.0 for a late departure, else 0.0."""
    return flights.withColumn("label", is_delayed("dep_delay").cast("double"))


def train_test_split(flights: DataFrame, key: str, seed: int = SPLIT_SEED,
                     train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` (0-99) and ``split`` ('train' or 'test') from a hash of ``key``.

    Rows with equal keys share a bucket, and the assignment does not depend
    on how the data is laid out.
    """
    bucket = split_bucket(key, seed)
    return (flights.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < train_percent, "train")
                        .otherwise("test")))


def category_index(flights: DataFrame, column: str = "dest") -> DataFrame:
    """``<column>, n_flights, <column>_index``: values by descending count, ties by code.

    The ranking runs over one row per distinct value (an airport code), not
    per flight, so the window over it is small.
    """
    counts = flights.groupBy(column).agg(F.count(F.lit(1)).alias("n_flights"))
    order = Window.orderBy(F.desc("n_flights"), F.asc(column))
    return counts.withColumn(f"{column}_index", (F.row_number().over(order) - 1).cast("int"))


def destination_index(flights: DataFrame) -> DataFrame:
    """``dest, n_flights, dest_index``: destinations by descending count, ties by code."""
    return category_index(flights, "dest")


def _dest_code() -> SQLTransformer:
    """Add ``dest_code``, the code with a prefix: an encoder takes no empty string."""
    return SQLTransformer(statement="SELECT *, concat('dest=', dest) AS dest_code FROM __THIS__")


def _dest_indexer(handle_invalid: str) -> StringIndexer:
    return StringIndexer(inputCol="dest_code", outputCol="dest_index",
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def encoding_pipeline(handle_invalid: str = "error") -> Pipeline:
    """Destination index, one-hot slots (none dropped) and the assembled features.

    With ``handle_invalid='keep'`` an extra last slot receives destinations
    the fit never saw.
    """
    return Pipeline(stages=[
        _dest_code(),
        _dest_indexer(handle_invalid),
        OneHotEncoder(inputCols=["dest_index"], outputCols=["dest_vec"], dropLast=False),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "dest_vec"], outputCol="features"),
    ])


def one_hot_destinations(flights: DataFrame) -> DataFrame:
    """Fit the destination index on ``flights``; add ``dest_index`` and ``dest_vec``."""
    stages = encoding_pipeline().getStages()[:3]
    return Pipeline(stages=stages).fit(flights).transform(flights).drop("dest_code")


def encode_features(flights: DataFrame) -> DataFrame:
    """Fit the destination encoding on ``flights`` and add ``dest_index``,
    ``dest_vec`` and ``features`` as vectors."""
    return encoding_pipeline().fit(flights).transform(flights).drop("dest_code")


def as_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Replace ML vector columns by ``array<double>`` columns."""
    return df.select(*[vector_to_array(F.col(c)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def delay_classifier(reg_param: float = 0.0, max_iter: int = 100,
                     tol: float = 1e-6) -> LogisticRegression:
    """Binary logistic regression by L-BFGS without intercept."""
    return LogisticRegression(featuresCol="features", labelCol="label", fitIntercept=False,
                              regParam=reg_param, maxIter=max_iter, tol=tol)


def train_delay_model(train: DataFrame, reg_param: float = 0.0, max_iter: int = 100,
                      tol: float = 1e-6) -> PipelineModel:
    """Fit encoding and classifier on training rows with ``label`` and the features' inputs."""
    stages = encoding_pipeline(handle_invalid="keep").getStages()
    return Pipeline(stages=[*stages, delay_classifier(reg_param, max_iter, tol)]).fit(train)


def log_loss(label: Column, margin: Column) -> Column:
    """Natural-log loss of a 0/1 ``label`` scored with ``margin``, the log-odds of 1."""
    # Margin against the label; ln(1 + e^x) without overflow.
    against = (1 - 2 * label) * margin
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))


def cross_validated_losses(train: DataFrame, penalties: Sequence[float], fold: str = "fold") -> DataFrame:
    """``penalty, log_loss``: each penalty's mean log-loss on rows its models haven't seen.

    A model per penalty and value of ``fold`` is fitted to the rows of the other
    folds, with features scaled to unit deviation for the penalty. The encoding is
    shared: a destination that a model's rows lack has a constant slot there, which
    weighs nothing. Rows in fewer than two folds give an empty result.
    """
    encoded = encoding_pipeline().fit(train).transform(train).select(fold, "label", "features")
    encoded = materialize(encoded)
    folds = sorted(r[0] for r in encoded.select(fold).distinct().collect())
    if len(folds) < 2:
        return encoded.select(F.lit(0.0).alias("penalty"), F.lit(0.0).alias("log_loss")).limit(0)
    losses = []
    for held_out in folds:
        others, own = encoded.where(F.col(fold) != held_out), encoded.where(F.col(fold) == held_out)
        for penalty in penalties:
            scored = delay_classifier(penalty, max_iter=1000, tol=1e-8).fit(others).transform(own)
            loss = log_loss(F.col("label"), vector_to_array("rawPrediction")[1])
            losses.append(scored.select(F.lit(float(penalty)).alias("penalty"), loss.alias("loss")))
    return reduce(DataFrame.unionAll, losses).groupBy("penalty").agg(F.avg("loss").alias("log_loss"))


def backtest_by_month(flights: DataFrame, penalty: float) -> DataFrame:
    """Each month's flights scored by a model fitted to all earlier months.

    A month has a row when at least two months of ``flights`` precede it and they hold
    both late and punctual departures. The penalty weighs each feature scaled to unit
    deviation. ``base_loss`` is the loss of a forecast that gives every flight the
    earlier months' late share.

    The year's weight is fitted as an intercept, which grows with the year: years differ
    by so little of their size that the penalty on that weight doesn't matter. The
    encoding is shared: a destination that the earlier months lack weighs nothing. Fits
    run one after another, each spread over its rows; what reaches the driver is one
    row per calendar month.
    """
    flights = materialize(with_label(flights).select(*NUMERIC_FEATURES, "dest", "label"))
    months = (flights.groupBy("year", "month")
              .agg(F.count("label").alias("n"), F.sum("label").cast("bigint").alias("n_delayed"))
              .orderBy("year", "month").collect())
    tested = []
    for k in range(2, len(months)):
        n, n_delayed = (sum(month[c] for month in months[:k]) for c in ("n", "n_delayed"))
        if 0 < n_delayed < n:
            tested.append((months[k], n, n_delayed, sum(month["year"] * month["n"] for month in months[:k]) / n))
    if not tested:
        return flights.select("year", "month", *[F.lit(0).cast("bigint").alias(c) for c in
                                                 ("n_train", "n_test", "n_test_delayed")],
                              *[F.lit(0.0).alias(c) for c in ("expected_delayed", "log_loss", "base_loss")]).limit(0)
    features = VectorAssembler(inputCols=[*NUMERIC_FEATURES[1:], "dest_vec"], outputCol="features")
    encoded = materialize(features.transform(one_hot_destinations(flights)).select("year", "month", "label", "features"))
    classifier = delay_classifier(penalty, max_iter=1000, tol=1e-8).setFitIntercept(True)
    period, results = F.struct("year", "month"), []
    for month, n, n_delayed, mean_year in tested:
        own = F.struct(F.lit(month["year"]).alias("year"), F.lit(month["month"]).alias("month"))
        model = classifier.fit(encoded.where(period < own))
        scored = model.transform(encoded.where(period == own))
        margin = vector_to_array("rawPrediction")[1] + model.intercept * (F.col("year") / mean_year - 1)
        share = n_delayed / n
        base = F.when(F.col("label") == 1, -math.log(share)).otherwise(-math.log(1 - share))
        results.append(scored.groupBy("year", "month").agg(
            F.lit(n).cast("bigint").alias("n_train"), F.count("label").alias("n_test"),
            F.sum("label").cast("bigint").alias("n_test_delayed"),
            F.sum(1 / (1 + F.exp(-margin))).alias("expected_delayed"),
            F.avg(log_loss(F.col("label"), margin)).alias("log_loss"), F.avg(base).alias("base_loss")))
    return reduce(DataFrame.unionAll, results)


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the model's feature slots: the six numbers, ``dest=CODE``…, ``dest=?``."""
    return [*NUMERIC_FEATURES, *model.stages[1].labelsArray[0], UNSEEN_DEST]


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``slot, feature, coefficient`` for every feature slot of a fitted model.

    The rows come from the fitted model itself, one per feature slot.
    """
    names = feature_names(model)
    weights = model.stages[-1].coefficients.toArray().tolist()
    rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, weights))]
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def predict_delay(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` of a late departure and ``prediction`` (1.0 above 0.5)."""
    scored = model.transform(rows)
    probability = vector_to_array(F.col("probability"))[1]
    return (scored.select(*rows.columns, probability.alias("probability"))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("double")))


def confusion_counts(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Counts of true and false positives and negatives (positive = delayed).

    One aggregation; an outcome that never occurs counts 0.
    """
    y, p = F.col(label) == 1, F.col(prediction) == 1
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count_if(y).alias("n_delayed"),
            F.count_if(y & p).alias("tp"),
            F.count_if(~y & ~p).alias("tn"),
            F.count_if(~y & p).alias("fp"),
            F.count_if(y & ~p).alias("fn")]
    grouped = predictions.groupBy(*by) if by else predictions
    return grouped.agg(*aggs)


def with_accuracy(confusion: DataFrame, total: str = "n") -> DataFrame:
    """Add ``accuracy`` = 100 * (tp + tn) / total, 0 when there are no rows."""
    return confusion.withColumn("accuracy", percentage(F.col("tp") + F.col("tn"), F.col(total)))


def stored_model_margin(weights: Mapping[str, float]) -> Column:
    """Margin of a stored model given as feature-name weights; missing names weigh 0."""
    margin = F.lit(0.0)
    for name in NUMERIC_FEATURES:
        if name in weights:
            margin = margin + F.lit(float(weights[name])) * F.col(name)
    dest_weights = {k[len("dest="):]: float(v) for k, v in weights.items()
                    if k.startswith("dest=")}
    if dest_weights:
        lookup = F.create_map(*[x for code, w in sorted(dest_weights.items())
                                for x in (F.lit(code), F.lit(w))])
        margin = margin + F.coalesce(F.try_element_at(lookup, F.col("dest")), F.lit(0.0))
    return margin


def stored_model_confusion(flights: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Confusion counts and accuracy of a stored model on labelled flights."""
    scored = with_label(flights).withColumn(
        "prediction", (stored_model_margin(weights) > 0).cast("double"))
    counts = confusion_counts(scored)
    return with_accuracy(counts).select("n", "tp", "tn", "fp", "fn", "accuracy")


def destination_delay_rate(flights: DataFrame) -> DataFrame:
    """Flights, late departures and their share per destination."""
    return (flights.groupBy("dest")
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_if(is_delayed("dep_delay")).alias("n_delayed"))
            .withColumn("delay_rate", F.col("n_delayed") / F.col("n_flights")))


def what_if_rows(requests: DataFrame, route_distances: DataFrame,
                 year: int = WHAT_IF_YEAR, day_of_month: int = WHAT_IF_DAY_OF_MONTH) -> DataFrame:
    """Model inputs for what-if requests on routes the origin serves.

    ``route_distances`` holds ``dest, distance`` for one origin; requests
    for other destinations drop out (``unscorable`` lists them).
    """
    return (requests.join(route_distances, "dest", "inner")
            .select("request_id", "dest", "month", "day_of_week", "hour", "distance",
                    F.lit(year).alias("year"), F.lit(day_of_month).alias("day_of_month")))


def score_what_if(model: PipelineModel, requests: DataFrame, route_distances: DataFrame,
                  year: int = WHAT_IF_YEAR, day_of_month: int = WHAT_IF_DAY_OF_MONTH) -> DataFrame:
    """Probability and 0/1 prediction of a late departure for each scorable request."""
    scored = predict_delay(model, what_if_rows(requests, route_distances, year, day_of_month))
    return scored.withColumn("prediction", F.col("prediction").cast("int"))


def what_if_pairs(requests: DataFrame, routes: DataFrame, year: int = WHAT_IF_YEAR,
                  day_of_month: int = WHAT_IF_DAY_OF_MONTH) -> DataFrame:
    """Model inputs for each request and each origin that it may leave from.

    ``routes`` holds ``origin, dest, distance``. A request with an origin pairs
    with that route alone, one without with every route to its destination.
    """
    r, d = requests.alias("r"), routes.alias("d")
    anywhere = F.col("r.origin").isNull() | (F.col("r.origin") == F.col("d.origin"))
    return (r.join(d, (F.col("r.dest") == F.col("d.dest")) & anywhere)
            .select("request_id", "d.origin", "d.dest", "month", "day_of_week", "hour", "distance",
                    F.lit(year).alias("year"), F.lit(day_of_month).alias("day_of_month")))


def unscorable(requests: DataFrame, route_distances: DataFrame) -> DataFrame:
    """Requests whose destination the origin does not serve, compared exactly."""
    return requests.join(route_distances.select("dest"), "dest", "left_anti")


def per_origin_pipeline(reg_param: float = 0.0, max_iter: int = 100,
                        tol: float = 1e-6) -> Pipeline:
    """One logistic regression holding an independent model per origin.

    Each origin gets its own block of six numeric weights (the origin's
    one-hot slot times the numbers) and one slot per (origin, destination)
    seen in training. Blocks share no feature and there is no penalty, so the
    joint log-loss is the sum of the per-origin losses and its minimum is
    every origin's own minimum: all models train in one distributed fit, and
    no origin's rows are ever gathered into one task.
    """
    route_key = SQLTransformer(statement=(
        "SELECT *, to_json(named_struct('origin', origin, 'dest', dest)) AS route_key, "
        "concat('origin=', origin) AS origin_code FROM __THIS__"))
    return Pipeline(stages=[
        route_key,
        StringIndexer(inputCol="origin_code", outputCol="origin_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["origin_index"], outputCols=["origin_vec"], dropLast=False),
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numbers"),
        Interaction(inputCols=["origin_vec", "numbers"], outputCol="origin_numbers"),
        StringIndexer(inputCol="route_key", outputCol="route_index",
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["route_index"], outputCols=["route_vec"], dropLast=False),
        VectorAssembler(inputCols=["origin_numbers", "route_vec"], outputCol="features"),
        delay_classifier(reg_param, max_iter, tol),
    ])


def network_pipeline(max_iter: int = 1000, tol: float = 1e-9) -> Pipeline:
    """One logistic regression for all origins: six numbers, a slot per origin and per destination.

    A code that training never saw sets no slot: it is indexed last, and the
    encoder drops the last slot.
    """
    codes = SQLTransformer(statement=(
        "SELECT *, concat('origin=', origin) AS origin_code, concat('dest=', dest) AS dest_code FROM __THIS__"))
    return Pipeline(stages=[
        codes,
        StringIndexer(inputCols=["origin_code", "dest_code"], outputCols=["origin_index", "dest_index"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["origin_index", "dest_index"], outputCols=["origin_vec", "dest_vec"]),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "origin_vec", "dest_vec"], outputCol="features"),
        delay_classifier(0.0, max_iter, tol),
    ])


def calibration_steps(scored: DataFrame, bins: int = CALIBRATION_BINS) -> list[tuple[float, float, int, int]]:
    """``(score_from, score_to, n, n_delayed)`` of each step from score to true probability.

    The steps form the never-falling function of ``probability`` with the least squared
    error against ``label``. Scores are first counted in about ``bins`` bins of equal
    size, so what reaches the driver doesn't grow with the flights; the error exceeds the
    least possible by no more than a bin's share of the rows.
    """
    ends = scored.approxQuantile("probability", [k / bins for k in range(1, bins)], 0.1 / bins)
    counted = (_with_range(scored, "probability", ends).groupBy("range")
               .agg(F.min("probability"), F.max("probability"), F.count("label"), F.sum("label").cast("bigint"))
               .orderBy("range").drop("range"))
    steps: list[tuple[float, float, int, int]] = []
    for low, high, n, delayed in counted.collect():
        # A step that is no likelier than the one before joins it.
        while steps and steps[-1][3] * n >= delayed * steps[-1][2]:
            before = steps.pop()
            low, n, delayed = before[0], n + before[2], delayed + before[3]
        steps.append((low, high, n, delayed))
    return steps


def _with_range(rows: DataFrame, column: str, starts: Sequence[float]) -> DataFrame:
    """Add ``range``: how many of the distinct ``starts`` are at most ``column``."""
    starts = sorted(set(starts))
    if not starts:
        return rows.withColumn("range", F.lit(0.0))
    splits = [-math.inf, *starts, math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="range").transform(rows)


def calibrate(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``score_from`` and ``calibrated``, the probability of the step that each score falls in.

    ``steps`` holds ``score_from`` and ``probability``, a row per step. Scores below the
    first step belong to it. Without steps both are null.
    """
    known = sorted(steps.select("score_from", "probability").collect())
    step = _with_range(scored, "probability", [s["score_from"] for s in known[1:]])
    at = F.col("range").cast("int") + 1
    for name, values in (("score_from", [s[0] for s in known]), ("calibrated", [s[1] for s in known])):
        step = step.withColumn(name, F.try_element_at(F.lit(values).cast("array<double>"), at))
    return step.drop("range")


def fit_per_origin(scored: DataFrame) -> DataFrame:
    """Late departures counted and expected per origin, in training and test rows."""
    aggs = []
    for split in ("train", "test"):
        own = F.col("split") == split
        aggs += [F.count_if(own).alias(f"n_{split}"),
                 F.count_if(own & (F.col("label") == 1)).alias(f"n_{split}_delayed"),
                 F.coalesce(F.sum(F.when(own, F.col("probability"))), F.lit(0.0)).alias(f"expected_{split}")]
    right = F.count_if((F.col("split") == "test") & (F.col("label") == F.col("prediction")))
    return (scored.groupBy("origin").agg(*aggs, right.alias("_right"))
            .withColumn("accuracy", F.when(F.col("n_test") > 0, 100 * F.col("_right") / F.col("n_test")))
            .drop("_right"))


def per_origin_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``origin, feature, coefficient`` of every origin's block in a joint model."""
    origins = [code.removeprefix("origin=") for code in model.stages[1].labelsArray[0]]
    routes = model.stages[5].labelsArray[0]
    weights = model.stages[-1].coefficients.toArray().tolist()
    k = len(NUMERIC_FEATURES)
    rows = []
    for oi, origin in enumerate(origins):
        for fi, name in enumerate(NUMERIC_FEATURES):
            rows.append((origin, name, float(weights[oi * k + fi])))
    base = (len(origins) + 1) * k
    for ri, key in enumerate(routes):
        route = json.loads(key)
        rows.append((route["origin"], f"dest={route['dest']}", float(weights[base + ri])))
    return spark.createDataFrame(rows, "origin string, feature string, coefficient double")
