"""Late-departure model jobs over a data folder.

Two families:

* Encoding and evaluation steps over the landed records (destination index,
  one-hot slots, feature vectors, labelled examples, the repeatable split,
  a stored model's confusion counts and the per-destination delay rate).
* The model proper, trained on the flights ingested from the raw lines of
  one origin: coefficients, held-out evaluation, held-out predictions and
  batch what-if scoring.

``delay_models_per_origin`` trains one model for every busy origin in a single
distributed fit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delays
from tarmac.operators import model as m
from tarmac.plans.common import delay_requests, line_flights, record_flights, resolve_origin, trip_requests
from tarmac.session import fresh_path, materialize
from tarmac.sources.tables import write_table

# A stored rule-of-thumb model: late evening departures leave late. With
# years around 2007 the margin 0.1 * hour - 0.001 * year turns positive from
# hour 21. Callers pass the weights of their own stored model.
EVENING_RULE_WEIGHTS = {"year": -0.001, "hour": 0.1}

# Penalties compared, and the folds of the training flights that compare them.
PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5

# Penalty of the models that are tested month by month.
BACKTEST_PENALTY = 0.1

# Held-out buckets below this one calibrate the network model, the others test it.
CALIBRATION_END = 85

# Rows per partition of a training table. Every L-BFGS iteration runs one
# task per partition, so small tables get few partitions and large ones
# spread over as many tasks as their size needs.
TRAINING_ROWS_PER_PARTITION = 500_000


def training_copy(rows: DataFrame) -> DataFrame:
    """Checkpoint training rows and size their partitions for repeated scans."""
    copy = materialize(rows)
    n = copy.count()
    return copy.coalesce(max(1, math.ceil(n / TRAINING_ROWS_PER_PARTITION)))


def _origin_records(spark: SparkSession, data_dir: str, origin: str | None) -> DataFrame:
    flights = record_flights(spark, data_dir)
    return delays.flights_from(flights, resolve_origin(flights, origin))


def _with_known_hour(flights: DataFrame) -> DataFrame:
    return delays.with_hour(flights).where(F.col("hour").isNotNull())


def destination_index(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Destinations of ``origin`` numbered by descending flight count."""
    return m.destination_index(_origin_records(spark, data_dir, origin))


def destination_one_hot(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Each flight's destination as an index and a one-hot list, one slot per destination."""
    rows = _origin_records(spark, data_dir, origin).select("record_id", "dest")
    out = m.one_hot_destinations(rows)
    return m.as_arrays(out.select("record_id", "dest", F.col("dest_index").cast("int"),
                                  "dest_vec"), "dest_vec")


def delay_feature_vectors(spark: SparkSession, data_dir: str,
                          origin: str | None = None) -> DataFrame:
    """Each flight's model features: six numbers, then one slot per destination."""
    rows = _with_known_hour(_origin_records(spark, data_dir, origin))
    return m.as_arrays(m.encode_features(rows).select("record_id", "features"), "features")


def labeled_delay_examples(spark: SparkSession, data_dir: str,
                           origin: str | None = None) -> DataFrame:
    """Feature vectors paired with the late-departure label."""
    rows = m.with_label(_with_known_hour(_origin_records(spark, data_dir, origin)))
    return m.as_arrays(m.encode_features(rows).select("record_id", "label", "features"),
                       "features")


def delay_train_test_split(spark: SparkSession, data_dir: str, origin: str | None = None,
                           seed: int = m.SPLIT_SEED,
                           train_percent: int = m.TRAIN_PERCENT) -> DataFrame:
    """Repeatable 70/30 split of ``origin``'s flights by a hash of ``record_id``."""
    rows = _origin_records(spark, data_dir, origin)
    return m.train_test_split(rows, "record_id", seed, train_percent).select(
        "record_id", "bucket", "split")


def stored_model_confusion(spark: SparkSession, data_dir: str, origin: str | None = None,
                           weights: Mapping[str, float] | None = None) -> DataFrame:
    """Confusion counts and accuracy of a model given by its weights."""
    rows = _with_known_hour(_origin_records(spark, data_dir, origin))
    return m.stored_model_confusion(rows, EVENING_RULE_WEIGHTS if weights is None else weights)


def destination_delay_rate(spark: SparkSession, data_dir: str,
                           origin: str | None = None) -> DataFrame:
    """Late-departure share per destination of ``origin``."""
    return m.destination_delay_rate(_origin_records(spark, data_dir, origin))


def origin_model_rows(flights: DataFrame, origin: str | None = None) -> tuple[str, DataFrame]:
    """The chosen origin and its ingested flights with label, hour and split.

    The rows are checkpointed: the encoders and every L-BFGS iteration scan
    them, and the copy spares re-parsing the raw lines each time.
    """
    origin = resolve_origin(flights, origin)
    rows = m.with_label(_with_known_hour(delays.flights_from(flights, origin)))
    rows = rows.select("line_id", *m.NUMERIC_FEATURES, "dest", "dep_delay", "label")
    return origin, training_copy(m.train_test_split(rows, "line_id"))


def saved_model(spark: SparkSession, model_path: str | None) -> PipelineModel | None:
    """The model kept at ``model_path``, or None when there is none."""
    if not model_path:
        return None
    try:
        spark.read.text(f"{model_path}/metadata")
    except AnalysisException:
        return None
    return PipelineModel.load(model_path)


def fit_origin_model(spark: SparkSession, data_dir: str, origin: str | None = None,
                     model_path: str | None = None, reg_param: float = 0.0,
                     flights: DataFrame | None = None) -> tuple[PipelineModel, DataFrame, str]:
    """The origin's model, trained on its training rows and kept at ``model_path``.

    A model already kept at ``model_path`` is loaded and reused; otherwise the
    model is trained and saved there (a new folder under the shared
    checkpoint folder by default). A caller that has ingested the flights already
    passes them as ``flights``. Returns the model, the origin's split rows and the
    model's folder.
    """
    _, rows = origin_model_rows(line_flights(spark, data_dir) if flights is None else flights, origin)
    model = saved_model(spark, model_path)
    if model is None:
        model = m.train_delay_model(rows.where(F.col("split") == "train"), reg_param)
        model_path = model_path or fresh_path(spark, "delay_model")
        model.write().save(model_path)
    return model, rows, model_path


def delay_model_training(spark: SparkSession, data_dir: str, origin: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """Train the origin's model and report the coefficient of every feature slot."""
    model, _, _ = fit_origin_model(spark, data_dir, origin, model_path)
    return m.coefficients(spark, model)


def _held_out(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return m.predict_delay(model, rows.where(F.col("split") == "test"))


def _evaluation(model: PipelineModel, rows: DataFrame) -> DataFrame:
    counts = m.with_accuracy(m.confusion_counts(_held_out(model, rows)))
    return counts.select(F.col("n").alias("n_test"), F.col("n_delayed").alias("n_test_delayed"),
                         "tp", "tn", "fp", "fn", "accuracy")


def delay_model_evaluation(spark: SparkSession, data_dir: str, origin: str | None = None,
                           model_path: str | None = None) -> DataFrame:
    """Confusion counts and accuracy of the origin's model on its held-out flights."""
    model, rows, _ = fit_origin_model(spark, data_dir, origin, model_path)
    return _evaluation(model, rows)


def delay_predictions(spark: SparkSession, data_dir: str, origin: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Label, probability and prediction for every held-out flight of the origin."""
    model, rows, _ = fit_origin_model(spark, data_dir, origin, model_path)
    return _held_out(model, rows).select("line_id", "label", "probability", "prediction")


def _route_distances(flights: DataFrame, origin: str | None) -> tuple[str, DataFrame]:
    """The chosen origin, and ``dest, distance`` of its routes, in one pass over the flights."""
    if origin is not None:
        flights = delays.flights_from(flights, origin)
    routes = materialize(delays.route_delay_stats(flights))
    origin = resolve_origin(routes, origin, "traffic")
    return origin, delays.route_distance(delays.flights_from(routes, origin)).select("dest", "distance")


def what_if_delay_scoring(spark: SparkSession, data_dir: str, origin: str | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Score what-if requests for flights from the origin, with the model's accuracy.

    A request is scored when the origin has flights to its destination; the
    request's month, weekday and hour, year 2007, day of month 2 and the
    route's whole-mile mean distance form the features.
    """
    flights = line_flights(spark, data_dir)
    origin, distances = _route_distances(flights, origin)
    model, rows, _ = fit_origin_model(spark, data_dir, origin, model_path, flights=flights)
    accuracy = _evaluation(model, rows).select("accuracy").scalar()
    scored = m.score_what_if(model, delay_requests(spark, data_dir), distances)
    return scored.select("request_id", "dest", "month", "day_of_week", "hour", "distance",
                         "probability", "prediction", accuracy.alias("accuracy"))


def unscorable_requests(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """What-if requests for destinations the origin has no flights to."""
    _, distances = _route_distances(line_flights(spark, data_dir), origin)
    left = m.unscorable(delay_requests(spark, data_dir), distances)
    return left.select("request_id", "dest", "submitted_at")


class OriginModels(NamedTuple):
    """Models of all busy origins, fitted as one, with what they were fitted to."""

    model: PipelineModel | None
    rows: DataFrame
    routes: DataFrame


def fit_per_origin_models(spark: SparkSession, data_dir: str, min_flights: float | None = None,
                          min_share: float = 0.02, models_path: str | None = None) -> OriginModels:
    """Fit one model per busy origin in one distributed fit.

    Busy origins have at least ``min_flights`` valid flights (by default
    ``min_share`` of all valid flights). Each origin's rows with a known hour
    are split by a hash of ``record_id``. ``models_path`` (a new folder under the
    shared checkpoint folder by default) keeps the joint model and a table of
    every origin's own weights, from which ``origin_weights`` loads one model;
    models already kept there are reused. Without a busy origin there is no model.

    Returns the joint model, the split rows and the busy origins' route summary.
    """
    flights = record_flights(spark, data_dir)
    routes = materialize(delays.route_delay_stats(flights))
    per_origin = routes.groupBy("origin").agg(F.sum("traffic").alias("n_flights"))
    if min_flights is None:
        min_flights = (routes.agg(F.sum("traffic")).first()[0] or 0) * min_share
    busy = [r["origin"] for r in per_origin.where(F.col("n_flights") >= F.lit(min_flights))
            .select("origin").collect()]
    served = routes.where(F.col("origin").isin(*busy))
    rows = m.with_label(_with_known_hour(flights.where(F.col("origin").isin(*busy))))
    rows = rows.select("record_id", "origin", *m.NUMERIC_FEATURES, "dest", "label")
    rows = training_copy(m.train_test_split(rows, "record_id"))
    if not busy:
        return OriginModels(None, rows, served)
    models_path = models_path or fresh_path(spark, "per_origin_models")
    model = saved_model(spark, f"{models_path}/joint")
    if model is None:
        model = m.per_origin_pipeline().fit(rows.where(F.col("split") == "train"))
        write_table(m.per_origin_coefficients(spark, model), f"{models_path}/weights")
        model.write().save(f"{models_path}/joint")
    return OriginModels(model, rows, served)


def origin_weights(spark: SparkSession, models_path: str, origin: str) -> dict[str, float]:
    """One origin's own model: a weight per feature, for ``stored_model_margin``."""
    weights = spark.read.parquet(f"{models_path}/weights").where(F.col("origin") == F.lit(origin))
    return {r["feature"]: r["coefficient"] for r in weights.collect()}


def per_origin_model_coefficients(spark: SparkSession, data_dir: str,
                                  min_flights: float | None = None) -> DataFrame:
    """Every busy origin's own coefficients: six numbers and one per destination."""
    model = fit_per_origin_models(spark, data_dir, min_flights).model
    if model is None:
        return spark.createDataFrame([], "origin string, feature string, coefficient double")
    return m.per_origin_coefficients(spark, model)


def _per_origin_evaluation(models: OriginModels) -> DataFrame:
    train = models.rows.where(F.col("split") == "train")
    scored = m.predict_delay(models.model, models.rows.where(F.col("split") == "test"))
    tested = m.with_accuracy(m.confusion_counts(scored, by=["origin"]))
    trained = train.groupBy("origin").agg(F.count(F.lit(1)).alias("n_train"))
    return trained.join(tested, "origin", "left").select(
        "origin", "n_train", F.coalesce("n", F.lit(0)).alias("n_test"),
        F.coalesce("n_delayed", F.lit(0)).alias("n_test_delayed"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tp", "tn", "fp", "fn")],
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))


def delay_models_per_origin(spark: SparkSession, data_dir: str, min_flights: float | None = None,
                            min_share: float = 0.02, models_path: str | None = None) -> DataFrame:
    """Train and evaluate one model per busy origin in one distributed fit.

    See ``fit_per_origin_models``; the result has each origin's training and
    test sizes, held-out confusion counts and accuracy.
    """
    models = fit_per_origin_models(spark, data_dir, min_flights, min_share, models_path)
    if models.model is None:
        return spark.createDataFrame([], "origin string, n_train bigint, n_test bigint, n_test_delayed bigint, "
                                         "tp bigint, tn bigint, fp bigint, fn bigint, accuracy double")
    return _per_origin_evaluation(models)


def what_if_all_busy_origins(spark: SparkSession, data_dir: str, min_flights: float | None = None,
                             min_share: float = 0.02, models_path: str | None = None) -> DataFrame:
    """Score what-if requests with the busy origins' own models.

    A request that names a busy origin is scored for it, one that names none for
    every busy origin that serves its destination. Other requests drop out.
    """
    models = fit_per_origin_models(spark, data_dir, min_flights, min_share, models_path)
    if models.model is None:
        return spark.createDataFrame([], "request_id bigint, origin string, dest string, month int, day_of_week int, "
                                         "hour int, distance int, probability double, prediction int, accuracy double")
    pairs = m.what_if_pairs(trip_requests(spark, data_dir), delays.route_distance(models.routes))
    scored = m.predict_delay(models.model, pairs)
    accuracy = _per_origin_evaluation(models).select("origin", "accuracy")
    return scored.join(accuracy, "origin").select(
        "request_id", "origin", "dest", "month", "day_of_week", "hour", "distance", "probability",
        F.col("prediction").cast("int").alias("prediction"), "accuracy")


def _network_model(spark: SparkSession, data_dir: str,
                   model_path: str | None) -> tuple[DataFrame, PipelineModel | None]:
    """All flights with label and split, and the model kept or newly trained; None without training rows."""
    rows = m.with_label(_with_known_hour(record_flights(spark, data_dir)))
    rows = rows.select("record_id", "origin", *m.NUMERIC_FEATURES, "dest", "label")
    rows = training_copy(m.train_test_split(rows, "record_id"))
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        return rows, None
    model = saved_model(spark, model_path)
    if model is None:
        model = m.network_pipeline().fit(train)
        model.write().save(model_path or fresh_path(spark, "network_delay_model"))
    return rows, model


def network_delay_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train one model on the flights of all origins and report its fit per origin.

    It scores flights from airports too small for a model of their own. The model
    is kept at ``model_path`` (a new folder under the shared checkpoint folder by
    default), and one already kept there is reused. ``expected_*`` are sums of
    predicted probabilities, to compare with the late departures counted.
    """
    rows, model = _network_model(spark, data_dir, model_path)
    if model is None:
        return m.fit_per_origin(rows.withColumns({"probability": F.lit(0.0), "prediction": F.lit(0.0)}))
    return m.fit_per_origin(m.predict_delay(model, rows))


def calibrated_delay_probabilities(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                   steps_path: str | None = None) -> DataFrame:
    """Turn the network model's scores into probabilities that hold true, and test them.

    The model learns from 70% of the flights; 15% calibrate it and 15% test the result,
    split by record. One row per step of the calibration: the scores it covers, its
    flights and late departures in both parts, and its ``probability``. The steps are
    kept at ``steps_path`` and the model at ``model_path`` (by default new folders under the
    shared checkpoint folder); ``operators.model.calibrate`` applies them to scored flights.
    """
    rows, model = _network_model(spark, data_dir, model_path)
    held_out = rows.where(F.col("split") == "test")
    if model is None:
        scored = held_out.withColumn("probability", F.lit(0.0)).limit(0)
    else:
        scored = materialize(m.predict_delay(model, held_out).select("bucket", "label", "probability"))
    found = m.calibration_steps(scored.where(F.col("bucket") < CALIBRATION_END))
    steps = spark.createDataFrame([(*step, step[3] / step[2]) for step in found],
                                  "score_from double, score_to double, n_fit bigint, n_fit_delayed bigint, probability double")
    steps = write_table(steps.coalesce(1), steps_path or fresh_path(spark, "delay_calibration"))
    tested = (m.calibrate(scored.where(F.col("bucket") >= CALIBRATION_END), steps).groupBy("score_from")
              .agg(F.count("label").alias("n_test"), F.sum("label").cast("bigint").alias("n_test_delayed")))
    # With a single step score_from is a constant, which would leave a join without a key.
    return steps.join(materialize(tested), "score_from", "left").fillna(0, ["n_test", "n_test_delayed"])


def tune_delay_model(spark: SparkSession, data_dir: str, origin: str | None = None,
                     penalties: Sequence[float] = PENALTIES, model_path: str | None = None) -> DataFrame:
    """Choose the penalty of the origin's model by cross-validation on its training flights.

    Small destinations overfit without a penalty. Returns ``penalty``, ``log_loss``
    and ``best`` (the least loss; of equal ones the largest penalty). The model
    fitted to all training flights with the best penalty is kept at ``model_path``,
    by default a new folder under the shared checkpoint folder. With too few flights
    to compare there is no result and no model.
    """
    rows = m.with_label(_with_known_hour(_origin_records(spark, data_dir, origin)))
    rows = rows.select("record_id", *m.NUMERIC_FEATURES, "dest", "label")
    train = m.train_test_split(rows, "record_id").where(F.col("split") == "train")
    train = training_copy(train.withColumn("fold", F.col("bucket") % FOLDS))
    losses = materialize(m.cross_validated_losses(train, penalties))
    best = losses.orderBy("log_loss", F.desc("penalty")).first()
    if best is None:
        return losses.withColumn("best", F.lit(False))
    model = m.train_delay_model(train, best["penalty"], max_iter=1000, tol=1e-8)
    model.write().save(model_path or fresh_path(spark, "tuned_delay_model"))
    return losses.withColumn("best", F.col("penalty") == F.lit(best["penalty"]))


def delay_model_backtest(spark: SparkSession, data_dir: str, origin: str | None = None,
                         penalty: float = BACKTEST_PENALTY) -> DataFrame:
    """Test the origin's model as it would be used: trained on the past months, scored on the next.

    One row per month with at least two earlier ones: its flights and late departures,
    those the model expected, and the model's log-loss beside that of the past late share.
    """
    return m.backtest_by_month(_with_known_hour(_origin_records(spark, data_dir, origin)), penalty)
