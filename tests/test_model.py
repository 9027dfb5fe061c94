"""Late-departure model: split, encoding, fitted quality and joint per-origin fit."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import model as m
from tarmac.plans import model as pm
from tarmac.plans.common import record_flights


def _bucket(key: int) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100


def test_split_matches_md5_rule_and_ignores_layout(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "record_id")
    a = {r["record_id"]: (r["bucket"], r["split"]) for r in
         m.train_test_split(df, "record_id").collect()}
    b = {r["record_id"]: (r["bucket"], r["split"]) for r in
         m.train_test_split(df.repartition(7, "record_id"), "record_id").collect()}
    assert a == b
    for key in (0, 1, 17, 1999):
        assert a[key][0] == _bucket(key)
        assert a[key][1] == ("train" if _bucket(key) < 70 else "test")
    share = sum(1 for v in a.values() if v[1] == "train") / len(a)
    assert 0.65 < share < 0.75


def test_destination_index_orders_by_count_then_code(spark):
    df = spark.createDataFrame([("LAX",), ("CLE",), ("CLE",), ("LAX",), ("ZZZ",)], "dest string")
    got = {r["dest"]: r["dest_index"] for r in m.destination_index(df).collect()}
    assert got == {"CLE": 0, "LAX": 1, "ZZZ": 2}
    encoded = {r["dest"]: int(r["dest_index"]) for r in m.one_hot_destinations(df).collect()}
    assert encoded == got


def test_features_are_six_numbers_then_one_slot_per_destination(spark):
    df = spark.createDataFrame(
        [(2007, 1, 2, 3, 9, 425, "CLE"), (2007, 1, 2, 3, 10, 2475, "LAX"),
         (2007, 2, 2, 3, 11, 425, "CLE")],
        "year int, month int, day_of_month int, day_of_week int, hour int, distance int, "
        "dest string")
    rows = m.as_arrays(m.encode_features(df), "features").collect()
    assert [list(r["features"]) for r in rows] == [
        [2007.0, 1.0, 2.0, 3.0, 9.0, 425.0, 1.0, 0.0],
        [2007.0, 1.0, 2.0, 3.0, 10.0, 2475.0, 0.0, 1.0],
        [2007.0, 2.0, 2.0, 3.0, 11.0, 425.0, 1.0, 0.0]]


def test_stored_model_confusion(spark):
    df = spark.createDataFrame(
        [(2007, 20, "CLE", 30), (2007, 22, "CLE", 0), (2007, 5, "LAX", 40), (2007, 5, "ZZZ", 15)],
        "year int, hour int, dest string, dep_delay int")
    weights = {"year": -0.001, "hour": 0.1, "dest=LAX": 5.0}
    row = m.stored_model_confusion(df.withColumn("month", F.lit(1))
                                   .withColumn("day_of_month", F.lit(1))
                                   .withColumn("day_of_week", F.lit(1))
                                   .withColumn("distance", F.lit(1)), weights).first()
    assert (row["n"], row["tp"], row["tn"], row["fp"], row["fn"]) == (4, 1, 1, 1, 1)
    assert row["accuracy"] == 50.0
    empty = m.stored_model_confusion(df.limit(0).withColumn("month", F.lit(1))
                                     .withColumn("day_of_month", F.lit(1))
                                     .withColumn("day_of_week", F.lit(1))
                                     .withColumn("distance", F.lit(1)), weights).first()
    assert empty["n"] == 0 and empty["accuracy"] == 0.0


def _log_loss(model, rows):
    p = m.predict_delay(model, rows)
    eps = F.lit(1e-300)
    loss = -(F.col("label") * F.log(F.greatest(F.col("probability"), eps))
             + (1 - F.col("label")) * F.log(F.greatest(1 - F.col("probability"), eps)))
    return p.select(F.avg(loss)).first()[0]


@pytest.fixture(scope="module")
def origin_fit(spark, sf001):
    model, rows, path = pm.fit_origin_model(spark, sf001)
    return model, rows.cache(), path


def test_model_has_positive_hour_weight_and_near_minimal_loss(origin_fit):
    model, rows, _ = origin_fit
    names = m.feature_names(model)
    weights = model.stages[-1].coefficients.toArray()
    assert len(names) == len(weights)
    assert names[:6] == m.NUMERIC_FEATURES and names[-1] == m.UNSEEN_DEST
    assert weights[names.index("hour")] > 0
    train = rows.where("split = 'train'")
    tight = m.train_delay_model(train, max_iter=1000, tol=1e-12)
    assert _log_loss(model, train) <= _log_loss(tight, train) + 1e-3


def test_saved_model_scores_like_the_fitted_one(spark, origin_fit):
    from pyspark.ml import PipelineModel
    model, rows, path = origin_fit
    loaded = PipelineModel.load(path)
    test = rows.where("split = 'test'")
    a = {r["line_id"]: r["probability"] for r in m.predict_delay(model, test).collect()}
    b = {r["line_id"]: r["probability"] for r in m.predict_delay(loaded, test).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], abs_tol=1e-12) for k in a)


def test_evaluation_counts_are_consistent(spark, sf001, origin_fit):
    model, rows, _ = origin_fit
    ev = pm._evaluation(model, rows).first()
    test = rows.where("split = 'test'")
    assert ev["n_test"] == test.count()
    assert ev["n_test_delayed"] == test.where("label = 1").count()
    assert ev["tp"] + ev["fn"] == ev["n_test_delayed"]
    assert ev["tp"] + ev["tn"] + ev["fp"] + ev["fn"] == ev["n_test"]
    preds = m.predict_delay(model, test).collect()
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1.0) for r in preds)


def test_model_beats_majority_share_minus_one_at_larger_scale(spark, data_root):
    ev = pm.delay_model_evaluation(spark, f"{data_root}/sf0.1").first()
    majority = max(ev["n_test_delayed"], ev["n_test"] - ev["n_test_delayed"]) / ev["n_test"]
    assert ev["accuracy"] >= 100 * majority - 1


def test_what_if_and_unscorable_cover_every_request_once(spark, sf001):
    scored = pm.what_if_delay_scoring(spark, sf001).collect()
    left = pm.unscorable_requests(spark, sf001).collect()
    requests = spark.read.parquet(f"{sf001}/delay_requests.parquet")
    ids = [r["request_id"] for r in scored] + [r["request_id"] for r in left]
    assert len(ids) == len(set(ids)) == requests.count()
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1) for r in scored)
    assert len({r["accuracy"] for r in scored}) == 1


def test_joint_per_origin_fit_equals_separate_fits(spark, sf001):
    flights = record_flights(spark, sf001)
    top = [r["origin"] for r in flights.groupBy("origin").count()
           .orderBy(F.desc("count"), "origin").limit(2).collect()]
    rows = m.with_label(pm._with_known_hour(flights.where(F.col("origin").isin(*top))))
    train = m.train_test_split(rows, "record_id").where("split = 'train'").cache()
    joint = m.per_origin_pipeline(max_iter=1000, tol=1e-12).fit(train)
    for origin in top:
        own = train.where(F.col("origin") == origin)
        alone = m.train_delay_model(own, max_iter=1000, tol=1e-12)
        assert abs(_log_loss(joint, own) - _log_loss(alone, own)) < 1e-3
    hour = m.per_origin_coefficients(spark, joint).where("feature = 'hour'").collect()
    assert {r["origin"] for r in hour} == set(top)


def test_per_origin_coefficients_reproduce_the_margin(spark, sf001):
    flights = record_flights(spark, sf001)
    top = [r["origin"] for r in flights.groupBy("origin").count()
           .orderBy(F.desc("count"), "origin").limit(2).collect()]
    rows = m.with_label(pm._with_known_hour(flights.where(F.col("origin").isin(*top))))
    model = m.per_origin_pipeline().fit(rows)
    coefs = {(r["origin"], r["feature"]): r["coefficient"] for r in
             m.per_origin_coefficients(spark, model).collect()}
    sample = model.transform(rows.limit(20)).collect()
    for r in sample:
        margin = sum(coefs[(r["origin"], f)] * r[f] for f in m.NUMERIC_FEATURES)
        margin += coefs.get((r["origin"], f"dest={r['dest']}"), 0.0)
        assert math.isclose(margin, r["rawPrediction"][1], rel_tol=1e-9, abs_tol=1e-9)


def test_kept_model_is_reused_not_replaced(spark, sf001, origin_fit):
    model, _, path = origin_fit
    again, _, same = pm.fit_origin_model(spark, sf001, model_path=path)
    assert same == path
    assert list(again.stages[-1].coefficients) == list(model.stages[-1].coefficients)


def test_empty_destination_and_origin_codes_have_their_own_slot(spark):
    rows = [(o, d, float(y), *[float(k + i) for k in range(len(m.NUMERIC_FEATURES))])
            for i, (o, d, y) in enumerate([("A", "", 1), ("A", "X", 0), ("", "X", 1), ("", "", 0), ("A", "", 0)])]
    df = spark.createDataFrame(rows, ["origin", "dest", "label", *m.NUMERIC_FEATURES])
    assert m.one_hot_destinations(df).where("dest = ''").first()["dest_index"] == 0
    assert m.feature_names(m.train_delay_model(df, max_iter=2))[-3:] == ["dest=", "dest=X", m.UNSEEN_DEST]
    joint = m.per_origin_coefficients(spark, m.per_origin_pipeline(max_iter=2).fit(df))
    assert {r["origin"] for r in joint.collect()} == {"A", ""}


def test_no_busy_origin_gives_no_rows(spark, sf001):
    assert pm.delay_models_per_origin(spark, sf001, min_flights=1e12).count() == 0


def test_each_origins_kept_model_gives_the_reported_counts(spark, sf001, tmp_path):
    path = str(tmp_path / "models")
    report = pm.delay_models_per_origin(spark, sf001, models_path=path).collect()
    rows = pm._with_known_hour(record_flights(spark, sf001))
    test = m.train_test_split(rows, "record_id").where("split = 'test'")
    assert report
    for r in report:
        alone = m.stored_model_confusion(test.where(F.col("origin") == r["origin"]),
                                         pm.origin_weights(spark, path, r["origin"])).first()
        assert [alone[c] for c in ("n", "tp", "tn", "fp", "fn")] == [r[c] for c in ("n_test", "tp", "tn", "fp", "fn")]


def test_what_if_inputs_by_hand(spark):
    requests = spark.createDataFrame(
        [(1, "JFK", "LAX", 5, 0, 9), (2, None, "LAX", 6, 3, 22), (3, "CLE", "LAX", 7, 1, 8), (4, None, "lax", 7, 1, 8)],
        "request_id long, origin string, dest string, month int, day_of_week int, hour int")
    routes = spark.createDataFrame([("JFK", "LAX", 2475), ("ORD", "LAX", 1744), ("JFK", "ORD", 740)],
                                   "origin string, dest string, distance int")
    got = sorted(tuple(r) for r in m.what_if_pairs(requests, routes).collect())
    assert got == [(1, "JFK", "LAX", 5, 0, 9, 2475, 2007, 2), (2, "JFK", "LAX", 6, 3, 22, 2475, 2007, 2),
                   (2, "ORD", "LAX", 6, 3, 22, 1744, 2007, 2)]
    one = m.what_if_rows(requests, routes.where("origin = 'ORD'")).where("request_id = 1").first()
    assert tuple(one) == (1, "LAX", 5, 0, 9, 1744, 2007, 2)


def test_what_if_for_busy_origins_pairs_every_request_it_can(spark, sf001):
    got = pm.what_if_all_busy_origins(spark, sf001).collect()
    busy = {r["origin"]: r["accuracy"] for r in pm.delay_models_per_origin(spark, sf001).collect()}
    served = {(r["origin"], r["dest"]) for r in record_flights(spark, sf001).select("origin", "dest").distinct().collect()}
    want = {(r["request_id"], o) for r in spark.read.parquet(f"{sf001}/trip_requests.parquet").collect()
            for o in busy if r["origin"] in (None, o) and (o, r["dest"]) in served}
    assert len(got) == len(want) and {(r["request_id"], r["origin"]) for r in got} == want
    assert all(r["accuracy"] == busy[r["origin"]] for r in got)


def test_network_model_expects_as_many_late_departures_as_it_saw(spark, sf001):
    report = pm.network_delay_model(spark, sf001).collect()
    rows = pm._with_known_hour(record_flights(spark, sf001))
    assert sum(r["n_train"] + r["n_test"] for r in report) == rows.count()
    for r in report:
        assert abs(r["expected_train"] - r["n_train_delayed"]) <= 1 + r["n_train"] / 50
        assert (r["accuracy"] is None) == (r["n_test"] == 0)


def _fit_by_newton(x, y, penalty):
    """Weights of least mean log-loss + penalty / 2 * sum((weight * deviation) ** 2)."""
    deviation = x.std(axis=0, ddof=1)
    used = deviation > 0
    z = x[:, used] / deviation[used]
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        slope = z.T @ (p - y) / len(y) + penalty * w
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(y) + penalty * np.eye(len(w)), slope)
    weights = np.zeros(x.shape[1])
    weights[used] = w / deviation[used]
    return weights


def test_cross_validated_loss_equals_separate_fits(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i % 3), float(rng.random() < 0.3 + 0.02 * h), 2007, int(rng.integers(1, 13)), int(rng.integers(1, 29)),
             int(rng.integers(1, 8)), h, 400 + 10 * int(rng.integers(0, 9)), "XYZ"[min(2, i % 7)] if i else "once")
            for i, h in enumerate(rng.integers(0, 24, 150).tolist())]
    df = spark.createDataFrame(rows, ["fold", "label", *m.NUMERIC_FEATURES, "dest"])
    got = {r["penalty"]: r["log_loss"] for r in m.cross_validated_losses(df, (0.01, 1.0)).collect()}
    codes = sorted({r[-1] for r in rows})
    x = np.array([[*r[2:8], *(r[-1] == c for c in codes)] for r in rows], float)
    y, fold = np.array([r[1] for r in rows]), np.array([r[0] for r in rows])
    for penalty in (0.01, 1.0):
        losses = []
        for k in range(3):
            margin = x[fold == k] @ _fit_by_newton(x[fold != k], y[fold != k], penalty)
            losses += np.log1p(np.exp((1 - 2 * y[fold == k]) * margin)).tolist()
        assert math.isclose(got[penalty], np.mean(losses), abs_tol=1e-5)
    assert m.cross_validated_losses(df.where("fold = 0"), (0.01,)).count() == 0


def test_tuned_model_is_kept_with_the_best_penalty(spark, sf001, tmp_path):
    path = str(tmp_path / "tuned")
    report = pm.tune_delay_model(spark, sf001, model_path=path).collect()
    assert {r["penalty"] for r in report} == set(pm.PENALTIES)
    best = [r for r in report if r["best"]]
    assert len(best) == 1 and best[0]["log_loss"] == min(r["log_loss"] for r in report)
    assert pm.saved_model(spark, path).stages[-1].getRegParam() == best[0]["penalty"]


def test_held_out_predictions_by_their_own_weights(spark, sf001, origin_fit):
    model, rows, path = origin_fit
    weights = {r["feature"]: r["coefficient"] for r in m.coefficients(spark, model).collect()}
    assert {r["feature"]: r["coefficient"] for r in
            pm.delay_model_training(spark, sf001, model_path=path).collect()} == weights
    inputs = {r["line_id"]: r for r in rows.where("split = 'test'").collect()}
    got = pm.delay_predictions(spark, sf001, model_path=path).collect()
    assert {r["line_id"] for r in got} == set(inputs)
    for r in got:
        row = inputs[r["line_id"]]
        margin = sum(weights[f] * row[f] for f in m.NUMERIC_FEATURES) + weights.get(f"dest={row['dest']}", weights[m.UNSEEN_DEST])
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-max(min(margin, 700), -700))), abs_tol=1e-9)
        assert r["label"] == (row["dep_delay"] > 15) and r["prediction"] == (r["probability"] > 0.5)


def test_calibration_steps_by_hand(spark):
    # Late shares by score: 0, 1/2, 1/4 (falls, so joined with the one before), 1.
    rows = [(0.1, 0), (0.1, 0), (0.2, 1), (0.2, 0), (0.3, 1), (0.3, 0), (0.3, 0), (0.3, 0), (0.9, 1)]
    scored = spark.createDataFrame([(p, float(y)) for p, y in rows], "probability double, label double")
    steps = m.calibration_steps(scored)
    assert steps == [(0.1, 0.1, 2, 0), (0.2, 0.3, 6, 2), (0.9, 0.9, 1, 1)]
    known = spark.createDataFrame([(s[0], s[3] / s[2]) for s in steps], "score_from double, probability double")
    new = spark.createDataFrame([(p,) for p in (0.0, 0.15, 0.2, 0.89, 0.9, 1.0)], "probability double")
    got = [r["calibrated"] for r in m.calibrate(new, known).orderBy("probability").collect()]
    assert got == [0, 0, 1 / 3, 1 / 3, 1, 1]
    assert m.calibration_steps(scored.limit(0)) == []
    assert m.calibrate(new, known.limit(0)).where("calibrated is not null").count() == 0


def test_calibration_has_the_least_error_of_rising_functions(spark):
    rng = np.random.default_rng(5)
    scores = rng.random(3000).round(3)
    labels = (rng.random(3000) < scores**2).astype(float)
    scored = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "probability double, label double")
    # The least-squares rising function at i: the greatest over starts of the least mean over ends.
    values = np.unique(scores)
    n = np.array([(scores == v).sum() for v in values])
    late = np.array([labels[scores == v].sum() for v in values])
    ends = np.cumsum(n), np.cumsum(late)
    means = [(ends[1][a:] - ends[1][a] + late[a]) / (ends[0][a:] - ends[0][a] + n[a]) for a in range(len(values))]
    best = [max(means[a][i - a:].min() for a in range(i + 1)) for i in range(len(values))]
    least = np.mean((np.array(best)[np.searchsorted(values, scores)] - labels)**2)
    steps = m.calibration_steps(scored)
    error = sum(d - d * d / k for _, _, k, d in steps) / len(scores)
    assert least - 1e-12 <= error <= least + 0.0005


def test_calibrated_probabilities_cover_all_held_out_flights(spark, sf001, tmp_path):
    got = pm.calibrated_delay_probabilities(spark, sf001, steps_path=str(tmp_path / "steps")).orderBy("score_from").collect()
    rows = m.with_label(pm._with_known_hour(record_flights(spark, sf001)))
    rows = m.train_test_split(rows, "record_id").where("bucket >= 70").select("bucket", "label").collect()
    for names, part in ((("n_fit", "n_fit_delayed"), [r for r in rows if r["bucket"] < 85]),
                        (("n_test", "n_test_delayed"), [r for r in rows if r["bucket"] >= 85])):
        assert [sum(r[c] for r in got) for c in names] == [len(part), sum(r["label"] for r in part)]
    assert all(a["probability"] < b["probability"] and a["score_to"] < b["score_from"] for a, b in zip(got, got[1:]))
    assert spark.read.parquet(str(tmp_path / "steps")).count() == len(got)


def _least_loss_weights(x, y, penalty):
    """Weights of the penalised logistic regression without intercept, by Newton steps."""
    deviation, w = x.std(axis=0, ddof=1), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + penalty * deviation**2 * w
        curve = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty * deviation**2)
        w -= np.linalg.lstsq(curve, slope, rcond=1e-14)[0]
    return w


@pytest.mark.parametrize("years", [(2007, 2007, 2007, 2007), (2006, 2007, 2007, 2008)])
def test_backtest_scores_each_month_by_a_model_of_the_earlier_ones(spark, years):
    rng = np.random.default_rng(5)
    months, rows = list(zip(years, (3, 4, 5, 6))), []
    for year, month in months:
        for _ in range(120):
            # Flights to ZZZ begin in the last month.
            dest = str(rng.choice(["CLE", "LAX", "ZZZ"] if month == 6 else ["CLE", "LAX"]))
            hour = int(rng.integers(5, 23))
            late = rng.random() < hour / 40 + 0.2 * (dest == "LAX")
            rows.append((year, month, int(rng.integers(1, 29)), int(rng.integers(1, 8)), hour,
                         {"CLE": 425, "LAX": 2475, "ZZZ": 900}[dest], dest, 40 if late else 0))
    flights = spark.createDataFrame(rows, "year int, month int, day_of_month int, day_of_week int, hour int, "
                                          "distance int, dest string, dep_delay int")
    got = {(r["year"], r["month"]): r for r in m.backtest_by_month(flights, 0.1).collect()}
    assert sorted(got) == months[2:]
    x = np.array([[*r[:6], r[6] == "CLE", r[6] == "LAX"] for r in rows], float)
    y = np.array([r[7] > 15 for r in rows], float)
    for k in (2, 3):
        test, result = slice(120 * k, 120 * (k + 1)), got[months[k]]
        weights = _least_loss_weights(x[:120 * k], y[:120 * k], 0.1)
        p, share = 1 / (1 + np.exp(-x[test] @ weights)), y[:120 * k].mean()
        assert (result["n_train"], result["n_test"], result["n_test_delayed"]) == (120 * k, 120, y[test].sum())
        assert result["expected_delayed"] == pytest.approx(p.sum(), abs=0.05)
        assert result["log_loss"] == pytest.approx(-np.log(np.where(y[test] == 1, p, 1 - p)).mean(), abs=1e-4)
        assert result["base_loss"] == pytest.approx(-np.log(np.where(y[test] == 1, share, 1 - share)).mean())


def test_backtest_needs_two_earlier_months_with_both_labels(spark):
    schema = ("year int, month int, day_of_month int, day_of_week int, hour int, distance int, "
              "dest string, dep_delay int")
    punctual = [(2007, month, 1, 1, 9, 425, "CLE", 0) for month in (1, 2, 3)]
    assert m.backtest_by_month(spark.createDataFrame([], schema), 0.1).collect() == []
    assert m.backtest_by_month(spark.createDataFrame(punctual, schema), 0.1).collect() == []
