import datetime
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plantflow.operators import clustering as C
from plantflow.operators import models as M
from plantflow.operators import profile as PR
from plantflow.operators import scenarios as SC
from plantflow.operators import trees as TR


def test_discretize_equal_width(spark):
    long = spark.createDataFrame([(1, datetime.date(2020, 1, d), "x", v)
                                  for d, v in [(1, 0.0), (2, 2.0), (3, 10.0), (4, None)]],
                                 "plant_id bigint, day date, variable string, value double")
    got = {r["day"].day: (r["bin"], r["label"]) for r in PR.discretize(long, 5).collect()}
    assert got[1] == (1, "range1 [0.00 - 2.00]")
    assert got[2] == (2, "range2 [2.00 - 4.00]")
    assert got[3] == (5, "range5 [8.00 - 10.00]")
    assert got[4] == (None, None)


def test_constant_variable_in_first_bin(spark):
    long = spark.createDataFrame([(1, datetime.date(2020, 1, d), "x", 3.0) for d in (1, 2)],
                                 "plant_id bigint, day date, variable string, value double")
    assert {r["bin"] for r in PR.discretize(long, 5).collect()} == {1}


def test_forecast_is_flat_for_one_month(spark):
    monthly = spark.createDataFrame([(1, datetime.date(2020, 2, 1), "cluster_0", 8)],
                                    "plant_id bigint, month date, cluster string, n_days bigint")
    got = PR.forecast_clusters(monthly, 2).orderBy("month").collect()
    assert [(r["month"], r["predicted"]) for r in got] == [
        (datetime.date(2020, 3, 1), 8.0), (datetime.date(2020, 4, 1), 8.0)]


def test_forecast_is_clamped_to_month_length(spark):
    monthly = spark.createDataFrame(
        [(1, datetime.date(2020, m, 1), "cluster_0", 10 * m) for m in (1, 2, 3)],
        "plant_id bigint, month date, cluster string, n_days bigint")
    got = PR.forecast_clusters(monthly, 1).first()
    assert got["month"] == datetime.date(2020, 4, 1) and got["predicted"] == 30.0


def test_kmeans_recovers_planted_groups():
    rng = np.random.default_rng(3)
    centers = np.array([[0, 0, 0, 0, 0], [5, 5, 5, 5, 5], [0, 9, 0, 9, 0], [9, 0, 9, 0, 9]])
    groups = np.repeat(np.arange(4), 30)
    x = centers[groups] + rng.normal(0, 0.3, size=(120, 5))
    labels = C.kmeans(x, 4)
    assert C.recovered(pd.Series(labels), pd.Series(groups))
    means = np.array([x[labels == j].mean(axis=0) for j in range(4)])
    assert list(np.argsort(means.mean(axis=1))) == [0, 1, 2, 3]
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(120), labels] <= d.min(axis=1) + 1e-6)


def test_cluster_days_per_plant(spark):
    rows = []
    for plant in (1, 2):
        for i in range(40):
            base = [1.0] * 5 if i % 2 else [3.0] * 5
            rows.append((plant, datetime.date(2020, 1, 1) + datetime.timedelta(days=i),
                         *[b + 0.01 * (i % 3) for b in base]))
    rows.append((1, datetime.date(2021, 1, 1), None, 1.0, 1.0, 1.0, 1.0))
    df = spark.createDataFrame(rows, "plant_id bigint, day date, a double, b double, "
                                     "c double, d double, e double")
    out = C.cluster_days(df, ["a", "b", "c", "d", "e"], k=2).toPandas()
    assert len(out) == 80
    assert set(out["cluster"]) == {"cluster_0", "cluster_1"}


def test_candidate_predictors_one_hop(spark):
    roles = spark.createDataFrame([
        ("A", 0, "OUT", 0, "a_out"), ("A", 0, "IN", 0, "a_in"),
        ("B", 1, "OUT", 0, "b_out"), ("B", 1, "IN", 0, "b_in"), ("B", 1, "PROCESS_IN", 0, "A"),
        ("C", 2, "OUT", 0, "c_out"), ("C", 2, "MANIPULABLE", 0, "c_set"),
        ("C", 2, "IN", 0, "c_in"), ("C", 2, "PROCESS_IN", 0, "B"), ("C", 2, "IN", 1, None)],
        "process string, process_ord int, role string, ord int, name string")
    got = {r["target"]: r["predictors"] for r in M.candidate_predictors(roles).collect()}
    assert got["c_out"] == ["c_in", "c_set", "b_out", "b_in"]
    assert got["b_out"] == ["b_in", "a_out", "a_in"]
    assert got["a_out"] == ["a_in"]


def test_tree_recovers_threshold_and_rules_score_like_model(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, 200)
    rows = [(1, "t", "hi" if v > 6.0 else "lo", ["x", "y"], [float(v), float(rng.uniform())])
            for v in x]
    training = spark.createDataFrame(rows, "plant_id bigint, target string, class string, "
                                           "predictors array<string>, features array<double>")
    leaves = TR.train_trees(training, 4).cache()
    summary = TR.tree_summary(leaves).first()
    assert summary["train_accuracy"] == 1.0 and summary["n_train"] == 200
    total = sum(c["n"] for r in leaves.collect() for c in r["counts"])
    assert total == 200
    probe = spark.createDataFrame([(1, "t", {"x": 7.5, "y": 0.1}), (1, "t", {"x": 2.0, "y": 0.9})],
                                  "plant_id bigint, target string, x map<string,double>")
    first_x = F.desc(F.element_at("x", F.lit("x")))
    scored = TR.match_leaves(probe, leaves).orderBy(first_x).select("prediction").collect()
    assert [r[0] for r in scored] == ["hi", "lo"]
    parsed = TR.parse_conditions(leaves.select("plant_id", "target", "condition", "prediction"))
    again = TR.match_leaves(probe, parsed).orderBy(first_x).select("prediction").collect()
    assert [r[0] for r in again] == ["hi", "lo"]


def test_best_settings_all_pinned(spark):
    leaves = spark.createDataFrame([
        (1, "t", [{"feature": 0, "attribute": "x", "op": "<=", "threshold": 5.0}], "lo",
         [{"label": "hi", "n": 1}, {"label": "lo", "n": 3}], ["x"]),
        (1, "t", [{"feature": 0, "attribute": "x", "op": ">", "threshold": 5.0}], "hi",
         [{"label": "hi", "n": 4}, {"label": "lo", "n": 0}], ["x"])],
        "plant_id bigint, target string, "
        "conds array<struct<feature:int,attribute:string,op:string,threshold:double>>, "
        "prediction string, counts array<struct<label:string,n:bigint>>, predictors array<string>")
    edges = spark.createDataFrame([(1, "x", 0.0, 2.0)], "plant_id bigint, variable string, "
                                                          "lo double, width double")
    requests = spark.createDataFrame([
        (10, 1, "optimise", "t", "hi", []), (11, 1, "optimise", "t", "hi", [("X ", "range1")])],
        "request_id bigint, plant_id bigint, kind string, target string, wanted_class string, "
        "pinned array<struct<name:string,bin:string>>")
    got = {r["request_id"]: r for r in SC.best_settings(requests, leaves, edges, 5).collect()}
    assert got[10]["bins"] == [4] and got[10]["predicted"] == "hi" and got[10]["confidence"] == 100.0
    assert got[11]["bins"] == [1] and got[11]["predicted"] == "lo" and got[11]["confidence"] == 75.0


def test_best_settings_find_a_range_by_its_bare_name(spark):
    leaves = spark.createDataFrame([
        (1, "t", [{"feature": 0, "attribute": "x", "op": op, "threshold": 5.0}], label,
         [{"label": label, "n": 4}], ["x"])
        for op, label in (("<=", "range1 [0.00 - 5.00]"), (">", "range2 [5.00 - 10.00]"))],
        "plant_id bigint, target string, "
        "conds array<struct<feature:int,attribute:string,op:string,threshold:double>>, "
        "prediction string, counts array<struct<label:string,n:bigint>>, predictors array<string>")
    edges = spark.createDataFrame([(1, "x", 0.0, 2.0)], "plant_id bigint, variable string, lo double, width double")
    requests = spark.createDataFrame(
        [(1, 1, "optimise", "t", "range2", None)], "request_id bigint, plant_id bigint, kind string, "
        "target string, wanted_class string, pinned array<struct<name:string,bin:string>>")
    best = SC.best_settings(requests, leaves, edges, 5).first()
    assert best["bins"] == [4] and best["predicted"] == "range2 [5.00 - 10.00]"


def test_best_settings_equal_the_search_over_all_combinations(spark):
    names, bins = ["x", "y", "z"], 5
    # Leaves of a tree over x and y; z is never tested.
    tree = [([("x", "<=", 4.0), ("y", "<=", 3.0)], "a", {"a": 5, "b": 5}),
            ([("x", "<=", 4.0), ("y", ">", 3.0), ("x", "<=", 0.5)], "b", {"a": 0, "b": 9}),
            ([("x", "<=", 4.0), ("y", ">", 3.0), ("x", ">", 0.5)], "b", {"a": 1, "b": 4}),
            ([("x", ">", 4.0), ("y", "<=", 7.0)], "a", {"a": 4, "b": 1}),
            ([("x", ">", 4.0), ("y", ">", 7.0)], "b", {"a": 1, "b": 4})]
    leaves = spark.createDataFrame(
        [(1, "t", [(0, *c) for c in conds], label, list(counts.items()), names) for conds, label, counts in tree],
        "plant_id bigint, target string, "
        "conds array<struct<feature:int,attribute:string,op:string,threshold:double>>, "
        "prediction string, counts array<struct<label:string,n:bigint>>, predictors array<string>")
    edges = spark.createDataFrame([(1, n, 0.0, 2.0) for n in names],
                                  "plant_id bigint, variable string, lo double, width double")
    pins = [[], [("x", "range1")], [("Y", "range5")], [("z", "range3"), ("other", "range1")],
            [("x", "range2"), ("y", "range4"), ("z", "range5")], [("x", "range9")]]
    asked = [(wanted, pinned) for wanted in ("a", "b", "unknown") for pinned in pins]
    requests = spark.createDataFrame(
        [(i, 1, "optimise", "t", wanted, pinned) for i, (wanted, pinned) in enumerate(asked)],
        "request_id bigint, plant_id bigint, kind string, target string, wanted_class string, "
        "pinned array<struct<name:string,bin:string>>")

    def search(wanted, pinned):
        fixed = {n.lower(): int(b[-1]) for n, b in pinned}
        found = []
        for combo in itertools.product(range(1, bins + 1), repeat=len(names)):
            if any(fixed.get(n, b) != b for n, b in zip(names, combo)):
                continue
            mid = {n: (b - 0.5) * 2.0 for n, b in zip(names, combo)}
            label, counts = next((label, counts) for conds, label, counts in tree if all(
                mid[a] <= t if op == "<=" else mid[a] > t for a, op, t in conds))
            total = sum(counts.values())
            found.append((-counts.get(wanted, 0) / total, list(combo), label, round(100 * counts[label] / total, 3)))
        return min(found)[1:] if found else None

    got = {r["request_id"]: (r["bins"], r["predicted"], r["confidence"])
           for r in SC.best_settings(requests, leaves, edges, bins).collect()}
    assert got == {i: best for i, (w, p) in enumerate(asked) if (best := search(w, p))}


def test_range_numbers_equal_the_long_form(spark):
    rows = spark.createDataFrame(
        [(p, datetime.date(2020, 1, d), float(d * p % 7) if d % 4 else None, 2.0, None) for p in (1, 2) for d in range(1, 15)],
        "plant_id bigint, day date, x double, constant double, empty double")
    names = ["x", "constant", "empty"]
    long = {(r["plant_id"], r["day"], r["variable"]): r["bin"]
            for r in PR.discretize(PR.to_long(rows, names), 5).collect()}
    wide = {(r["plant_id"], r["day"], n): b for r in PR.range_numbers(rows, names, 5).collect()
            for n, b in zip(names, r["ranges"])}
    assert wide == long and len(wide) == 84


def test_information_gain_prefers_informative_bin(spark):
    days = spark.createDataFrame(
        [(1, ["a" if d % 2 else "b"], [1 if d % 2 else 2, 1]) for d in range(1, 21)]
        + [(1, [None], [1, 1]), (1, ["a"], [None, None])],
        "plant_id bigint, classes array<string>, bins array<int>")
    weighed = M.information_gain(days, ["t"], ["good", "noise"], [("t", "good"), ("t", "noise")])
    gains = {r["candidate"]: r["gain"] for r in weighed.collect()}
    assert abs(gains["good"] - 1.0) < 1e-9 and abs(gains["noise"]) < 1e-9
    top = M.top_predictors(weighed, 1).first()
    assert top["predictor"] == "good" and top["rank"] == 1


def test_rule_graph_nodes(spark):
    rules = spark.createDataFrame([
        (1, "t", 0, "x <= 1.0 & y <= 2.0"), (1, "t", 1, "x <= 1.0 & y > 2.0"), (1, "t", 2, "x > 1.0")],
        "plant_id bigint, target string, leaf_id int, condition string")
    nodes = M.rule_graph(rules).collect()
    by_depth = {}
    for n in nodes:
        by_depth[n["depth"]] = n["n_at_depth"]
    assert by_depth == {0: 1, 1: 2, 2: 2}
    conds = M.rule_conditions(rules).filter(F.col("leaf_id") == 0).orderBy("depth").collect()
    assert [(c["attribute"], c["test"]) for c in conds] == [("x", "<= 1.0"), ("y", "<= 2.0")]


def test_predictor_bounds_widen_by_a_tenth(spark):
    from plantflow.plans.model_jobs import bounds_of

    long = spark.createDataFrame(
        [(1, datetime.date(2020, 1, d), "x", v) for d, v in [(1, 1.0), (2, 21.0), (3, None)]]
        + [(1, datetime.date(2020, 1, 1), "empty", None)],
        "plant_id bigint, day date, variable string, value double")
    got = {r["variable"]: r for r in bounds_of(long).collect()}
    assert (got["x"]["lo"], got["x"]["hi"], got["x"]["mean_value"]) == (0.0, 23.0, 11.0)
    assert got["empty"]["lo"] is None and got["empty"]["hi"] is None


def test_daily_error_distance(spark):
    scores = spark.createDataFrame(
        [("t", 1, datetime.date(2020, 1, 1), "range4 [6.00 - 8.00]", "range1 [0.00 - 2.00]"),
         ("t", 1, datetime.date(2020, 1, 2), None, "range1 [0.00 - 2.00]")],
        "target string, plant_id bigint, day date, actual string, predicted string")
    got = {r["day"].day: r["error"] for r in M.daily_error(scores).collect()}
    assert got == {1: 3, 2: None}


def test_confusion_matrix_zero_filled(spark):
    scored = spark.createDataFrame([(1, "cluster_0", "cluster_0"), (1, "cluster_1", "cluster_0")],
                                   "plant_id bigint, actual string, predicted string")
    matrix = M.confusion_matrix(scored)
    rows = {r["predicted"]: r for r in matrix.collect()}
    assert len(rows) == 4
    assert rows["pred cluster_0"]["true_cluster_0"] == 1 and rows["pred cluster_0"]["true_cluster_1"] == 1
    cells = M.confusion_long(matrix).collect()
    assert len(cells) == 16 and sum(c["n"] for c in cells) == 2


def test_score_scenarios_settings_rules(spark):
    leaves = spark.createDataFrame([
        (1, "t", [{"feature": 0, "attribute": "x", "op": "<=", "threshold": 5.0}], "lo",
         [{"label": "hi", "n": 1}, {"label": "lo", "n": 3}], ["x"]),
        (1, "t", [{"feature": 0, "attribute": "x", "op": ">", "threshold": 5.0}], "hi",
         [{"label": "hi", "n": 4}, {"label": "lo", "n": 0}], ["x"])],
        "plant_id bigint, target string, "
        "conds array<struct<feature:int,attribute:string,op:string,threshold:double>>, "
        "prediction string, counts array<struct<label:string,n:bigint>>, predictors array<string>")
    bounds = spark.createDataFrame([(1, "x", 7.0)], "plant_id bigint, variable string, "
                                                     "mean_value double")
    requests = spark.createDataFrame([
        (1, 1, "simulate", "t", [(" X ", 9.0), ("x", 5.004)]),   # last entry wins, rounds to 5.0
        (2, 1, "simulate", "t", [("x", None)]),                  # NULL takes the mean (7.0)
        (3, 1, "simulate", "t", [("other", 1.0)]),               # unknown names are ignored
        (4, 2, "simulate", "t", [("x", 1.0)]),                   # no model for the plant
        (5, 1, "optimise", "t", [])],
        "request_id bigint, plant_id bigint, kind string, target string, "
        "settings array<struct<name:string,value:double>>")
    got = {r["request_id"]: (r["prediction"], r["confidence"])
           for r in SC.score_scenarios(requests, leaves, bounds).collect()}
    assert got == {1: ("lo", 0.75), 2: ("hi", 1.0), 3: ("hi", 1.0), 4: (None, None)}
