"""Jobs without reference SQL: checked against brute force, exact counts or held-out accuracy."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.lines import make_lines
from tradelens import jobs
from tradelens.functions.missing import MISSING_TOKENS
from tradelens.operators import approx, metrics, models, network, products
from tradelens.operators.trends import monthly_trend_filled
from tradelens.sources.tables import PRODUCT_RULES, lines, read_table


def present(v):
    return v is not None and v not in MISSING_TOKENS


def test_network_components_match_union_find(spark, small_dir):
    src = lines(spark, small_dir)
    rows = src.select("importer", "supplier_name").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if present(r["importer"]):
            find(("I", r["importer"]))
        if present(r["supplier_name"]):
            find(("S", r["supplier_name"]))
        if present(r["importer"]) and present(r["supplier_name"]):
            a, b = find(("I", r["importer"])), find(("S", r["supplier_name"]))
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        imps = sorted(n[1] for n in nodes if n[0] == "I")
        sups = sum(1 for n in nodes if n[0] == "S")
        for i in imps:
            want[i] = (imps[0], len(imps), sups)
    got = {r["importer"]: (r["component"], r["importers"], r["suppliers"])
           for r in network.trade_network_components(src).collect()}
    assert got == want


def test_network_handles_chains_and_lonely_importers(spark):
    # A chain I1-S1-I2-S2-I3 and an importer without suppliers.
    chain = [("I3", "S2"), ("I2", "S2"), ("I2", "S1"), ("I1", "S1"), ("I0", None)]
    src = make_lines(spark, [{"importer": i, "supplier_name": s} for i, s in chain])
    got = sorted(tuple(r) for r in network.trade_network_components(src).collect())
    assert got == [("I0", "I0", 1, 0), ("I1", "I1", 3, 2), ("I2", "I1", 3, 2), ("I3", "I1", 3, 2)]


def test_approx_distinct_within_five_percent(spark, small_dir):
    src = lines(spark, small_dir)
    est = {r["year"]: r for r in approx.approx_distinct_parties(src).collect()}
    exact = metrics.with_year_category(src).where(F.col("year").isNotNull()).groupBy("year").agg(
        F.countDistinct("origin_country").alias("c"), F.countDistinct("importer").alias("i")).collect()
    for r in exact:
        assert abs(est[r["year"]]["countries_est"] - r["c"]) <= 0.05 * r["c"]
        assert abs(est[r["year"]]["importers_est"] - r["i"]) <= 0.05 * r["i"]


def test_approx_quantiles_rank_error(spark, small_dir):
    src = lines(spark, small_dir)
    est = {r["product"]: r for r in approx.approx_unit_value_quantiles(src).collect()}
    values = defaultdict(list)
    for r in products._unit_values(src).select("product", "unit_value").collect():
        values[r["product"]].append(r["unit_value"])
    for product, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[product]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = est[product][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_cover_every_one_percent_importer(spark, small_dir):
    src = lines(spark, small_dir)
    got = {r["importer"]: r["value_est"] for r in approx.approx_top_importers(src).collect()}
    rows = src.select("importer", "fob_usd").collect()
    total = sum(r["fob_usd"] for r in rows if r["fob_usd"] is not None and r["fob_usd"] == r["fob_usd"])
    by = defaultdict(float)
    for r in rows:
        if present(r["importer"]) and r["fob_usd"] is not None and r["fob_usd"] == r["fob_usd"]:
            by[r["importer"]] += r["fob_usd"]
    for name, v in by.items():
        if v >= 0.01 * total:
            assert name in got and abs(got[name] - v) <= 0.01 * v
        if v < 0.005 * total:
            assert name not in got


def test_rule_table_labels(spark, small_dir):
    src = lines(spark, small_dir)
    rules = read_table(spark, small_dir, PRODUCT_RULES)
    got = {r["product_raw"]: (r["rule_no"], r["label"]) for r in products.classify_with_rule_table(src, rules).collect()}
    table = [r for r in rules.collect() if r["rule_set"] == "bebidas_v2"]
    table.sort(key=lambda r: r["rule_no"])
    for raw, (rule_no, label) in got.items():
        text = "NAN" if raw is None or raw in MISSING_TOKENS else raw.upper().strip()
        want = next(((r["rule_no"], r["label"]) for r in table
                     if all(w in text for w in r["all_of"]) and (not r["any_of"] or any(w in text for w in r["any_of"]))),
                    (None, None))
        assert (rule_no, label) == want, raw


@pytest.mark.parametrize("train", [models.train_category_model])
def test_category_model_accuracy(spark, data_root, train):
    src = lines(spark, data_root + "/sf0.01")
    _, acc = train(src)
    by = {r["split"]: r["accuracy"] for r in acc.collect()}
    assert by["training"] >= 0.90 and by["held_out"] >= 0.85


def test_category_predictions_cover_every_described_line(spark, small_dir, tmp_path):
    src = lines(spark, small_dir)
    pred = jobs.product_category_model(spark, small_dir, str(tmp_path / "model"))
    assert pred.count() == src.where(F.col("product_raw").isNotNull()).count()
    assert {r[0] for r in pred.select("predicted").distinct().collect()} <= {"Fermentadas (22.06)", "Destilados (22.08)"}
    assert {r["split"] for r in spark.read.json(str(tmp_path / "model" / "accuracy")).collect()} == {"held_out", "training"}


def test_label_model_suggests_labels_for_real_texts_only(spark):
    # Descriptions made up for the test.
    taught = [{"product_raw": f"{word} BOTELLA {i}"} for i in range(12) for word in ("TEQUILA", "SIDRA")]
    src = make_lines(spark, taught + [{"product_raw": "AGAVE BOTELLA"}, {"product_raw": None}, {"product_raw": "N/A"}])
    got = {r["product_raw"]: r for r in models.product_label_model(src).collect()}
    assert set(got) == {"AGAVE BOTELLA"}
    assert got["AGAVE BOTELLA"]["suggested_label"] in {"TEQUILA", "SIDRA"} and 0.5 <= got["AGAVE BOTELLA"]["confidence"] <= 1


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_year(spark, data_root, tables):
    """Summed over categories and several starts, each with the six months after it held out."""
    series = defaultdict(dict)
    for r in monthly_trend_filled(lines(spark, os.path.join(data_root, tables))).collect():
        series[r["category"]][r["year"] * 12 + r["month"] - 1] = r["value"]
    last = max(max(s) for s in series.values())
    cuts = range(last - 30, last - 5, 6)
    history = spark.createDataFrame([(f"{c}@{cut}", at // 12, at % 12 + 1, v) for c, s in series.items() for cut in cuts
                                     for at, v in s.items() if at <= cut], "category string, year int, month int, value double")
    ours = theirs = 0
    for r in models.value_forecast(history).collect():
        category, at = r["category"].split("@")[0], r["year"] * 12 + r["month"] - 1
        ours += abs(r["forecast"] - series[category][at])
        theirs += abs(series[category][at - 12] - series[category][at])
    assert ours < theirs


def test_forecast_of_short_histories(spark):
    history = spark.createDataFrame([("one", 2024, 12, 5.0), ("two", 2024, 1, 1.0), ("two", 2024, 2, 3.0)],
                                    "category string, year int, month int, value double")
    got = defaultdict(list)
    for r in models.value_forecast(history).orderBy("year", "month").collect():
        got[r["category"]].append((r["period"], r["forecast"]))
    assert got["one"] == [(f"2025-{m:02d}", 5.0) for m in range(1, 7)]
    assert got["two"] == [(f"2024-{m:02d}", 2.0) for m in range(3, 9)]


def test_long_chain_settles(spark):
    # A chain of 40 importers joined through 39 suppliers, named so that ids run both ways.
    rows = []
    for i in range(40):
        if i:
            rows.append({"importer": f"I{i:02d}", "supplier_name": f"S{i:02d}"})
        if i < 39:
            rows.append({"importer": f"I{i:02d}", "supplier_name": f"S{i + 1:02d}"})
    got = network.trade_network_components(make_lines(spark, rows)).collect()
    assert len(got) == 40 and {(r["component"], r["importers"], r["suppliers"]) for r in got} == {("I00", 40, 39)}


def test_models_refuse_to_train_without_labels(spark):
    # Invented descriptions without any heading-22.06/22.08 code.
    src = make_lines(spark, [{"product_raw": "licor de prueba", "tariff_code": "22030001"}])
    with pytest.raises(ValueError):
        models.train_category_model(src)


def test_category_model_works_in_a_session_that_was_used_before(spark, tmp_path):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    assert observed.get == {"n": 3}
    # Made-up descriptions.
    src = make_lines(spark, [{"product_raw": f"{kind} {i}", "tariff_code": code} for i in range(30) for kind, code in (("SIDRA", "22060091"), ("RON", "22089003"))])
    predictions, accuracy = models.product_category_model(src)
    assert {r.predicted for r in predictions.collect()} == {"Fermentadas (22.06)", "Destilados (22.08)"}
    assert {r.split: r.accuracy for r in accuracy.collect()} == {"held_out": 1.0, "training": 1.0}
