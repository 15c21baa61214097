"""Publishing, the report bundle, the workbook refresh and merging exports."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_views
from tests.lines import make_lines
from tradelens import jobs
from tradelens.operators import metrics, rankings
from tradelens.operators.enrich import FACT_COLUMNS, FACT_TABLE_SQL
from tradelens.plans import bundle, publish
from tradelens.sources.tables import lines


def strict_json(line):
    def reject(token):
        raise ValueError(f"non-standard number {token}")
    return json.loads(line, parse_constant=reject)


def test_publish_layers_writes_strict_json(spark, small_dir):
    out = tempfile.mkdtemp(prefix="pub-")
    written = publish.publish_layers(lines(spark, small_dir), out).persist()
    first = publish.latest_publication(spark, out)
    again = publish.publish_layers(lines(spark, small_dir), out)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in written.collect()]
    # The newer publication replaces the first as the current one; the first stays untouched.
    current = publish.latest_publication(spark, out)
    assert current != first and os.path.isdir(first)
    out = current
    manifest = {r["layer"]: r["records"] for r in written.collect()}
    assert list(manifest) == [*(n for n, _ in publish.SUMMARIES), "facts"]
    assert manifest["meta"] == 1 and manifest["facts"] == lines(spark, small_dir).count()
    assert_same_rows(written, duck_views(small_dir), publish.PUBLISH_LAYERS_SQL)
    for name in manifest:
        files = glob.glob(os.path.join(out, name, "**", "*.json"), recursive=True)
        records = [strict_json(line) for f in files for line in open(f, encoding="utf-8")]
        assert len(records) == manifest[name]
    assert glob.glob(os.path.join(out, "facts", "year=2*"))
    monthly = strict_json(open(glob.glob(os.path.join(out, "monthly", "*.json"))[0], encoding="utf-8").readline())
    assert list(monthly) == ["AÑO_FULL", "MES", "CATEGORIA", "fob_usd", "ops", "peso_kg", "fecha"]
    meta = strict_json(open(glob.glob(os.path.join(out, "meta", "*.json"))[0], encoding="utf-8").readline())
    assert list(meta) == ["total_fob_usd", "total_ops", "n_paises", "n_importadores", "periodo",
                          "fob_fermentadas", "fob_destilados", "pct_fermentadas", "pct_destilados"]


def test_layers_equal_their_own_jobs(spark, small_dir, odd_dir):
    sql = [metrics.KPI_SUMMARY_SQL, metrics.MONTHLY_TREND_SQL, metrics.ANNUAL_SUMMARY_SQL, metrics.YOY_GROWTH_SQL, rankings.TOP_COUNTRIES_SQL,
           rankings.TOP_COUNTRY_CATEGORIES_SQL, rankings.TOP_IMPORTERS_SQL, rankings.TOP_PRODUCTS_SQL, rankings.TOP_CUSTOMS_OFFICES_SQL,
           rankings.TOP_STATES_SQL, FACT_TABLE_SQL]
    for folder in (small_dir, odd_dir):
        for (_, frame), expected in zip(publish.layer_frames(lines(spark, folder)), sql, strict=True):
            assert_same_rows(frame, duck_views(folder), expected)


def test_published_facts_keep_all_fields(spark):
    src = make_lines(spark, [{"year_raw": 24, "importer": "Ñ"}, {"year_raw": None}])
    out = tempfile.mkdtemp(prefix="pub-")
    publish.publish_layers(src, out, beside={"refused": spark.createDataFrame([("a",)], "file_name string")})
    current = publish.latest_publication(spark, out)
    assert os.path.isdir(os.path.join(current, "refused"))
    texts = [line for f in glob.glob(os.path.join(current, "facts", "*", "*.json")) for line in open(f, encoding="utf-8")]
    records = sorted((strict_json(t) for t in texts), key=lambda r: r["anio"] is None)
    assert [r["anio"] for r in records] == [2024, None]
    assert all(list(r) == [name for name, _ in FACT_COLUMNS] for r in records)
    assert any("Ñ" in t for t in texts)


def test_json_keeps_explicit_nulls_and_drops_nan(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "records")
    df = spark.createDataFrame([("ñandú", float("nan"), None), ("b", float("inf"), 1.0)], "t string, x double, y double")
    assert publish.write_json(df, out) == 2
    recs = [strict_json(line) for f in glob.glob(out + "/*.json") for line in open(f, encoding="utf-8")]
    assert sorted(recs, key=lambda r: r["t"]) == [{"t": "b", "x": None, "y": 1.0}, {"t": "ñandú", "x": None, "y": None}]


def test_bundle_holds_every_layer(spark, small_dir):
    b = bundle.report_bundle(lines(spark, small_dir))
    counts = {r["layer"]: r["n"] for r in b.groupBy("layer").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["meta"] == 1 and counts["facts"] == lines(spark, small_dir).count()
    assert counts["country_total"] == rankings.top_countries(lines(spark, small_dir)).count()
    for r in b.where(F.col("layer") != "facts").collect():
        strict_json(r["record"])


def test_jobs_store_what_they_return(spark, small_dir, tmp_path):
    facts = jobs.fact_table(spark, small_dir, str(tmp_path / "facts"))
    assert_same_rows(facts, duck_views(small_dir), FACT_TABLE_SQL)
    assert glob.glob(str(tmp_path / "facts" / "v=*" / "anio=2024"))
    rows = jobs.workbook_scan(spark, small_dir, str(tmp_path / "books"))
    assert spark.read.parquet(str(tmp_path / "books" / "lines")).count() == rows.count() > 0
    assert {"file_name", "reason"} <= set(spark.read.json(str(tmp_path / "books" / "refused")).columns)
