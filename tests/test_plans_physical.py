"""Physical-plan properties the jobs rely on for scale."""

import pytest

from tradelens import jobs
from tradelens.operators import enrich, metrics, rankings, trends
from tradelens.sources.tables import lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


TOP_K = [rankings.top_countries, rankings.top_country_categories, rankings.top_importers,
         rankings.top_products, rankings.top_customs_offices, rankings.top_states, rankings.top_suppliers]


@pytest.mark.parametrize("job", TOP_K, ids=lambda j: j.__name__)
def test_top_k_keeps_n_rows_per_task(spark, small_dir, job):
    assert "TakeOrderedAndProject" in plan_text(job(lines(spark, small_dir)))


@pytest.mark.parametrize("job", [metrics.kpi_summary, metrics.monthly_trend, rankings.top_products,
                                 enrich.fact_table, trends.importer_hhi_by_year], ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(lines(spark, small_dir)))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(rankings.top_products(lines(spark, small_dir)))
    assert "ReadSchema: struct<tariff_code:string,product_raw:string,fob_usd:double,doc_no:string>" in text


def test_explorer_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(enrich.fact_explorer(lines(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ("EqualTo(origin_country,ITALIA)", "EqualTo(importer_state,NUEVO LEON)",
                   "StringStartsWith(tariff_code,2206)", "In(year_raw, [2022,22])"):
        assert pushed in text


def test_per_category_top_k_is_limited_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(rankings.top_products_per_category(lines(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_overlap_report_counts_rows_only_where_equal_ones_meet(spark, small_dir):
    plan = plan_text(jobs.export_overlap_report(spark, small_dir))
    assert "hashpartitioning(_h" in plan
    assert "hashpartitioning(year_raw" not in plan  # no adding up of mostly distinct rows before the shuffle
