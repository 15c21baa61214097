"""Every job with reference SQL matches it on the small tables and on the odd tables."""

import pytest

from tests.conftest import assert_same_rows, duck_views
from tradelens.operators import enrich, explain, metrics, parties, prices, products, quality, rankings, trends
from tradelens.sources.tables import  lines

LINE_JOBS = {
    "conform_lines": (enrich.conform_lines, enrich.CONFORM_LINES_SQL),
    "enrich_lines": (enrich.enrich_lines, enrich.ENRICH_LINES_SQL),
    "fact_table": (enrich.fact_table, enrich.FACT_TABLE_SQL),
    "fact_explorer": (enrich.fact_explorer, enrich.FACT_EXPLORER_SQL),
    "grand_totals": (metrics.grand_totals, metrics.GRAND_TOTALS_SQL),
    "category_totals": (metrics.category_totals, metrics.CATEGORY_TOTALS_SQL),
    "distinct_parties": (metrics.distinct_parties, metrics.DISTINCT_PARTIES_SQL),
    "kpi_summary": (metrics.kpi_summary, metrics.KPI_SUMMARY_SQL),
    "monthly_trend": (metrics.monthly_trend, metrics.MONTHLY_TREND_SQL),
    "annual_summary": (metrics.annual_summary, metrics.ANNUAL_SUMMARY_SQL),
    "annual_totals": (metrics.annual_totals, metrics.ANNUAL_TOTALS_SQL),
    "yoy_growth": (metrics.yoy_growth, metrics.YOY_GROWTH_SQL),
    "value_cube": (metrics.value_cube, metrics.VALUE_CUBE_SQL),
    "top_countries": (rankings.top_countries, rankings.TOP_COUNTRIES_SQL),
    "top_country_categories": (rankings.top_country_categories, rankings.TOP_COUNTRY_CATEGORIES_SQL),
    "top_importers": (rankings.top_importers, rankings.TOP_IMPORTERS_SQL),
    "top_products": (rankings.top_products, rankings.TOP_PRODUCTS_SQL),
    "top_customs_offices": (rankings.top_customs_offices, rankings.TOP_CUSTOMS_OFFICES_SQL),
    "top_states": (rankings.top_states, rankings.TOP_STATES_SQL),
    "top_suppliers": (rankings.top_suppliers, rankings.TOP_SUPPLIERS_SQL),
    "top_products_per_category": (rankings.top_products_per_category, rankings.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "market_concentration": (rankings.market_concentration, rankings.MARKET_CONCENTRATION_SQL),
    "value_share_by_dimension": (rankings.value_share_by_dimension, rankings.VALUE_SHARE_BY_DIMENSION_SQL),
    "monthly_trend_filled": (trends.monthly_trend_filled, trends.MONTHLY_TREND_FILLED_SQL),
    "annual_category_share": (trends.annual_category_share, trends.ANNUAL_CATEGORY_SHARE_SQL),
    "ytd_value": (trends.ytd_value, trends.YTD_VALUE_SQL),
    "monthly_change": (trends.monthly_change, trends.MONTHLY_CHANGE_SQL),
    "monthly_timeline": (trends.monthly_timeline, trends.MONTHLY_TIMELINE_SQL),
    "importer_yoy_growth": (trends.importer_yoy_growth, trends.IMPORTER_YOY_GROWTH_SQL),
    "country_yoy_growth": (trends.country_yoy_growth, trends.COUNTRY_YOY_GROWTH_SQL),
    "importer_rank_by_year": (trends.importer_rank_by_year, trends.IMPORTER_RANK_BY_YEAR_SQL),
    "new_importers_by_year": (trends.new_importers_by_year, trends.NEW_IMPORTERS_BY_YEAR_SQL),
    "importer_retention": (trends.importer_retention, trends.IMPORTER_RETENTION_SQL),
    "importer_hhi_by_year": (trends.importer_hhi_by_year, trends.IMPORTER_HHI_BY_YEAR_SQL),
    "normalize_product_text": (products.normalize_product_text, products.NORMALIZE_PRODUCT_TEXT_SQL),
    "classify_product": (products.classify_product, products.CLASSIFY_PRODUCT_SQL),
    "product_rule_hits": (products.product_rule_hits, products.PRODUCT_RULE_HITS_SQL),
    "unclassified_descriptions": (products.unclassified_descriptions, products.UNCLASSIFIED_DESCRIPTIONS_SQL),
    "unit_value_by_product": (products.unit_value_by_product, products.UNIT_VALUE_BY_PRODUCT_SQL),
    "unit_value_outliers": (products.unit_value_outliers, products.UNIT_VALUE_OUTLIERS_SQL),
    "similar_descriptions": (products.similar_descriptions, products.SIMILAR_DESCRIPTIONS_SQL),
    "change_explanation": (explain.change_explanation, explain.CHANGE_EXPLANATION_SQL),
    "importer_directory": (parties.importer_directory, parties.IMPORTER_DIRECTORY_SQL),
    "importer_supplier_pairs": (parties.importer_supplier_pairs, parties.IMPORTER_SUPPLIER_PAIRS_SQL),
    "importer_multi_address": (parties.importer_multi_address, parties.IMPORTER_MULTI_ADDRESS_SQL),
    "importer_name_clusters": (parties.importer_name_clusters, parties.IMPORTER_NAME_CLUSTERS_SQL),
    "office_origin_flows": (parties.office_origin_flows, parties.OFFICE_ORIGIN_FLOWS_SQL),
    "declaration_rollup": (parties.declaration_rollup, parties.DECLARATION_ROLLUP_SQL),
    "import_price_index": (prices.import_price_index, prices.IMPORT_PRICE_INDEX_SQL),
    "recovered_values": (prices.recovered_values, prices.RECOVERED_VALUES_SQL),
    "duplicate_lines_report": (quality.duplicate_lines_report, quality.DUPLICATE_LINES_REPORT_SQL),
    "load_profile": (quality.load_profile, quality.LOAD_PROFILE_SQL),
    "fx_consistency_report": (quality.fx_consistency_report, quality.FX_CONSISTENCY_REPORT_SQL),
    "tariff_coverage": (quality.tariff_coverage, quality.TARIFF_COVERAGE_SQL),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", sorted(LINE_JOBS))
def test_line_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = LINE_JOBS[name]
    assert_same_rows(job(lines(spark, folder)), con, sql)
