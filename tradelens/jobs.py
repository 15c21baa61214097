"""Ready-to-run jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds one Parquet dataset per table (``customs_lines.parquet``,
``exports.parquet``, ...). Each job reads only the tables it needs, and
column pruning means only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import approx, deliveries, enrich, explain, identities, metrics, models, network
from tradelens.operators import parties, prices, products, quality, rankings, schedule, shifts, trends
from tradelens.plans import bundle, dashboard, publish, refresh, revisions, upsert
from tradelens.session import scratch_path, stored
from tradelens.sources import xlsx
from tradelens.streaming import jobs as streams
from tradelens.streaming.sources import parquet_stream
from tradelens.sources.tables import LINES, SCHEMAS, table_path
from tradelens.sources.tables import EXPORTS, PRODUCT_RULES, SECONDARY_LINES, TARIFF_SCHEDULE, WORKBOOKS, read_table
from tradelens.sources.tables import lines as _lines


def conform_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines: missing-value tokens and NaN as null, amounts as DECIMAL(18,4)."""
    return enrich.conform_lines(_lines(spark, data_dir))


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with full year, period key, tariff category, product type and product label added."""
    return enrich.enrich_lines(_lines(spark, data_dir))


def fact_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published fact table: every line under the sixteen published column names, stored split by year.

    Written as a new version under ``out_dir`` (default: a new shared folder), which replaces the one before whole.
    """
    facts = enrich.fact_table(_lines(spark, data_dir))
    version = enrich.write_fact_table(facts, out_dir or scratch_path(spark, "facts"))
    return spark.read.schema(facts.schema).parquet(version).select(facts.columns)


def fact_explorer(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """Fact rows matching a set of equality filters (drill-down), with filters pushed to the scan."""
    return enrich.fact_explorer(_lines(spark, data_dir), filters)


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total import value and total number of lines."""
    return metrics.grand_totals(_lines(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import value of fermented (22.06) and distilled (22.08) goods."""
    return metrics.category_totals(_lines(spark, data_dir))


def distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct origin countries and importers."""
    return metrics.distinct_parties(_lines(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-field headline record: totals, distinct parties, period covered, category values and shares."""
    return metrics.kpi_summary(_lines(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, operations and weight per year, month and category."""
    return metrics.monthly_trend(_lines(spark, data_dir))


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, operations and exact distinct countries and importers per year and category."""
    return metrics.annual_summary(_lines(spark, data_dir))


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import value per year."""
    return metrics.annual_totals(_lines(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of total value against the previous year present."""
    return metrics.yoy_growth(_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 origin countries by value."""
    return rankings.top_countries(_lines(spark, data_dir))


def top_country_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 (country, category) pairs by value."""
    return rankings.top_country_categories(_lines(spark, data_dir))


def top_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 importer addresses by value, with distinct origin countries."""
    return rankings.top_importers(_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 normalized products with their category by value."""
    return rankings.top_products(_lines(spark, data_dir))


def top_customs_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 customs offices of entry by value."""
    return rankings.top_customs_offices(_lines(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 importer states by value."""
    return rankings.top_states(_lines(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 foreign suppliers by value, with importers served and origin countries."""
    return rankings.top_suppliers(_lines(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 products within each tariff category."""
    return rankings.top_products_per_category(_lines(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of total value held by the top three importers."""
    return rankings.market_concentration(_lines(spark, data_dir))


def value_share_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total value by origin country, customs office and importer state."""
    return rankings.value_share_by_dimension(_lines(spark, data_dir))


def monthly_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value and operations per category on a gap-free calendar."""
    return trends.monthly_trend_filled(_lines(spark, data_dir))


def annual_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its year's value."""
    return trends.annual_category_share(_lines(spark, data_dir))


def ytd_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value with its running year-to-date total."""
    return trends.ytd_value(_lines(spark, data_dir))


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of value per category."""
    return trends.monthly_change(_lines(spark, data_dir))


def monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month with total value and a value column per category."""
    return trends.monthly_timeline(_lines(spark, data_dir))


def importer_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth per importer against the calendar year before."""
    return trends.importer_yoy_growth(_lines(spark, data_dir))


def country_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth per origin country against the calendar year before."""
    return trends.country_yoy_growth(_lines(spark, data_dir))


def importer_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank and share of every importer within each year."""
    return trends.importer_rank_by_year(_lines(spark, data_dir))


def new_importers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importers per year, those appearing for the first time, and the value they brought."""
    return trends.new_importers_by_year(_lines(spark, data_dir))


def importer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's importers active again the next year."""
    return trends.importer_retention(_lines(spark, data_dir))


def importer_hhi_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl-Hirschman index of importer shares and top-three share per year."""
    return trends.importer_hhi_by_year(_lines(spark, data_dir))


def value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and operations for every subset of (year, category, country), with subtotals."""
    return metrics.value_cube(_lines(spark, data_dir))


def normalize_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw description with its normalized text and line count."""
    return products.normalize_product_text(_lines(spark, data_dir))


def classify_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct description with the rule that fires and its product label."""
    return products.classify_product(_lines(spark, data_dir))


def product_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and value caught by each product rule, idle rules included."""
    return products.product_rule_hits(_lines(spark, data_dir))


def unclassified_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions no rule catches, with lines, value and raw variants."""
    return products.unclassified_descriptions(_lines(spark, data_dir))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of descriptions that no rule catches and that share at least four fifths of their words."""
    return products.similar_descriptions(_lines(spark, data_dir))


def unit_value_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per litre per product and year."""
    return products.unit_value_by_product(_lines(spark, data_dir))


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines priced more than five MADs from their product's exact median price per litre."""
    return products.unit_value_outliers(_lines(spark, data_dir))


def importer_supplier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, operations and activity years of every importer-supplier pair."""
    return parties.importer_supplier_pairs(_lines(spark, data_dir))


def importer_multi_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importers declared at more than one address, with their main one."""
    return parties.importer_multi_address(_lines(spark, data_dir))


def importer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of importer names grouped under a normalized key."""
    return parties.importer_name_clusters(_lines(spark, data_dir))


def office_origin_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value by customs office and origin country, with the country's share of the office."""
    return parties.office_origin_flows(_lines(spark, data_dir))


def declaration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per declaration, with its weight counted once."""
    return parties.declaration_rollup(_lines(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows loaded more than once, with their number of copies."""
    return quality.duplicate_lines_report(_lines(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct tariff codes and first and last month per loaded export."""
    return quality.load_profile(_lines(spark, data_dir))


def fx_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export, lines whose peso value disagrees with dollars times the rate."""
    return quality.fx_consistency_report(_lines(spark, data_dir))


def tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and value per stored tariff code, with category, type, share and rank."""
    return quality.tariff_coverage(_lines(spark, data_dir))


def tariff_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet row with the tariff schedule's entry that was in force in its month."""
    return schedule.tariff_in_force(_lines(spark, data_dir), read_table(spark, data_dir, TARIFF_SCHEDULE))


def importer_directory(spark: SparkSession, data_dir: str, search: str = "mar") -> DataFrame:
    """Importer addresses whose name contains a search text, with their figures."""
    return parties.importer_directory(_lines(spark, data_dir), search)


def classify_with_rule_table(spark: SparkSession, data_dir: str, rule_set: str = "bebidas_v2") -> DataFrame:
    """Distinct descriptions labelled by a rule set read from the rule table."""
    return products.classify_with_rule_table(
        _lines(spark, data_dir), read_table(spark, data_dir, PRODUCT_RULES), rule_set)


def rule_set_impact(spark: SparkSession, data_dir: str, old_set: str = "bebidas_v2", new_set: str = "revision_2025") -> DataFrame:
    """Lines and value that would move from one product label to another under a new rule set."""
    return products.rule_set_impact(_lines(spark, data_dir), read_table(spark, data_dir, PRODUCT_RULES), old_set, new_set)


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines declared for a month before their export file's claimed period."""
    return quality.late_lines_report(_lines(spark, data_dir), read_table(spark, data_dir, EXPORTS))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality defect counts per loaded export."""
    return quality.line_quality_report(_lines(spark, data_dir), read_table(spark, data_dir, EXPORTS))


def unknown_tariff_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes missing from the tariff schedule or used outside their validity."""
    return quality.unknown_tariff_codes(_lines(spark, data_dir), read_table(spark, data_dir, TARIFF_SCHEDULE))


def export_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary-export rows that no primary row accounts for."""
    return quality.export_overlap_report(read_table(spark, data_dir, SECONDARY_LINES), _lines(spark, data_dir))


def _decoded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return xlsx.decode_workbooks(read_table(spark, data_dir, WORKBOOKS))


def workbook_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of each pending workbook: archive, data sheet, headers and data rows."""
    return xlsx.workbook_check(_decoded_workbooks(spark, data_dir))


def workbook_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of each pending workbook's numeric columns that hold a number, nothing, or no readable number."""
    return xlsx.workbook_number_check(_decoded_workbooks(spark, data_dir))


def workbook_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every accepted workbook's data sheet.

    Stores them in ``<out_dir>/lines`` and the refused workbooks with their
    reason in ``<out_dir>/refused`` (default: a new shared folder).
    """
    out = out_dir or scratch_path(spark, "workbooks")
    decoded = _decoded_workbooks(spark, data_dir)
    decoded.write.parquet(f"{out}/decoded")
    decoded = spark.read.schema(decoded.schema).parquet(f"{out}/decoded")
    xlsx.quarantine(decoded).write.json(f"{out}/refused")
    rows = xlsx.workbook_rows(decoded)
    rows.write.parquet(f"{out}/lines")
    return spark.read.schema(rows.schema).parquet(f"{out}/lines")


def declaration_report_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh from pending primary workbooks; publishes under ``out_dir`` (default: a new shared folder)."""
    out = out_dir or scratch_path(spark, "report")
    facts, _, _ = refresh.declaration_report_refresh(
        read_table(spark, data_dir, WORKBOOKS), read_table(spark, data_dir, EXPORTS), out)
    return facts


def publish_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eleven report layers written as JSON datasets, with a manifest of records."""
    out = out_dir or scratch_path(spark, "publication")
    return publish.publish_layers(_lines(spark, data_dir), out)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report layers as one distributed (layer, position, record) document."""
    return bundle.report_bundle(_lines(spark, data_dir))


def export_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current lines after later primary exports replace the months they re-deliver.

    Merges the exports that the store (default: a new shared folder) does not hold yet.
    """
    return upsert.export_upsert(_lines(spark, data_dir), read_table(spark, data_dir, EXPORTS),
                                store_dir or scratch_path(spark, "export-store"))


def dashboard_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current lines after the monthly update, which merges new exports and workbooks and republishes the dashboard.

    The dashboard's stores lie under ``out_dir`` (default: a new shared folder).
    """
    return dashboard.dashboard_update(_lines(spark, data_dir), read_table(spark, data_dir, EXPORTS), read_table(spark, data_dir, WORKBOOKS),
                                      out_dir or scratch_path(spark, "dashboard"))


def publication_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each primary export changed in the annual summary, from merging them one by one into the published layers.

    The sums behind the layers and the publications lie under ``out_dir`` (default: a new shared folder).
    """
    return revisions.publication_revisions(_lines(spark, data_dir), read_table(spark, data_dir, EXPORTS), read_table(spark, data_dir, WORKBOOKS),
                                           out_dir or scratch_path(spark, "revisions"))


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value per month that is counted twice, through repeated sheet rows or re-delivered months."""
    return deliveries.double_count_audit(_lines(spark, data_dir), read_table(spark, data_dir, EXPORTS))


def redelivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declarations whose lines or value a later primary export changed."""
    return deliveries.redelivery_corrections(_lines(spark, data_dir), read_table(spark, data_dir, EXPORTS))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's change in value by product, split into price, volume and range."""
    return trends.growth_drivers(_lines(spark, data_dir))


def change_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of country, office, category and importer that hold two percent or more of a year's change."""
    return explain.change_explanation(_lines(spark, data_dir))


def declaration_weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly import weight with each declaration's weight counted once."""
    return trends.declaration_weight_trend(_lines(spark, data_dir))


def importer_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each state's value held by its importers, largest first."""
    return parties.importer_share_by_state(_lines(spark, data_dir))


def importer_identities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every importer text with the text that stands for its company, typing errors included.

    Stores them in ``<out_dir>/identities``, and in ``<out_dir>/quality`` the share of made-up
    typing errors found and of right links (default: a new shared folder).
    """
    out = out_dir or scratch_path(spark, "importer-identities")
    names = stored(identities.importer_names(_lines(spark, data_dir)), "importer-rows")
    identities.identity_quality(names).write.json(f"{out}/quality")
    found = identities.identities(names)
    found.write.parquet(f"{out}/identities")
    return spark.read.schema(found.schema).parquet(f"{out}/identities")


def monthly_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the monthly value of a country and category moved to a lastingly different level."""
    return shifts.monthly_level_shifts(_lines(spark, data_dir))


def import_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per category that a changing mix of products does not move."""
    return prices.import_price_index(_lines(spark, data_dir))


def recovered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing dollar values, recovered from pesos and the exchange rate known at the time."""
    return prices.recovered_values(_lines(spark, data_dir))


def supplier_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose supplier usually ships from another country."""
    return parties.supplier_country_mismatch(_lines(spark, data_dir))


def tariff_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed tariff codes with the scheduled codes they stand for."""
    return quality.tariff_code_repair(_lines(spark, data_dir), read_table(spark, data_dir, TARIFF_SCHEDULE))


def approx_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct countries and importers per year (HyperLogLog++)."""
    return approx.approx_distinct_parties(_lines(spark, data_dir))


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile price per litre per product."""
    return approx.approx_unit_value_quantiles(_lines(spark, data_dir))


def approx_top_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importers holding at least one percent of total value."""
    return approx.approx_top_importers(_lines(spark, data_dir))


def trade_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of importers and suppliers that trade directly or through others."""
    return network.trade_network_components(_lines(spark, data_dir))


def product_category_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fermented-or-distilled prediction from the description text, for every described line.

    Stores the predictions in ``<out_dir>/predictions`` and the accuracy on
    held-out and training texts in ``<out_dir>/accuracy`` (default: a new shared folder).
    """
    out = out_dir or scratch_path(spark, "category-model")
    predictions, accuracy = models.product_category_model(_lines(spark, data_dir))
    accuracy.write.json(f"{out}/accuracy")
    predictions.write.parquet(f"{out}/predictions")
    return spark.read.schema(predictions.schema).parquet(f"{out}/predictions")


def product_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested product labels for descriptions no rule catches, learned from rule-labelled text."""
    return models.product_label_model(_lines(spark, data_dir))


def monthly_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month value forecast per category from the monthly history."""
    return models.monthly_value_forecast(_lines(spark, data_dir))


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, table_path(data_dir, LINES), schema=SCHEMAS[LINES])


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monthly trend over the stored lines until caught up; return its snapshot."""
    root = scratch_path(spark, "stream-monthly-trend")
    streams.start_monthly_trend(_line_stream(spark, data_dir), f"{root}/store", f"{root}/checkpoint")
    return streams.read_monthly_trend(spark, f"{root}/store")


def stream_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline record kept current by a streaming job, with exact distinct counts."""
    root = scratch_path(spark, "stream-kpi")
    streams.start_kpi_summary(_line_stream(spark, data_dir), f"{root}/store", f"{root}/checkpoint")
    return streams.read_kpi_summary(spark, f"{root}/store")


def stream_late_line_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One streaming alert per late sheet row."""
    root = scratch_path(spark, "stream-late-alerts")
    streams.start_late_line_alerts(_line_stream(spark, data_dir), read_table(spark, data_dir, EXPORTS),
                                   f"{root}/alerts", f"{root}/checkpoint")
    return streams.read_late_line_alerts(spark, f"{root}/alerts")


def stream_overdue_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One streaming alert per month whose primary export did not arrive within 60 days."""
    root = scratch_path(spark, "stream-overdue")
    exports = parquet_stream(spark, table_path(data_dir, EXPORTS), schema=SCHEMAS[EXPORTS])
    streams.start_overdue_exports(exports, f"{root}/store", f"{root}/checkpoint")
    return streams.read_overdue_exports(spark, f"{root}/store")


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of arriving workbooks, each file counted once."""
    root = scratch_path(spark, "stream-workbooks")
    wb = parquet_stream(spark, table_path(data_dir, WORKBOOKS), schema=SCHEMAS[WORKBOOKS])
    streams.start_workbook_ingest(wb, f"{root}/store", f"{root}/checkpoint")
    return streams.read_ingested_lines(spark, f"{root}/store")
