"""Stored tables of a data folder, one Parquet dataset per table.

Known tables are read with their declared schema, so opening a table costs a
file listing only, with no footer reads to infer the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES = "customs_lines"
SECONDARY_LINES = "secondary_lines"
EXPORTS = "exports"
WORKBOOKS = "workbooks"
TARIFF_SCHEDULE = "tariff_schedule"
PRODUCT_RULES = "product_rules"

LINE_SCHEMA = (
    "export_id bigint, row_no int, year_raw int, month int, tariff_code string, product_raw string, "
    "fob_usd double, fob_mxn double, fx_rate double, quantity double, weight_kg double, doc_no string, "
    "origin_country string, importer string, importer_state string, importer_city string, "
    "customs_office string, supplier_name string"
)

SCHEMAS = {
    LINES: LINE_SCHEMA,
    SECONDARY_LINES: LINE_SCHEMA,
    EXPORTS: ("export_id bigint, file_name string, role string, headings string, period_from date, "
              "period_to date, exported_at timestamp, loaded boolean, note string"),
    WORKBOOKS: "export_id bigint, file_name string, content binary",
    TARIFF_SCHEDULE: ("tariff_code string, heading string, description string, unit string, "
                      "valid_from date, valid_to date"),
    PRODUCT_RULES: "rule_set string, rule_no int, label string, all_of array<string>, any_of array<string>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filter pushdown reach the Parquet scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)
