"""Missing-value handling for delivered customs data.

Spreadsheet exports spell a missing cell in many ways. A text cell that equals
one of the tokens below exactly counts as missing, as does null; an amount that
is NaN counts as missing. Everything else is kept as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts read as "missing" by common spreadsheet loaders (exact, case-sensitive).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

TEXT_COLUMNS = (
    "tariff_code", "product_raw", "doc_no", "origin_country", "importer",
    "importer_state", "importer_city", "customs_office", "supplier_name",
)
AMOUNT_COLUMNS = ("fob_usd", "fob_mxn", "fx_rate", "quantity", "weight_kg")
KEY_COLUMNS = ("export_id", "row_no")
INT_COLUMNS = ("year_raw", "month")

# Column order of a customs line, as stored.
LINE_COLUMNS = (
    "export_id", "row_no", "year_raw", "month", "tariff_code", "product_raw",
    "fob_usd", "fob_mxn", "fx_rate", "quantity", "weight_kg", "doc_no",
    "origin_country", "importer", "importer_state", "importer_city",
    "customs_office", "supplier_name",
)
DATA_COLUMNS = LINE_COLUMNS[2:]


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


TOKENS_SQL = ", ".join(sql_string(t) for t in MISSING_TOKENS)


def present_text_sql(name: str) -> str:
    q = ident(name)
    return f"CASE WHEN NOT ({q} IN ({TOKENS_SQL})) THEN {q} END"


def present_amount_sql(name: str) -> str:
    q = ident(name)
    return f"CASE WHEN NOT isnan({q}) THEN {q} END"


# Expressions are built as SQL text where possible: one parser call instead of
# a remote call per literal keeps job construction on the driver cheap.

def present_text(c: Column | str) -> Column:
    """The text, or null when it is null or a missing-value token."""
    if isinstance(c, str):
        return F.expr(present_text_sql(c))
    return F.when(~c.isin(*MISSING_TOKENS), c)


def present_amount(c: Column | str) -> Column:
    """The number, or null when it is null or NaN."""
    if isinstance(c, str):
        return F.expr(present_amount_sql(c))
    return F.when(~F.isnan(c), c)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Same rows and column names, with tokens and NaN turned into nulls.

    A pure projection: Catalyst prunes the columns a later step does not use,
    so a job that needs three columns still reads three columns.
    """
    exprs = []
    for name in lines.columns:
        if name in TEXT_COLUMNS:
            exprs.append(f"{present_text_sql(name)} AS {ident(name)}")
        elif name in AMOUNT_COLUMNS:
            exprs.append(f"{present_amount_sql(name)} AS {ident(name)}")
        else:
            exprs.append(ident(name))
    return lines.selectExpr(*exprs)
