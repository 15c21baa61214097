"""Tariff-code classification: chapter heading category and product type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.missing import ident, sql_string

FERMENTED = "Fermentadas (22.06)"
DISTILLED = "Destilados (22.08)"
OTHER = "Otros"
CATEGORIES = (FERMENTED, DISTILLED, OTHER)

# Tariff heading prefix and the category it gives, tested in this order.
CATEGORY_PREFIXES = (("2206", FERMENTED), ("2208", DISTILLED))

# Exact eight-digit tariff codes and their product type; any other code is "Otros".
PRODUCT_TYPES = {
    "22060091": "Bebidas Fermentadas - Otras",
    "22060002": "Bebidas Fermentadas - Mezclas",
    "22060001": "Bebidas Refrescantes Base Limón",
    "22089003": "Tequila",
    "22089001": "Alcohol Etílico",
    "22089005": "Mezcal",
    "22089007": "Raicilla",
    "22089099": "Destilados - Los Demás",
}


def tariff_category_sql(name: str) -> str:
    q = ident(name)
    branches = " ".join(f"WHEN startswith({q}, {sql_string(p)}) THEN {sql_string(label)}"
                        for p, label in CATEGORY_PREFIXES)
    return f"CASE {branches} ELSE {sql_string(OTHER)} END"


def product_type_sql(name: str, types: dict[str, str] | None = None) -> str:
    table = PRODUCT_TYPES if types is None else types
    pairs = ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in table.items())
    return f"coalesce(try_element_at(map({pairs}), {ident(name)}), {sql_string(OTHER)})"


def tariff_category(code: Column | str) -> Column:
    """Category from the code text as stored; missing or other codes give 'Otros'."""
    if isinstance(code, str):
        return F.expr(tariff_category_sql(code))
    c = code
    expr = None
    for prefix, label in CATEGORY_PREFIXES:
        cond = c.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER)


def product_type(code: Column | str, types: dict[str, str] | None = None) -> Column:
    """Exact lookup of the code text in the product-type table, else 'Otros'."""
    if isinstance(code, str):
        return F.expr(product_type_sql(code, types))
    c = code
    table = PRODUCT_TYPES if types is None else types
    pairs = [F.lit(x) for kv in table.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(OTHER))
