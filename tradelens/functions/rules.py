"""Ordered keyword rules that map a normalized description to a product label.

A rule fires when every word of ``all_of`` occurs in the text as a substring
and, when ``any_of`` is non-empty, at least one of its words does. Rules are
tried in order and the first that fires wins, so order is part of the meaning.
Rules compile to one CASE expression that runs inside generated JVM code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.missing import ident, sql_string

LABEL_LENGTH = 50
NO_RULE_LABEL = "SIN REGLA"


@dataclass(frozen=True)
class ProductRule:
    number: int
    label: str
    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()


# The built-in beverage rules in firing order: number, label, words that must all
# occur, and words of which at least one must occur.
DEFAULT_RULES = (
    ProductRule(1, "APERITIVO APEROL", all_of=("APEROL",)),
    ProductRule(2, "SANGRIA KIRKLAND", all_of=("SANGRIA KIRKLAND",)),
    ProductRule(3, "MIMOSA KIRKLAND", all_of=("MIMOSA KIRKLAND",)),
    ProductRule(4, "BEBIDA JINRO (SOJU)", all_of=("JINRO",)),
    ProductRule(5, "FERMENTADA DE MANZANA", all_of=("PREPARACION FERMENTADA", "MANZANA")),
    ProductRule(6, "BEBIDA BASE MALTA", all_of=("BEBIDA ALCOHOLICA NATURAL A BASE DE MALTA",)),
    ProductRule(7, "SANGRIA", all_of=("SANGRIA",)),
    ProductRule(8, "TEQUILA", all_of=("TEQUILA",)),
    ProductRule(9, "SAKE / VINO ARROZ", any_of=("SAKE", "VINO DE ARROZ")),
    ProductRule(10, "SIDRA", all_of=("SIDRA",)),
    ProductRule(11, "WHISKY CHIVAS REGAL", all_of=("CHIVAS",)),
    ProductRule(12, "BEBIDA STELLA ROSA", all_of=("STELLA ROSA",)),
    ProductRule(13, "FERMENTADA ESPUMOSA VERDI", all_of=("VERDI",)),
    ProductRule(14, "MOSCATO", all_of=("MOSCATO",)),
    ProductRule(15, "APERITIVO (OTROS)", all_of=("APERITIVO",)),
    ProductRule(16, "ALCOHOL ETILICO", all_of=("ALCOHOL ETILICO",)),
    ProductRule(17, "AGUARDIENTE", all_of=("AGUARDIENTE",)),
)


def rule_condition(text: Column, rule: ProductRule) -> Column:
    cond = F.lit(True)
    for word in rule.all_of:
        cond = cond & text.contains(word)
    if rule.any_of:
        any_cond = F.lit(False)
        for word in rule.any_of:
            any_cond = any_cond | text.contains(word)
        cond = cond & any_cond
    return cond


def rule_condition_sql(q: str, rule: ProductRule) -> str:
    parts = [f"contains({q}, {sql_string(w)})" for w in rule.all_of]
    if rule.any_of:
        parts.append("(" + " OR ".join(f"contains({q}, {sql_string(w)})" for w in rule.any_of) + ")")
    return " AND ".join(parts) if parts else "true"


def first_rule_sql(name: str, rules=DEFAULT_RULES, value: str = "number") -> str:
    q = ident(name)
    if not rules:
        return "CAST(NULL AS INT)" if value == "number" else "CAST(NULL AS STRING)"
    branches = " ".join(
        f"WHEN {rule_condition_sql(q, r)} THEN {r.number if value == 'number' else sql_string(r.label)}"
        for r in rules)
    return f"CASE {branches} END"


def first_rule(text: Column | str, rules=DEFAULT_RULES, value: str = "number") -> Column:
    """Number (or label, with value='label') of the first rule that fires; null if none.

    Pass a column name to get one compiled SQL expression.
    """
    if isinstance(text, str):
        return F.expr(first_rule_sql(text, rules, value))
    t = text
    expr = None
    for rule in rules:
        out = F.lit(rule.number) if value == "number" else F.lit(rule.label)
        cond = rule_condition(t, rule)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    if expr is None:
        return F.lit(None).cast("int" if value == "number" else "string")
    return expr


def classify(text: Column | str, rules=DEFAULT_RULES, width: int = LABEL_LENGTH) -> Column:
    """Label of the first rule that fires, else the first ``width`` characters of the text."""
    if isinstance(text, str):
        return F.expr(f"coalesce({first_rule_sql(text, rules, 'label')}, substring({ident(text)}, 1, {width}))")
    return F.coalesce(first_rule(text, rules, value="label"), F.substring(text, 1, width))
