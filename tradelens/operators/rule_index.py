"""Keyword rules of any number, found through an index of fragments.

A rule can only fire on a text that contains its words. So each rule is filed under
a fragment of one of them, the one that fewest rules share; a rule that asks for any
of several words is filed under each. A text looks up its own fragments, meets the
few rules filed there and checks them in full. The work grows with the texts
and the rules that nearly fire, not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import stored

#: Lengths of fragments. A word is filed under its beginning, as long as one of these allows.
LENGTHS = (1, 2, 3, 4, 6, 8, 12)


def _fragment(word: str) -> str:
    return f"substring({word}, 1, array_max(filter(array{LENGTHS}, f -> f <= char_length({word}))))"


def _fires(text: Column) -> Column:
    return F.forall("all_of", lambda w: F.contains(text, w)) & ((F.size("any_of") == 0) | F.exists("any_of", lambda w: F.contains(text, w)))


def filed_rules(rules: DataFrame) -> DataFrame:
    """``rules`` that name words, by ``fragment``."""
    words = rules.selectExpr("*", "explode(if(size(all_of) > 0, all_of, any_of)) word").selectExpr("rule_no", f"{_fragment('word')} fragment")
    shared = words.groupBy("fragment").agg(F.count(F.lit(1)).alias("n"))
    options = words.join(shared, "fragment").groupBy(F.col("rule_no").alias("of")).agg(
        F.min(F.struct("n", "fragment")).alias("rarest"), F.collect_set("fragment").alias("each"))
    return rules.join(options, F.col("rule_no") == F.col("of")).select(
        *rules.columns, F.explode(F.when(F.size("all_of") > 0, F.array("rarest.fragment")).otherwise(F.col("each"))).alias("fragment"))


def first_rules(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """``text``, ``rule_no`` and ``label`` of the first rule that fires on each of the distinct ``texts``; null if none does.

    ``rules`` has ``rule_no``, ``label``, ``all_of`` and ``any_of``. Repeated rules
    count once, and a rule without words fires on every text.
    """
    # An empty word occurs in every text.
    known = stored(rules.dropDuplicates(["rule_no"]).selectExpr(
        "rule_no", "label", "filter(coalesce(all_of, array()), w -> w != '') all_of",
        "if(array_contains(any_of, ''), array(), coalesce(any_of, array())) any_of"), "rules")
    filed = stored(filed_rules(known), "filed-rules")
    used = [row[0] for row in filed.select(F.char_length("fragment")).distinct().collect()]  # at most as many as LENGTHS
    always = known.where((F.size("all_of") == 0) & (F.size("any_of") == 0)).agg(F.min(F.struct("rule_no", "label"))).scalar()
    pieces = ", ".join(f"if(char_length(text) >= {n}, transform(sequence(1, char_length(text) - {n} + 1), i -> substring(text, i, {n})), array())"
                       for n in sorted(used)) or "cast(array() as array<string>)"
    met = texts.selectExpr("text", f"explode(array_distinct(concat({pieces}))) fragment").join(filed, "fragment").where(_fires(F.col("text")))
    fired = met.groupBy(F.col("text").alias("on")).agg(F.min(F.struct("rule_no", "label")).alias("rule"))
    return texts.select("text").join(fired, F.col("text") == F.col("on"), "left").withColumn("rule", F.least("rule", always)).select(
        "text", F.col("rule.rule_no").cast("int").alias("rule_no"), "rule.label")
