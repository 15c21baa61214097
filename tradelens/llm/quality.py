"""Quality rules whose thresholds follow the data of each language and source.

A fixed cutoff that suits one site's prose rejects another's tables. Here every
measure of a text is summarised per language and source in a quantile sketch.
Sketches merge: those of a language's sources add up to the language's own. The
fewer texts a source has, the more the language's quartiles count beside its own. A text fails a rule when
its measure lies far outside the middle half of its group. The thresholds are a
small table, one row per group, and are joined back to the texts' measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import SPACE, read, staged

SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

#: Measure, its value from a text's counts, and the least spread that counts: differences below it are ordinary.
#: Where the quartiles of a group agree, this times the reach is all that is allowed. It leaves room below the fifth of
#: repeated words that fails any text, and below the 0.04 lines a word that lines of five words can repeat within it.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.75),
    "symbols_per_word": ("n_symbols / n_words", 0.05),
    "repeated_line_share": ("n_dup_lines / n_words", 0.0075),
    "repeated_word_share": ("n_repeat_words / n_words", 0.03),
}


@dataclass(frozen=True)
class Rules:
    """``reach`` is how many spreads beyond the quartiles a measure may lie; the quartiles of a language weigh as much as ``backing`` texts of a source."""
    reach: float = 4.0
    backing: int = 10


def _repeated_words(windows: Column) -> tuple[Column, Column]:
    """Steps from window hashes to the positions of windows that occur twice or more, in order."""
    ordered = F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    s = F.col("ordered")
    twice = F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1).h == x.h, F.lit(False)) | F.coalesce(F.get(s, k + 1).h == x.h, F.lit(False)))
    return ordered, F.sort_array(F.transform(twice, lambda x: x.i))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts of every text: words, their characters, symbols, repeated lines and words in repeated 5-word windows.

    Words are separated by space, tab, LF, VT, FF and CR. A line counts as
    repeated if it has a word and equals an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.transform(F.array_remove(F.split("text", f"[{SPACE}]+"), ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = documents.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
        F.char_length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"))
    w = F.col("words")
    windows = F.when(F.size(w) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(
        *[F.get(w, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    kept = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    hashed = counted.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", F.size(w).cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"))
    ordered, places = _repeated_words(F.col("windows"))
    placed = hashed.select(*kept, ordered.alias("ordered")).select(*kept, places.alias("places"))
    p = F.col("places")
    covered = F.aggregate(F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
                          F.lit(0), lambda total, n: total + n)
    return placed.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def thresholds(measured: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(lang, source, and ``low_``/``high_`` of every measure), one row per language and source."""
    own = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    own = staged(own, "quality-sketches")
    merged = own.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    both = own.join(merged, own.lang.eqNullSafe(merged.lang)).drop(merged.lang)
    own_weight, columns = F.col("texts") / (F.col("texts") + rules.backing), []
    for m, (_, least) in MEASURES.items():
        low, high = (own_weight * F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
                     + (1 - own_weight) * F.kll_sketch_get_quantile_double(F.col(f"all_{m}"), F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(least)) * rules.reach
        columns += [(low - spread).alias(f"low_{m}"), (high + spread).alias(f"high_{m}")]
    return both.select("lang", "source", *columns)


def quality_verdicts(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Counts and verdict of every row of ``documents``.

    ``base_failed`` marks texts under 10 words and texts with over a fifth of
    their words in repeated windows. The others are ``kept`` unless a measure
    lies outside the thresholds of their language and source; only they shape
    the thresholds. Null texts count as empty; null languages and sources form
    groups of their own; repeated rows are judged alike.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = staged(text_measures(documents).withColumn("base_failed", base_failed), "quality-measures")
    measured = counted.withColumns({m: F.when(~F.col("base_failed"), F.expr(f"try_divide({e.replace(' / ', ', ')})"))
                                    for m, (e, _) in MEASURES.items()})
    limits = thresholds(measured.where(~F.col("base_failed")), rules).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    return measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        F.col("doc_id").cast("long"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read(spark, data_dir, "documents"))
