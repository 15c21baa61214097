"""One identity for a company whose name is written in several ways, typing errors included.

Names are compared by their letters, without case, full stops, commas and white
space. Two of them can be the same company if one letter was replaced, dropped, added
or swapped with its neighbour. Names find each other by keys that such a pair has in
common: the name without the letter at one place, or with two neighbours in
alphabetical order. At most one name per letter of the alphabet has the same key, so no
key gathers a large group.

One letter can also tell two companies apart. Digits never count as typing
errors, nor do short names, nor two words that are both in use: NORTE and CORTE each
occur in many names, a mistyped word in few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.missing import present_text
from tradelens.functions.text import WHITESPACE_CLASS
from tradelens.operators.components import component_labels
from tradelens.operators.parties import name_key
from tradelens.session import stored

SHORTEST = 9  # letters that the longer of two names has at least
WORD_LENGTH, WORD_NAMES, WORD_SHARE = 4, 3, 20  # see _in_use

# Keys of a name ``s``, under which it meets those that differ from it by one letter.
_CHANGED = """flatten(transform(filter(sequence(1, length(s)), i -> NOT substr(s, i, 1) RLIKE '[0-9]'), i -> array(
    xxhash64('replaced', i, left(s, i - 1), substr(s, i + 1)),
    xxhash64('swapped', i, left(s, i - 1), array_join(array_sort(split(substr(s, i, 2), '')), ''), substr(s, i + 2)))))"""
_SHORTENED = "transform(filter(sequence(1, length(s)), i -> NOT substr(s, i, 1) RLIKE '[0-9]'), i -> xxhash64('whole', left(s, i - 1) || substr(s, i + 1)))"


def one_letter_pairs(names: DataFrame) -> DataFrame:
    """(a, b): all pairs of the distinct texts ``s`` that differ by one letter replaced, dropped, added or swapped."""
    named = names.where("length(s) > 0")
    left = named.select(F.col("s").alias("a"), F.explode(F.array_distinct(F.expr(f"concat({_CHANGED}, {_SHORTENED})"))).alias("key"))
    right = named.select(F.col("s").alias("b"), F.explode(F.array_distinct(F.expr(f"concat({_CHANGED}, array(xxhash64('whole', s)))"))).alias("key"))
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("a", "b")]
    # Two names of one length meet in both directions; one is enough.
    return left.join(right, "key").where((F.length("a") > F.length("b")) | (F.length("a") == F.length("b")) & (F.col("a") < F.col("b"))).where(
        digits[0] == digits[1]).select("a", "b").distinct()


def _in_use(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs whose names differ by one word, where both words are in use: each in several names, neither rare beside the other."""
    words = keys.select("s", F.array_distinct(F.split("name_key", " ")).alias("words"))
    one = pairs
    for side in ("a", "b"):
        one = one.join(words.select(F.col("s").alias(side), F.col("words").alias(f"words_{side}")), side)
    differing = [F.array_except(f"words_{x}", f"words_{y}") for x, y in ("ab", "ba")]
    one = one.select("a", "b", *[d.alias(f"only_{side}") for side, d in zip("ab", differing)]).where(
        "size(only_a) = 1 and size(only_b) = 1").select("a", "b", F.get("only_a", F.lit(0)).alias("word_a"), F.get("only_b", F.lit(0)).alias("word_b")).where(
        f"least(length(word_a), length(word_b)) >= {WORD_LENGTH}")
    counts = stored(words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(f"n >= {WORD_NAMES}"), "name-words")
    for side in ("a", "b"):
        one = one.join(counts.select(F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}")), f"word_{side}")
    return one.where(f"least(n_a, n_b) * {WORD_SHARE} > greatest(n_a, n_b)").select("a", "b")


def identities(names: DataFrame) -> DataFrame:
    """(importer, identity) for distinct texts ``importer`` with their numbers of ``rows``.

    The identity is the company's text with most rows, the first in order of equal ones.
    """
    key = name_key(F.col("importer"))
    texts = stored(names.select("importer", "rows", key.alias("name_key"), F.regexp_replace(key, WHITESPACE_CLASS, "").alias("s")), "importer-names")
    keys = texts.groupBy("s").agg(F.min("name_key").alias("name_key"))
    pairs = stored(one_letter_pairs(keys.select("s")).where(f"length(a) >= {SHORTEST}"), "similar-names")
    linked = pairs.join(_in_use(pairs, keys), ["a", "b"], "left_anti").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    labels = component_labels(linked).withColumnRenamed("node", "s")
    labelled = stored(texts.join(labels, "s", "left").select("importer", "rows", F.coalesce("label", "s").alias("company")), "companies")
    main = labelled.groupBy("company").agg(F.min(F.struct(-F.col("rows"), "importer")).importer.alias("identity"))
    return labelled.join(stored(main, "main-names"), "company").select("importer", "identity")


def importer_names(lines: DataFrame) -> DataFrame:
    """The distinct importer texts with their numbers of rows."""
    return lines.select(present_text("importer").alias("importer")).where("importer is not null").groupBy("importer").agg(F.count(F.lit(1)).alias("rows"))


def importer_identities(lines: DataFrame) -> DataFrame:
    """Every importer text with the text that stands for its company."""
    return identities(importer_names(lines))


def with_typing_errors(names: DataFrame, seed: int = 1) -> DataFrame:
    """(name_key, rows, original) with one letter wrong in half of the rows of every tenth name.

    Only names with 12 characters and two rows or more are altered. The kind of error, its place and
    the new letter follow from a hash of the name. ``original`` is null for names left as they are.
    """
    drawn = {name: F.pmod(F.xxhash64(F.lit(seed), F.lit(name), "name_key"), F.lit(size)) for name, size in (("chosen", 10), ("kind", 4), ("place", 1 << 20), ("letter", 25))}
    keys = names.groupBy(name_key(F.col("importer")).alias("name_key")).agg(F.sum("rows").alias("rows"))
    letters = F.expr("filter(sequence(1, length(name_key)), i -> substr(name_key, i, 1) RLIKE '[A-Z]')")
    chosen = keys.withColumns({**drawn, "letters": letters}).where("chosen = 0 and rows >= 2 and length(name_key) >= 12 and size(letters) > 0").withColumn(
        "i", F.expr("letters[int(place % size(letters))]"))
    # The new letter is one of the 25 others.
    altered = F.expr("""left(name_key, i - 1) || CASE kind
        WHEN 0 THEN char(65 + (ascii(substr(name_key, i, 1)) - 65 + 1 + letter) % 26) || substr(name_key, i + 1)
        WHEN 1 THEN substr(name_key, i + 1)
        WHEN 2 THEN substr(name_key, i, 1) || substr(name_key, i)
        ELSE substr(name_key, i + 1, 1) || substr(name_key, i, 1) || substr(name_key, i + 2) END""")
    wrong = stored(chosen.select(name_key(altered).alias("altered"), "name_key", F.floor(F.col("rows") / 2).alias("half")).where("altered != name_key"), "typing-errors")
    kept = keys.join(wrong.select("name_key", "half"), "name_key", "left").select(
        "name_key", (F.col("rows") - F.coalesce("half", F.lit(0))).alias("rows"), F.lit(None).cast("string").alias("original"))
    return kept.unionByName(wrong.select(F.col("altered").alias("name_key"), F.col("half").alias("rows"), F.col("name_key").alias("original")))


def identity_quality(names: DataFrame, seed: int = 1) -> DataFrame:
    """How well made-up typing errors are found: one row (altered, recall, precision).

    ``recall`` is the share of altered names that share their original's identity,
    ``precision`` the share of those pairs among all pairs of names that share one.
    """
    planted = stored(with_typing_errors(names, seed), "planted-names")
    found = stored(identities(planted.groupBy(F.col("name_key").alias("importer")).agg(F.sum("rows").alias("rows"))), "planted-identities")
    errors = planted.where("original is not null").select("name_key", "original")
    own, other = (found.select(F.col("importer").alias(name), F.col("identity").alias(f"{name}_identity")) for name in ("name_key", "original"))
    hits = errors.join(own, "name_key").join(other, "original").agg(
        F.count(F.lit(1)).alias("altered"), F.count_if(F.col("name_key_identity") == F.col("original_identity")).alias("hits"))
    pairs = found.groupBy("identity").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.expr("n * (n - 1) div 2")).alias("pairs"))
    return hits.select("altered", (F.col("hits") / F.nullif("altered", F.lit(0))).alias("recall"),
                       (F.col("hits") / F.nullif(pairs.scalar(), F.lit(0))).alias("precision"))
