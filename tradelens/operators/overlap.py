"""Pairs of texts that share most of their words, found exactly without comparing all pairs.

Similarity is the number of words in both texts over the number in either. For
two given sizes it fixes how many words must be shared, and so how many each text
can lack. With the words of every text in one order, rarest first, the first word
that two similar texts share must then be among the first few of both, and the
second one among one more. So texts meet on their rare words. On a frequent word
too many would meet: there a second word must agree as well, and the sizes must
allow the similarity.

What meets are small rows of numbers. Each has a bit pattern in which every word
of its text flips one bit: two texts differ in at least as many words as their
patterns do in bits, which rules out most chance meetings. Only the pairs left are
compared word by word.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import stored

#: A word is a run of letters and digits.
NO_WORD = r"[^\p{L}\p{Nd}]+"
#: Texts meet on a single word if at most so many have it.
RARE = 100


def words(text: Column | str) -> Column:
    """The distinct words of a text."""
    return F.array_distinct(F.array_remove(F.split(text, NO_WORD), ""))


def _ranked(texts: DataFrame) -> DataFrame:
    """(id, text, words, n, rare, bits): words as numbers, those of fewest texts first; ``rare`` of the ``n`` words are rare."""
    each = texts.select("text", F.explode(words("text")).alias("word"))
    counts = each.groupBy(F.col("word").alias("of")).agg(F.count(F.lit(1)).alias("texts"))
    ranks = stored(counts.orderBy("texts", "of").select("of", (F.col("texts") <= RARE).alias("is_rare"), F.monotonically_increasing_id().alias("rank")), "word-ranks")
    ranked = each.join(ranks, F.col("word") == F.col("of")).groupBy("text").agg(
        F.sort_array(F.collect_list("rank")).alias("words"), F.count(F.lit(1)).cast("int").alias("n"), F.count_if("is_rare").cast("int").alias("rare"))
    bits = F.expr("aggregate(words, 0L, (b, x) -> b ^ shiftleft(1L, int(x % 64)))")
    return stored(ranked.select(F.monotonically_increasing_id().alias("id"), "*", bits.alias("bits")), "ranked-words")


def _meetings(least: Fraction, shorter: bool, rare: str = "0") -> str:
    """SQL for the keys under which a text meets longer (``shorter``) or shorter ones, or those of its own size.

    ``w`` holds its ``n`` words, the ``rare`` ones first, and last one that all texts have, so that texts of one word
    form a pair too. On frequent words, texts meet by bands of sizes, which are wider for long texts.
    """
    p, q = least.numerator, least.denominator
    low, high = ("n", f"int(n * {q} div {p})") if shorter else (f"int((n * {p} + {q - 1}) div {q})", "n")
    band = "({0} - {0} % shiftleft(1, greatest(length(bin({0})) - 4, 0)))".format
    sizes = f"{band('n')}, m" if shorter else f"m, {band('n')}"
    # The first shared word is among so many, if the other text has m words or more.
    first = f"(n + 1 - int(((n + greatest(m, {low})) * {p} + {p + q - 1}) div {p + q}))"
    return f"""concat(
        flatten(transform(array({low}), m -> transform(slice(w, 1, least({rare}, {first})), x -> xxhash64(x)))),
        flatten(transform(array_distinct(transform(sequence({low}, {high}), m -> {band('m')})), m -> flatten(
            transform(slice(w, {rare} + 1, greatest({first} - {rare}, 0)), (x, i) ->
                transform(slice(w, {rare} + i + 2, {first} - {rare} - i), y -> xxhash64({sizes}, x, y)))))))"""


def similar_pairs(texts: DataFrame, least: str = "0.8") -> DataFrame:
    """(text_a, text_b, similarity) of all pairs of distinct texts with a similarity of ``least`` or more.

    ``texts`` has a column ``text`` without repeats. ``text_a`` comes first in
    code-point order. Null texts and texts without words form no pair.
    """
    ratio = Fraction(least)
    if not 0 < ratio <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    p, q = ratio.numerator, ratio.denominator
    ranked = _ranked(texts)
    padded = ranked.withColumn("w", F.concat("words", F.array(F.lit(-1).cast("long"))))
    short, long = (padded.select(F.explode(F.expr(_meetings(ratio, shorter, "rare"))).alias("key"), *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "bits")])
                   for side, shorter in (("a", True), ("b", False)))
    # A pair of equal size meets in both roles; one of them is enough.
    once = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("id_a") < F.col("id_b")))
    either, apart = F.col("n_a") + F.col("n_b"), F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    # A text has many keys, so neither side is a small table, though what it comes from may be.
    met = short.hint("merge").join(long, "key").where(once & ((either - apart) * (p + q) >= either * 2 * p)).select("id_a", "id_b").distinct()
    for side in ("a", "b"):
        met = met.join(ranked.select(*[F.col(c).alias(f"{c}_{side}") for c in ("id", "text", "words")]), f"id_{side}")
    shared, either = F.size(F.array_intersect("words_a", "words_b")), F.size("words_a") + F.size("words_b")
    found = met.withColumn("shared", shared).where(F.col("shared") * (p + q) >= either * p)
    return found.select(F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"),
                        (F.col("shared") / (either - F.col("shared"))).alias("similarity"))
