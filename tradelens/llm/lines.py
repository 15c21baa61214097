"""Line deduplication within one edit, by deletion neighbourhoods.

Two lines are copies when at most one character was replaced, added or removed.
Deleting a character from each brings such lines together: lines of equal
length meet when both lose the character at the differing place, and a longer
line meets a shorter one by losing its extra character. So lines emit their
deletion variants as hashed keys, equal keys join, an exact edit distance
confirms each link, and the earliest line stays.

A variant per character would multiply a whole corpus. One edit leaves all but
one of a line's segments intact, so lines first meet on the hash of all but one
segment, and only those that meet there emit variants, for deletions inside
that segment. No link is lost on the way.

Each key links its lines to its earliest one instead of pairing them. Lines
that differ at the same place are all within one edit of each other, and longer
lines are linked to the shorter one that they contain. That is enough to know
of every line whether an earlier copy exists. A line only goes if a copy of it stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelens.llm.common import read, staged

SEGMENTS = 4
EQUAL, SHORTER, LONGER = 0, 1, 2  # how a line takes part in a key
PRIMES = np.array([2147483647, 2147483629], np.uint64)
BASES = np.array([1000003, 998244353], np.uint64)


def _texts(documents: DataFrame) -> DataFrame:
    """The texts under a key that tells them apart, also with a repeated or null id."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("owner"),
                            F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"), "text")


def _lines(documents: DataFrame) -> DataFrame:
    """(place, line, h1, h2) of all lines with a word; places order them."""
    return _texts(documents).select("owner", "digest", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(
        F.col("line").rlike(r"\S")).select(
        F.struct("owner", "digest", "line_no").alias("place"), "line", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))


def _outlined(distinct: DataFrame) -> DataFrame:
    """(place, line, outline, extra, start, end): each line without each of its segments, hashed, in both roles it can play.

    As the shorter or equal line its segments follow its own length; as the
    longer one they follow the length without the character that the other lacks.
    """
    line, size, found = F.col("line"), F.col("size"), []
    for extra in (0, 1):
        for number in range(SEGMENTS):
            start, end = (F.expr(f"int((size - {extra}) * {k} div {SEGMENTS})") for k in (number, number + 1))
            key = F.xxhash64(size - extra, F.lit(number), line.substr(F.lit(1), start), line.substr(end + 1 + extra, size))
            found.append(F.struct(key.alias("outline"), F.lit(extra).alias("extra"), start.alias("start"), (end + extra).alias("end")))
    # The length is a column of its own, so that it is counted once a line.
    return distinct.select("place", "line", F.char_length("line").alias("size")).select("place", "line", F.explode(F.array(*found)).alias("o")).select(
        "place", "line", "o.*")


def deletions(text: str) -> np.ndarray:
    """A 62-bit polynomial hash of the text without each of its characters, then of the whole text."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    result = np.zeros(len(codes) + 1, np.uint64)
    for prime, base in zip(PRIMES, BASES):
        powers = np.ones(len(codes), np.uint64)
        filled = 1
        while filled < len(codes):  # doubles the known powers
            step = powers[filled - 1] * base % prime
            powers[filled:2 * filled] = powers[:min(filled, len(codes) - filled)] * step % prime
            filled *= 2
        terms = codes % prime * powers % prime
        sums = np.concatenate(([np.uint64(0)], np.cumsum(terms)))
        after = (sums[-1] - sums[1:]) % prime * np.uint64(pow(int(base), -1, int(prime))) % prime
        each = np.concatenate(((sums[:-1] + after) % prime, sums[-1:] % prime))
        result = (result << np.uint64(31)) ^ each
    return result


def _variants(met: DataFrame) -> DataFrame:
    """(place, role, key) of the deletion variants of segments that met."""
    def emit(batches):
        for batch in batches:
            places, outlines, extras, inners = (batch.column(i) for i in range(4))
            rows, roles, keys = [], [], []
            for row, (outline, extra, inner) in enumerate(zip(outlines.to_pylist(), extras.to_pylist(), inners.to_pylist())):
                hashes = deletions(inner) ^ np.uint64(outline * 0x9E3779B97F4A7C15 % (1 << 64))
                if extra:
                    found, role = hashes[:-1], np.full(len(hashes) - 1, LONGER, np.int32)
                else:
                    at = np.arange(1, len(hashes), dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
                    found, role = np.append(hashes[:-1] + at, hashes[-1]), np.full(len(hashes), EQUAL, np.int32)
                    role[-1] = SHORTER
                rows.append(np.full(len(found), row))
                roles.append(role)
                keys.append(found.view(np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays([places.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(roles)),
                                                  pa.array(np.concatenate(keys))], ["place", "role", "key"])

    inner = F.col("line").substr(F.col("start") + 1, F.col("end") - F.col("start"))
    return met.select("place", "outline", "extra", inner.alias("inner")).mapInArrow(
        emit, "place struct<owner:bigint,digest:bigint,line_no:int>, role int, key bigint")


def _after_a_copy(variants: DataFrame, among: DataFrame, texts: DataFrame) -> DataFrame:
    """Places of ``variants`` whose line has an earlier one within one edit in ``among``."""
    keys = staged(among.groupBy("key").agg(*[F.min(F.when(F.col("role") == role, F.col("place"))).alias(f"first_{role}") for role in (EQUAL, SHORTER, LONGER)]),
                  "line-keys")
    partner = F.when(F.col("role") == EQUAL, F.col(f"first_{EQUAL}")).when(
        F.col("role") == SHORTER, F.col(f"first_{LONGER}")).otherwise(F.col(f"first_{SHORTER}"))
    links = variants.join(keys, "key").select("place", partner.alias("earlier")).where("earlier < place").distinct()
    return staged(links.join(texts, "place").join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier").where(
        F.levenshtein("line", "other", 1) >= 0).select("place").distinct(), "near-lines")


def near_copies(distinct: DataFrame) -> DataFrame:
    """Places of the distinct lines (place, line) within one edit of an earlier line that stays.

    Lines are decided in rounds, earliest first: those without an earlier copy
    stay, their copies go, and the others are looked at again. There are as many rounds
    as there are lines that stay in the longest chain of copies.
    """
    shared = staged(_outlined(distinct).groupBy("outline").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "line-outlines")
    met = staged(_outlined(distinct).join(shared, "outline", "left_semi"), "lines-met")
    variants = staged(_variants(met), "line-variants")
    joined = staged(variants.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-variants")
    waiting, texts = staged(variants.join(joined, "key", "left_semi"), "lines-waiting"), staged(met.select("place", "line").distinct(), "line-texts")
    gone = distinct.select("place").where("false")
    while not (late := _after_a_copy(waiting, waiting, texts)).isEmpty():
        copies = _after_a_copy(waiting.join(late, "place", "left_semi"), waiting.join(late, "place", "left_anti"), texts)
        gone = gone.unionByName(copies)
        waiting = staged(waiting.join(late, "place", "left_semi").join(copies, "place", "left_anti"), "lines-waiting")
    return gone


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(owner, digest, repeated): per text the numbers of its lines, from 0, that have an earlier copy which stays.

    Texts come in the order of their ids. One edit makes a copy at every length,
    so of short lines such as "Part 1" and "Part 2" the first stays. Lines
    without a word stay, as they part paragraphs.
    """
    lines = _lines(documents)
    distinct = staged(lines.groupBy("h1", "h2").agg(F.min(F.struct("place", "line")).alias("first"), F.count(F.lit(1)).alias("n")).select(
        "h1", "h2", "n", "first.*"), "distinct-lines")
    copies = near_copies(distinct.select("place", "line")).withColumn("near", F.lit(True))
    known = staged(distinct.select("h1", "h2", "n", "place").join(copies, "place", "left").where(
        "n > 1 or near").select("h1", "h2", F.col("place").alias("first"), "near"), "repeated-lines")
    return lines.select("place", "h1", "h2").join(known, ["h1", "h2"]).where("near or place != first").select("place.*").groupBy(
        "owner", "digest").agg(F.sort_array(F.collect_set("line_no")).alias("repeated"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, repeated: pd.Series) -> pd.Series:
    def cut(value, gone):
        gone = set(gone)
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([None if t is None else cut(t, r) for t, r in zip(text, repeated)], dtype=object)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without lines that have an earlier copy, and without texts of which no word is left.

    Other rows stay as they are, null and empty texts included, and so do all columns.
    """
    found = repeated_lines(documents).selectExpr("owner line_owner", "digest line_digest", "repeated line_repeated")
    keyed = documents.withColumns({"line_owner": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)),
                                   "line_digest": F.xxhash64(F.coalesce("text", F.lit("")))})
    changed = F.col("line_repeated").isNotNull()
    return keyed.join(found, ["line_owner", "line_digest"], "left").withColumn("text", F.when(changed, _without(
        F.when(changed, F.col("text")), "line_repeated")).otherwise(F.col("text"))).where(~changed | F.col("text").rlike(r"\S")).select(
        documents.columns)


def line_report(documents: DataFrame) -> DataFrame:
    """Which lines of every row of ``documents`` repeat an earlier line within one edit.

    Returns ``doc_id``, ``n_lines``, ``n_repeated`` and ``repeated``, the numbers
    of the repeated lines from 0. A null text has no lines, an empty one has one.
    Rows that repeat an id and its text are one document and keep the same
    lines; a null id comes before all others. Other columns are ignored.
    """
    rows = _texts(documents).select("owner", "digest", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    return rows.join(repeated_lines(documents), ["owner", "digest"], "left").select(
        F.when(F.col("owner") != -1 << 63, F.col("owner")).alias("doc_id"), "n_lines",
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of every document."""
    return line_report(read(spark, data_dir, "documents"))
