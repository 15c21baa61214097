"""Credential scan that links the parts of multipart credentials.

Some strings give themselves away: an assigned password, an access key
identifier, a long run of hex digits. Others are weak candidates: an account
name, a bare random-looking string or an address are harmless alone and a leak
together. Weak candidates are reported only when the parts that complete them
lie in the same scope, a stretch of text around each.

Texts are scanned with SQL functions and only the places found are kept. The
scope is measured from the end of one part to the start of the next, so a long
part does not hide its neighbour. Per role, the furthest end of the parts before
a weak candidate and the next start after it decide whether any part is near
enough, so crowded texts produce no pairs.

All positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged

IDENTIFIER, SECRET, ENDPOINT = 1, 2, 4

#: Kind, role, pattern (its last group is the value), fewest characters of the value. Order breaks ties.
BASE_KINDS = [
    ("assign", SECRET,
     r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", 16),
    ("hex", SECRET, r"([0-9a-f]{32,})", 32),
]
WEAK_KINDS = [
    ("account", IDENTIFIER,
     r"""\b(?i:client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 3),
    ("random", SECRET, r"((?<![A-Za-z0-9+/])(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))", 40),
    ("endpoint", ENDPOINT, r"((?:https?|ftp|jdbc:[a-z]+|postgresql|mysql|mongodb|redis|amqp)://[^\s\"'<>]+)", 8),
]
KINDS = BASE_KINDS + WEAK_KINDS
#: Roles that must lie in the scope of a weak candidate of each role.
COMPLEMENT = {IDENTIFIER: SECRET, SECRET: IDENTIFIER, ENDPOINT: IDENTIFIER | SECRET}
MASK = "[secret]"


def _places(text: Column, kind: int) -> Column:
    """Matches of one kind, leftmost and not overlapping: characters before, in the match and in its value."""
    pattern = KINDS[kind][2]
    # Each step takes the text up to and with the next match, or all the rest: one pass over the text.
    step = F.lit(f"(?s)(.*?)(?:({pattern})|\\z)")

    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, step, F.lit(group)), F.char_length)

    return F.when(text.rlike(pattern), F.arrays_zip(
        lengths(1).alias("gap"), lengths(2).alias("size"), lengths(3).alias("value")))


def _scan(documents: DataFrame) -> DataFrame:
    """(doc_id, owner, digest, places) per row; owner and digest tell texts apart, also under a repeated or null id."""
    text = F.coalesce("text", F.lit(""))
    places = F.array(*[F.struct(F.lit(kind).alias("kind"), _places(F.col("text"), kind).alias("found"))
                       for kind in range(len(KINDS))])
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(-1 << 63)).alias("owner"), F.xxhash64("text").alias("digest"),
        F.filter(places, lambda p: p.found.isNotNull()).alias("places"))


def _parts(scanned: DataFrame) -> DataFrame:
    """One row per candidate part with its place in the text."""
    steps = scanned.where(F.size("places") > 0).dropDuplicates(["owner", "digest"]).select(
        "owner", "digest", F.explode("places").alias("p")).select(
        "owner", "digest", "p.kind", F.posexplode("p.found").alias("step", "f"))
    end = F.sum(F.col("f.gap") + F.col("f.size")).over(Window.partitionBy("owner", "digest", "kind").orderBy("step"))
    shortest = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("kind") + 1)
    role = F.element_at(F.array(*[F.lit(k[1]) for k in KINDS]), F.col("kind") + 1)
    return steps.withColumn("end", end).where((F.col("f.size") > 0) & (F.col("f.value") >= shortest)).select(
        "owner", "digest", "kind", role.alias("role"), (F.col("end") - F.col("f.size")).alias("start"), "end")


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """Weak candidates with at most ``reach`` characters between them and each complementary part."""
    text = Window.partitionBy("owner", "digest")
    # Both frames include the parts that start at the same place.
    before = text.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = F.lit(0)
    for role in (IDENTIFIER, SECRET):
        last_end = F.max(F.when(F.col("role") == role, F.col("end"))).over(before)
        next_start = F.min(F.when(F.col("role") == role, F.col("start"))).over(after)
        near += F.when((last_end >= F.col("start") - reach) | (next_start <= F.col("end") + reach), role).otherwise(0)
    needed = F.element_at(F.create_map(*[F.lit(x) for pair in COMPLEMENT.items() for x in pair]), F.col("role"))
    return parts.withColumn("near", near).where(
        (F.col("kind") >= len(BASE_KINDS)) & (F.col("near").bitwiseAND(needed) == needed)).drop("near")


def find_credentials(documents: DataFrame, reach: int = 200) -> tuple[DataFrame, DataFrame]:
    """(rows, spans): every row of ``documents`` with its key, and per key the reported places.

    ``spans`` holds arrays of (start, kind, end, covered), ordered by start and
    kind; ``covered`` is how far earlier spans of the text reach.
    """
    scanned = staged(_scan(documents), "credential-places")
    parts = staged(_parts(scanned), "credential-parts")
    reported = parts.where(F.col("kind") < len(BASE_KINDS)).unionByName(_linked(parts, reach))
    before = Window.partitionBy("owner", "digest").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = reported.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0))).groupBy("owner", "digest").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "covered"))).alias("spans"))
    return scanned.select("doc_id", "owner", "digest"), spans


def _text_of(spans: Column) -> Column:
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def _of_kind(kind: int):
    return lambda span: span.kind == kind


def credential_spans(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Credentials found in every row of ``documents``.

    Returns ``doc_id``, the number of base findings per kind (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` over the base findings written as
    ``kind:start:end`` and joined by commas, and ``spans``, all findings written
    likewise. Null and empty texts hold none. Repeated rows are scanned alike
    and all returned; null ids stay null; other columns are ignored.
    """
    rows, spans = find_credentials(documents, reach)
    found = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint,covered:bigint>>"))
    counts = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{KINDS[k][0]}") for k in range(len(BASE_KINDS))]
    return rows.join(spans, ["owner", "digest"], "left").withColumn("spans", found).select(
        "doc_id", *counts, F.sha2(_text_of(F.filter("spans", lambda s: s.kind < len(BASE_KINDS))), 256).alias("base_sha256"),
        _text_of(F.col("spans")).alias("spans"))


def masked(documents: DataFrame, reach: int = 200) -> DataFrame:
    """``documents`` with every reported place replaced by a mark; all rows and columns stay."""
    _, spans = find_credentials(documents, reach)
    text, last = F.col("text"), F.array_max(F.transform("found_spans", lambda s: s.end))
    pieces = F.transform("found_spans", lambda s: F.when(s.start >= s.covered, F.concat(
        text.substr((s.covered + 1).cast("int"), (s.start - s.covered).cast("int")), F.lit(MASK))).otherwise(""))
    hidden = F.when(F.col("found_spans").isNull(), text).otherwise(
        F.concat(F.array_join(pieces, ""), text.substr((last + 1).cast("int"), F.char_length(text))))
    keyed = documents.withColumns({"found_owner": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)),
                                   "found_digest": F.xxhash64(F.coalesce("text", F.lit("")))})
    return keyed.join(spans.selectExpr("owner found_owner", "digest found_digest", "spans found_spans"),
                      ["found_owner", "found_digest"], "left").withColumn("text", hidden).select(documents.columns)


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return credential_spans(read(spark, data_dir, "documents"))
