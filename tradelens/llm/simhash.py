"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles. Fingerprints that differ in few bits link their documents, and
documents linked directly or through others form a group.

Links are found without comparing all pairs. Covering LSH (Pagh, "Locality-
sensitive Hashing without False Negatives", 2016) gives bit ``i`` a non-zero
vector ``m(i)`` of ``radius + 1`` bits; table ``v`` keeps the bits where the
inner product of ``v`` and ``m(i)`` is odd. For any ``radius`` positions some
``v`` is orthogonal to all their vectors, so every pair within the radius
agrees on the kept bits of some table: no link is missed.

Inside a bucket of a table, two fingerprints within the radius meet at a value
half way between them. Each emits the values reachable by flipping up to
``radius / 2`` of the bits that its table leaves free, and equal values link.
Work is linear in the size of a bucket, however many near copies share it, and
a meeting proves the distance, so no candidate pair needs checking.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged
from tradelens.operators.components import component_labels, undirected

BITS = 64


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Bitwise majority of the XXH64 hashes (seed 42) of the text's word shingles, repeats included.

    A-Z are lower-cased; words are separated by space, tab, LF, VT, FF and CR.
    With fewer words than a shingle the whole sequence is hashed; without words
    the fingerprint is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    counts, total, block = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1), 1 << 16
    for first in range(0, total, block):
        last = min(total, first + block)
        hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(
            starts[first:last], ends[min(shingle_words, len(words)) - 1 + first:])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row; ``fp`` holds the fingerprint's bits as a signed integer."""
    def compute(batches):
        for batch in batches:
            found = np.array([fingerprint(text or "", shingle_words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fp bigint")


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps; any two values within ``radius`` agree on some table's bits."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if (v & (bit % vectors + 1)).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, most: int) -> list[int]:
    free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [_signed(sum(chosen)) for n in range(most + 1) for chosen in combinations(free, n)]


def fingerprint_links(fps: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (a < b) that connect all distinct ``fp`` values within ``radius`` bits, directly or through others."""
    if radius % 2:
        raise ValueError("radius must be even: two fingerprints meet half way")
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("kept"))
                       for t, mask in enumerate(masks)])
    entries = fps.select("fp", F.explode(tables).alias("e")).select("fp", "e.table", "e.kept")
    shared = staged(entries.groupBy("table", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                    "fingerprint-buckets")
    flips = reduce(lambda rest, t: F.when(F.col("table") == t, F.array(*map(F.lit, _flips(masks[t], radius // 2)))).otherwise(rest),
                   range(len(masks)), F.array().cast("array<bigint>"))
    meetings = entries.join(shared, ["table", "kept"], "left_semi").select("fp", F.explode(flips).alias("flip")).select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("met"), "fp").distinct()
    # A value is met by few fingerprints: those within radius / 2 bits of it.
    return undirected(meetings.groupBy("met").agg(F.min("fp").alias("u"), F.collect_list("fp").alias("all")).where(
        F.size("all") > 1).select("u", F.explode("all").alias("v")))


def _fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fp, component_id) for every fingerprint; the latter is the least ``doc_id`` of its group."""
    values = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(values.select("fp"), radius))
    grouped = values.join(labels, values.fp == labels.node, "left").select(
        "fp", "least", F.coalesce("label", "fp").alias("label"))
    named = staged(grouped.groupBy("label").agg(F.min("least").alias("component_id")), "group-names")
    return staged(grouped.join(named, "label").select("fp", "component_id", "label"), "fingerprint-groups")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of every row of ``documents``.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the least ``doc_id`` among the documents reachable over links of ``radius``
    or fewer differing bits. Null and wordless texts have fingerprint zero and
    link like any other. Repeated rows stay and share their group; a row
    without id is in a group but never names one. An empty table gives an empty result.
    """
    prints = staged(fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), shingle_words), "fingerprints")
    return prints.join(_fingerprint_groups(prints, radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each near-duplicate group of ``documents``, with all its columns.

    The one with the least ``doc_id`` stays; rows without id come last. If that id has
    several texts in the group, one of them stays, and one row of repeated rows.
    """
    keys = {"copy_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "copy_text": F.xxhash64(F.coalesce("text", F.lit("")))}
    keyed = documents.withColumns(keys)
    # A fingerprint follows from its text, so the digest of the text finds the document again.
    prints = staged(fingerprints(documents.select(F.struct(*[c.alias(n) for n, c in keys.items()]).alias("doc_id"), "text"), shingle_words), "fingerprints")
    groups = _fingerprint_groups(prints, radius).select("fp", "label")
    copies = staged(prints.groupBy("fp", "doc_id").agg(F.count(F.lit(1)).alias("rows")).join(groups, "fp"), "copies")
    first = staged(copies.groupBy("label").agg(F.min("doc_id").alias("first")), "first-copies")
    # Most documents are neither copied nor repeated, so the joins are with the others.
    others = staged(copies.join(first, "label").where("doc_id != first or rows > 1").select("doc_id.*", F.expr("doc_id = first").alias("stays")), "other-copies")
    repeated = keyed.join(others.where("stays").drop("stays"), list(keys), "left_semi").dropDuplicates(list(keys))
    return keyed.join(others, list(keys), "left_anti").unionByName(repeated).select(documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(read(spark, data_dir, "documents"))
