"""Packing of texts into training sequences under several limits at once.

Each piece of text asks for tokens, one segment and some tokens that bear loss;
a sequence offers a limited amount of each. This is vector bin packing, solved
by the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011): the open sequence takes the piece that fits and whose demand
has the largest dot product with what is left, so that scarce capacity goes to
the pieces that need it.

Texts are cut at the sequence length. A piece of that length fills a sequence by
itself, so only the rests have to be matched, at most one of each text.
They are dealt to blocks by a hash and every block packs on its own; a block
costs at most a few sequences with padding.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged
from tradelens.llm.word_bpe import WordTokenizer

VOCABULARY = "word_bpe_49k.json"
CLOSING_ID = (1).to_bytes(4, "little")
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def fill_sequences(tokens: np.ndarray, loss_tokens: np.ndarray, limits: Limits = Limits()) -> tuple[np.ndarray, np.ndarray]:
    """(sequence number, offset) of each piece. No piece may exceed a limit by itself."""
    kinds, kind_of = np.unique(np.stack((tokens, loss_tokens), axis=1), axis=0, return_inverse=True)
    order = np.argsort(kind_of.ravel(), kind="stable")
    left = np.bincount(kind_of.ravel(), minlength=len(kinds))
    next_at = np.concatenate(([0], np.cumsum(left)[:-1])).astype(np.int64)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
    demand = np.column_stack((kinds, np.ones(len(kinds), np.int64)))[:, [0, 2, 1]].astype(np.float64)
    if len(demand) and (demand > capacity).any():
        raise ValueError("a piece exceeds the limits of a sequence")
    share = demand / capacity
    sequence, offset = np.empty(len(tokens), np.int64), np.empty(len(tokens), np.int64)
    number, room, placed = 0, capacity.copy(), 0
    while placed < len(tokens):
        fits = (left > 0) & (demand <= room).all(axis=1)
        gain = np.where(fits, share @ (room / capacity), -1.0)
        best = int(gain.argmax())
        if gain[best] < 0:
            number, room = number + 1, capacity.copy()
            continue
        # A kind that fits several times in a row is taken one by one: what is left decides anew.
        piece = order[next_at[best]]
        sequence[piece], offset[piece] = number, limits.tokens - int(room[0])
        next_at[best] += 1
        left[best] -= 1
        room -= demand[best]
        placed += 1
    return sequence, offset


def pack(pieces: DataFrame, limits: Limits = Limits(), blocks: int = 1) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length`` and ``loss_length``.

    ``blocks`` independent packings run in parallel; sequence ids differ between
    them. Offsets in a sequence follow each other without gaps from 0.
    """
    columns = [c for c in pieces.columns if c != "loss_length"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in columns)

    def assign(frame: pd.DataFrame) -> pd.DataFrame:
        # A fixed order makes a repeated task give the same sequences.
        frame = frame.sort_values(columns, kind="stable", ignore_index=True)
        sequence, offset = fill_sequences(frame["length"].to_numpy(), frame["loss_length"].to_numpy(), limits)
        return frame[columns].assign(sequence_id=(int(frame["block"].iloc[0]) << 32) + sequence, offset=offset)

    return pieces.withColumn("block", F.pmod(F.xxhash64(*columns), F.lit(blocks))).groupBy("block").applyInPandas(
        assign, f"{schema}, sequence_id bigint, offset bigint")


def token_pieces(documents: DataFrame, vocabulary: str, longest: int) -> DataFrame:
    """Each document's token ids, closed by id 1 and cut every ``longest`` ids, described by position and checksum."""
    with open(vocabulary, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    names = [field.split()[0] for field in PIECES.split(", ")]

    def cut(batches):
        tokenizer = WordTokenizer(content.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokenizer.encode(text or "") + CLOSING_ID
                for at in range(0, len(ids), 4 * longest):
                    part = ids[at:at + 4 * longest]
                    rows.append((doc_id, at // 4, len(part) // 4, crc32(part), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, vocabulary: str, limits: Limits = Limits(), rows_per_block: int = 40_000) -> DataFrame:
    """Pack every row of ``documents`` into sequences; one result row per piece.

    In plain documents every token bears loss. A null or empty text is the
    closing id alone. Repeated rows are packed as often as they occur; an empty
    table gives an empty result. ``vocabulary`` is a ``tokenizers`` file on the
    machine that starts the job.
    """
    longest = min(limits.tokens, limits.loss_tokens)
    # Stored, so that texts are encoded once and a repeated task numbers the full pieces alike.
    pieces = staged(token_pieces(documents, vocabulary, longest), "token-pieces")
    rests = pieces.where(F.col("length") < longest)
    blocks = max(1, -(-rests.count() // rows_per_block))
    full = pieces.where(F.col("length") == longest).withColumns(
        {"sequence_id": F.lit(1 << 62) + F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})  # above all blocks' ids
    return pack(rests.withColumn("loss_length", F.col("length")), limits, blocks).select(full.columns).unionByName(full)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))
