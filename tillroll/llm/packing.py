"""Packing tokenized documents into training sequences of a fixed length, best two fit.

A sequence is filled greedily with the longest piece that still fits. Then its
shortest piece gives way to the two unpacked pieces that fill the widened gap
most tightly, if they fill it better. Pieces are spread over blocks by a hash of
their row number and each block is packed apart, so a block's rows are all one task
holds and at most one or two sequences per block stay poorly filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import cut_lineage
from tillroll.llm.tokens import shared_encoder, texts_of

SEQUENCE_LENGTH = 2048
BLOCK_PIECES = 20_000


def _cut_pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer)
    step = 4 * capacity
    for batch in batches:
        for part, texts in texts_of(batch, "text"):
            ids, rows, starts = [], [], []
            for row, payload in enumerate(encoder.encode(texts)):
                for at in range(0, len(payload), step):
                    ids.append(payload[at : at + step])
                    rows.append(row)
                    starts.append(at // 4)
            start = np.array(starts, "i8")
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())),
                    "piece": pa.array((start // capacity).astype("i4")),
                    "start": pa.array(start),
                    "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
            )


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of every text, with an end id after each, in pieces of at most ``capacity``.

    Only longer documents are cut. A null or empty text gives one piece holding
    the end id alone; repeated rows give repeated pieces.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit); other columns of ``docs`` are left behind.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(partial(_cut_pieces, tokenizer=tokenizer, capacity=capacity), schema)


class _Lengths:
    """The unpacked pieces by length; bit ``n`` of ``have`` tells that one of length ``n`` is left."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]
        for row in range(len(lengths) - 1, -1, -1):
            self.rows[lengths[row]].append(row)
        self.have = sum(1 << n for n, rows in enumerate(self.rows) if rows)
        self.mirrored = sum(1 << (capacity - n) for n, rows in enumerate(self.rows) if rows)

    def longest(self, room: int) -> int:
        """The greatest length up to ``room`` that is left, or -1."""
        return (self.have & ((2 << room) - 1)).bit_length() - 1

    def take(self, length: int) -> int:
        rows = self.rows[length]
        row = rows.pop()
        if not rows:
            self.have ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        return row

    def put_back(self, length: int, row: int) -> None:
        self.rows[length].append(row)
        self.have |= 1 << length
        self.mirrored |= 1 << (self.capacity - length)

    def tightest_pair(self, room: int, least: int) -> tuple[int, int] | None:
        """Two lengths left whose sum is greatest, over ``least`` and up to ``room``."""
        for total in range(room, least, -1):
            first = self.have & (self.mirrored >> (self.capacity - total))
            if total % 2 == 0 and first >> (total // 2) & 1 and len(self.rows[total // 2]) < 2:
                first ^= 1 << (total // 2)
            if first:
                longer = first.bit_length() - 1
                return longer, total - longer
        return None


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length (1 to ``capacity``) its sequence, counted from 0, and its offset there."""
    left = _Lengths(lengths, capacity)
    sequence, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    number = 0
    while left.have:
        members, room = [], capacity
        while room and (n := left.longest(room)) > 0:
            members.append((n, left.take(n)))
            room -= n
        if room and left.have:
            shortest = members[-1][0]
            if pair := left.tightest_pair(room + shortest, shortest):
                out = members.pop()
                members += [(n, left.take(n)) for n in pair]
                left.put_back(*out)
        at = 0
        for n, row in members:
            sequence[row], offset[row] = number, at
            at += n
        number += 1
    return sequence, offset


def _pack_block(key: tuple, rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "piece", "length"], ignore_index=True)
    sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
    return rows.drop(columns="_block").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length of 1 to ``capacity``, and more) with sequence_id and offset.

    The pieces of a sequence follow each other from offset 0 without gaps. The
    number of blocks follows the number of pieces, about ``block_pieces`` each;
    equal rows may share a sequence. An empty table gives an empty one.
    """
    kept = cut_lineage(pieces)
    blocks = max(1, -(-kept.count() // block_pieces))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    keyed = kept.withColumn("_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    return keyed.groupBy("_block").applyInPandas(lambda key, rows: _pack_block(key, rows, capacity), schema)



def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The texts of ``docs`` as pieces of training sequences, with their token ids.

    All pieces of a sequence_id, put together by offset, are one sequence of at most
    ``capacity`` ids. The ids stay where they were written while lengths alone are packed.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity).withColumn("_piece", F.monotonically_increasing_id()))
    placed = pack_pieces(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
