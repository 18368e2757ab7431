"""Best-fit packing of tokenized documents into fixed-length training sequences.

Best-fit decreasing: pieces go in order of falling length, each into the open
sequence with the least room that still holds it.  A segment tree over the
possible room sizes finds that sequence in logarithmic time.  Rows are dealt
at random into packing groups of a bounded size, so tasks need only the
lengths of one group; each group leaves at most a few sequences half empty,
which does not matter among the tens of thousands that it fills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.llm.tokens import tokenizer_file, with_token_ids
from txrisk.session import ship_package

CAPACITY = 2048
GROUP_PIECES = 150_000


class RoomTree:
    """Segment tree over room sizes; a leaf counts the open bins with that room."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)

    def add(self, room: int, n: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += n
            node >>= 1

    def tightest(self, need: int) -> int:
        """Smallest room of at least ``need`` that an open bin has, or -1."""
        counts, node = self.counts, need + self.width
        if counts[node]:
            return need
        while node > 1:
            if not node & 1 and counts[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if counts[2 * node] else 2 * node + 1
                return node - self.width
            node >>= 1
        return -1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length, by best-fit decreasing.

    Lengths must lie between 0 and ``capacity``; ties keep their order.
    """
    tree, open_bins = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room = tree.tightest(need)
        if room < 0:
            chosen, room = n_bins, capacity
            n_bins += 1
        else:
            chosen = open_bins[room].pop()
            tree.add(room, -1)
        bins[i], offsets[i] = chosen, capacity - room
        if room > need:
            open_bins[room - need].append(chosen)
            tree.add(room - need, 1)
    return bins, offsets


def cut_pieces(tokens: DataFrame, capacity: int = CAPACITY, ids: str = "ids") -> DataFrame:
    """One row per piece of at most ``capacity`` tokens.

    Adds ``piece`` (from 0), ``start`` (the row's tokens before the piece) and
    ``length``, and leaves the piece's own ids in ``ids``.  Rows without any
    token give one empty piece.
    """
    n_ids = F.length(ids) / 4
    pieces = tokens.select("*", F.explode(F.sequence(F.lit(0), F.greatest(
        F.lit(0), F.ceil(n_ids / capacity).cast("int") - 1))).alias("piece"))
    own = F.substring(F.col(ids), F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return pieces.withColumn(ids, own).withColumns({
        "start": F.col("piece").cast("long") * capacity, "length": (F.length(ids) / 4).cast("long")})


def place(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    ``pieces`` should be narrow (keys, lengths, digests) and written already,
    for it is read twice; groups of about ``group_pieces`` rows are packed in
    one task each.  Equal rows are placed apart from each other.
    """
    ship_package(pieces.sparkSession)
    groups = -(-pieces.count() // group_pieces) or 1
    group = tables.free_name(pieces, "packing_group")
    dealt = pieces.drop("sequence_id", "offset").withColumn(
        group, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = dealt.drop(group).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        out = rows.drop([group])
        return out.append_column("sequence_id", pa.array(bins * groups + key[0].as_py())).append_column(
            "offset", pa.array(offsets))

    return dealt.groupBy(group).applyInArrow(pack, schema.schema)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences from rows of doc_id and text: one row per piece, with its ids and its place.

    The ids of a sequence's pieces, by offset, make up the sequence.
    """
    pieces = tables.saved(cut_pieces(with_token_ids(docs.select("doc_id", "text"), tokenizer_path), capacity).withColumn(
        "piece_no", F.monotonically_increasing_id()))
    places = place(pieces.drop("ids"), capacity).select("piece_no", "sequence_id", "offset")
    return pieces.join(places, "piece_no").drop("piece_no")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens.

    Null texts count as empty and hold only the closing id.
    """
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    pieces = cut_pieces(with_token_ids(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir)))
    digests = tables.saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return place(digests)
