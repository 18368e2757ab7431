"""Token ids in word-aligned binary form (Simple-8b) and back.

Each 64-bit word holds a 4-bit selector and 60 bits of payload: as many ids as
the selector says, all of one width.  An id wider than 60 bits takes an escape
word and then a word of its own.  Ids are coded in blocks of ``BLOCK`` ids;
a segment lists where its blocks begin, so that many blocks can be encoded and
decoded at a time with array operations.

A segment is a binary value: the header (magic, documents, blocks, ids), the
ids per document, the first word of each block, then the words, all as
little-endian 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.llm.tokens import encoded, tokenizer_file
from txrisk.session import checkpoint_root, ship_package

MAGIC = 0x3862_3073_6470_6D53
BLOCK = 1024
SEGMENT_IDS = 250_000

# Selector -> ids per word; each has 60 // count bits.  Selector 0 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([0, *(60 // COUNTS[1:])], np.int64)
ESCAPE = 0


def _bit_widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each unsigned 64-bit id needs, 1 at least; above 53 bits it may be one more."""
    return np.maximum(np.frexp(ids.astype(np.float64))[1], 1).astype(np.uint8)


def encode_ids(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Words and first word of each block, for unsigned 64-bit ids."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    starts = np.arange(0, n, block)
    ends = np.minimum(starts + block, n)
    # The selector that takes the most ids from each position on, blocks apart.
    widths = _bit_widths(ids)
    left = np.minimum(np.repeat(ends, ends - starts) - np.arange(n), COUNTS.max()).astype(np.uint8)
    selector = np.zeros(n, np.uint8)
    widest, reach = widths.copy(), 1  # widest id among the next ``reach`` ones
    for s in range(len(COUNTS) - 1, 0, -1):
        while reach < min(COUNTS[s], n):
            np.maximum(widest[:-reach], widths[reach:], out=widest[:-reach])
            reach += 1
        fits = (widest <= WIDTHS[s]) & (left >= COUNTS[s])
        if not fits.any():
            break
        selector[fits] = s
    step = np.where(selector == ESCAPE, 1, COUNTS[selector])
    # All blocks walk along together, one word at a time.
    at, alive, taken = starts.copy(), np.arange(len(starts)), []
    while len(alive):
        taken.append(np.stack([alive, at[alive]]))
        at[alive] += step[at[alive]]
        alive = alive[at[alive] < ends[alive]]
    first = np.sort(np.concatenate(taken, axis=1)[1])
    chosen = selector[first]
    escaped = chosen == ESCAPE
    place = np.cumsum(1 + escaped) - (1 + escaped)
    words = np.zeros(int((1 + escaped).sum()), np.uint64)
    words[place[escaped] + 1] = ids[first[escaped]]
    for s in np.unique(chosen[~escaped]):
        own = chosen == s
        value = np.full(int(own.sum()), s, np.uint64)
        for k in range(COUNTS[s]):
            value |= ids[first[own] + k] << np.uint64(4 + k * WIDTHS[s])
        words[place[own]] = value
    return words, place[np.searchsorted(first, starts)].astype(np.uint64)


def decode_ids(words: np.ndarray, blocks: np.ndarray, n: int, block: int = BLOCK) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` turned into ``words``, all blocks at a time."""
    out = np.zeros(n, np.uint64)
    at = blocks.astype(np.int64)
    ends = np.append(at[1:], len(words))
    selector = (words & np.uint64(15)).astype(np.int64)
    # A word after an escape is an id, whatever its low bits say.
    raw = np.zeros(len(words), bool)
    escapes = np.flatnonzero(selector == ESCAPE)
    if len(escapes):
        alive = np.arange(len(at))
        walk = at.copy()
        while len(alive):
            nearest = np.searchsorted(escapes, walk[alive])
            found = nearest < len(escapes)
            alive, nearest = alive[found], nearest[found]
            inside = escapes[nearest] < ends[alive]
            alive, nearest = alive[inside], nearest[inside]
            raw[escapes[nearest] + 1] = True
            walk[alive] = escapes[nearest] + 2
    head = ~raw
    count = np.where(selector == ESCAPE, 1, COUNTS[np.minimum(selector, len(COUNTS) - 1)]) * head
    first = np.cumsum(count) - count
    for s in np.unique(selector[head]):
        own = np.flatnonzero(head & (selector == s))
        if s == ESCAPE:
            out[first[own]] = words[own + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[first[own] + k] = (words[own] >> np.uint64(4 + k * WIDTHS[s])) & mask
    return out


def write_segment(documents: list[bytes]) -> bytes:
    """One segment from documents of packed 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), "<u4").astype(np.uint64)
    words, blocks = encode_ids(ids)
    head = np.array([MAGIC, len(documents), len(blocks), len(ids), *(len(d) // 4 for d in documents)], "<u8")
    return head.tobytes() + blocks.astype("<u8").tobytes() + words.astype("<u8").tobytes()


def read_segment(segment: bytes) -> list[bytes]:
    """The documents of a segment, as packed 32-bit ids."""
    data = np.frombuffer(segment, "<u8")
    magic, n_docs, n_blocks, n_ids = map(int, data[:4])
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    sizes, data = data[4:4 + n_docs].astype(np.int64), data[4 + n_docs:]
    ids = decode_ids(data[n_blocks:], data[:n_blocks], n_ids).astype("<u4").tobytes()
    ends = 4 * np.cumsum(sizes)
    return [ids[end - 4 * size:end] for size, end in zip(sizes.tolist(), ends.tolist())]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments from batches of ``key`` and packed ``ids``."""
    from pyspark import TaskContext

    part, before, keys, held, size = TaskContext.get().partitionId(), 0, [], [], 0

    def close() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"part": [part], "before": [before], "n_ids": [size // 4], "keys": [keys],
             "segment": [write_segment(held)]},
            schema=pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                              ("keys", pa.list_(pa.int64())), ("segment", pa.binary())]))

    for batch in batches:
        for k, own in zip(batch["key"].to_pylist(), batch["ids"]):
            own = own.as_py()
            keys.append(k)
            held.append(own)
            size += len(own)
            if size >= 4 * SEGMENT_IDS:
                yield close()
                before, keys, held, size = before + size // 4, [], [], 0
    if keys:
        yield close()


def _write(rows: DataFrame, segments: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], path: str) -> None:
    ship_package(rows.sparkSession)
    rows.mapInArrow(segments, "part int, before long, n_ids long, keys array<bigint>, segment binary").write.option(
        "compression", "uncompressed").parquet(path)


def write_token_files(tokens: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> None:
    """Write packed ids as segment files under ``path``, which must not exist.

    ``tokens`` must be sorted by ``key`` within partitions of disjoint, rising
    ranges.  Each row of the files holds one segment, the ids before it in its
    part and the keys of its documents.  Null ids count as no ids.
    """
    _write(tokens.select(F.col(key).cast("long").alias("key"), F.coalesce(ids, F.lit(b"")).alias("ids")), _segments, path)


def write_text_files(texts: DataFrame, tokenizer_path: str, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode texts and write their ids like ``write_token_files``, in one pass through Python.

    Null texts count as empty.
    """
    rows = texts.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    _write(rows, lambda batches: _segments(encoded(batches, tokenizer_path, ["key", "ids"])), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under ``path``: ``key``, ``start`` (ids of all documents before it) and ``ids``."""
    ship_package(spark)
    files = spark.read.parquet(path)
    # One row per part, so as many as the writing job had tasks.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("first"))
    located = files.join(F.broadcast(index), "part").select(
        "keys", (F.col("first") + F.col("before")).alias("first"), "segment")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = read_segment(batch["segment"][i].as_py())
                sizes = np.array([len(d) // 4 for d in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][i].values, pa.array(batch["first"][i].as_py() + np.cumsum(sizes) - sizes),
                     pa.array(found, pa.binary())], names=["key", "start", "ids"])

    return located.mapInArrow(documents, "key long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents in ascending doc_id order and read them back.

    Per document: the ids before it, its own number of ids and their checksum,
    all taken from the files.  Null texts count as empty.
    """
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    path = tables.new_folder(spark, "token-files")
    write_text_files(ordered, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
