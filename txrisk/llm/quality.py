"""Quality rules whose thresholds follow each language and source.

Fixed rules fail texts that are very short or repeat themselves.  For the rest,
counts of logarithmic value bands form quantile sketches: they are exact to a
fixed relative error, merge by addition and do not depend on how rows are
dealt out.  A document is kept when its figures lie within fences around the
quartiles of its language and source; a source with few documents leans on its
language.  One repetition makes up a large share of a short text, so the fences
for repetitions leave room for one in every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.llm.words import BLANKS, WORD, Words, slices
from txrisk.session import ship_package

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"

ERROR = 0.01
SMALLEST = 1e-3
FENCE = 3.0
PRIOR_DOCUMENTS = 50

# Figure -> the least spread between quartiles that its fences assume.
SPREADS = {"word_length": 0.4, "symbols": 0.03, "repeated": 0.05, "repeated_lines": 0.1}

# Words of a phrase that any text may say twice.
PHRASE = 6

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_ALL_COUNTS = (*COUNTS, "n_repeated_line_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, words that lie in a window of ``size`` words found at least twice in it."""
    windows, first = words.windows(size)
    key = windows ^ (words.text[first].astype(np.uint64) * np.uint64(0xD6E8_FEB8_6659_FD93))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words.text), bool)
    for k in range(size):
        covered[first[again] + k] = True
    return np.bincount(words.text[covered], minlength=words.texts)


def line_counts(text: str) -> tuple[int, int, int]:
    """Lines that hold a word, how many of them equal an earlier one, and the words of the longest such line."""
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    again = len(lines) - len(set(lines))
    longest = max(len(re.findall(WORD, x)) for x, n in Counter(lines).items() if n > 1) if again else 0
    return len(lines), again, longest


def with_counts(df: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace the text by its counts (``COUNTS`` and ``n_repeated_line_words``); a null text counts as empty.

    Other columns stay; those named like a count are replaced.  With
    ``keep_text`` the text stays as it is.
    """
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c not in _ALL_COUNTS and (keep_text or c != text)]
    read = tables.free_name(df, "read_text")
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(text), F.lit("")).alias(read))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, len(keep)):
                texts = batch.column(len(keep))
                words = Words(texts)
                lines = np.array([line_counts(x) for x in texts.to_pylist()], np.int64)
                found = [words.count, words.sums(words.inside & ((words.data & 0xC0) != 0x80)),
                         words.sums(_IS_SYMBOL[words.data]), lines[:, 1], repeated_words(words), lines[:, 0], lines[:, 2]]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(keep)], *(pa.array(x.astype(np.int64)) for x in found)], names=[*keep, *_ALL_COUNTS])

    return rows.mapInArrow(count, rows.drop(read).withColumns({c: F.lit(0).cast("long") for c in _ALL_COUNTS}).schema)


def _failed() -> F.Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _figures() -> dict[str, F.Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
            "repeated": F.col("n_repeat_words") / words,
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}


def _one_repetition() -> dict[str, F.Column]:
    """What one repeated line or phrase adds to the figures of its text."""
    return {"repeated": 2 * F.greatest("n_repeated_line_words", F.lit(PHRASE)) / F.greatest("n_words", F.lit(1)),
            "repeated_lines": 1 / F.greatest("n_lines", F.lit(1))}


def _quartiles(sketch: DataFrame, *keys: str) -> DataFrame:
    """Quartiles and number of values per key and figure from counts per band."""
    own = Window.partitionBy(*keys, "figure")
    ranked = sketch.groupBy(*keys, "figure", "band").agg(F.sum("n").alias("n")).select(
        *keys, "figure", "band", F.sum("n").over(own).alias("total"), F.sum("n").over(own.orderBy("band")).alias("up_to"))
    value = lambda band: F.when(band > 0, SMALLEST * F.pow(F.lit((1 + ERROR) / (1 - ERROR)), band - 0.5)).otherwise(0.0)
    at = lambda share: value(F.min(F.when(F.col("up_to") >= share * F.col("total"), F.col("band"))))
    return ranked.groupBy(*keys, "figure").agg(
        F.first("total").alias("total"), at(0.25).alias("low"), at(0.75).alias("high"))


def fences(counts: DataFrame) -> DataFrame:
    """Lowest and highest figures to keep, one row per ``lang`` and ``source``."""
    band = lambda x: F.when(x > SMALLEST, F.ceil(F.log(x / SMALLEST) / float(np.log((1 + ERROR) / (1 - ERROR))))).otherwise(0)
    values = counts.where(~_failed()).select("lang", "source", F.explode(F.array(*[
        F.struct(F.lit(name).alias("figure"), band(x).cast("int").alias("band")) for name, x in _figures().items()])).alias("v"))
    sketch = tables.saved(values.groupBy("lang", "source", "v.figure", "v.band").agg(F.count("*").alias("n")))
    own, whole = _quartiles(sketch, "lang", "source"), _quartiles(sketch, "lang")
    whole = whole.select(F.col("lang").alias("lang_"), F.col("figure").alias("figure_"),
                         F.col("low").alias("low_"), F.col("high").alias("high_"))
    share = F.col("total") / (F.col("total") + PRIOR_DOCUMENTS)
    lean = lambda a: share * F.col(a) + (1 - share) * F.col(a + "_")
    spread = F.element_at(F.create_map(*[F.lit(x) for item in SPREADS.items() for x in item]), F.col("figure"))
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("lang_")) & (F.col("figure") == F.col("figure_"))).select(
        "lang", "source", "figure", lean("low").alias("low"), lean("high").alias("high"), spread.alias("spread"))
    width = FENCE * F.greatest(F.col("high") - F.col("low"), F.col("spread"))
    pick = lambda name, x: F.max(F.when(F.col("figure") == name, x))
    return tables.saved(both.groupBy(F.col("lang").alias("lang_"), F.col("source").alias("source_")).agg(*[
        F.struct(pick(name, F.col("low") - width).alias("low"), pick(name, F.col("high") + width).alias("high")).alias(f"{name}_")
        for name in SPREADS]))


def judge(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with counts."""
    inside, room = F.lit(True), _one_repetition()
    for name, x in _figures().items():
        inside &= x.between(F.col(f"{name}_")["low"], F.col(f"{name}_")["high"] + room.get(name, F.lit(0.0)))
    same = F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_"))
    return counts.drop("base_failed", "kept").join(limits, same, "left").withColumns(
        {"base_failed": _failed(), "kept": ~_failed() & F.coalesce(inside, F.lit(True))}).drop(*limits.columns)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, whatever their names.

    Counts are taken twice, first for the fences and then for the verdict, so
    texts are neither written nor shuffled in between.
    """
    limits = fences(with_counts(docs.select("lang", "source", "text")))
    rows = tables.numbered(docs, lang="lang", source="source", text="text")
    return judge(with_counts(rows, keep_text=True), limits).where("kept").select(*rows.columns).toDF(*docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    counts = tables.saved(with_counts(tables.read(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")))
    return judge(counts, fences(counts)).select("doc_id", *COUNTS, "base_failed", "kept")
