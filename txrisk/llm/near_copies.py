"""Documents that share most of their word shingles, by an exact set join.

Two sets that are similar enough share at least one token of their prefixes,
the first few tokens in any order that holds for all sets; with prefixes longer
by some tokens, they share that many more.  The join uses this twice:

1. Equal sets become one.  Prefixes in hash order, long enough that similar
   sets must share a tenth of their tokens there, rule out the documents
   that merely quote common passages.
2. The tokens of the rest are ordered from rare to frequent.  Each set's prefix
   grows with the number of candidates that it would bring, and a pair is
   compared in full only when it shares so many tokens that those beyond the
   prefixes could make up the rest.

Links join documents into groups named by their smallest id.  Within a large
group the pairs would grow with the square of its size, so each document is first
compared with a few pivots, and then only with candidates of other groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.llm.words import Words, slices
from txrisk.session import ship_package

SHINGLE = 4
PERCENT = 85
FIRST_SHARED = 10  # similar sets share one token in so many within the first prefixes
MOST_EXTRA = 12
PIVOT_TOKENS = 8
BLOCK_SETS = 250
CROWD = 50  # groups at one token from which on their sets are compared by parity first
PARITY_WORDS = 8


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts, in hash order within a text, and their number per text.

    A text of fewer words gives its whole sequence as one shingle.
    """
    words = Words(texts, lower=True)
    tokens, first = words.windows(size)
    text = words.text[first]
    for n in range(1, size):
        short = words.count == n
        if short.any():
            own, start = words.windows(n)
            whole = short[words.text[start]]
            tokens = np.concatenate([tokens, own[whole] + np.uint64(n)])
            text = np.concatenate([text, words.text[start][whole]])
    # Spark has signed numbers only; their order serves as well as any.
    tokens = tokens.view(np.int64)
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    return tokens[new], np.bincount(text[new], minlength=len(texts))


def _prefix_size(n, percent: int, shared):
    """Tokens among which similar sets share at least ``shared`` ones."""
    return n - (n * percent + 99) // 100 + shared


def _sets(docs: DataFrame, size: int, percent: int, whole: bool) -> DataFrame:
    """Per document its number of shingles, a 128-bit digest of their set and their first or all tokens."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            for batch in slices(some, 1):
                tokens, n = shingle_sets(batch.column(1), size)
                ends = np.cumsum(n)
                raw = tokens.view(np.uint64)
                sums = [np.concatenate([[0], np.cumsum(x)]).astype(np.uint64) for x in (
                    raw * np.uint64(0x9E37_79B9_7F4A_7C15), (raw ^ (raw >> np.uint64(29))) * np.uint64(0xBF58_476D_1CE4_E5B9))]
                digest = [(x[ends] - x[ends - n]).view(np.int64) for x in sums]
                taken = n if whole else np.where(n > 0, np.minimum(n, _prefix_size(n, percent, n // FIRST_SHARED + 1)), 0)
                keep = np.arange(len(tokens)) - np.repeat(ends - n, n) < np.repeat(taken, n)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)), pa.array(tokens[keep]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n.astype(np.int64)), *map(pa.array, digest), lists],
                    names=["doc_id", "n", "digest_a", "digest_b", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(build, "doc_id long, n long, digest_a long, digest_b long, tokens array<bigint>")


def _shared(rows: DataFrame) -> DataFrame:
    """Rows of doc_id and token whose token occurs in several documents, with their number.

    Counting apart from the join keeps frequent tokens spread over many tasks.
    """
    counts = rows.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    return rows.join(counts, "token")


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """The tokens of each document's adaptive prefix, with the number of tokens beyond it."""
    rows = _shared(sets.select("doc_id", F.explode("tokens").alias("token"))).join(
        tables.small(sets.select("doc_id", "n")), "doc_id")
    doc = Window.partitionBy("doc_id")
    # Tokens of one document only come first, so they count but need no rows.
    place = F.col("n") - F.col("common") + F.row_number().over(doc.orderBy("df", "token"))
    least = F.floor((F.col("n") * percent + 99) / 100)
    base = F.col("n") - least + 1
    cost = F.sum(F.when(F.col("place") <= base, F.col("df") - 1).otherwise(0)).over(doc)
    extra = F.least(F.lit(MOST_EXTRA), F.floor(F.log2(1 + F.col("cost"))), least - 1)
    return rows.withColumn("common", F.count("*").over(doc)).withColumn("place", place).where(F.col("place") <= base + MOST_EXTRA).withColumn("cost", cost).where(
        "cost > 0").withColumn("beyond", least - 1 - extra).where(F.col("place") <= F.col("n") - F.col("beyond")).select(
        "token", "doc_id", "n", "common", "beyond", "cost", F.row_number().over(doc.orderBy(F.xxhash64("token"))).alias("pick"))


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough, from their sizes ``n`` and their numbers of tokens that others have too."""
    return F.least(f"{a}.common", f"{b}.common") * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def _pivot_pairs(index: DataFrame, percent: int) -> DataFrame:
    """Each document with two pivots for some of its prefix tokens, so that pairs grow with the documents only.

    One pivot has the costliest prefix among the token's documents: it has few
    tokens of its own, as the text has from which the others were made.  The
    other pivot is a random one.
    """
    own = F.struct("doc_id", "n", "common")
    pivots = index.groupBy("token").agg(
        F.max_by(own, F.struct("cost", "doc_id")).alias("central"),
        F.max_by(own, F.struct(F.xxhash64("doc_id", "token"), "doc_id")).alias("random"))
    met = index.where(F.col("pick") <= PIVOT_TOKENS).join(pivots, "token").select(
        own.alias("own"), F.explode(F.array("central", "random")).alias("pivot")).where(
        (F.col("own.doc_id") != F.col("pivot.doc_id")) & _may_match("own", "pivot", percent))
    return met.select(F.least("own.doc_id", "pivot.doc_id").alias("x"), F.greatest("own.doc_id", "pivot.doc_id").alias("y")).distinct()


def _parity(tokens: str) -> Column:
    """For each of some hundred classes of tokens, whether a set holds an odd number, as bits of 64-bit words.

    Two sets differ at least by as many tokens as their bits do.
    """
    word = lambda i: F.aggregate(
        F.filter(tokens, lambda t: F.shiftright(t, 6).bitwiseAND(PARITY_WORDS - 1) == i), F.lit(0).cast("long"),
        lambda bits, t: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))))
    return F.array(*[word(i) for i in range(PARITY_WORDS)])


def _parity_allows(a: str, b: str, percent: int) -> Column:
    """Whether two single sets can be similar enough by their parities; true where one is not known."""
    apart = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return F.coalesce(apart * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent), F.lit(True))


def _near_groups(index: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Documents with the other groups (``component``) in which they may have a match.

    Groups meet by the tokens of their members' adaptive prefixes, so that the
    members of one group never do.  Of two groups, the documents of the one with
    fewer members ask the other as a whole: a match must share enough tokens with
    all its members taken together.  Of two groups that may match, the one with the
    smaller set has few tokens of its own, so only such groups look for others.

    Many variants of one text can share its tokens and still be too far apart.
    Where many groups meet, those of a single document bring the parity of their
    set, which rules out most such pairs before they become rows.
    """
    members = tables.saved(groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component"))
    placed = tables.saved(index.join(tables.small(members), index["doc_id"] == members["id"], "left").select(
        "token", F.coalesce("component", "doc_id").alias("component"), F.coalesce("members", F.lit(1)).alias("members"),
        "doc_id", "n", "common", "beyond"))
    met = tables.saved(placed.groupBy("token", "component").agg(
        F.first("members").alias("members"), F.min("n").alias("n"), F.max("common").alias("common"),
        F.max("beyond").alias("beyond")).withColumn("looks", F.col("common") * (100 + percent) >= F.col("n") * 2 * percent))
    crowded = tables.saved(met.groupBy("token").agg(F.count("*").alias("meeting")).where(F.col("meeting") > CROWD).select("token"))
    single = met.where("members = 1").join(crowded, "token", "left_semi").select(F.col("component").alias("doc_id")).distinct()
    parities = tables.saved(sets.join(single, "doc_id", "left_semi").select(
        F.col("doc_id").alias("component"), _parity("tokens").alias("parity")))
    busy = tables.saved(met.join(crowded, "token", "left_semi").join(parities, "component", "left"))
    once = ~F.col("b.looks") | (F.col("a.component") < F.col("b.component"))
    whole = lambda side: F.struct(*[f"{side}.{c}" for c in ("members", "component", "n", "common", "beyond")])

    def meetings_of(looking: DataFrame, others: DataFrame, allowed: Column) -> DataFrame:
        return looking.alias("a").join(others.alias("b"), (F.col("a.token") == F.col("b.token")) & (
            F.col("a.component") != F.col("b.component")) & once & _may_match("a", "b", percent) & allowed).select(
            "a.token", F.least(whole("a"), whole("b"))["component"].alias("component"), F.greatest(whole("a"), whole("b")).alias("other"))

    quiet = met.where("looks").join(crowded, "token", "left_anti")
    meetings = meetings_of(quiet, met, F.lit(True)).union(
        meetings_of(busy.where("looks"), busy, _parity_allows("a", "b", percent)))
    own = F.struct("doc_id", "n", "common", "beyond").alias("own")
    asked = meetings.join(placed.select("token", "component", own), ["token", "component"]).where(
        _may_match("own", "other", percent))
    return asked.groupBy("own.doc_id", "other.component").agg(
        # What the shorter prefix leaves out may all be shared.
        (F.count("*") + F.max(F.greatest("own.beyond", "other.beyond"))).alias("most"),
        F.min(F.col("own.n") + F.col("other.n")).alias("sizes")).where(
        F.col("most") * (100 + percent) >= F.col("sizes") * percent).select("doc_id", "component")


def _links_between(near: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links from documents to other groups near them, enough to join all that belong together.

    A group's centre holds the tokens that most of its members have, and each
    set is told by its differences from the centre.  Two sets differ at most by
    both their differences together.  So the member nearest to the centre either
    matches for certain, or a match must share some of the differences, which
    also gives the exact similarity.
    """
    members = sets.join(tables.small(groups), sets["doc_id"] == groups["id"], "left").select(
        F.coalesce("component", "doc_id").alias("component"), "doc_id", "n", "tokens").join(
        tables.small(near.select("component").distinct()), "component", "left_semi")
    sizes = tables.saved(members.groupBy("component").agg(F.count("*").alias("members")))
    most = members.select("component", F.explode("tokens").alias("token")).groupBy("component", "token").agg(
        F.count("*").alias("holders")).join(tables.small(sizes), "component").where("2 * holders > members")
    # Copies of a large group's centre, so that its members need not come to one task.
    parts = F.ceil(F.col("members") / BLOCK_SETS)
    centres = sizes.join(most.groupBy("component").agg(F.collect_list("token").alias("centre")), "component", "left").select(
        "component", F.coalesce("centre", F.array().cast("array<bigint>")).alias("centre"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    asking = near.join(sets, "doc_id").select("component", "doc_id", "n", "tokens", F.lit(True).alias("asks"))
    placed = members.withColumn("asks", F.lit(False)).unionByName(asking).join(tables.small(sizes), "component").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), parts)).join(centres, ["component", "part"])
    apart = tables.saved(placed.select("component", "doc_id", "n", "asks", F.concat(
        F.array_except("tokens", "centre"), F.array_except("centre", "tokens")).alias("differences")).withColumn(
        "excess", F.size("differences") * (100 + percent) - F.col("n") * (100 - percent)))
    nearest = apart.where("NOT asks").groupBy("component").agg(F.min(F.struct("excess", "doc_id")).alias("nearest"))
    asked = apart.where("asks").join(nearest, "component")
    certain = F.col("excess") + F.col("nearest.excess") <= 0
    told = lambda rows, name: rows.select(
        "component", F.explode("differences").alias("token"), F.struct("doc_id", "excess").alias(name))
    shared = told(asked.where(~certain), "x").join(told(apart.where("NOT asks"), "y"), ["component", "token"])
    found = shared.groupBy("x", "y").agg(F.count("*").alias("both")).where(
        F.col("x.excess") + F.col("y.excess") <= F.col("both") * 2 * (100 + percent))
    return asked.where(certain).select(F.col("doc_id").alias("x"), F.col("nearest.doc_id").alias("y")).union(
        found.select("x.doc_id", "y.doc_id"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, counted in full.

    Documents that candidate pairs connect are compared in one place, so that
    each set travels once; more than ``BLOCK_SETS`` of them are cut into blocks,
    which meet two at a time.
    """
    groups = smallest_reachable(pairs)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    buckets = -(-groups.count() // BLOCK_SETS) or 1
    blocks = tables.saved(groups.join(tables.small(sizes), "component").select(
        "id", F.pmod(F.xxhash64("component"), F.lit(buckets)).alias("bucket"),
        F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK_SETS)).alias("block")))
    side = lambda name: tables.small(blocks.select(
        F.col("id").alias(name), "bucket", F.col("block").alias(f"block_{name}")))
    placed = tables.saved(pairs.join(side("x"), "x").join(side("y").drop("bucket"), "y"))
    key = ["bucket", "block_x", "block_y"]
    needed = tables.saved(placed.select(*key, F.explode(F.array("x", "y")).alias("doc_id")).distinct())

    def compare(group: pa.Table, held: pa.Table) -> pa.Table:
        held = held.combine_chunks()
        tokens = {i: t.values.to_numpy() for i, t in zip(held["doc_id"].to_pylist(), held["tokens"])}
        keep = []
        for x, y in zip(group["x"].to_pylist(), group["y"].to_pylist()):
            a, b = tokens[x], tokens[y]
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        return group.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    texts = sets.select("doc_id", "tokens").join(tables.small(needed), "doc_id")
    return placed.groupBy(*key).cogroup(texts.groupBy(*key)).applyInArrow(compare, "x long, y long")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` for every id that a link (x, y) names.

    Each turn gives an id the smallest label among its neighbours' and then
    that label's own label, until nothing changes.
    """
    both = tables.saved(links.union(links.select("y", "x")).toDF("id", "other").distinct())
    labels = tables.saved(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = tables.saved(lower.join(jump, "next").select(
            "id", F.least("next", "beyond").alias("component"), F.col("component").alias("before")))
        labels = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return labels


def _repeated_ids(rows: DataFrame) -> DataFrame:
    """The ids that more than one row has."""
    return rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")


def near_copy_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for rows of doc_id and text.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``percent`` per cent.  Documents without words are linked with
    nothing.  Ids should be unique; rows repeated as a whole do no harm, and a
    null id stays alone.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    first = tables.saved(_sets(docs, size, percent, whole=False))
    digest = ["n", "digest_a", "digest_b"]
    classes = first.where("n > 0 AND doc_id IS NOT NULL").groupBy(*digest).agg(F.min("doc_id").alias("class_id"))
    members = tables.saved(first.select("doc_id", *digest).join(classes, digest, "left").select("doc_id", "n", "class_id"))
    # One document of each class goes on.
    copies = tables.small(members.where("doc_id != class_id OR class_id IS NULL").select("doc_id"))
    rows = _shared(first.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("tokens").alias("token")))
    shared = rows.groupBy("doc_id").agg(F.count("*").alias("shared"))
    left = tables.saved(shared.join(tables.small(members), "doc_id").where(
        F.col("shared") > F.floor(F.col("n") / FIRST_SHARED)).select("doc_id").distinct())
    sets = _sets(docs.join(tables.small(left), "doc_id", "left_semi"), size, percent, whole=True).select("doc_id", "n", "tokens")
    if not _repeated_ids(first).isEmpty():
        # A set that is there twice would count its tokens twice.
        sets = sets.groupBy("doc_id").agg(F.min(F.struct("n", "tokens")).alias("set")).select("doc_id", "set.*")
    sets = tables.saved(sets)
    index = tables.saved(_index(sets, percent))
    groups = smallest_reachable(tables.saved(_similar(tables.saved(_pivot_pairs(index, percent)), sets, percent)))
    near = tables.saved(_near_groups(index, groups, sets, percent))
    links = tables.saved(_links_between(near, groups, sets, percent))
    groups = smallest_reachable(groups.toDF("x", "y").union(links))
    return members.join(groups, members["class_id"] == groups["id"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies of an earlier id; columns stay as they are.

    Of rows with the same id and text, one stays.
    """
    groups = tables.saved(near_copy_groups(docs, size, percent).select("doc_id", "component_id"))
    kept = docs.join(tables.saved(groups.where("component_id < doc_id").select("doc_id")), "doc_id", "left_anti")
    again = tables.saved(_repeated_ids(groups))
    if not again.isEmpty():
        kept = kept.join(again, "doc_id", "left_anti").unionByName(
            kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(tables.read(spark, data_dir, "documents"))
