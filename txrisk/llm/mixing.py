"""Mixing sources to target weights by Pareto order sampling.

Each document gets an expected number of copies; on average over a source's
words it is the source's target over its size.  The whole part is certain.
The fraction is an inclusion probability p: documents are ranked by the odds
of a random number over the odds of p, and a source takes them in this order
until its target is met.  This is an unequal-probability sample of fixed size.

Long documents are favoured: of two documents, the longer expects no fewer
copies.  Random numbers come from the document's id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.llm.words import WORD

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
HALF_WORDS = 200
SEED = 7_919
BANDS = 4096


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Weights repeat over the sources in code-point order, null last.  Targets
    share out the sum of all sizes by weight; none exceeds ``most`` times its
    source's size, and what lies above goes to the others by weight.
    """
    # One row per source; the ranking is the only step that sees them together.
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    extra = [c for c in sizes.columns if c not in ("source", "source_size")]
    rows = tables.saved(ranked.withColumns({"weight": weight, "most": F.col("source_size").cast("double") * most}))
    total = float(rows.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    # A source is full when its share of the rest exceeds its room; each turn finds more of them.
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        now = rows.agg(F.sum(F.when(capped, F.col("most"))).alias("held"), F.count(F.when(capped, 1)).alias("full"),
                       F.sum(F.when(~capped, F.col("weight"))).alias("weight")).first()
        if now["full"] == full or not now["weight"]:
            break
        full, level = now["full"], (total - (now["held"] or 0.0)) / now["weight"]
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"),
                       F.col("rank").alias("source_no"), *extra)


def mix(df: DataFrame, size: str = "size", key: str = "doc_id", weights: tuple[float, ...] = WEIGHTS,
        most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with a source and a size.

    ``df`` should be narrow and written already, for it is read several times.
    The copies of a source add up to its target, give or take half a document.
    Rows without size get no copies; rows with equal keys follow each other in
    the ranking.  Columns with the added names are replaced; all others stay.
    """
    own = df.drop("source_size", "target", "copies")
    df, size, key = tables.numbered(own, source="source", words=size, id=key), "words", "id"
    words = F.coalesce(F.col(size), F.lit(0)).cast("double")
    favour = words / (words + HALF_WORDS)
    sizes = df.groupBy("source").agg(F.sum(words).cast("long").alias("source_size"),
                                     F.try_divide(F.sum(words * favour), F.sum(words)).alias("mean_favour"))
    sources = tables.saved(source_targets(sizes, weights, most)).withColumnRenamed("source", "source_")

    # Expected copies: target over size on average, spread so that they stay between 0 and most.
    ratio = F.try_divide("target", "source_size")
    expected = ratio + F.least(ratio, most - ratio) * (favour - F.col("mean_favour"))
    number = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    chance = F.col("expected_") - F.col("whole_")
    ranked = tables.saved(
        df.join(sources, F.col("source").eqNullSafe(F.col("source_")))
        .withColumn("expected_", F.when(words > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), expected)))
                    .otherwise(0.0))
        .drop("source_", "mean_favour").withColumn("whole_", F.floor("expected_"))
        .withColumn("rank_", F.when(chance > 0, number / (1 - number) * ((1 - chance) / chance)))
        # Ranks fall into bands, so that no task has to hold a source; rows without one are dealt out.
        .withColumn("band_", F.when(F.col("rank_").isNotNull(), F.floor(BANDS * F.col("rank_") / (1 + F.col("rank_"))))
                    .otherwise(-1 - F.floor(BANDS * number))))

    ranks = F.when(F.col("rank_").isNotNull(), words).otherwise(0.0)
    source = Window.partitionBy("source_no")
    bands = ranked.groupBy("source_no", "band_").agg(
        F.sum(ranks).alias("held_"), F.sum(F.col("whole_") * words).alias("certain_")).select(
        "source_no", "band_", F.sum("certain_").over(source).alias("certain_"),
        (F.sum("held_").over(source.orderBy("band_")) - F.col("held_")).alias("before_"))
    within = Window.partitionBy("source_no", "band_").orderBy("rank_", key).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("certain_") + F.col("before_") + F.sum(ranks).over(within) - words / 2
    return ranked.join(bands, ["source_no", "band_"]).withColumn(
        "copies", (F.col("whole_") + F.when(F.col("rank_").isNotNull() & (reached <= F.col("target")), 1).otherwise(0))
        .cast("int")).select(*df.columns, "source_size", "target", "copies").toDF(
        *own.columns, "source_size", "target", "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents that the training mix takes, each as often as it takes it."""
    number = tables.free_name(docs, "row_no")
    kept = tables.saved(docs.withColumn(number, F.monotonically_increasing_id()))
    sizes = tables.saved(kept.select(number, "doc_id", "source", _words().alias("size")))
    copies = mix(sizes).where("copies > 0").select(number, F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
    return kept.join(copies, number).select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document.

    A document's size is its number of words; null texts have none.
    """
    docs = tables.read(spark, data_dir, "documents")
    sizes = tables.saved(docs.select("doc_id", "source", _words().alias("size")))
    return mix(sizes).select("doc_id", "size", "source_size", "target",
                             (F.col("copies") * F.col("size")).alias("taken"))
