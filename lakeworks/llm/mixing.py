"""Mixing sources to target shares by Pareto order sampling.

A source whose target exceeds its size gives every document as often as the
target holds the whole source. What is left is a fixed-size sample in which long
documents, which hold more connected text, are likelier than short ones: each
document draws a random number u and is ranked by its odds u / (1 - u) divided
by the odds of its inclusion probability, and the lowest ranks are taken until
their words reach the target.

No source is ever sorted as a whole. Ranks fall into equal bins, the words of
each bin are summed, and only the bin in which the target is reached is put
in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1 << 14
#: A document of so many words pulls half as much as an endless one.
HALF_PULL = 500
#: Sources up to this number are sent to every task; beyond it they are joined by shuffle.
SMALL = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Target words of every source (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all words. No target passes ``most`` times its source;
    the excess is shared again by weight. Sources reach their cap in order of
    cap / weight, so the level at which the others stop is found from running
    sums over the sources.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", share).withColumn("cap", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(budget) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / open_weight  # if all sources before this one are capped, and no other
    rows = rows.withColumn("level", F.when(level <= F.col("cap") / F.col("weight"), level))
    level = F.max("level").over(everything)  # the first that holds; later ones fall
    return rows.select(*sizes.columns, F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def _pull() -> Column:
    """What speaks for a document, from its size: 0 to 1000, a whole number so that sums don't depend on their order."""
    return F.expr(f"1000 * size div (size + {HALF_PULL})")


def _chance() -> Column:
    """Inclusion probability of a document. It leans from the source's mean chance
    towards documents with more pull, as far as all chances stay between 0 and 1,
    and so that the expected words are those wanted."""
    mean = F.col("rest") / F.col("source_size")
    lean = (_pull() - F.col("pulled") / F.col("source_size")) / 1000
    return F.when(F.col("rest") > 0, mean + F.least(mean, 1 - mean) * lean)


def _rank(draw: Column, chance: Column) -> Column:
    """The Pareto rank q = odds(draw) / odds(chance), as q / (1 + q)."""
    up, down = draw * (1 - chance), chance * (1 - draw)
    return up / (up + down)


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies) for every document.

    size: words of the text, 0 for null; taken: size times copies. Taken words
    of a source miss its target by half a document at most. The draw hashes
    doc_id, text and seed, so the same rows give the same mix; equal rows are
    interchangeable. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       draw.alias("draw")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _pull()).alias("pulled"))
    targets = source_targets(sizes, weights, budget, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    def by_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "of")
        return left.join(F.broadcast(right) if few else right, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")

    few = targets.count() <= SMALL
    ranked = by_source(rows, targets).withColumn("rank", _rank(F.col("draw"), _chance()))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS).cast("int"))
    running = Window.partitionBy("source").orderBy("bin")
    bins = ranked.where("bin is not null").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    last = (bins.withColumn("until", F.sum("words").over(running)).where("until >= rest")
            .groupBy("source").agg(F.min_by(F.struct("bin", (F.col("until") - F.col("words")).alias("words")), "bin").alias("last")))
    ranked = by_source(ranked, last)
    edge = F.col("bin") == F.col("last.bin")
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("last.words") + F.sum("size").over(in_order) - F.col("size") / 2
    kept = ["doc_id", "size", "source_size", "target"]
    sure = ranked.where(~F.coalesce(edge, F.lit(False))).select(
        *kept, (F.col("whole") + F.coalesce(F.col("bin") < F.col("last.bin"), F.col("bin").isNotNull()).cast("long")).alias("copies"))
    ordered = ranked.where(edge).select(*kept, (F.col("whole") + (reached <= F.col("rest")).cast("long")).alias("copies"))
    return sure.union(ordered).select(*kept, (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all documents: one and a half times the corpus,
    with sources weighing 3, 1 and 2 in turn and none repeated over twice."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
