"""Mix sources to target weights by repeating and thinning out their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.llm.common import WORD, free_name, stored

# Seeds tried for the fractional copies; the one whose words come nearest the target is used.
SEEDS = 32


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words of each source: one row of ``source, source_size, target``.

    ``sizes`` has ``source, source_size``. Sources take the ``weights`` in turn, ordered by
    code point with null last, and split ``share`` times all words by weight. No source gets
    over ``most`` times its own size; what is cut off goes to the others by weight, until none
    is above. Sources fill up in the order of size over weight, so running sums find the level
    at which the rest is shared.
    """
    order = F.col("source").asc_nulls_last()
    filled = Window.orderBy(F.col("_cap") / F.col("_weight"), order)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes
              .withColumn("_weight", F.get(cycle, (F.row_number().over(Window.orderBy(order)) - 1) % len(weights)))
              .withColumn("_cap", F.col("source_size") * F.lit(float(most))))
    levelled = ranked.withColumn(
        "_level",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    # past the first source below its cap the level only falls, so the highest one holds
    level = F.max(F.when(F.col("_level") * F.col("_weight") < F.col("_cap"), F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def mixture(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    A document's size is its number of words (null text: 0). With the repetition rate
    ``target / source_size`` a document is taken ``floor(rate)`` times, and once more if a
    uniform hash of its id and a seed falls below the fraction. Each source uses the one of
    ``SEEDS`` seeds that comes nearest its target; runs over the same rows agree. Rows that
    repeat an id are drawn alike. A source without words has rate 0. An empty table gives an
    empty result.
    """
    counted = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mixing-sizes")
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    rated = stored(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                      .otherwise(F.lit(0.0)))
                   .withColumn("whole", F.floor("rate")), "mixing-rates")

    def extra(seed):
        uniform = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / F.lit(2.0 ** 53)
        return (uniform < F.col("rate") - F.col("whole")).cast("long")

    joined = _by_source(counted, rated)
    tried = joined.groupBy("source").agg(
        F.first("target").alias("_target"), F.first("whole").alias("_whole"), F.sum("size").alias("_size"),
        *[F.sum(F.col("size") * extra(F.lit(s))).alias(f"_{s}") for s in range(SEEDS)])
    missed = [F.struct(F.abs(F.col("_target") - F.col("_whole") * F.col("_size") - F.col(f"_{s}")).alias("by"),
                       F.lit(s).alias("seed")) for s in range(SEEDS)]
    seeds = tried.select("source", F.least(*missed)["seed"].alias("seed"))
    chosen = stored(_by_source(rated, seeds), "mixing-seeds")
    return _by_source(counted, chosen).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + extra(F.col("seed"))).alias("copies"))


def repeated(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mixture`` takes it, columns unchanged."""
    copies = mixture(docs, weights, share, most).groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    taken = copies.where("copies > 0").select(F.col("doc_id").alias("id"), F.col("source").alias("from"), "copies")
    same, copy = docs["doc_id"].eqNullSafe(taken["id"]) & docs["source"].eqNullSafe(taken["from"]), free_name(docs, "copy")
    return docs.join(taken, same).select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["copies"].cast("int"))).alias(copy)).drop(copy)


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on the source, where null is a source like any other."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, left["source"].eqNullSafe(other["_source"])).drop("_source")
