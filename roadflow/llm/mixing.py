"""Mixing sources to target weights by capped water-filling.

Every source gets a share of a word budget in proportion to its weight, but at
most `max_epochs` times its own size; what a capped source can't use goes to
the others by weight.  A source at 1.4 times its size gives every document once
and four tenths of its words a second time, whole documents in a seeded order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadflow.llm.tables import written
from roadflow.llm.words import count_words

#: Documents of a source are summed up in 4096 steps of their order, so that no task has to sort a whole source.
STEP_BITS = 12
#: A document is large if it holds more than one part in LARGE of its source.
LARGE = 64


@F.arrow_udf(LongType())
def n_words(text: pa.Array) -> pa.Array:
    """Number of words of each text; null has none."""
    return pa.array(count_words(text))


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources these weights in turn, by code point order, null last.

    `sources` has one row per source, so ordering it in one task is cheap.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, place % len(weights)))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add `target` to (source, source_size, weight): its part of `share` times all sizes.

    The level is the budget for a weight of one at which all uncapped sources
    stand.  Going through the sources from the first to be capped to the last,
    it is what the capped ones before leave, divided by the remaining weight; for
    sources further on, that quotient only falls.
    When `share` exceeds `max_epochs`, every source stands at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    s = sources.withColumn("cap", cap)
    s = s.withColumn("level", (F.sum("source_size").over(everywhere) * F.lit(float(share))
                               - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    s = s.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everywhere))
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return s.select("source", "source_size", "weight", target.alias("target"))


def _cut(rows: DataFrame, need: Column, before: Column | int = 0) -> DataFrame:
    """Per source, the place of the last document taken once more, and the words that this adds to `before`.

    Documents are taken in the order of their places while their middle lies below `need`.
    """
    order = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    reached = before + F.sum("size").over(order)
    taken = rows.withColumn("need", need).withColumn("reached", reached).where(F.col("reached") - F.col("size") / 2 < F.col("need"))
    return taken.groupBy("source").agg(F.max("place").alias("cut"), F.max("reached").alias("met"))


def source_plan(sized: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """What each source gives: source, source_size, target, whole, large_cut, small_cut.

    `sized` has source, size and place.  Every document is taken `whole` times,
    and once more if its place is up to the cut for its kind.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = water_fill(cyclic_weights(sources, weights), share, max_epochs).withColumn("whole", whole) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = written(plan, "source_targets")
    rows = _with(sized, plan)

    large = rows.where(_is_large())  # fewer than LARGE documents of each source
    of_source = F.sum("size").over(Window.partitionBy("source"))
    large = _cut(large, F.col("rest") * of_source / F.col("source_size")).withColumnsRenamed({"cut": "large_cut", "met": "large_met"})
    plan = written(_with(plan, large, how="left").withColumn("need", F.col("rest") - F.coalesce("large_met", F.lit(0))), "source_targets")

    small = _with(sized, plan).where(~_is_large()).withColumn("step", F.shiftright("place", 64 - STEP_BITS))
    steps = small.groupBy("source", "step", "need").agg(F.sum("size").alias("step_size"))
    upto = F.sum("step_size").over(Window.partitionBy("source").orderBy("step"))
    steps = steps.withColumn("before", upto - F.col("step_size")).where("before < need")
    last = steps.groupBy("source").agg(F.max(F.struct("step", "before")).alias("at")) \
        .select("source", F.col("at.step").alias("last_step"), F.col("at.before").alias("before"))
    final = _cut(_with(small, last).where("step = last_step"), F.col("need"), F.col("before")).select("source", F.col("cut").alias("small_cut"))
    # If the last step gives nothing, all steps before it still do.
    start = last.select("source", (F.shiftleft("last_step", 64 - STEP_BITS) - 1).alias("step_start"))
    plan = _with(_with(plan, final, how="left"), start, how="left")
    return plan.select("source", "source_size", "target", "whole", "large_cut", F.coalesce("small_cut", "step_start").alias("small_cut"))


def _is_large() -> Column:
    return F.col("size") * LARGE > F.col("source_size")


def _with(rows: DataFrame, more: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, null included."""
    more = more.withColumnRenamed("source", "other_source")
    return rows.join(more, F.col("source").eqNullSafe(F.col("other_source")), how).drop("other_source")


def mix_sources(docs: DataFrame, weights: list[float], share: float, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Add to each document how often the mix takes it: mix.size, mix.source_size, mix.target, mix.copies.

    Sizes are words.  All documents of a source are taken floor(target /
    source size) times.  The rest of the target, a fraction of the source, is
    met by taking some whole documents once more, in the order of a seeded hash
    of their ids: first among the large ones, of which a source has fewer than
    LARGE, then among the others for what is still missing.  So a source misses
    its target by about a 1/LARGE of its size at most, and the choice depends on
    ids, sizes, weights and seed alone.  As the order is that of a hash, one
    value per source tells every document whether it is taken.

    A null text has size 0; a null source is a source of its own; rows that
    repeat a doc_id are taken together.  An empty table gives an empty result.
    A column of `docs` that is called mix gives way to the new one.
    """
    mixed = _mixed(docs, weights, share, max_epochs, seed)
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix"], "mix")


def _mixed(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    """The rows of `docs` as a column `row`, whatever their columns are called, with `mix`."""
    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = written(docs.select("source", n_words("text").alias("size"), place.alias("place")), "mix_sizes")
    plan = written(source_plan(sized, weights, share, max_epochs), "source_plan")
    plan = plan.select(F.struct(*plan.columns).alias("plan"))
    rows = docs.select(F.struct("*").alias("row"), "source", n_words("text").alias("size"), place.alias("place"))
    cut = F.when(F.col("size") * LARGE > F.col("plan.source_size"), F.col("plan.large_cut")).otherwise(F.col("plan.small_cut"))
    copies = F.col("plan.whole") + F.coalesce(F.col("place") <= cut, F.lit(False)).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan.source"))) \
        .select("row", F.struct("size", "plan.source_size", "plan.target", copies.alias("copies")).alias("mix"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes its document; columns as in `docs`."""
    rows = _mixed(docs, weights, share, max_epochs, seed).where("mix.copies > 0")
    copies = rows.select("row", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))))
    return copies.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: weights 5, 2, 1 in turn, one and a half times all words, two epochs at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, [5, 2, 1], share=1.5, max_epochs=2).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")
