"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training time 0 to 1.  Its integral is
the cumulative demand for the source's words; inverting it gives the moment at
which a document, placed by the words of its source before it, is due.  The
corpus is then range-sorted by that position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which each source is dealt by hash, so that running sums never
#: put a whole source into one task.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts 0."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(words, "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float,
                   slopes: Sequence[float] = (0.0,)) -> DataFrame:
    """(source, source_size, target, slope) from per-source sizes (source, source_size).

    Sources take ``weights`` in turn, ordered by code point with null last.
    They share ``budget`` times all words by weight; no target exceeds ``most``
    times its source, and the excess goes to the others by weight.  A source is
    full when its size per weight is below the common level, so the full ones
    are the first in that order and one running sum finds the level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    in_turn = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), (F.row_number().over(by_name) - 1) % len(values))
    everything = Window.partitionBy()
    ranked = sizes.withColumns({"weight": in_turn(weights), "slope": in_turn(slopes)}).withColumn("room", most * F.col("source_size"))
    ordered = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    total = F.least(budget * F.sum("source_size").over(everything), F.sum("room").over(everything))
    level = (total - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = ranked.withColumn("level", level).withColumn("open", F.col("room") >= F.col("level") * F.col("weight"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("room") / F.col("weight"), F.col("level")))).over(everything)
    return levels.withColumn("common", common["level"]).select(
        "source", "source_size",
        F.least("room", F.coalesce(F.col("common") * F.col("weight"), F.col("room"))).alias("target"), "slope",
    )


def _due(share: Column, slope: Column) -> Column:
    """Training time at which a source has handed out ``share`` of its words.

    The schedule 1 + slope * (2t - 1) integrates to (1 - slope) t + slope t^2,
    inverted here in the form that also holds for slope 0.
    """
    rest = 1 - slope
    return F.when(share > 0, 2 * share / (rest + F.sqrt(rest * rest + 4 * slope * share))).otherwise(F.lit(0.0))


def schedule(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
             slopes: Sequence[float] = (0.0,)) -> DataFrame:
    """The rows of ``docs`` with a struct ``mix``: how often and when training takes each.

    Reads doc_id, text and source and keeps every column; a column that is
    already called ``mix`` is replaced.  The struct holds size, source_size and
    target in words, copies (up to ``most``), and positions, one training time
    from 0 to 1 for each copy.  ``slopes`` (-1 to 1, in turn like the weights)
    tilt a source's schedule to the start (negative) or the end of training.

    Within a source, documents stand in a hashed order that reruns repeat.  All
    are taken as often as the target holds the whole source, and the first ones
    once more until the target is met, to within half a document.  Null sources
    are one source; null and wordless texts have size 0; equal rows are taken
    by themselves; an empty table gives an empty result.
    """
    key, part, turn, size = "_mix_source", "_mix_part", "_mix_turn", "_mix_size"
    facts = docs.withColumns({
        key: F.xxhash64(F.col("source").isNull(), "source"),
        part: F.pmod(F.xxhash64(F.lit(23), "doc_id", "text"), F.lit(PARTS)),
        turn: F.xxhash64(F.lit(17), "doc_id", "text"),
        size: word_count(F.col("text")),
    })
    parts = facts.groupBy(key, part, "source").agg(F.sum(size).alias("part_size"))
    sources = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, budget, most, slopes)
    sources = sources.withColumn(key, F.xxhash64(F.col("source").isNull(), "source")).drop("source")
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.drop("source").withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).drop("part_size").join(sources, key)
    plan = starts.select(F.col(key), F.col(part), F.struct("before", "source_size", "target", "slope").alias("_mix_plan"))
    within = Window.partitionBy(key, part).orderBy(turn, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_mix_plan.before") + F.coalesce(F.sum(size).over(within), F.lit(0))
    placed = facts.join(plan, [key, part]).withColumn("_mix_start", start)
    total, target = F.col("_mix_plan.source_size"), F.col("_mix_plan.target")
    passes = F.floor(target / total)
    again = F.col("_mix_start") + F.col(size) / 2 < target - passes * total
    copies = F.when(F.col(size) > 0, passes + again.cast("long")).otherwise(F.lit(0)).cast("int")
    share = lambda i: F.least(F.lit(1.0), (i * total + F.col("_mix_start")) / target)
    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda i: _due(share(i), F.col("_mix_plan.slope"))))
    return placed.withColumn("mix", F.struct(
        F.col(size).alias("size"), total.alias("source_size"), target.alias("target"), copies.alias("copies"),
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
    )).select(*[f"`{c}`" for c in docs.columns if c != "mix"], "mix")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
        slopes: Sequence[float] = (0.0,)) -> DataFrame:
    """The rows of ``schedule``, range-sorted by the moment training first takes them.

    Documents that training never takes come last.
    """
    # Many documents can have no moment; their ids spread them over the last ranges.
    order = [F.get("mix.positions", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id").asc()]
    return schedule(docs, weights, budget, most, slopes).repartitionByRange(*order).sortWithinPartitions(*order)


def training_order(mixed: DataFrame) -> DataFrame:
    """The taken copies of a ``schedule`` or ``mix`` result as rows, range-sorted by training position."""
    columns = [F.col(f"`{c}`") for c in mixed.columns if c != "mix"]
    copies = mixed.select(*columns, F.explode("mix.positions").alias("_mix_position"))
    return copies.repartitionByRange("_mix_position").sortWithinPartitions("_mix_position").drop("_mix_position")
