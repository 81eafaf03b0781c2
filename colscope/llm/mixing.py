"""Interleave the sources of a corpus at target weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots that are scheduled together; each holds half a block.
FRAME = 4096
#: Rows that are ranked together, so that a large source is spread over many tasks.
CELL_ROWS = 5000
#: Stands for all sources whose weight is less than two slots of a frame.
POOL = ""


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``(name, weight)`` in proportion to each source's ``rows`` to the power ``exponent``."""
    return sizes.select("name", F.pow("rows", F.lit(exponent)).alias("weight"))


def _lanes(weights: DataFrame) -> DataFrame:
    """``(lane, low, high)``: the part of the line from 0 to 1 that belongs to each source; at most ``FRAME`` rows."""
    total = weights.agg(F.sum("weight").alias("total"))
    shares = weights.join(F.broadcast(total)).withColumn("share", F.col("weight") / F.col("total"))
    lane = F.when(F.col("share") * FRAME >= 2, F.col("name")).otherwise(POOL)
    shares = shares.groupBy(lane.alias("lane")).agg(F.sum("share").alias("share"))
    # The pool comes first: only there can a share be less than two slots.
    order = Window.partitionBy().orderBy("lane")
    ends = shares.withColumn("end", F.sum("share").over(order))
    ends = ends.withColumn("high", F.col("end") / F.max("end").over(Window.partitionBy()))
    return ends.select("lane", F.lag("high", 1, 0.0).over(order).alias("low"), "high")


def _schedule(lanes: DataFrame, frames: int) -> DataFrame:
    """``(lane, unit, slot)``: the slot of every half-block ``unit`` of every lane, over ``frames`` frames.

    By the end of each frame a lane has had its exact share of all slots so far, less than
    one slot more or less.  Within a frame, half-block ``k`` of a lane with ``a`` slots is
    released at ``floor(k * FRAME / a)`` and due at ``ceil((k + 1) * FRAME / a)``, and
    every slot goes to the released one with the earliest deadline, which meets all
    deadlines.  Both deviations together are less than two half-blocks.
    """

    def served(frame: Column) -> Column:
        return F.floor(F.col("high") * frame * FRAME) - F.floor(F.col("low") * frame * FRAME)

    every = lanes.agg(F.collect_list(F.struct("lane", "low", "high")).alias("lanes"))
    frame = lanes.sparkSession.range(0, frames, 1, min(frames, 1000)).withColumnRenamed("id", "frame")
    quotas = frame.join(F.broadcast(every)).select("frame", F.inline("lanes"))
    done, then = served(F.col("frame")), served(F.col("frame") + 1)
    quotas = quotas.select("frame", "lane", done.alias("done"), (then - done).alias("slots")).where("slots > 0")
    quotas = quotas.groupBy("frame").agg(F.array_sort(F.collect_list(F.struct("lane", "done", "slots"))).alias("lanes"))

    def serve(state: Column, slot: Column) -> Column:
        # The last pick is counted one step later, so that every lane is looked at once per slot.
        last = F.element_at(state["order"], -1)

        def turns(n: Column, k: Column) -> Column:
            return n + F.when(k == last, 1).otherwise(0)

        def job(lane: Column, k: Column) -> Column:
            turn = turns(F.get(state["turns"], k), k)
            due = F.ceil((turn + 1) * FRAME / lane["slots"])
            ready = (turn < lane["slots"]) & (F.floor(turn * FRAME / lane["slots"]) <= slot)
            return F.when(ready, F.struct(due.alias("due"), k.alias("k")))

        pick = F.array_min(F.transform("lanes", job))["k"]
        return F.struct(F.transform(state["turns"], turns).alias("turns"), F.concat(state["order"], F.array(pick)).alias("order"))

    start = F.struct(F.transform("lanes", lambda lane: F.lit(0).cast("long")).alias("turns"), F.array(F.lit(-1)).alias("order"))
    order = F.aggregate(F.sequence(F.lit(0), F.lit(FRAME - 1)), start, serve)["order"]
    served_slots = quotas.select("frame", "lanes", F.posexplode(F.slice(order, 2, FRAME)).alias("slot", "k"))
    served_slots = served_slots.select("frame", F.get("lanes", "k").alias("at"), "slot")
    turn = F.row_number().over(Window.partitionBy("frame", "at.lane").orderBy("slot")) - 1
    return served_slots.select("at.lane", (F.col("at.done") + turn).alias("unit"), (F.col("frame") * FRAME + F.col("slot")).alias("slot"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = 100,
    seed: int = 0,
    position: str = "mix_position",
) -> DataFrame:
    """All of ``docs`` with their place ``position`` in a mix of the sources; read in ascending order.

    Every source is shuffled by a hash of ``key`` and cut into blocks of
    ``block_rows`` rows (two or more), and the blocks are interleaved, by halves, at
    ``weights`` (source to weight; by default ``tempered_weights``).  In every prefix of
    any length, each source is less than one block away from its share, until a source
    runs out; the others then go on at their weights relative to each other, and
    positions have gaps.

    Each row is returned once.  Rows with a null source are one source, as are all
    sources whose weight is missing or below 1/2048 of the total; what is left of these
    when the others have run out comes last.  A column already named ``position`` is
    replaced; an empty table gives an empty result.
    """
    if weights is not None and not (weights and all(w > 0 for w in weights.values())):
        raise ValueError("weights must name at least one source, each with a weight above zero")
    if block_rows < 2:
        raise ValueError("a block must have two rows or more")
    half = block_rows // 2
    cells = max(1, math.ceil(docs.count() / CELL_ROWS))
    name = F.when(F.col(f"doc.{source}").isNull(), "null").otherwise(F.concat(F.lit("="), F.col(f"doc.{source}").cast("string")))
    draw = F.xxhash64(F.col(f"doc.{key}"), F.lit(seed))
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", name.alias("name"), draw.alias("draw"), F.pmod(draw, F.lit(cells)).alias("cell")
    )
    counts = rows.groupBy("name", "cell").agg(F.count("*").alias("rows")).checkpoint()
    if weights is None:
        target = tempered_weights(counts.groupBy("name").agg(F.sum("rows").alias("rows")))
    else:
        pairs = [F.struct(F.lit(f"={k}").alias("name"), F.lit(float(w)).alias("weight")) for k, w in weights.items()]
        target = docs.sparkSession.range(1).select(F.inline(F.array(*pairs)))
    lanes = _lanes(target).checkpoint()

    def placed(df: DataFrame) -> DataFrame:
        known = F.broadcast(lanes.select(F.col("lane").alias("name"), F.lit(True).alias("known")))
        return df.join(known, "name", "left").withColumn("lane", F.when(F.col("known"), F.col("name")).otherwise(POOL)).drop("known")

    before = F.sum("rows").over(Window.partitionBy("lane").orderBy("cell")) - F.col("rows")
    starts = placed(counts).groupBy("lane", "cell").agg(F.sum("rows").alias("rows")).withColumn("before", before)
    sizes = starts.where(F.col("lane") != POOL).groupBy("lane").agg(F.sum("rows").alias("rows")).join(lanes, "lane")
    needed = F.ceil((F.col("rows") / half + 2) / (F.col("high") - F.col("low")) / FRAME)
    frames = sizes.agg(F.max(needed)).first()[0] or 1

    # Each cell gets the slots of its half-blocks, so the rows themselves are shuffled only once.
    first, last = F.floor(F.col("before") / half), F.floor((F.col("before") + F.col("rows") - 1) / half)
    units = starts.select("lane", "cell", "before", F.explode(F.sequence(first, last)).alias("unit"))
    units = units.join(_schedule(lanes, frames), ["lane", "unit"], "left")
    slot = F.coalesce("slot", F.lit(frames * FRAME) + F.col("unit"))
    slots = F.array_sort(F.collect_list(F.struct("unit", slot.alias("slot"))))["slot"]
    starts = units.groupBy("lane", "cell", "before").agg(slots.alias("slots"))

    ties = [F.col(f"doc.{f.name}") for f in docs.schema if f.dataType.simpleString() in ("string", "bigint", "int")]
    within = F.row_number().over(Window.partitionBy("lane", "cell").orderBy("draw", *ties)) - 1
    ranked = placed(rows).withColumn("within", within).join(starts, ["lane", "cell"]).withColumn("rank", F.col("before") + F.col("within"))
    at = F.get("slots", (F.floor(F.col("rank") / half) - F.floor(F.col("before") / half)).cast("int"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != position]
    return ranked.select(*kept, (at * half + F.col("rank") % half).cast("long").alias(position))
