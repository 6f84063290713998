"""Interleaves sources by target weight, never more than a block off.

Each source has a whole number of shares.  In a frame of as many slots as
there are shares, the ``k``-th of a source's ``m`` blocks may start at slot
``floor(k * slots / m)`` and must be done by ``ceil((k + 1) * slots / m)``.
Earliest deadline first among the released blocks meets all deadlines (Pfair
scheduling), so at every slot each source is less than one block from its
weight.  Frames repeat until a source runs out; the schedule is computed once
for each of the few different frames, not for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.graph import SALT, SALTS, stored
from netpulse.session import run_dir

SHARES = 100
FLATTEN = 0.7
BLOCK_ROWS = 4


def _shares(rows: DataFrame, weights: dict[str, float] | None, shares: int) -> DataFrame:
    """``source``, ``pool`` and ``share`` of every source.

    Without given weights a source weighs as its number of rows to the power
    ``FLATTEN``.  Sources that would get less than half a share are mixed as
    one pool, number 0, so there are never more pools than shares and one.
    """
    sizes = rows.groupBy("source").agg(F.count("*").alias("rows"))
    if weights is None:
        weight = F.pow(F.col("rows"), F.lit(FLATTEN))
    else:
        cases = [F.when(F.col("source") == name, F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*cases, F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("weight")).first()[0] or 1.0
    share = F.round(F.lit(shares) * F.col("weight") / total).cast("int")
    small = F.col("share") == 0
    sizes = sizes.withColumn("share", share)
    pooled = sizes.where(small).agg(F.sum("weight")).first()[0] or 0.0
    large = sizes.where(~small).select(
        "source", F.row_number().over(Window.orderBy("source")).alias("pool"), "share"
    )
    rest = sizes.where(small).select("source", F.lit(0).alias("pool"), F.lit(max(1, round(shares * pooled / total))).alias("share"))
    return large.unionByName(rest)


def _schedule(pools: DataFrame) -> DataFrame:
    """Slots of every different frame, from ``pool``, ``share`` and ``blocks``.

    One row per block of a frame: ``frame`` (the first of its kind) and
    ``until``, the slots before and in it, and the block's pool, number, slot,
    release and deadline.
    """
    # All pools in one row: there are at most SHARES + 1.
    table = pools.agg(F.sort_array(F.collect_list(F.struct("pool", "share", "blocks"))).alias("p"))
    full = F.transform("p", lambda x: F.floor(x["blocks"] / x["share"]))
    starts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), full, F.transform(full, lambda q: q + 1))))
    frames = table.withColumn("starts", starts).select("p", "starts", F.posexplode("starts").alias("k", "frame"))
    blocks = lambda x: F.greatest(F.lit(0), F.least(x["share"], x["blocks"] - F.col("frame") * x["share"])).cast("int")
    frames = frames.select(
        "p", "frame",
        F.get("starts", F.col("k") + 1).alias("until"),
        F.transform("p", blocks).alias("m"),
        F.aggregate("p", F.lit(0).cast("long"), lambda n, x: n + F.least(x["blocks"], F.col("frame") * x["share"])).alias("before"),
    )
    frames = frames.withColumn("slots", F.aggregate("m", F.lit(0), lambda a, b: a + b)).where("slots > 0")
    release = lambda k, m: F.floor(k * F.col("slots") / m).cast("int")
    deadline = lambda k, m: F.ceil((k + 1) * F.col("slots") / m).cast("int")

    def next_block(state: Column, slot: Column) -> Column:
        waiting = F.zip_with(
            "m", state["done"],
            lambda m, k: F.when((k < m) & (release(k, m) <= slot), deadline(k, m)),
        )
        due = F.filter(
            F.transform(waiting, lambda d, i: F.struct(d.alias("due"), i.alias("i"))), lambda x: x["due"].isNotNull()
        )
        taken = F.transform(F.array(F.array_min(due)["i"]), lambda i: F.struct(
            F.transform(state["done"], lambda k, at: F.when(at == i, k + 1).otherwise(k)).alias("done"),
            F.concat(state["order"], F.array(i)).alias("order"),
        ))
        return taken[0]

    none = F.transform("m", lambda m: F.lit(0))
    begin = F.struct(none.alias("done"), F.slice(none, 1, 0).alias("order"))
    order = F.aggregate(F.sequence(F.lit(0), F.col("slots") - 1), begin, next_block, lambda state: state["order"])
    slots = frames.select("*", F.posexplode(order).alias("slot", "i"))
    number = F.row_number().over(Window.partitionBy("frame", "i").orderBy("slot")) - 1
    m = F.col("m")[F.col("i")]
    return slots.withColumn("k", number).select(
        "frame", "until", "before", "slots", F.col("p")[F.col("i")]["pool"].alias("pool"), "k", "slot",
        release(F.col("k"), m).alias("release"), deadline(F.col("k"), m).alias("deadline"),
    )


def _mixed(rows: DataFrame, weights: dict[str, float] | None, shares: int, block_rows: int) -> DataFrame:
    """``rows(id, source, ...)`` with their block's ``slot``, ``release`` and ``deadline``, and their ``position``.

    Small tables are broadcast: pools times parts, and slots of the different
    frames (at most ``2 * shares + 3`` frames of about ``shares`` slots).
    """
    folder = run_dir(rows.sparkSession, "mixing")
    rows = rows.withColumn("source", F.coalesce("source", F.lit("")))
    rows = rows.withColumn(SALT, F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    sources = stored(_shares(rows.select("source"), weights, shares), f"{folder}/sources")
    rows = rows.join(sources, "source")
    parts = rows.select("pool", "share", SALT).groupBy("pool", "share", SALT).agg(F.count("*").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("pool").orderBy(SALT)) - F.col("n")
    parts = stored(parts.withColumn("ahead", ahead), f"{folder}/parts")
    pools = parts.groupBy("pool", "share").agg(F.ceil(F.sum("n") / block_rows).alias("blocks"))
    schedule = stored(_schedule(pools), f"{folder}/schedule")

    order = Window.partitionBy("pool", SALT).orderBy(F.xxhash64("id", F.lit(1)), "id")
    ranked = rows.withColumn("row", F.row_number().over(order) - 1).join(F.broadcast(parts.select("pool", SALT, "ahead")), ["pool", SALT])
    ranked = ranked.withColumn("row", F.col("row") + F.col("ahead"))
    block = F.floor(F.col("row") / block_rows)
    ranked = ranked.withColumn("turn", F.floor(block / F.col("share"))).withColumn("k", (block % F.col("share")).cast("int"))
    # The frame that a turn repeats: the last one that begins no later.
    begins = F.array(*[F.lit(r["frame"]) for r in schedule.select("frame").distinct().orderBy("frame").collect()] or [F.lit(0)])
    same = F.array_max(F.filter(begins, lambda f: f <= F.col("turn")))
    placed = ranked.withColumn("frame", same).join(F.broadcast(schedule), ["frame", "pool", "k"])
    first = F.col("before") + (F.col("turn") - F.col("frame")) * F.col("slots")
    timed = [(first + F.col(name)).cast("long").alias(name) for name in ("slot", "release", "deadline")]
    within = F.col("row") % block_rows
    kept = [c for c in rows.columns if c not in ("pool", SALT)]
    return placed.select(*kept, *timed, ((first + F.col("slot")) * block_rows + within).cast("long").alias("position"))


def mix_order(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    shares: int = SHARES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per document: its source's ``share``, its block's ``slot``, ``release`` and ``deadline``, and ``position``.

    Ascending positions give the mixture.  All documents are placed: when a
    source runs out, the others go on in their proportions; in the frame in
    which it ends, its last blocks are spread evenly.  Documents without a
    source are one source.  Weights are relative; sources without one share
    the smallest portion.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"))
    placed = _mixed(rows, weights, shares, block_rows)
    columns = ["source", "share", "slot", "release", "deadline", "position"]
    return placed.select(F.col("id").alias(id_column), *columns)


def mix_documents(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    shares: int = SHARES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The rows of ``docs``, unchanged, in the order of the mixture: partitions and files follow each other in it."""
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.struct("*").alias("doc")
    )
    placed = _mixed(rows, weights, shares, block_rows).select("position", "doc")
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")
