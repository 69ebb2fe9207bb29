"""Exact positions in a sort order without funnelling a key, or the whole table, into one task.

``F.row_number().over(Window.orderBy(...))`` runs in one task, and
``Window.partitionBy(key)`` puts all rows of a hot key into one task. Here rows
are range-partitioned on (keys, order), so a key holding a third of the rows is
spread over many partitions; each partition numbers its rows locally, and the
per-(partition, key) row counts, a table with at most one row per partition
per key, give the offset of every partition within its key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _ranged(df: DataFrame, keys: list[str], order: list, num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on (keys, order), tagged with their partition and a
    position-preserving row id, and checkpointed so both stay fixed if a task is retried.
    Without ``num_partitions`` Spark merges the small partitions of a short table."""
    sort_cols = [F.col(k) for k in keys] + _cols(order)
    return (
        df.repartitionByRange(*filter(None, [num_partitions]), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def _join_segments(ranged: DataFrame, seg: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    if keys:
        cond = reduce(
            lambda a, b: a & b,
            [ranged["_pid"] == seg["_pid"]] + [ranged[k].eqNullSafe(seg[k]) for k in keys],
        )
        return ranged.join(seg, cond).select(ranged["*"], *[seg[c] for c in cols])
    return ranged.join(F.broadcast(seg), "_pid")  # one row per partition


def ordered_position(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 1 for the first row of each key in ``order``, 2 for the next, ...

    With ``keys`` empty this is a global 1..n numbering. ``order`` must be a total
    order within a key (add a unique column to break ties) so that the numbering is
    deterministic.
    """
    ranged = _ranged(df, keys, order, num_partitions)
    seg = ranged.groupBy("_pid", *keys).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    joined = _join_segments(ranged, seg, keys, ["_first", "_off"])
    return joined.withColumn(
        out_col, (F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("bigint")
    ).drop("_pid", "_mid", "_first", "_off")


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    values: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that value over the rows of the
    same key strictly before this one in ``order`` (a total order). A hot key is split
    across partitions; each partition sums locally and adds the totals of the key's
    earlier partitions. All sums share one range partitioning."""
    tmp = {out: f"_v_{i}" for i, out in enumerate(values)}
    base = df.select("*", *[v.alias(tmp[out]) for out, v in values.items()])
    ranged = _ranged(base, keys, order, num_partitions)
    w_local = Window.partitionBy("_pid", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(t).over(w_local), F.lit(0)).alias(f"_l{t}") for t in tmp.values()]
    )
    seg = ranged.groupBy("_pid", *keys).agg(*[F.sum(t).alias(f"_t{t}") for t in tmp.values()])
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(
        "_pid", *keys, *[F.coalesce(F.sum(f"_t{t}").over(w), F.lit(0)).alias(f"_o{t}") for t in tmp.values()]
    )
    joined = _join_segments(local, seg, keys, [f"_o{t}" for t in tmp.values()])
    out = joined.select(
        "*", *[(F.col(f"_o{t}") + F.col(f"_l{t}")).alias(name) for name, t in tmp.items()]
    )
    helpers = ["_pid", "_mid"] + [c for t in tmp.values() for c in (t, f"_l{t}", f"_o{t}")]
    return out.drop(*helpers)


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    value: Column,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows of the same key strictly before
    this one in ``order`` (a total order); see ``running_sums``."""
    return running_sums(df, keys, order, {out_col: value}, num_partitions)


def running_max(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    value: Column,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value`` among the rows of the same key up to and including
    this one in ``order`` (a total order). A hot key is split across partitions, as for ``running_sums``."""
    ranged = _ranged(df.withColumn("_v", value), keys, order, num_partitions)
    here = Window.partitionBy("_pid", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = ranged.groupBy("_pid", *keys).agg(F.max("_v").alias("_most")).withColumn("_most", F.max("_most").over(before))
    joined = _join_segments(ranged.withColumn("_local", F.max("_v").over(here)), seg, keys, ["_most"])
    return joined.withColumn(out_col, F.greatest("_local", "_most")).drop("_pid", "_mid", "_v", "_local", "_most")


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: list[float]) -> DataFrame:
    """Exact percentiles per key, linearly interpolated at position 1 + p(n - 1) of the
    sorted values; one row per key with a column ``p<100p>`` per percentile.
    ``keys`` must not be empty (add a constant key for a single group).

    Equal values are counted first (combined map-side), so what is shuffled and
    numbered is one row per distinct value of a key, not one per row: latencies in
    whole milliseconds repeat heavily. A running sum of the counts gives each
    distinct value its range of ranks, split across partitions as ``running_sum``
    does, and the value whose range holds each needed rank is picked out.
    """
    if not keys:
        raise ValueError("exact_percentiles needs at least one key column")
    vals = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_x"))
    hist = vals.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_sum(hist, keys, ["_x"], F.col("_c"), "_before")
    counts = ranked.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    renamed = [f"_key_{k}" for k in keys]

    def holds(rank: Column) -> Column:
        return (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_c"))

    # one row per key and percentile: its position and the two ranks around it
    wanted = counts.select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)],
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), (F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)).alias("pos"))
            for i, p in enumerate(ps)
        ])).alias("_w"),
    ).select(*renamed, F.col("_w.i").alias("_i"), F.col("_w.pos").alias("_pos"))
    wanted = wanted.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)])
    j = ranked.join(wanted, cond & (holds(F.col("_lo")) | holds(F.col("_hi"))))
    v = j.groupBy(*keys, "_i").agg(
        F.first("_pos").alias("_pos"),
        F.first("_lo").alias("_lo"),
        F.max(F.when(holds(F.col("_lo")), F.col("_x"))).alias("_vlo"),
        F.max(F.when(holds(F.col("_hi")), F.col("_x"))).alias("_vhi"),
    )
    interpolated = (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).cast("double")
    per_key = v.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        *[F.max(F.when(F.col("_i") == i, interpolated)).alias(f"p{round(p * 100)}") for i, p in enumerate(ps)]
    )
    return counts.join(per_key, cond, "left").drop(*renamed, "_n")


def kth_smallest(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    k: int,
    salts: int = 64,
) -> DataFrame:
    """Per key, the k-th smallest ``struct(order)`` (null when the key has fewer than k rows).

    Two rounds keep a hot key from landing in one task: rows are first ranked
    within (key, salt) groups, a key's rows being spread over ``salts`` groups,
    and only the first k of each group, at most ``k * salts`` rows per key, are
    ranked again per key. ``order`` must be a total order (end it with a unique column).
    """
    o = F.struct(*[F.col(c) for c in order]).alias("_o")
    salted = df.select(*keys, o).withColumn(
        "_salt", F.pmod(F.xxhash64("_o"), F.lit(salts))
    )
    w1 = Window.partitionBy(*keys, "_salt").orderBy("_o")
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy("_o")
    return (
        local.withColumn("_r", F.row_number().over(w2))
        .filter(F.col("_r") == k)
        .select(*keys, F.col("_o").alias("kth"))
    )
