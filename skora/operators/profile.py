"""Table profiles, exact and approximate quantiles, histograms and kernel
densities.

What a task learns from its rows is small (counts of bins, sums over a grid), so
these jobs read the table a few times and shuffle next to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skora.operators.topk import top_k_per_group
from skora.session import cut_lineage

NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _sortable(values: np.ndarray) -> np.ndarray:
    """Integers in the order of the doubles, NaN last."""
    bits = (values + 0.0).view(np.int64)  # minus zero equals zero
    return np.where(np.isnan(values), np.iinfo(np.int64).max, bits ^ ((bits >> 63) & np.iinfo(np.int64).max))


def quantiles_by_refinement(df: DataFrame, sizes: dict[str, int], quantiles: tuple[float, ...],
                            bins: int = 4096) -> dict[str, tuple[float, ...]]:
    """Exact quantiles of several numeric columns with linear interpolation.

    ``sizes`` tells each column's non-null rows, at least one. Each scan counts
    the values of all columns in bins around every order statistic still sought,
    and goes on inside the bin that holds it until that bin has a single value:
    two or three scans as a rule, six at most. Only bin counts are shuffled.
    """
    full = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)
    places = {c: [q * (n - 1) for q in quantiles] for c, n in sizes.items()}
    # (column, place) -> range of sortable values, and the place within it
    sought = {(c, int(r)): (*full, int(r)) for c, at in places.items() for x in at for r in (math.floor(x), math.ceil(x))}
    while spans := sorted({(c, low, high) for (c, _), (low, high, _) in sought.items() if low < high}):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [(np.zeros(bins, np.int64), np.full(bins, full[1]), np.full(bins, full[0])) for _ in spans]
            for batch in batches:
                values = {c: _sortable(batch[c].drop_null().to_numpy(zero_copy_only=False)) for c in {s[0] for s in spans}}
                for (c, low, high), (n, least, most) in zip(spans, totals):
                    inside = values[c][(values[c] >= low) & (values[c] <= high)]
                    width = np.uint64((high - low) // bins + 1)
                    at = ((inside.view(np.uint64) - np.int64(low).view(np.uint64)) // width).astype(np.int64)
                    n += np.bincount(at, minlength=bins)
                    np.minimum.at(least, at, inside)
                    np.maximum.at(most, at, inside)
            for number, (n, least, most) in enumerate(totals):
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), number)), *map(pa.array, (at, n[at], least[at], most[at]))],
                                                 ["span", "bin", "n", "least", "most"])

        counts = (df.select(*[F.col(c).cast("double").alias(c) for c in sizes])
                  .mapInArrow(count, "span long, bin long, n long, least long, most long").groupBy("span", "bin")
                  .agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")).toPandas()
                  .sort_values(["span", "bin"]))
        by_span = {spans[i]: part for i, part in counts.groupby("span")}
        for key, (low, high, place) in sought.items():
            if low < high:
                part = by_span[(key[0], low, high)]
                ends = part["n"].cumsum().to_numpy()
                i = int(np.searchsorted(ends, place, side="right"))
                sought[key] = (int(part["least"].iloc[i]), int(part["most"].iloc[i]), place - int(ends[i] - part["n"].iloc[i]))

    def value(column: str, place: int) -> float:
        bits = np.int64(sought[(column, place)][0])
        return float("nan") if bits == full[1] else float((bits ^ ((bits >> 63) & np.int64(full[1]))).view(np.float64))

    return {c: tuple(value(c, math.floor(x)) + (x - math.floor(x)) * (value(c, math.ceil(x)) - value(c, math.floor(x)))
                     if x % 1 else value(c, int(x)) for x in at) for c, at in places.items()}


def long_format(df: DataFrame, columns: list[str], id_col: str, value_type: str = "double",
                keep: list[str] | None = None) -> DataFrame:
    """``id, keep..., column, value`` rows for the given columns."""
    keep = list(keep or [])
    return df.select(id_col, *keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns])).alias("_kv")) \
        .select(id_col, *keep, "_kv.column", "_kv.value")


def profile_table(df: DataFrame, id_col: str) -> DataFrame:
    """One row per column: type, row and non-null counts, exact distinct
    count; top value and its frequency for strings; mean, sample std, min,
    exact quartiles and max for numbers.

    All counts and moments come from one scan, the quartiles from a few more,
    whatever the number of columns. ``id_col`` numbers the rows of string values.
    """
    dtypes = dict(df.dtypes)
    numeric = [c for c, t in df.dtypes if t in NUMERIC]
    strings = [c for c, t in df.dtypes if t == "string"]
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{name}_{i}") for i, c in enumerate(df.columns)
                                                       for name, f in (("n", F.count), ("d", F.count_distinct))],
                     *[f(F.col(c).cast("double")).alias(f"{name}_{df.columns.index(c)}") for c in numeric
                       for name, f in (("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))]).first()
    sizes = {c: counted[f"n_{df.columns.index(c)}"] for c in numeric}
    quartiles = quantiles_by_refinement(df, {c: n for c, n in sizes.items() if n}, (0.25, 0.5, 0.75))
    out = df.sparkSession.createDataFrame(
        [(c, dtypes[c], counted["rows"], counted[f"n_{i}"], counted[f"d_{i}"],
          *(counted[f"{name}_{i}"] if c in numeric else None for name in ("mean", "std", "min", "max")),
          *quartiles.get(c, (None,) * 3)) for i, c in enumerate(df.columns)],
        "column string, dtype string, rows long, non_null long, distinct long, mean double, std double, min double, "
        "max double, q25 double, q50 double, q75 double")
    if strings:
        text = long_format(df, strings, id_col, "string").where(F.col("value").isNotNull())
        freq = text.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
        top = top_k_per_group(freq, ["column"], [F.desc("freq"), F.asc("value")], 1) \
            .select("column", F.col("value").alias("top"), "freq")
        out = out.join(top, "column", "left")
    else:
        out = out.withColumn("top", F.lit(None).cast("string")).withColumn("freq", F.lit(None).cast("bigint"))
    return out.select("column", "dtype", "rows", F.col("non_null").cast("bigint"), F.col("distinct").cast("bigint"),
                      "top", F.col("freq").cast("bigint"), "mean", "std", "min", "q25", "q50", "q75", "max")


def profile_approx(df: DataFrame, columns: list[str], accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """Numeric profile for very large tables: exact counts, mean, min and
    max; HyperLogLog distinct counts and Greenwald-Khanna quartiles. One
    pass, with partial aggregation in every task."""
    rows = F.count(F.lit(1))
    parts = []
    for c in columns:
        v = F.col(c).cast("double")
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        parts.append(df.agg(rows.alias("rows"), F.count(c).alias("non_null"),
                            F.approx_count_distinct(c, rsd).alias("distinct"), F.avg(v).alias("mean"),
                            F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
                     .select(F.lit(c).alias("column"), "rows", "non_null", "distinct", "mean", "min",
                             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                             "max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(long_df: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins over ``[min, max]`` per column of a ``column, value``
    table; bin ``i`` covers ``[lo, hi)`` and the last also holds max. Empty
    bins appear with ``n = 0``; a constant column gives one bin."""
    vals = long_df.where(F.col("value").isNotNull())
    bounds = vals.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    span = F.col("_max") - F.col("_min")
    binned = vals.join(F.broadcast(bounds), "column").withColumn(
        "bin", F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("_min")) / span * bins), F.lit(bins - 1))).cast("int"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.withColumn("bin", F.explode(F.when(span == 0, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.lit(bins - 1)))))
    width = F.when(span == 0, F.lit(0.0)).otherwise(span / bins)
    grid = grid.withColumn("lo", F.col("_min") + F.col("bin") * width) \
        .withColumn("hi", F.when(F.col("bin") == bins - 1, F.col("_max")).when(span == 0, F.col("_max"))
                    .otherwise(F.col("_min") + (F.col("bin") + 1) * width))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def density(long_df: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on an even grid from
    ``min - 3b`` to ``max + 3b``, bandwidth ``b = s * n^(-1/5)``.

    Each task adds up the kernels of its values on the whole grid and sends one
    number per column and grid point.
    """
    vals = long_df.where(F.col("value").isNotNull()).select("column", F.col("value").cast("double").alias("value"))
    stats = vals.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                                       F.min("value").alias("min"), F.max("value").alias("max"))
    grids = {}  # one entry per profiled column
    for r in stats.where((F.col("n") >= 2) & (F.col("s") > 0)).collect():
        width = r.s * r.n ** -0.2
        grids[r.column] = (r.n, width, np.linspace(r.min - 3 * width, r.max + 3 * width, points))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros(points) for name in grids}
        for batch in batches:
            for name in pc.unique(batch["column"]).to_pylist():
                if name in grids:
                    _, width, x = grids[name]
                    found, times = np.unique(batch["value"].filter(pc.equal(batch["column"], name)).to_numpy(), return_counts=True)
                    for i in range(0, len(found), 1000):
                        z = (x - found[i:i + 1000, None]) / width
                        sums[name] += times[i:i + 1000] @ np.exp(-0.5 * z * z)
        for name, total in sums.items():
            n, width, x = grids[name]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * points), pa.array(np.arange(points, dtype=np.int32)), pa.array(x),
                 pa.array(total / (n * width * math.sqrt(2 * math.pi)))], ["column", "point", "x", "density"])

    return vals.mapInArrow(add, "column string, point int, x double, density double").groupBy("column", "point", "x").agg(
        F.sum("density").alias("density"))


def box_stats(long_df: DataFrame, group_cols: list[str], tie_col: str | None = None) -> DataFrame:
    """Box-plot statistics per group over non-null ``value``: quartiles by
    linear interpolation, whiskers at the furthest values within 1.5 IQR
    and the outlier count.

    Rows are first counted per (group, value), with partial aggregation in
    every task. The rest is window aggregates over that count table
    partitioned by group, one shuffle in all: Spark's exact ``percentile``
    weighted by the counts, then the whiskers, then the outliers. A window
    partition holds one entry per distinct value of a group, so a class with
    a third of all rows costs no more than its distinct values (image sizes
    and shapes repeat heavily). ``tie_col`` is not needed and kept for
    callers.
    """
    counts = long_df.where(F.col("value").isNotNull()) \
        .groupBy(*group_cols, F.col("value").cast("double").alias("value")).agg(F.count(F.lit(1)).alias("_w"))
    group = Window.partitionBy(*group_cols)
    v = F.col("value")
    quartiles = counts.withColumn("n", F.sum("_w").over(group)) \
        .withColumn("_q", F.percentile("value", [0.25, 0.5, 0.75], F.col("_w")).over(group)) \
        .withColumn("q1", F.col("_q")[0]).withColumn("median", F.col("_q")[1]).withColumn("q3", F.col("_q")[2])
    iqr = F.col("q3") - F.col("q1")
    whiskers = quartiles \
        .withColumn("low", F.min(F.when(v >= F.col("q1") - 1.5 * iqr, v)).over(group)) \
        .withColumn("high", F.max(F.when(v <= F.col("q3") + 1.5 * iqr, v)).over(group))
    outside = (v < F.col("low")) | (v > F.col("high"))
    marked = whiskers.withColumn("outliers", F.sum(F.when(outside, F.col("_w")).otherwise(0)).over(group)) \
        .withColumn("_first", F.row_number().over(group.orderBy("value")))
    return marked.where(F.col("_first") == 1).select(
        *group_cols, F.col("n").cast("bigint"), "q1", "median", "q3", "low", "high",
        F.col("outliers").cast("bigint"))


def rank_by(df: DataFrame, col: str, name: str, tie: str) -> DataFrame:
    """1-based rank by ``col`` descending, ``tie`` ascending, over a table of
    one row per class."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.desc(col), F.asc(tie))).cast("int"))


def distribution_gaps(values: DataFrame, group_col: str, side_col: str, value_col: str = "value") -> DataFrame:
    """How far the values of two sides lie apart, per group: ``n_a, n_b, mean_a,
    mean_b`` for the rows whose ``side_col`` is true and false, and ``max_gap``, the
    largest difference over all x between the shares of each side that are at
    most x (0 for equal distributions, 1 for ranges that do not touch). The mean of
    an empty side is null, and so is the gap.

    Counts per value are range-partitioned, and each partition adds up its own
    part of the curves, so a group of any size is spread over the tasks.
    """
    a, value = F.col(side_col), F.col(value_col)
    rows = values.where(value.isNotNull() & a.isNotNull())
    counts = cut_lineage(rows.groupBy(group_col, value_col).agg(F.count_if(a).alias("_a"), F.count_if(~a).alias("_b"))
                         .repartitionByRange(group_col, value_col).withColumn("_part", F.spark_partition_id()))
    parts = counts.groupBy(group_col, "_part").agg(*[F.sum(c).alias(f"{c}_sum") for c in ("_a", "_b")])
    whole = Window.partitionBy(group_col)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group_col, "_part", *[F.coalesce(F.sum(f"{c}_sum").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_a", "_b")],
                         *[F.sum(f"{c}_sum").over(whole).alias(f"{c}_all") for c in ("_a", "_b")])
    within = Window.partitionBy(group_col, "_part").orderBy(value_col)
    curves = counts.select("*", *[F.sum(c).over(within).alias(f"{c}_here") for c in ("_a", "_b")]).join(parts, [group_col, "_part"])
    share_a, share_b = [(F.col(f"{c}_before") + F.col(f"{c}_here")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in ("_a", "_b")]
    both = (F.sum("_a") > 0) & (F.sum("_b") > 0)
    means = [F.when(F.sum(c) > 0, F.sum(value * F.col(c)) / F.nullif(F.sum(c), F.lit(0))).alias(name) for c, name in (("_a", "mean_a"), ("_b", "mean_b"))]
    return curves.groupBy(group_col).agg(F.sum("_a").alias("n_a"), F.sum("_b").alias("n_b"), *means,
                                         F.when(both, F.max(F.abs(share_a - share_b))).alias("max_gap"))
