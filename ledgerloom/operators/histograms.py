"""Distributed histograms with linear or logarithmic bin edges.

A histogram is a table (bin, lo_edge, hi_edge, count) with empty bins
included. The value range comes from a one-row-per-series aggregate that is
broadcast (its size is the number of series, fixed by the caller). Each
value finds its bin by arithmetic and one comparison against the stored
edges, so counts agree exactly with the half-open intervals
[lo_edge, hi_edge) (the last bin closed). Counting is one grouped sum with
map-side combining; no value column ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SERIES = "_series"


def _prepare(values: DataFrame, col: str, series: str | None) -> DataFrame:
    s = F.col(series) if series else F.lit("")
    return values.select(s.alias(_SERIES), F.col(col).cast("double").alias("_x")) \
        .where(F.col("_x").isNotNull())


def _edges_linear(lo: Column, hi: Column, m: int) -> Column:
    """lo + i*(hi-lo)/m for i = 0..m."""
    return F.transform(F.sequence(F.lit(0), F.lit(m)),
                       lambda i: lo + (i.cast("double") * (hi - lo)) / m)


def _edges_log(a: Column, b: Column, m: int) -> Column:
    """10^(a + i*(b-a)/m) for i = 0..m."""
    return F.transform(F.sequence(F.lit(0), F.lit(m)),
                       lambda i: F.pow(F.lit(10.0), a + (i.cast("double") * (b - a)) / m))


def _assign(x: Column, guess: Column, edges: Column, m: int) -> Column:
    """Bin of x: clamped guess corrected by one step against the edges."""
    g = F.least(F.greatest(F.coalesce(F.floor(guess), F.lit(m - 1)), F.lit(0)), F.lit(m - 1))
    g = g.cast("int")
    lo_e = F.element_at(edges, g + 1)
    hi_e = F.element_at(edges, g + 2)
    return (F.when((x < lo_e) & (g > 0), g - 1)
            .when((x >= hi_e) & (g < m - 1), g + 1)
            .otherwise(g))


def _finish(binned: DataFrame, stats: DataFrame, m: int, series: str | None,
            extra: list[str]) -> DataFrame:
    counts = binned.groupBy(_SERIES, "_bin").agg(F.count(F.lit(1)).alias("count"))
    bins = stats.select(_SERIES, "_edges", *extra,
                        F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("_bin"))
    out = (bins.join(counts, [_SERIES, "_bin"], "left")
           .select(F.col(_SERIES).alias(series or _SERIES),
                   F.col("_bin").alias("bin"),
                   F.element_at("_edges", F.col("_bin") + 1).alias("lo_edge"),
                   F.element_at("_edges", F.col("_bin") + 2).alias("hi_edge"),
                   F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                   *extra))
    if not series:
        out = out.drop(_SERIES)
    return out


def _stats(v: DataFrame, extra_aggs: list[Column]) -> DataFrame:
    return (v.groupBy(_SERIES)
            .agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"), *extra_aggs))


def linear_histogram(values: DataFrame, col: str, bins: int,
                     series: str | None = None) -> DataFrame:
    """Equal-width bins between min and max (min-0.5 .. max+0.5 if equal)."""
    v = _prepare(values, col, series)
    lo = F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    stats = (_stats(v, []).withColumn("_lo", lo).withColumn("_hi", hi)
             .withColumn("_edges", _edges_linear(F.col("_lo"), F.col("_hi"), bins)))
    x = F.col("_x")
    guess = F.try_divide((x - F.col("_lo")) * bins, F.col("_hi") - F.col("_lo"))
    binned = (v.join(F.broadcast(stats.select(_SERIES, "_lo", "_hi", "_edges")), _SERIES)
              .select(_SERIES, _assign(x, guess, F.col("_edges"), bins).alias("_bin")))
    return _finish(binned, stats, bins, series, [])


def log_histogram(values: DataFrame, col: str, n_edges: int,
                  series: str | None = None, hi_offset: float = 0.0,
                  mean_as: str | None = None) -> DataFrame:
    """n_edges log-spaced edges from min to max + hi_offset (n_edges-1 bins).

    When min equals max + hi_offset the edges run from min-0.5 to min+0.5 in equal
    steps. Values must be positive.
    """
    m = n_edges - 1
    v = _prepare(values, col, series).where(F.col("_x") > 0)
    extra_aggs = [F.avg("_x").alias(mean_as)] if mean_as else []
    degenerate = F.col("_min") == F.col("_max") + hi_offset
    a = F.log10(F.col("_min"))
    b = F.log10(F.col("_max") + hi_offset)
    stats = (_stats(v, extra_aggs).withColumn("_deg", degenerate)
             .withColumn("_a", a).withColumn("_b", b)
             .withColumn("_edges", F.when(
                 degenerate, _edges_linear(F.col("_min") - 0.5, F.col("_min") + 0.5, m))
                 .otherwise(_edges_log(F.col("_a"), F.col("_b"), m))))
    x = F.col("_x")
    guess = F.when(F.col("_deg"), (x - F.col("_min") + 0.5) * m).otherwise(
        F.try_divide((F.log10(x) - F.col("_a")) * m, F.col("_b") - F.col("_a")))
    binned = (v.join(F.broadcast(stats.select(_SERIES, "_deg", "_min", "_a", "_b", "_edges")),
                     _SERIES)
              .select(_SERIES, _assign(x, guess, F.col("_edges"), m).alias("_bin")))
    return _finish(binned, stats, m, series, [mean_as] if mean_as else [])


def log_histogram_with_zero(values: DataFrame, col: str, n_edges: int = 50,
                            mean_as: str | None = None) -> DataFrame:
    """A bin [0, 1) followed by log bins from 1 to max (n_edges log edges).

    Edges: 0, then 10^(i*log10(max)/(n_edges-1)) for i = 0..n_edges-1, so
    n_edges bins in all. When max < 1 every value is 0 and the result is the
    single bin [0, 1).
    """
    m_log = n_edges - 1
    v = _prepare(values, col, None).where(F.col("_x") >= 0)
    extra_aggs = [F.avg("_x").alias(mean_as)] if mean_as else []
    stats = _stats(v, extra_aggs)
    small = F.col("_max") < 1
    big = F.log10(F.col("_max"))
    log_edges = _edges_log(F.lit(0.0), big, m_log)
    stats = (stats.withColumn("_small", small).withColumn("_L", big)
             .withColumn("_edges", F.when(small, F.array(F.lit(0.0), F.lit(1.0)))
                         .otherwise(F.concat(F.array(F.lit(0.0)), log_edges)))
             .withColumn("_nbins", F.when(small, F.lit(1)).otherwise(F.lit(n_edges))))
    x = F.col("_x")
    m = n_edges
    guess = F.when(x < 1, F.lit(0)).otherwise(
        1 + F.try_divide(F.log10(x) * m_log, F.col("_L")))
    bin_ = F.when(F.col("_small"), F.lit(0)).otherwise(
        _assign(x, guess, F.col("_edges"), m))
    binned = (v.join(F.broadcast(stats.select(_SERIES, "_small", "_L", "_edges")), _SERIES)
              .select(_SERIES, bin_.alias("_bin")))
    counts = binned.groupBy(_SERIES, "_bin").agg(F.count(F.lit(1)).alias("count"))
    extra = [mean_as] if mean_as else []
    bins = stats.select(_SERIES, "_edges", *extra,
                        F.explode(F.sequence(F.lit(0), F.col("_nbins") - 1)).alias("_bin"))
    return (bins.join(counts, [_SERIES, "_bin"], "left")
            .select(F.col("_bin").alias("bin"),
                    F.element_at("_edges", F.col("_bin") + 1).alias("lo_edge"),
                    F.element_at("_edges", F.col("_bin") + 2).alias("hi_edge"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    *extra))
