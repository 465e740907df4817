"""One-pass summaries: heavy hitters, distinct counts and sampled totals."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    for pdf in batches:
        counts = pdf[column].value_counts()
        counters = counters.add(counts, fill_value=0)
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({column: counters.index.astype(str), "count": counters.values.astype("int64")})


def heavy_hitters(df: DataFrame, column: str, k: int) -> DataFrame:
    """Approximate counts of the most frequent values, in one pass.

    Each partition keeps a Misra-Gries summary of at most ``k`` counters,
    which undercounts any value by at most n_p / (k + 1) for a partition of
    n_p rows. Summing the summaries undercounts by at most N / (k + 1)
    overall and never overcounts; memory per task is bounded by ``k``.
    """
    summaries = df.select(column).filter(F.col(column).isNotNull()).mapInPandas(
        lambda it: _misra_gries(it, column, k), f"{column} string, count long")
    return summaries.groupBy(column).agg(F.sum("count").alias("count"))


def sampled_sum(df: DataFrame, group: str, value: str, fraction: float, seed: int) -> DataFrame:
    """Estimate per-group sums and line counts from a Bernoulli sample.

    Each row is kept with probability ``fraction``; the Horvitz-Thompson
    estimate divides sampled sums by it, and its standard error is
    sqrt((1 - f) / f^2 * sum of squares of the sampled values).
    """
    f = float(fraction)
    sample = df.sample(withReplacement=False, fraction=f, seed=seed)
    return sample.groupBy(group).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.count(F.lit(1)) / f).alias("lines_estimate"),
        (F.sum(value) / f).alias("sales_estimate"),
        F.sqrt((1 - f) / (f * f) * F.sum(F.col(value) * F.col(value))).alias("sales_std_error"))
