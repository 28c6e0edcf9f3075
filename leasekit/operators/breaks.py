"""Months in which a lease's production changes its level for good.

A lease has at most one figure a month, so its whole series is one short array.
Tasks cut the series of many leases at once: the best way to cut the first
months of a series is built from the best ways to cut fewer of them, and each
step is one numpy operation over all series of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_MONTHS = 3
BATCH_SERIES = 2_048


def best_cuts(series: list[np.ndarray], penalty: float) -> list[list[int]]:
    """Where to cut each series so that squared deviations from the means of its stretches plus ``penalty`` a cut are least.

    A stretch has ``MIN_MONTHS`` values at least; shorter series stay whole.
    """
    lengths = np.array([len(s) for s in series])
    values = np.zeros((len(series), lengths.max(initial=0) + 1))
    for row, s in zip(values, series):
        row[1:len(s) + 1] = s - s.mean() if len(s) else s
    sums, squares = values.cumsum(axis=1), (values ** 2).cumsum(axis=1)
    best = np.full(values.shape, np.inf)
    best[:, 0] = -penalty
    before = np.zeros(values.shape, np.int64)
    for stop in range(MIN_MONTHS, values.shape[1]):
        starts = np.arange(stop - MIN_MONTHS + 1)
        spread = squares[:, [stop]] - squares[:, starts] - (sums[:, [stop]] - sums[:, starts]) ** 2 / (stop - starts)
        costs = best[:, starts] + np.maximum(spread, 0) + penalty
        before[:, stop] = costs.argmin(axis=1)
        best[:, stop] = costs[np.arange(len(costs)), before[:, stop]]
    cuts = []
    for row, length in zip(before, lengths):
        found, at = [], row[length]
        while at > 0:
            found.append(int(at))
            at = row[at]
        cuts.append(found[::-1])
    return cuts


def production_breaks(latest: DataFrame, penalty: float = 30.0) -> DataFrame:
    """The months from which on a lease's gas or oil production keeps another level.

    ``latest`` has one row per ``lease_key`` and ``period`` with
    ``gas_production`` and ``oil_production``.  A series is the reported months
    in order, each as ln(1 + volume); negative and missing volumes count as 0.
    ``level_before`` and ``level_after`` are the typical volumes of the
    stretches on both sides of the break.
    """
    kinds = ["gas", "oil"]
    month = F.struct("period", *[F.log1p(F.greatest(F.coalesce(f"{k}_production", F.lit(0.0)), F.lit(0.0))).alias(k) for k in kinds])
    series = latest.groupBy("lease_key").agg(F.array_sort(F.collect_list(month)).alias("m")).select(
        "lease_key", F.col("m.period").alias("periods"), *[F.col(f"m.{k}").alias(k) for k in kinds])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BATCH_SERIES) for i in range(0, batch.num_rows, BATCH_SERIES)):
                rows, keys = [], part["lease_key"].to_pylist()
                for kind in kinds:
                    values = [np.array(v, float) for v in part[kind].to_pylist()]
                    for i, cuts in enumerate(best_cuts(values, penalty)):
                        edges = [0, *cuts, len(values[i])]
                        levels = [float(np.expm1(values[i][a:b].mean())) for a, b in zip(edges, edges[1:]) if b > a]
                        rows += [(keys[i], kind, part["periods"][i][at].as_py(), *levels[j:j + 2]) for j, at in enumerate(cuts)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, _BREAKS.types)], schema=_BREAKS)

    return series.mapInArrow(cut, "lease_key string, product string, period date, level_before double, level_after double")


_BREAKS = pa.schema([("lease_key", pa.string()), ("product", pa.string()), ("period", pa.date32()),
                     ("level_before", pa.float64()), ("level_after", pa.float64())])
