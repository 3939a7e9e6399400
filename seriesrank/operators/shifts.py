"""Days on which the level of a series shifts.

Each series is cut into runs so that the squared distances from the runs' means, plus a price for
every further run, are smallest. The price follows from how much neighbouring
values differ, so noisy series need larger shifts.

The cheapest cut up to each value builds on those before it, which no built-in
function expresses, so numpy does it. A series has at most one value for each calendar day. Spark deals the series
out by key and puts each in day order; a task then cuts a few of them at a time, side by side, since the steps for one
short series alone would cost more in calls than in arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PRICE = 3.0

# Series that a task cuts side by side.
TOGETHER = 16

RESULT = pa.schema(
    [
        ("country", pa.string()),
        ("reports", pa.int64()),
        ("cost", pa.float64()),
        ("shift_days", pa.list_(pa.date32())),
        ("levels", pa.list_(pa.float64())),
    ]
)


def cheapest_runs_of_all(series: Sequence[np.ndarray], price: float = PRICE) -> list[tuple[float, list[int]]]:
    """For every series the smallest cost and the first position of every run; of equally cheap cuts one with the fewest runs."""
    sizes = np.array([values.size for values in series])
    longest, rows = sizes.max(), np.arange(sizes.size)
    sums, squares = np.zeros((2, sizes.size, longest + 1))
    per_run = np.zeros(sizes.size)
    for i, values in enumerate(series):
        centred = values - values.mean()
        # Shorter series are followed by zeros, which no cut of their own values sees.
        sums[i, 1 : values.size + 1] = np.cumsum(centred)
        squares[i, 1 : values.size + 1] = np.cumsum(centred**2)
        if values.size > 1:
            per_run[i] = price * np.mean(np.diff(values) ** 2) / 2 * np.log(values.size)
    tie = 1e-10 * np.maximum(1.0, squares[rows, sizes])
    cost = np.repeat(-per_run[:, None], longest + 1, axis=1)
    runs, start = np.zeros((2, sizes.size, longest + 1), np.int32)
    per_length = 1 / np.arange(longest, 0, -1)
    for end in range(1, longest + 1):
        total = sums[:, end, None] - sums[:, :end]
        total *= total
        total *= per_length[-end:]
        spread = squares[:, end, None] - squares[:, :end]
        spread -= total
        np.maximum(spread, 0, out=spread)
        spread += cost[:, :end]
        best = spread.argmin(axis=1)
        cheap = spread <= (spread[rows, best] + tie)[:, None]
        if np.count_nonzero(cheap) > rows.size:
            best = np.where(cheap, runs[:, :end], longest + 1).argmin(axis=1)
        cost[:, end] = spread[rows, best] + per_run
        runs[:, end], start[:, end] = runs[rows, best] + 1, best
    found = []
    for i, size in enumerate(sizes):
        starts = [int(start[i, size])]
        while starts[-1]:
            starts.append(int(start[i, starts[-1]]))
        found.append((float(max(cost[i, size], 0.0)), starts[::-1]))
    return found


def cheapest_runs(values: np.ndarray, price: float = PRICE) -> tuple[float, list[int]]:
    """``cheapest_runs_of_all`` for one series."""
    return cheapest_runs_of_all([values], price)[0]


def whole_series(batches: Iterator[pa.RecordBatch], together: int = TOGETHER) -> Iterator[list[pa.Table]]:
    """The series of rows sorted by ``country``, ``together`` at a time, each whole even when batches part it."""
    ready, rest = [], None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        if not rows.num_rows:
            continue
        names = rows["country"].combine_chunks().dictionary_encode("encode")
        names = names.chunk(0) if isinstance(names, pa.ChunkedArray) else names
        bounds = [0, *(np.flatnonzero(np.diff(names.indices.to_numpy())) + 1).tolist()]
        for first, end in zip(bounds, bounds[1:]):
            ready.append(rows.slice(first, end - first))
            if len(ready) == together:
                yield ready
                ready = []
        rest = rows.slice(bounds[-1])
    ready += [] if rest is None else [rest]
    if ready:
        yield ready


def level_shifts(reports: DataFrame, price: float = PRICE) -> DataFrame:
    """One row per territory: its number of reports, the ``cost``, the days of shifts and the levels between them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in whole_series(batches):
            values = [one["cases"].to_numpy() for one in series]
            rows = []
            for one, cases, (cost, starts) in zip(series, values, cheapest_runs_of_all(values, price)):
                levels = [float(run.mean()) for run in np.split(cases, starts[1:])]
                days = one["day"].take(pa.array(starts[1:], pa.int64())).to_pylist()
                rows.append((one["country"][0].as_py(), cases.size, cost, days, levels))
            yield pa.record_batch([pa.array(column, kind.type) for column, kind in zip(zip(*rows), RESULT)], schema=RESULT)

    known = reports.where("cases is not null").select("country", "day", "cases")
    return known.repartition("country").sortWithinPartitions("country", "day").mapInArrow(
        cut, "country string, reports bigint, cost double, shift_days array<date>, levels array<double>"
    )
