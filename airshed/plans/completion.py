"""Monthly means for every province and month, with an estimate that never uses the month's own readings.

A province's estimate is its level in its other months, moved by what the month
did to all other provinces.  How far it is moved (0 to 1) is fitted on the other
provinces as well, so an estimate doesn't depend on the value it stands beside.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import nan_to_null, ntz_literal
from airshed.plans.requests import DEFAULT_END, DEFAULT_START

# Deviations enter the sums as whole thousandths: such sums are exact, so taking one province out leaves no trace of it.
STEPS = 1000


def _estimates(months: int, sums: np.ndarray):
    """Estimates for provinces given with their means, from sums over all provinces by month."""
    count, moved, off, off_moved, squares, total = sums

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            means = np.array([[np.nan if v is None else v for v in row] for row in batch["means"]], float).reshape(-1, months)
            own = np.array(batch["own"].tolist(), np.int64).reshape(-1, 4, months)
            seen = ~np.isnan(means)
            # Everything from here to ``weight`` is about the other provinces alone.
            others = count - seen
            sum_moved, sum_off = (moved - own[:, 0]) / STEPS, (off - own[:, 1]) / STEPS
            sum_both = (off_moved - own[:, 0] * own[:, 1]) / STEPS**2
            sum_squares = (squares - own[:, 0] ** 2) / STEPS**2
            less = np.maximum(others - 1, 1)
            up = np.where(others > 1, (sum_moved * sum_off - sum_both) / less, 0).sum(1)
            down = np.where(others > 1, ((others - 2) * sum_moved**2 + sum_squares) / less**2, 0).sum(1)
            weight = np.clip(np.divide(up, down, out=np.zeros_like(up), where=down > 0), 0, 1)
            shift = weight[:, None] * sum_moved / np.maximum(others, 1)
            level = np.where(seen, means - shift, 0)
            rest = 1 - np.eye(months)
            months_left = seen @ rest
            found = (level[:, None, :] * rest).sum(2) / np.maximum(months_left, 1) + shift
            # Without another month of its own, a province gets the others' mean.
            sum_total = (total - own[:, 2]) / STEPS
            overall = (sum_total.sum(1) / np.maximum(others.sum(1), 1))[:, None]
            mean = np.where(others > 0, sum_total / np.maximum(others, 1), overall)
            found = np.maximum(np.where(months_left > 0, found, mean), 0)
            yield pd.DataFrame(
                {
                    "province_id": np.repeat(batch["province_id"].to_numpy(), months),
                    "place": np.tile(np.arange(months), len(batch)),
                    "observed_pm2_5": means.ravel(),
                    "estimated_pm2_5": found.ravel(),
                }
            )

    return estimate


def complete_monthly_pm25(
    air_pollution: DataFrame, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END
) -> DataFrame:
    """Observed and estimated mean pm2_5 for every province and every month from ``start``'s to ``end``'s.

    The observed mean is null for a month without readings; every month has an
    estimate.  It is finite, never negative, and 0 if neither another month of
    the province nor another province has readings.
    """
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    first = ntz_literal(_dt.datetime(start.year, start.month, 1))
    place = (F.year("date_time") - start.year) * 12 + F.month("date_time") - start.month
    monthly = air_pollution.groupBy("province_id", place.alias("place")).agg(F.avg(nan_to_null("pm2_5")).alias("mean"))
    # One column a month: the span is short, whatever the number of readings.
    wide = monthly.groupBy("province_id").agg(F.array(*[F.max(F.when(F.col("place") == i, F.col("mean"))) for i in range(months)]).alias("means"))

    def steps(c):
        return F.coalesce(F.round(c * STEPS).cast("bigint"), F.lit(0))

    def add(total, m):
        return total + F.coalesce(m, F.lit(0.0))

    known = F.size(F.array_compact("means"))
    total = F.aggregate("means", F.lit(0.0), add)
    wide = wide.withColumns({"known": known, "sum": total})
    moved = F.transform("means", lambda m: steps(m - F.col("sum") / F.col("known")))
    off = F.transform("means", lambda m: F.when(F.col("known") > 1, steps(m - (F.col("sum") - m) / (F.col("known") - 1))).otherwise(0))
    own = F.concat(moved, off, F.transform("means", steps), F.transform("means", lambda m: m.isNotNull().cast("bigint")))
    wide = wide.select("province_id", "means", own.alias("own"))

    def entry(kind: int, i: int):
        return F.get("own", F.lit(kind * months + i))

    each = [
        [entry(3, i), entry(0, i), entry(1, i), entry(0, i) * entry(1, i), entry(0, i) * entry(0, i), entry(2, i)]
        for i in range(months)
    ]
    row = wide.agg(*[F.coalesce(F.sum(each[i][k]), F.lit(0)) for k in range(6) for i in range(months)]).first()
    sums = np.array(row, np.int64).reshape(6, months)
    schema = "province_id bigint, place int, observed_pm2_5 double, estimated_pm2_5 double"
    found = wide.mapInPandas(_estimates(months, sums), schema)
    month = F.add_months(first.cast("date"), F.col("place"))
    return found.select(
        "province_id", F.year(month).cast("int").alias("year"), F.month(month).cast("int").alias("month"),
        nan_to_null("observed_pm2_5").alias("observed_pm2_5"), "estimated_pm2_5",
    )
