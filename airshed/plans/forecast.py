"""Next-month forecast of each province's mean air-quality index.

Candidate models over a province's observed monthly means:

* ``mean_reverting``: an AR(1) around the province's mean,
  ``x_next = mu + phi * (x_last - mu)``, with ``mu`` the mean up to ``x_last`` and ``phi`` fitted once over all
  provinces (least squares on month-to-month deviations, kept in [0, 1]);
* ``smoothing_<a>``: simple exponential smoothing with weight ``a``;
* ``previous_month``: repeat the last observed month.

The model with the lowest one-step-ahead mean absolute error over all
provinces' months is used; the previous-month forecast is a candidate, so the
chosen model is never worse than it in-sample.  Every step is a window over
one province's months (a handful of rows) or a global sum of a few numbers.

The smoothed level after month ``k`` is a weighted running sum,
``L_k = (1-a)^k * (x_0 + sum_{j=1..k} a (1-a)^-j x_j)``, so it is computed
with window sums rather than a row-by-row recursion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.schemas import AQI

# Smoothing weights tried besides the mean-reverting and previous-month models.
ALPHAS = (0.1, 0.2, 0.3, 0.5, 0.7)
MEAN_REVERTING, PREVIOUS_MONTH = "mean_reverting", "previous_month"


def monthly_means(rollup: DataFrame) -> DataFrame:
    """Observed months with a mean index, numbered 0.. per province in calendar order."""
    m = rollup.filter(F.col(f"avg_{AQI}").isNotNull()).select(
        "province_id", "year", "month", F.col(f"avg_{AQI}").alias("x")
    )
    order = Window.partitionBy("province_id").orderBy("year", "month")
    return m.withColumn("k", F.row_number().over(order) - 1)


def _smoothed(a: float) -> Column:
    """Smoothed level after each month for weight ``a`` (a window over one province's months)."""
    w = Window.partitionBy("province_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    b = 1.0 - a
    term = F.when(F.col("k") == 0, F.col("x")).otherwise(F.lit(a) * F.pow(F.lit(b), -F.col("k")) * F.col("x"))
    return F.pow(F.lit(b), F.col("k")) * F.sum(term).over(w)


def _with_levels(months: DataFrame, phi: float) -> DataFrame:
    """Adds, per month, each candidate's forecast for the following month."""
    so_far = Window.partitionBy("province_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    out = months.withColumn("mu", F.avg("x").over(so_far))
    out = out.withColumn(MEAN_REVERTING, F.col("mu") + F.lit(phi) * (F.col("x") - F.col("mu")))
    out = out.withColumn(PREVIOUS_MONTH, F.col("x"))
    for a in ALPHAS:
        out = out.withColumn(f"smoothing_{a}", _smoothed(a))
    return out


def candidate_names() -> list[str]:
    return [MEAN_REVERTING, PREVIOUS_MONTH, *[f"smoothing_{a}" for a in ALPHAS]]


def fit_phi(months: DataFrame) -> float:
    """Persistence of monthly deviations from each province's mean, pooled over provinces, in [0, 1]."""
    w = Window.partitionBy("province_id")
    d = months.withColumn("d", F.col("x") - F.avg("x").over(w))
    d = d.withColumn("d_prev", F.lag("d").over(w.orderBy("k")))
    row = d.agg(F.sum(F.col("d") * F.col("d_prev")).alias("num"), F.sum(F.col("d_prev") ** 2).alias("den")).first()
    if row.den is None or row.den == 0:
        return 1.0
    return min(1.0, max(0.0, row.num / row.den))


def choose_model(months: DataFrame, phi: float, names: Sequence[str] | None = None) -> str:
    """The candidate with the lowest one-step-ahead mean absolute error (ties: earlier candidate)."""
    names = list(names or candidate_names())
    lv = _with_levels(months, phi)
    prev = Window.partitionBy("province_id").orderBy("k")
    scored = lv.select("x", *[F.lag(F.col(f"`{n}`")).over(prev).alias(f"p{i}") for i, n in enumerate(names)])
    row = scored.agg(*[F.avg(F.abs(F.col("x") - F.col(f"p{i}"))).alias(f"e{i}") for i in range(len(names))]).first()
    scores = [(row[f"e{i}"] if row[f"e{i}"] is not None else float("inf"), i) for i in range(len(names))]
    return names[min(scores)[1]]


def next_month_aqi_forecast(rollup: DataFrame, min_months: int = 3, model: str | None = None) -> DataFrame:
    """Forecast for the calendar month after each province's last observed month.

    Provinces with fewer than ``min_months`` observed months get no row.
    ``model`` fixes the candidate; by default it is chosen on the data.
    """
    months = monthly_means(rollup)
    phi = fit_phi(months)
    chosen = model or choose_model(months, phi)
    lv = _with_levels(months, phi)
    last = lv.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("year", "month", F.col(f"`{chosen}`").alias("level")), "k").alias("last"),
    )
    nxt = F.add_months(F.make_date(F.col("last.year"), F.col("last.month"), F.lit(1)), 1)
    return last.filter(F.col("n") >= min_months).select(
        "province_id",
        F.year(nxt).cast("int").alias("year"),
        F.month(nxt).cast("int").alias("month"),
        F.col("last.level").alias(f"forecast_{AQI}"),
    )


def holdout_errors(rollup: DataFrame, min_months: int = 3, model: str | None = None) -> DataFrame:
    """Mean absolute error on each province's last month: the forecast against repeating the month before.

    Everything (``phi`` and the model choice included) is fitted on all
    months but the last; provinces need ``min_months`` training months.
    """
    months = monthly_means(rollup)
    counts = months.groupBy("province_id").agg(F.max("k").alias("kmax"))
    m = months.join(counts, "province_id")
    train = m.filter(F.col("k") < F.col("kmax")).drop("kmax")
    test = m.filter((F.col("k") == F.col("kmax")) & (F.col("kmax") >= min_months)).select(
        "province_id", F.col("x").alias("actual")
    )
    phi = fit_phi(train)
    chosen = model or choose_model(train, phi)
    lv = _with_levels(train, phi)
    fit = lv.groupBy("province_id").agg(
        F.max_by(F.struct(F.col(f"`{chosen}`").alias("level"), F.col("x").alias("prev")), "k").alias("f")
    )
    j = test.join(fit, "province_id")
    return j.agg(
        F.avg(F.abs(F.col("actual") - F.col("f.level"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("f.prev"))).alias("previous_month_mae"),
        F.count(F.lit(1)).alias("provinces"),
        F.lit(chosen).alias("model"),
        F.lit(phi).alias("phi"),
    )
