"""Mixing sources to target weights by entropy balancing.

Each document gets an expected number of copies (its rate).  Among all rates
that give every source its target number of words, the mix takes those nearest
to the documents' base rates in relative entropy, a word counting as the unit.
The dual of this convex problem has one number per source, and the solution
tilts the base rates exponentially: ``rate = min(cap, base * exp(tilt))``.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airshed.llm.common import free_name, staged, text_of, word_count

BINS = 4096


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0
) -> dict[str | None, float]:
    """Target words per source.

    Sources, by code point and null last, take the ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``cap`` times its
    source; what is above is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= cap * sizes[s]}
        if not full:
            return targets | {s: float(weight[s] * level) for s in open_}
        targets |= {s: float(cap * sizes[s]) for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_ -= full
    return targets


TYPES = {"long": pa.int64(), "double": pa.float64(), "longs": pa.list_(pa.int64())}


def _with(rows: DataFrame, per_source: dict[str | None, tuple], **columns: str) -> DataFrame:
    """Add one source's values to each of its rows; ``columns`` gives their names and types."""
    values = zip(*per_source.values(), strict=True) if per_source else [[] for _ in columns]
    arrays = {"of": pa.array(list(per_source), pa.string())}
    arrays |= {n: pa.array(v, TYPES[t]) for (n, t), v in zip(columns.items(), values, strict=True)}
    # From an Arrow table Spark knows how small the values are, and chooses the join by that.
    table = rows.sparkSession.createDataFrame(pa.table(arrays))
    return rows.join(table, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _by_source(rows: DataFrame, **sums) -> dict[str | None, dict]:
    """Aggregates by source, brought to the driver: as many rows as there are sources."""
    return {r["source"]: r.asDict() for r in rows.groupBy("source").agg(*[c.alias(n) for n, c in sums.items()]).collect()}


def balance(
    sizes: DataFrame, targets: dict[str | None, float], cap: float = 2.0, tolerance: float = 1e-6, most: int = 60
) -> dict[str | None, float]:
    """The tilt of each source, by Newton's method on the dual.

    An iteration is one distributed pass over ``source, size, base``, which
    sums each source's words at the present tilt and their slope.  A step that
    leaves the interval known to hold the solution is replaced by its middle.
    """
    tilt = dict.fromkeys(targets, 0.0)
    low, high = dict.fromkeys(targets, -math.inf), dict.fromkeys(targets, math.inf)
    for _ in range(most):
        rate = F.col("base") * F.exp("tilt")
        sums = _by_source(
            _with(sizes, {s: (t,) for s, t in tilt.items()}, tilt="double"),
            taken=F.sum(F.col("size") * F.least(rate, F.lit(cap))),
            slope=F.sum(F.when(rate < cap, F.col("size") * rate).otherwise(0.0)),
        )
        moved = False
        for source, found in sums.items():
            excess = found["taken"] - targets[source]
            if abs(excess) <= tolerance * max(1.0, targets[source]):
                continue
            at, moved = tilt[source], True
            if excess < 0:
                low[source] = at
            else:
                high[source] = at
            new = at - max(-2.0, min(2.0, excess / found["slope"])) if found["slope"] > 0 else math.nan
            if not low[source] < new < high[source]:
                new = (max(low[source], at - 4) + min(high[source], at + 4)) / 2
            tilt[source] = new
        if not moved:
            break
    # Sums of fractions depend on their order in the last digits; the result must not.
    return {s: round(t, 9) for s, t in tilt.items()}


def mix_sources(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    source_col: str = "source",
    carry: tuple[str, ...] = ("doc_id",),
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    cap: int = 2,
    base: str | None = None,
) -> DataFrame:
    """How many copies of each document the mix takes, so that each source nears its target words.

    Targets come from :func:`source_targets`.  ``base`` names a column of
    positive base rates (all 1 by default; null or other values count as 1).
    Columns: ``carry``, ``size`` (words), ``source_size``, ``target``,
    ``rate``, ``copies`` (0 to ``cap``) and ``taken`` (``size * copies``).

    Rates are rounded within each source: every document gets the whole part of
    its rate, and documents in an order drawn from their ids and fractions get
    one more until the target is reached; a few documents of fitting size close the
    rest.  The same rows give the same copies on every run.

    A null text has no words; null sources form one source, the last.  Repeated
    rows are separate documents.  An empty table gives an empty result.  Only
    as many rows as there are sources reach the driver.
    """
    row = free_name(docs, "row")
    rate_0 = F.lit(1.0) if base is None else F.when(F.col(base) > 0, F.least(F.col(base).cast("double"), F.lit(1e6)))
    sizes = staged(
        docs.select(
            F.monotonically_increasing_id().alias(row),
            *[F.col(c).alias(f"{row}_{c}") for c in carry],
            F.col(source_col).cast("string").alias("source"),
            word_count(text_of(text_col)).alias("size"),
            F.coalesce(rate_0, F.lit(1.0)).alias("base"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string")), 11).alias("draw"),
        ),
        "sizes",
    )
    source_size = {s: r["n"] for s, r in _by_source(sizes, n=F.sum("size")).items()}
    targets = source_targets(source_size, weights, share, cap)
    tilts = balance(sizes, targets, cap)
    known = {s: (int(source_size[s]), float(targets[s]), float(tilts[s])) for s in targets}
    rates = _with(sizes, known, source_size="long", target="double", tilt="double")
    rates = rates.withColumn("rate", F.least(F.col("base") * F.exp("tilt"), F.lit(float(cap))))
    # A rate within a millionth of a whole number is that number.
    whole = F.floor(F.col("rate") + 1e-6)
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    # The smaller a document's draw and the larger its fraction, the earlier its turn, from 0 to 1.
    turn = F.when(part > 0, F.col("draw") / (F.col("draw") + part * 2.0**53))
    rates = rates.withColumns({"whole": whole, "turn": turn}).withColumn("bin", F.floor(F.col("turn") * BINS))
    places = _places(rates, row, targets)
    first = F.struct(F.col("turn"), F.col(row)) <= F.struct(F.col("last_turn"), F.col("last_row"))
    more = F.col("turn").isNotNull() & ((F.col("bin") < F.col("cut")) | first | F.array_contains("fitting", F.col(row)))
    copies = (F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")).cast("int")
    placed = _with(rates, places, cut="long", last_turn="double", last_row="long", fitting="longs")
    return placed.withColumn("copies", copies).select(
        *[F.col(f"{row}_{c}").alias(c) for c in carry],
        "size", "source_size", "target", "rate", "copies", (F.col("size") * F.col("copies")).alias("taken"),
    )


def _places(rates: DataFrame, row: str, targets: dict[str | None, float]) -> dict[str | None, tuple]:
    """Where each source's turns end: whole bins, the last turn in the next bin, and rows of fitting size."""
    sure = _by_source(rates, n=F.sum(F.col("size") * F.col("whole")))
    left = {s: targets[s] - sure[s]["n"] for s in targets}
    waiting = rates.where("turn is not null")
    # Running totals need an order.  Over bins they need few rows, and over
    # single documents only those of the one bin where the target is reached.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    bins = waiting.groupBy("source", "bin").agg(F.sum("size").alias("size")).withColumn("running", running)
    over = _with(bins, {s: (v,) for s, v in left.items()}, room="double").where("running > room")
    cuts = _by_source(over, cut=F.min("bin"), before=F.min(F.col("running") - F.col("size")))
    places = {s: (cuts[s]["cut"] if s in cuts else BINS + 1, -1.0, -1) for s in targets}
    left = {s: left[s] - (cuts[s]["before"] if s in cuts else 0.0) for s in targets}
    in_cut = _with(waiting, {s: (p[0], left[s]) for s, p in places.items()}, cut="long", room="double").where("bin = cut")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("turn", row))
    fits = in_cut.withColumn("running", running).where("running <= room")
    for s, r in _by_source(fits, last=F.max(F.struct("turn", row)), n=F.sum("size")).items():
        places[s] = (places[s][0], *r["last"])
        left[s] -= r["n"]
    fitting: dict[str | None, list[int]] = {s: [] for s in targets}
    for _ in range(5):
        state = {s: (*places[s], left[s], fitting[s]) for s in cuts if abs(left[s]) > 1e-3 * targets[s]}
        if not state:
            break
        rest = _with(
            waiting, state, cut="long", last_turn="double", last_row="long", room="double", fitting="longs"
        ).where(
            (F.col("bin") >= F.col("cut"))
            & (F.struct("turn", row) > F.struct("last_turn", "last_row"))
            & ~F.array_contains("fitting", F.col(row))
            & (F.abs(F.col("size") - F.col("room")) < F.abs("room"))
        )
        best = F.min(F.struct(F.abs(F.col("size") - F.col("room")), F.col("draw"), F.col(row), F.col("size")))
        for s, r in _by_source(rest, best=best).items():
            fitting[s].append(r["best"][row])
            left[s] -= r["best"]["size"]
    return {s: (*places[s], fitting[s]) for s in targets}
