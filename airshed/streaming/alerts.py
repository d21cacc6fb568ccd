"""Alerts for poor air, raised and cleared per province as payloads land.

The stream's state is each province's current reading.  Spark keeps it with the
stream's checkpoint, and the file sink lists the files of finished micro-batches
only, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airshed.functions.columns import epoch_to_ntz
from airshed.plans.readings import LANDED_READINGS_SQL, loadable_payloads
from airshed.schemas import AQI
from airshed.sources.tables import Warehouse
from airshed.streaming.ingest import landed_payload_stream

ALERTS = "air_quality_alerts"
ALERT_STORAGE = (
    f"response_id bigint, province_id bigint, changed_at timestamp_ntz, on_alert boolean, date_time timestamp_ntz, {AQI} int"
)
# The current reading: its hour, when and by which payload it landed, its place there, and its index.
_CURRENT = "dt bigint, landed bigint, response_id bigint, pos int, aqi int"
_CHANGE = "response_id bigint, province_id bigint, landed bigint, on_alert boolean, dt bigint, aqi int"


def _micros(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(c))


def latest_in_payload(responses: DataFrame) -> DataFrame:
    """One row per loadable payload that has a reading with an index: the latest of these."""
    # The place counts all readings of the payload.
    placed = F.transform("list", lambda r, i: F.struct(r["dt"].alias("dt"), i.alias("pos"), r["main"]["aqi"].alias("aqi")))
    latest = F.array_max(F.filter(placed, lambda r: r["dt"].isNotNull() & r["aqi"].isNotNull()))
    rows = loadable_payloads(responses).select("province_id", "response_id", _micros("fetched_at").alias("landed"), latest.alias("r"))
    return rows.where("r is not null").select("province_id", "r.dt", "landed", "response_id", "r.pos", "r.aqi")


def _changes(level: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """The payloads of one province that switch its alert, in landing order."""
        current = state.get if state.exists else None
        landed = pd.concat(list(batches)).sort_values(["landed", "response_id", "pos"])
        changes = []
        for reading in landed[["dt", "landed", "response_id", "pos", "aqi"]].itertuples(index=False, name=None):
            before = current is not None and current[4] >= level
            if current is None or reading[:4] > current[:4]:
                current = tuple(map(int, reading))
            if (current[4] >= level) != before:
                changes.append((reading[2], key[0], reading[1], not before, current[0], current[4]))
        state.update(current)
        yield pd.DataFrame(changes, columns=[c.split()[0] for c in _CHANGE.split(", ")])

    return follow


def air_quality_alert_stream(
    wh: Warehouse,
    landing_path: str,
    checkpoint_path: str,
    level: int = 4,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write one row for every payload that puts a province on alert or takes it off.

    A province is on alert while the index of its latest hour, as last landed,
    is at least ``level``.  Payloads come in landing order; one with only older
    hours changes nothing, however late it is.  No reading is dropped for
    lateness, and any split into micro-batches gives the same alerts.
    """
    payloads = latest_in_payload(landed_payload_stream(wh.spark, landing_path, max_files_per_trigger))
    changes = payloads.groupBy("province_id").applyInPandasWithState(
        _changes(level), _CHANGE, _CURRENT, "append", GroupStateTimeout.NoTimeout
    )
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    alerts = changes.select(
        "response_id", "province_id", F.timestamp_add("MICROSECOND", F.col("landed"), epoch).alias("changed_at"), "on_alert",
        epoch_to_ntz("dt").alias("date_time"), F.col("aqi").alias(AQI),
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", wh.path(ALERTS))
    return writer.option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(wh: Warehouse) -> DataFrame:
    """All alerts so far."""
    if not wh.exists(ALERTS):
        return wh.spark.createDataFrame([], ALERT_STORAGE)
    return wh.spark.read.schema(ALERT_STORAGE).parquet(wh.path(ALERTS))


# Statement stating the alerts of all landed payloads at level 4 (DuckDB dialect).
AIR_QUALITY_ALERTS_SQL = f"""
with p as (
  select province_id, fetched_at, response_id, max(row(date_time, fetched_at, response_id, pos, air_quality_index)) as r
  from ({LANDED_READINGS_SQL}) x where air_quality_index is not null group by 1, 2, 3
), c as (
  select *, max(r) over (partition by province_id order by fetched_at, response_id) as cur from p
), s as (
  select *, struct_extract(cur, 5) >= 4 as on_alert from c
), b as (
  select *, lag(on_alert, 1, false) over (partition by province_id order by fetched_at, response_id) as before from s
)
select response_id, province_id, fetched_at as changed_at, on_alert, struct_extract(cur, 1) as date_time,
       struct_extract(cur, 5) as air_quality_index
from b where on_alert <> before
"""
