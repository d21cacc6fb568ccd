"""Landed API payloads to hourly readings, with quarantine and landing-order views.

Landing order of a reading is ``(fetched_at, response_id, pos)``: when the
payload landed, which payload, and the reading's position in its list.
Payload rows landed twice are identical copies with one ``response_id``; they
count once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import epoch_to_local, nan_to_null, ntz_literal
from airshed.functions.payloads import parse_body, rejection_reason
from airshed.operators.ordering import last_by
from airshed.schemas import AIR_POLLUTION, AQI, PAYLOAD_READING, POLLUTANTS

LANDING_ORDER = ("fetched_at", "response_id", "pos")
READING_KEY = ("province_id", "date_time")
FACT_COLUMNS = [f.name for f in AIR_POLLUTION.fields]


def _checked(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Payload rows with the typed parse (``parsed``) and the rejection ``reason``."""
    cols = ["response_id", "province_id", "fetched_at", "http_status", *extra]
    return responses.select(
        *cols, "body", parse_body("body").alias("parsed")
    ).withColumn("reason", rejection_reason("parsed"))


def loadable_payloads(responses: DataFrame) -> DataFrame:
    """Payloads that can be loaded, with their readings as the array ``list``."""
    # Leaving a generator, the readings are parsed once, whatever later filters ask.
    kept = F.when(F.col("reason").isNull(), F.array("parsed.list"))
    return _checked(responses).select("response_id", "province_id", "fetched_at", F.explode(kept).alias("list"))


def stage_payloads(responses: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse every payload once: one row per reading of a loadable body, one row per rejected payload.

    Columns: ``response_id, province_id, fetched_at, http_status, reason,
    pos``, the reading's index and pollutants and ``date_time``.  Rejected
    payloads have a ``reason`` and null reading columns; loadable ones have a
    null ``reason``.  Elements without ``dt`` and empty lists give no row.

    ``date_time`` is ``dt`` as wall-clock time in ``zone`` (default UTC),
    never in the session's zone.

    Rows leave a generator that carries the reason with each item, so later
    filters on ``reason`` stay above the parse: the optimizer cannot push them
    down and re-evaluate the JSON parse inside the filter.
    """
    checked = _checked(responses)

    def item(reason, r):
        return F.struct(reason.alias("reason"), r.alias("r"))

    no_reading = F.lit(None).cast(PAYLOAD_READING)
    items = F.when(
        F.col("reason").isNull(),
        F.transform("parsed.list", lambda e: item(F.lit(None).cast("string"), e)),
    ).otherwise(F.array(item(F.col("reason"), no_reading)))
    exploded = checked.select(
        "response_id",
        "province_id",
        "fetched_at",
        "http_status",
        F.posexplode(items).alias("pos", "it"),
    )
    kept = exploded.filter(F.col("it.reason").isNotNull() | F.col("it.r.dt").isNotNull())
    return kept.select(
        "response_id",
        F.col("province_id").cast("bigint").alias("province_id"),
        "fetched_at",
        "http_status",
        F.col("it.reason").alias("reason"),
        F.when(F.col("it.reason").isNull(), F.col("pos")).alias("pos"),
        F.col("it.r.main.aqi").cast("int").alias(AQI),
        *[F.col(f"it.r.components.{p}").cast("double").alias(p) for p in POLLUTANTS],
        epoch_to_local(F.col("it.r.dt"), zone).alias("date_time"),
    )


def staged_readings(staged: DataFrame) -> DataFrame:
    """Readings of loadable payloads, each landed copy counted once (keeps landing-order columns)."""
    return staged.filter(F.col("reason").isNull()).drop("reason", "http_status").dropDuplicates(
        ["response_id", "pos"]
    )


def validate_payloads(responses: DataFrame) -> DataFrame:
    """The ingest's quarantine: one row per payload that cannot be loaded, with the reason.

    Reasons, first match wins: ``http_error`` (status not 200), ``not_json``
    (null or not one JSON object), ``no_list`` (no ``list`` array),
    ``bad_value`` (an element is not an object, or ``dt``/``aqi`` is not an
    integer, or a component is neither a number nor null).  Loadable payloads
    are dropped by the generator itself, and only rejected rows are shuffled
    to drop landed copies.
    """
    return _rejects(responses).dropDuplicates(["response_id"])


def _rejects(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected payload rows with their reason; loadable rows are dropped by the generator."""
    return _checked(responses, extra).select(
        "response_id",
        "province_id",
        "fetched_at",
        "http_status",
        *extra,
        F.explode(F.when(F.col("reason").isNotNull(), F.array(F.col("reason")))).alias("reason"),
    )


def quarantine_from_staged(staged: DataFrame) -> DataFrame:
    return (
        staged.filter(F.col("reason").isNotNull())
        .select("response_id", "province_id", "fetched_at", "http_status", "reason")
        .dropDuplicates(["response_id"])
    )


def normalize_readings(responses: DataFrame, created_at: _dt.datetime, zone: str = "UTC") -> DataFrame:
    """Hourly reading rows with the stored fact columns, one per list element with a ``dt``.

    ``date_time`` is ``dt`` as UTC wall-clock time (independent of the
    session zone); ``created_at`` is the run's load time.  Repeated readings
    within or across payloads are kept; copies of one landed payload are not.
    """
    return normalized(stage_payloads(responses, zone), created_at)


def normalized(staged: DataFrame, created_at: _dt.datetime) -> DataFrame:
    """The reading rows of payloads parsed by :func:`stage_payloads`."""
    return staged_readings(staged).withColumn("created_at", ntz_literal(created_at)).select(*FACT_COLUMNS)


def dedupe_landed_payloads(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; landed copies are identical, so any copy is the row."""
    return responses.dropDuplicates(["response_id"])


def latest_batch(readings: DataFrame, created_at: _dt.datetime | None = None) -> DataFrame:
    """Per reading key, the last reading in landing order (landing-order columns kept).

    Copies of a payload share their landing order, so they collapse here
    without a separate de-duplication pass.
    """
    cols = [c for c in readings.columns if c not in ("reason", "http_status")]
    batch = last_by(readings.select(*cols), READING_KEY, LANDING_ORDER)
    if created_at is not None:
        batch = batch.withColumn("created_at", ntz_literal(created_at))
    return batch


def _values_struct():
    return F.struct(F.col(AQI), *[F.col(p) for p in POLLUTANTS])


def reading_corrections(responses: DataFrame) -> DataFrame:
    """Hours whose landed readings disagree, with the first and last landed pm2_5.

    ``versions`` counts distinct value combinations (null equals null).  The
    distinct count runs as a two-level aggregate keyed by hour, so no hour's
    readings are gathered into one list.
    """
    r = staged_readings(stage_payloads(responses)).withColumn("v", _values_struct())
    order = F.struct(*[F.col(c) for c in LANDING_ORDER])
    per_version = r.groupBy(*READING_KEY, "v").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.col("pm2_5"), order).alias("fp"),
        F.min(order).alias("fo"),
        F.max_by(F.col("pm2_5"), order).alias("lp"),
        F.max(order).alias("lo"),
    )
    per_hour = per_version.groupBy(*READING_KEY).agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("versions"),
        F.min_by("fp", "fo").alias("first_pm2_5"),
        F.max_by("lp", "lo").alias("last_pm2_5"),
    )
    return per_hour.filter(F.col("versions") > 1).select(
        "province_id", "date_time", "readings", "versions", "first_pm2_5", "last_pm2_5"
    )


def latest_reading_per_province(readings: DataFrame) -> DataFrame:
    """Each province's most recent reading hour with the last landed values for that hour."""
    r = readings.select("province_id", "date_time", AQI, "pm2_5", "pm10", *LANDING_ORDER)
    latest = last_by(r, ["province_id"], ["date_time", *LANDING_ORDER])
    return latest.select("province_id", "date_time", AQI, "pm2_5", "pm10", "fetched_at")


def late_arrivals(responses: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """How late readings land relative to their hour, per province and reading month."""
    r = staged_readings(stage_payloads(responses))
    hours = F.timestamp_diff("MICROSECOND", F.col("date_time"), F.col("fetched_at")) / F.lit(3_600_000_000.0)
    return (
        r.select("province_id", F.year("date_time").cast("int").alias("year"),
                 F.month("date_time").cast("int").alias("month"), hours.alias("late"))
        .groupBy("province_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("late") > late_hours, 1)).alias("late_readings"),
            F.max("late").alias("max_lateness_hours"),
        )
    )


def key_violations(air_pollution: DataFrame, responses: DataFrame) -> DataFrame:
    """Reading keys that would break the readings table's key on a plain append.

    A key violates when it repeats among the normalized readings or is
    already stored.  Batch keys are counted with a partial aggregate; the
    stored table is only semi-joined to those keys (no distinct over all
    stored keys), so Spark can broadcast the batch keys and stream the stored
    table without shuffling it.
    """
    batch = (
        staged_readings(stage_payloads(responses))
        .groupBy(*READING_KEY)
        .agg(F.count(F.lit(1)).alias("batch_count"))
    )
    stored = (
        air_pollution.select(*READING_KEY)
        .join(batch.select(*READING_KEY), list(READING_KEY), "left_semi")
        .distinct()
        .withColumn("in_target", F.lit(True))
    )
    j = batch.join(stored, list(READING_KEY), "left").withColumn(
        "in_target", F.coalesce(F.col("in_target"), F.lit(False))
    )
    return j.filter((F.col("batch_count") > 1) | F.col("in_target")).select(
        "province_id", "date_time", "batch_count", "in_target"
    )


def repair_nan(readings: DataFrame) -> DataFrame:
    """Readings with NaN pollutants as null; every other value unchanged."""
    return readings.select(
        *[nan_to_null(c).alias(c) if c in POLLUTANTS else F.col(c) for c in readings.columns]
    )


__all__ = [
    "stage_payloads",
    "staged_readings",
    "validate_payloads",
    "normalize_readings",
    "dedupe_landed_payloads",
    "latest_batch",
    "reading_corrections",
    "latest_reading_per_province",
    "late_arrivals",
    "key_violations",
    "repair_nan",
    "quarantine_summary",
    "landing_reconciliation",
]


# Statements stating the payload jobs' results (DuckDB dialect, JSON functions).
# A payload is checked element by element: ``dt`` and ``main.aqi`` must be
# JSON integers (or null), ``main`` and ``components`` objects (or null), and
# each pollutant a JSON number or null.
_ELEMENT_BAD = """
  json_type(e) <> 'OBJECT'
  or coalesce(json_type(e, '$.dt') not in ('BIGINT', 'UBIGINT', 'NULL'), false)
  or coalesce(json_type(e, '$.main') not in ('OBJECT', 'NULL'), false)
  or coalesce(json_type(e, '$.main.aqi') not in ('BIGINT', 'UBIGINT', 'NULL'), false)
  or coalesce(json_type(e, '$.components') not in ('OBJECT', 'NULL'), false)
  or coalesce(json_type(e, '$.components.co') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
  or coalesce(json_type(e, '$.components.no') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
  or coalesce(json_type(e, '$.components.no2') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
  or coalesce(json_type(e, '$.components.o3') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
  or coalesce(json_type(e, '$.components.so2') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
  or coalesce(json_type(e, '$.components.pm2_5') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
  or coalesce(json_type(e, '$.components.nh3') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
  or coalesce(json_type(e, '$.components.pm10') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)"""

_CHECKED_PAYLOADS = f"""
  select r.*,
    case when http_status <> 200 then 'http_error'
         when body is null or not json_valid(body) or json_type(body) <> 'OBJECT' then 'not_json'
         when json_type(body, '$.list') is distinct from 'ARRAY' then 'no_list'
         when list_bool_or(list_transform(json_extract(body, '$.list[*]'), lambda e: {_ELEMENT_BAD})) then 'bad_value'
    end as reason
  from (select distinct * from api_responses) r"""

VALIDATE_PAYLOADS_SQL = f"""
select response_id, province_id, fetched_at, http_status, reason
from ({_CHECKED_PAYLOADS}) c where reason is not null
"""

DEDUPE_LANDED_PAYLOADS_SQL = "select distinct * from api_responses"

# Readings of loadable payloads with their landing order (fetched_at, response_id, pos).
LANDED_READINGS_SQL = f"""
  select province_id, fetched_at, response_id, pos,
         cast(json_extract(e, '$.main.aqi') as int) as air_quality_index,
         cast(json_extract(e, '$.components.co') as double) as co,
         cast(json_extract(e, '$.components.no') as double) as no,
         cast(json_extract(e, '$.components.no2') as double) as no2,
         cast(json_extract(e, '$.components.o3') as double) as o3,
         cast(json_extract(e, '$.components.so2') as double) as so2,
         cast(json_extract(e, '$.components.pm2_5') as double) as pm2_5,
         cast(json_extract(e, '$.components.nh3') as double) as nh3,
         cast(json_extract(e, '$.components.pm10') as double) as pm10,
         timestamp '1970-01-01 00:00:00' + to_seconds(cast(json_extract(e, '$.dt') as bigint)) as date_time
  from (
    select province_id, fetched_at, response_id,
           unnest(json_extract(body, '$.list[*]')) as e,
           unnest(range(cast(json_array_length(body, '$.list') as bigint))) as pos
    from ({_CHECKED_PAYLOADS}) c where reason is null
  ) u
  where coalesce(json_type(e, '$.dt'), 'NULL') <> 'NULL'"""

_LOAD_TIME = "(select date_trunc('second', max(fetched_at)) from api_responses)"

NORMALIZE_READINGS_SQL = f"""
select province_id, air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10, date_time,
       {_LOAD_TIME} as created_at
from ({LANDED_READINGS_SQL}) n
"""

KEY_VIOLATIONS_SQL = f"""
with b as (select province_id, date_time, count(*) as batch_count from ({LANDED_READINGS_SQL}) n group by 1, 2),
t as (select distinct province_id, date_time from air_pollution)
select b.province_id, b.date_time, b.batch_count, t.province_id is not null as in_target
from b left join t on t.province_id = b.province_id and t.date_time = b.date_time
where b.batch_count > 1 or t.province_id is not null
"""

LATE_ARRIVALS_SQL = f"""
select province_id, cast(extract(year from date_time) as int) as year, cast(extract(month from date_time) as int) as month,
       count(*) as readings,
       count(case when epoch_us(fetched_at) - epoch_us(date_time) > 24 * 3600000000 then 1 end) as late_readings,
       max((epoch_us(fetched_at) - epoch_us(date_time)) / 3600000000.0) as max_lateness_hours
from ({LANDED_READINGS_SQL}) n group by 1, 2, 3
"""

READING_CORRECTIONS_SQL = f"""
with n as (select * from ({LANDED_READINGS_SQL}) x),
o as (
  select *, row_number() over (partition by province_id, date_time order by fetched_at, response_id, pos) as a,
            row_number() over (partition by province_id, date_time order by fetched_at desc, response_id desc, pos desc) as z
  from n
), g as (
  select province_id, date_time, count(*) as readings,
         count(distinct (air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10)) as versions
  from n group by 1, 2
)
select g.province_id, g.date_time, g.readings, g.versions, f.pm2_5 as first_pm2_5, l.pm2_5 as last_pm2_5
from g join o f on f.province_id = g.province_id and f.date_time = g.date_time and f.a = 1
join o l on l.province_id = g.province_id and l.date_time = g.date_time and l.z = 1
where g.versions > 1
"""

LATEST_READING_PER_PROVINCE_SQL = f"""
with o as (
  select *, row_number() over (partition by province_id
                               order by date_time desc, fetched_at desc, response_id desc, pos desc) as rn
  from ({LANDED_READINGS_SQL}) n
)
select province_id, date_time, air_quality_index, pm2_5, pm10, fetched_at from o where rn = 1
"""


def quarantine_summary(responses: DataFrame) -> DataFrame:
    """Rejected payloads per endpoint, landing month and reason, for monitoring the ingest."""
    bad = _rejects(responses, ("endpoint",)).dropDuplicates(["response_id"])
    return bad.groupBy(
        "endpoint",
        F.year("fetched_at").cast("int").alias("year"),
        F.month("fetched_at").cast("int").alias("month"),
        "reason",
    ).agg(F.count(F.lit(1)).alias("payloads"))


def landing_reconciliation(air_pollution: DataFrame, responses: DataFrame) -> DataFrame:
    """Per province and reading month: hours stored, hours landed, and hours only on one side.

    Hours are distinct (province, hour) keys.  Both sides are reduced to
    distinct keys with a month tag, outer-joined on the key, then counted.
    """
    landed = (
        staged_readings(stage_payloads(responses)).select(*READING_KEY).distinct().withColumn("landed", F.lit(True))
    )
    stored = air_pollution.select(*READING_KEY).distinct().withColumn("stored", F.lit(True))
    both = landed.join(stored, list(READING_KEY), "full_outer")
    return both.groupBy(
        "province_id",
        F.year("date_time").cast("int").alias("year"),
        F.month("date_time").cast("int").alias("month"),
    ).agg(
        F.count(F.when(F.col("stored"), 1)).alias("stored_hours"),
        F.count(F.when(F.col("landed"), 1)).alias("landed_hours"),
        F.count(F.when(F.col("landed") & F.col("stored").isNull(), 1)).alias("landed_not_stored"),
        F.count(F.when(F.col("stored") & F.col("landed").isNull(), 1)).alias("stored_not_landed"),
    )


QUARANTINE_SUMMARY_SQL = f"""
select endpoint, cast(extract(year from fetched_at) as int) as year, cast(extract(month from fetched_at) as int) as month,
       reason, count(*) as payloads
from ({_CHECKED_PAYLOADS}) c where reason is not null
group by 1, 2, 3, 4
"""

LANDING_RECONCILIATION_SQL = f"""
with l as (select distinct province_id, date_time from ({LANDED_READINGS_SQL}) x),
s as (select distinct province_id, date_time from air_pollution),
b as (
  select coalesce(l.province_id, s.province_id) as province_id, coalesce(l.date_time, s.date_time) as date_time,
         l.province_id is not null as landed, s.province_id is not null as stored
  from l full outer join s on l.province_id = s.province_id and l.date_time = s.date_time
)
select province_id, cast(extract(year from date_time) as int) as year, cast(extract(month from date_time) as int) as month,
       count(case when stored then 1 end) as stored_hours, count(case when landed then 1 end) as landed_hours,
       count(case when landed and not stored then 1 end) as landed_not_stored,
       count(case when stored and not landed then 1 end) as stored_not_landed
from b group by 1, 2, 3
"""


def payload_body_sizes(responses: DataFrame) -> DataFrame:
    """Per endpoint and landing month: payloads, body sizes and readings per loadable body.

    Sizes are measured before the copy de-duplication, which then shuffles
    only a few numbers per payload, never the bodies.
    """
    checked = _checked(responses, ("endpoint",)).select(
        "response_id",
        "endpoint",
        "fetched_at",
        F.length("body").alias("chars"),
        F.when(F.col("reason").isNull(), F.size("parsed.list")).alias("list_size"),
    )
    one = checked.dropDuplicates(["response_id"])
    return one.groupBy(
        "endpoint", F.year("fetched_at").cast("int").alias("year"), F.month("fetched_at").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.avg("chars").alias("avg_body_chars"),
        F.max("chars").cast("bigint").alias("max_body_chars"),
        F.avg("list_size").alias("avg_list_size"),
        F.max("list_size").cast("bigint").alias("max_list_size"),
    )


PAYLOAD_BODY_SIZES_SQL = f"""
select endpoint, cast(extract(year from fetched_at) as int) as year, cast(extract(month from fetched_at) as int) as month,
       count(*) as payloads, avg(length(body)) as avg_body_chars, cast(max(length(body)) as bigint) as max_body_chars,
       avg(case when reason is null then json_array_length(body, '$.list') end) as avg_list_size,
       cast(max(case when reason is null then json_array_length(body, '$.list') end) as bigint) as max_list_size
from ({_CHECKED_PAYLOADS}) c
group by 1, 2, 3
"""
