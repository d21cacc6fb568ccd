"""Declared schemas, keys and measure lists of the air-quality warehouse.

Every stored table has one ``StructType`` and one key.  Readers cast to the
declared types and writers conform frames to them, so a table never drifts
from its declaration.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight pollutant concentrations carried by every reading, in storage order.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "nh3", "pm10")

# Air-quality index column of a reading.
AQI = "air_quality_index"

AIR_POLLUTION = T.StructType(
    [
        T.StructField("province_id", T.LongType()),
        T.StructField(AQI, T.IntegerType()),
        *[T.StructField(p, T.DoubleType()) for p in POLLUTANTS],
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
AIR_POLLUTION_KEY = ("province_id", "date_time")

# Storage layout of the readings in the warehouse: the fact columns, the
# landing order of the stored value (null when unknown), the month ``ym``
# (year * 100 + month) and the day of month ``d``.
FACT_LANDING_COLUMNS = ("landed_at", "landed_response_id", "landed_pos")
FACT_STORAGE = T.StructType(
    AIR_POLLUTION.fields
    + [
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("landed_response_id", T.LongType()),
        T.StructField("landed_pos", T.IntegerType()),
        T.StructField("ym", T.IntegerType()),
        T.StructField("d", T.IntegerType()),
    ]
)
# Partition layouts of the readings: by month, or by month and day for large
# tables, so that an upsert rewrites a day rather than a month.
MONTHLY = ("ym",)
DAILY = ("ym", "d")

PROVINCE = T.StructType(
    [
        T.StructField("province_id", T.LongType()),
        T.StructField("province_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]
)
PROVINCE_KEY = ("province_id",)

POPULATION = T.StructType(
    [
        T.StructField("province_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("num_population", T.DoubleType()),
    ]
)
POPULATION_KEY = ("province_id", "year")

RUN_LOGS = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("config", T.StringType()),
        T.StructField("logs", T.StringType()),
    ]
)
RUN_LOGS_KEY = ("pipeline_name", "run_id", "timestamp", "status")

# Raw inputs as landed.
GAZETTEER = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("tambon_e", T.StringType()),
        T.StructField("amphoe_e", T.StringType()),
        T.StructField("changwat_e", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("long", T.StringType()),
        T.StructField("geo_code", T.StringType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("province_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The census sheet has one column per census year; its width is only known
# when the sheet is read, so it has no fixed declaration beyond these columns.
CENSUS_FIXED_COLUMNS = ("row_no", "region", "province", "age_group")

DECLARED = {
    "air_pollution": (AIR_POLLUTION, AIR_POLLUTION_KEY),
    "province": (PROVINCE, PROVINCE_KEY),
    "population": (POPULATION, POPULATION_KEY),
    "run_logs": (RUN_LOGS, RUN_LOGS_KEY),
}

# Fields of one reading inside an API payload body.
PAYLOAD_READING = T.StructType(
    [
        T.StructField("dt", T.LongType()),
        T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
        T.StructField(
            "components",
            T.StructType([T.StructField(p, T.DoubleType()) for p in POLLUTANTS]),
        ),
    ]
)
