"""Fetching readings from the external air-quality API on executors, and landing raw bodies.

A request table (one row per point and window, see
:mod:`airshed.plans.requests`) is spread over ``partitions`` tasks; each task
opens one transport (one HTTP session) and fetches its requests in turn,
retrying 502, 503 and 504 answers with exponential backoff.  Every answer,
good or bad, becomes one landed row with its status and raw body; the ingest
decides later what is loadable.  Landing goes through Spark's file commit, so
a retried task never lands its rows twice, and the API key never enters a
column or an error text.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ntz_literal
from airshed.operators.combine import union_batches
from airshed.schemas import API_RESPONSES

RETRY_STATUSES = (502, 503, 504)
# Status landed when no HTTP answer arrived (timeout, refused connection).
NO_ANSWER = 599

Transport = Callable[[dict], "tuple[int, str | None]"]


class HttpTransport:
    """Plain HTTPS client of the air-quality API, one per task."""

    def __init__(self, base_url: str, api_key: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self._key = api_key
        self.timeout = timeout

    def url(self, request: dict) -> str:
        params = {"lat": request["lat"], "lon": request["long"], "appid": self._key}
        if request["endpoint"] == "history":
            params.update({"start": int(request["start_epoch"]), "end": int(request["end_epoch"])})
            return f"{self.base_url}/air_pollution/history?{urllib.parse.urlencode(params)}"
        return f"{self.base_url}/air_pollution?{urllib.parse.urlencode(params)}"

    def __call__(self, request: dict) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(self.url(request), timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return NO_ANSWER, type(err).__name__


def fetch_with_retries(transport: Transport, request: dict, retries: int = 5, backoff: float = 1.0,
                       sleep: Callable[[float], None] = time.sleep) -> tuple[int, str | None, int]:
    """(status, body, attempts) of one request; 502/503/504 are retried up to ``retries`` times."""
    attempt = 0
    while True:
        attempt += 1
        status, body = transport(request)
        if status not in RETRY_STATUSES or attempt > retries:
            return status, body, attempt
        sleep(backoff * (2 ** (attempt - 1)))


def _response_id(request: dict, fetched_at: _dt.datetime) -> int:
    key = "|".join(str(request.get(k)) for k in ("province_id", "endpoint", "start_epoch", "end_epoch"))
    digest = hashlib.blake2b(f"{key}|{fetched_at.isoformat()}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & 0x7FFF_FFFF_FFFF_FFFF


def fetch_responses(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    partitions: int | None = None,
    retries: int = 5,
    backoff: float = 1.0,
) -> DataFrame:
    """Landed-response rows (``api_responses`` layout) for every request.

    ``requests`` has ``province_id, lat, long, endpoint, start_epoch,
    end_epoch`` and may carry more columns for the transport.
    ``partitions`` bounds how many tasks call the API at once.
    """
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    columns = requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            out = []
            for rec in batch[columns].to_dict("records"):
                status, body, _ = fetch_with_retries(transport, rec, retries, backoff)
                fetched = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                history = rec["endpoint"] == "history"
                out.append(
                    {
                        "response_id": _response_id(rec, fetched),
                        "province_id": int(rec["province_id"]),
                        "lat": float(rec["lat"]),
                        "long": float(rec["long"]),
                        "endpoint": rec["endpoint"],
                        "window_start": int(rec["start_epoch"]) if history else None,
                        "window_end": int(rec["end_epoch"]) if history else None,
                        "fetched_at": pd.Timestamp(fetched),
                        "http_status": int(status),
                        "body": body,
                    }
                )
            frame = pd.DataFrame(out, columns=API_RESPONSES.fieldNames())
            frame["window_start"] = frame["window_start"].astype("Int64")
            frame["window_end"] = frame["window_end"].astype("Int64")
            yield frame

    return requests.repartition(n).mapInPandas(run, API_RESPONSES)


def land_responses(responses: DataFrame, landing_path: str) -> str:
    """Append fetched responses to the landing folder as one committed set of files.

    The fetch runs inside this write, once per task attempt; only committed
    attempts' files become visible, so the landing folder never holds a
    retried task's rows twice.  Returns the landing path.
    """
    responses.write.mode("append").parquet(landing_path)
    return landing_path


def landed(responses_path: str, spark) -> DataFrame:
    return spark.read.schema(API_RESPONSES).parquet(responses_path)


def history_day_requests(province: DataFrame, start: _dt.date, end: _dt.date, province_ids=None) -> DataFrame:
    """One history request per province and UTC day of ``[start, end)``."""
    p = province if province_ids is None else province.filter(F.col("province_id").isin(list(province_ids)))
    s = ntz_literal(_dt.datetime(start.year, start.month, start.day))
    e = ntz_literal(_dt.datetime(end.year, end.month, end.day))
    days = p.select(
        "province_id", "lat", "long",
        F.explode(F.sequence(s, F.timestamp_add("DAY", F.lit(-1), e), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    epoch = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("day"))
    return days.select(
        "province_id", "lat", "long", F.lit("history").alias("endpoint"),
        epoch.alias("start_epoch"), (epoch + 86400).alias("end_epoch"),
    )


def run_requests(province: DataFrame, start: _dt.date, end: _dt.date, today: _dt.date | None = None,
                 province_ids=None) -> DataFrame:
    """Requests of one run: day windows of history for the range, plus current readings when it ends today.

    A range ending after today or starting after its end is refused.
    """
    today = today or _dt.date.today()
    if end > today:
        raise ValueError(f"end date {end} is after today ({today})")
    if start > end:
        raise ValueError(f"start date {start} is after end date {end}")
    history = history_day_requests(province, start, end, province_ids)
    if end != today:
        return history
    return union_batches(history, current_requests(province, province_ids))


def current_requests(province: DataFrame, province_ids=None) -> DataFrame:
    """One current-reading request per province."""
    p = province if province_ids is None else province.filter(F.col("province_id").isin(list(province_ids)))
    return p.select(
        "province_id", "lat", "long", F.lit("current").alias("endpoint"),
        F.lit(None).cast("bigint").alias("start_epoch"), F.lit(None).cast("bigint").alias("end_epoch"),
    )
