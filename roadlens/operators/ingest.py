"""Landing raw feed responses: fetching on executors, landing rules and raw envelopes.

A feed run is one request per feed (one per location for weather), stamped with the run's batch
time. Responses are kept verbatim so that every derived table can be rebuilt from them.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import config
from roadlens.operators.materialize import materialize
from roadlens.operators.quality import landing_rule

RAW_FEED_COLUMNS = ["ingest_id", "source_system", "raw_payload", "ingest_timestamp"]
RAW_WEATHER_COLUMNS = ["ingest_id", "city_name", "raw_payload", "ingest_timestamp"]

RESPONSE_SCHEMA = (
    "request_id string, city_name string, request_url string, status_code int, body string, "
    "run_started_at timestamp, received_at timestamp"
)

RESPONSE_COLUMNS = [
    "request_id", "city_name", "request_url", "status_code", "body", "run_started_at", "received_at",
]

Transport = Callable[[str], tuple[int | None, str | None]]


def new_ingest_id() -> Column:
    """A fresh random UUID string per row."""
    return F.expr("uuid()")


def raw_envelope(responses: DataFrame, tag: str, ingest_id: Column | None = None) -> DataFrame:
    """Traffic or station responses as raw rows: id, source tag, body verbatim, batch time.

    Without ``ingest_id`` every row gets a new one.
    """
    return responses.select(
        (new_ingest_id() if ingest_id is None else ingest_id).alias("ingest_id"),
        F.lit(tag).alias("source_system"),
        F.col("body").alias("raw_payload"),
        F.col("run_started_at").alias("ingest_timestamp"),
    )


def raw_weather_envelope(responses: DataFrame, ingest_id: Column | None = None) -> DataFrame:
    """Weather responses as raw rows: id, location name, body verbatim, batch time."""
    return responses.select(
        (new_ingest_id() if ingest_id is None else ingest_id).alias("ingest_id"),
        "city_name",
        F.col("body").alias("raw_payload"),
        F.col("run_started_at").alias("ingest_timestamp"),
    )


def kept_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Responses of one feed that the landing rule keeps."""
    rows = responses.filter(F.col("feed") == feed)
    return rows.filter(landing_rule(F.lit(feed), F.col("status_code")))


def _latest_run_rows(kept: DataFrame) -> DataFrame:
    """Kept responses of the newest run (one row, broadcast).

    Of runs started at the same time the one with the greatest ``run_id`` is the newest.
    """
    newest = kept.agg(F.max(F.struct("run_started_at", "run_id")).alias("_newest"))
    same_run = F.col("run_id").eqNullSafe(F.col("_newest.run_id"))
    started = F.col("run_started_at") == F.col("_newest.run_started_at")
    return kept.join(F.broadcast(newest), started & same_run, "left_semi")


def landed_traffic(
    responses: DataFrame, mode: str = "overwrite", tag: str = config.TRAFFIC_TAG, ingest_id: Column | None = None
) -> DataFrame:
    """The raw traffic table after landing every captured run in batch-time order.

    ``overwrite`` leaves the rows of the newest run that had a successful response; ``append``
    keeps every successful response. A failed run changes nothing in either mode.
    """
    kept = kept_responses(responses, "traffic")
    if mode == "overwrite":
        kept = _latest_run_rows(kept)
    elif mode != "append":
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    return raw_envelope(kept, tag, ingest_id)


def landed_stations(
    responses: DataFrame, tag: str = config.STATIONS_TAG, ingest_id: Column | None = None
) -> DataFrame:
    """The raw station table: the successful responses of the newest run that had any."""
    return raw_envelope(_latest_run_rows(kept_responses(responses, "stations")), tag, ingest_id)


def landed_weather(responses: DataFrame, ingest_id: Column | None = None) -> DataFrame:
    """The raw weather table: status-200 responses of the newest run that kept any."""
    return raw_weather_envelope(_latest_run_rows(kept_responses(responses, "weather")), ingest_id)


def land_run(
    run_responses: DataFrame,
    store,
    feed: str,
    table: str,
    mode: str = "overwrite",
    tag: str | None = None,
) -> bool:
    """Land the responses of one run into ``table``; returns whether anything was written.

    Only responses the landing rule keeps are written. A run with none leaves the table as it
    was; otherwise the table is overwritten or appended to, with its schema enforced. The kept
    rows are materialized once, so the emptiness test and the write see the same rows and ids.
    """
    kept = kept_responses(run_responses, feed)
    if feed == "weather":
        rows = raw_weather_envelope(kept)
    else:
        rows = raw_envelope(kept, tag or (config.TRAFFIC_TAG if feed == "traffic" else config.STATIONS_TAG))
    frozen = materialize(rows)
    if frozen.isEmpty():
        return False
    if mode == "append":
        store.append(frozen, table)
    else:
        store.overwrite(frozen, table)
    return True


# --- fetching -------------------------------------------------------------------------------


def http_transport(timeout_s: float = 30.0) -> Transport:
    """GET a URL with a timeout; returns (status, body), or (None, None) when nothing arrived."""

    def get(url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return get


def fetch(
    requests: DataFrame,
    transport: Transport | None = None,
    per_partition_pause_every: int = 10,
    pause_s: float = 1.0,
) -> DataFrame:
    """Send one GET per request row on the executors and return the captured responses.

    ``requests`` has ``request_id``, ``city_name`` (may be NULL), ``request_url`` and
    ``run_started_at``. Each partition pauses ``pause_s`` after every ``per_partition_pause_every``
    requests, so the overall rate is divided among partitions. Failures come back as rows
    (NULL status when nothing arrived), never as a failed task. The result should be written
    once before it is used twice: a second evaluation would send the requests again.
    """
    send = transport or http_transport()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = 0
        for pdf in batches:
            statuses, bodies, received = [], [], []
            for url in pdf["request_url"]:
                if sent and per_partition_pause_every and sent % per_partition_pause_every == 0:
                    time.sleep(pause_s)
                status, body = send(url)
                sent += 1
                statuses.append(status)
                bodies.append(body)
                received.append(pd.Timestamp.now(tz="UTC") if status is not None else pd.NaT)
            out = pdf[["request_id", "city_name", "request_url", "run_started_at"]].copy()
            out["status_code"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["received_at"] = pd.to_datetime(pd.Series(received, dtype="object"), utc=True)
            yield out[RESPONSE_COLUMNS]

    return requests.select("request_id", "city_name", "request_url", "run_started_at").mapInPandas(
        run, RESPONSE_SCHEMA
    )
