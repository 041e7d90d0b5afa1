"""Archive fetching: which requests still need a fetch, and the fetch itself.

The landed responses act as a cache that never expires: a request is
served when any request with the same parameters already has a landed
response. The fetch spreads the remaining requests over the cluster by
hashing their ids into partitions; each task calls a caller-supplied
transport per request, with retries and exponential backoff, and yields
Arrow batches of responses. This is the one place where Python runs per
request, because the work is network I/O.
"""

from __future__ import annotations

import json
import os
import sys
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxhouse.functions.timefns import local_clock, local_date
from wxhouse.operators.archive import hourly_unnest
from wxhouse.schemas import RESPONSE_SCHEMA

# The request parameters that identify an archive request.
REQUEST_PARAMETERS = [
    "location_id", "latitude", "longitude", "start_date", "end_date", "hourly_variables", "timezone",
]

Transport = Callable[[dict], dict]


class PermanentFetchError(Exception):
    """A failure that retrying cannot fix (for example, no such response).

    Any exception with a true ``permanent`` attribute is treated the same way.
    """

    permanent = True


def pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests not served by any landed response for equal request parameters.

    Served parameter sets are found with a semi join of requests on the
    landed responses' request ids, then removed with an anti join on the
    parameters (lists compare element by element, null-safe).
    """
    landed = responses.select("request_id").distinct()
    served = requests.join(landed, "request_id", "left_semi").select(*REQUEST_PARAMETERS).distinct()
    cond = [requests[c].eqNullSafe(served[c]) for c in REQUEST_PARAMETERS]
    return requests.join(served, cond, "left_anti")


def fetch_plan(requests: DataFrame, responses: DataFrame, daily_quota: int = 10_000) -> DataFrame:
    """Fetches for the requested days that have not landed, spread over days to keep a quota.

    One row per run of consecutive missing days of a location: ``location_id``,
    ``start_date``, ``end_date``, ``days`` and ``fetch_day`` (from 1). A day has
    landed when any well-formed response of the location has an hour of it, on the
    response's own clock. Requests that end before they start ask for nothing.
    """
    wanted = requests.where("start_date <= end_date").select("location_id", F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct()
    hours = hourly_unnest(responses, keep=["location_id", "UtcOffsetSeconds"])
    landed = hours.select("location_id", local_date(local_clock(F.col("date_UTC"), F.col("UtcOffsetSeconds"))).alias("day")).distinct()
    along = Window.partitionBy("location_id")
    missing = wanted.join(landed, ["location_id", "day"], "left_anti").withColumn("run", F.date_sub("day", F.row_number().over(along.orderBy("day"))))
    runs = missing.groupBy("location_id", "run").agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count("*").cast("int").alias("days"))
    # Only one row per location is numbered across all locations.
    before = runs.groupBy("location_id").agg(F.count("*").alias("runs")).select(
        "location_id", (F.sum("runs").over(Window.orderBy("location_id")) - F.col("runs")).alias("before"))
    number = F.row_number().over(along.orderBy("start_date")) + F.col("before")
    return runs.join(before, "location_id").select("location_id", "start_date", "end_date", "days", F.ceil(number / daily_quota).cast("int").alias("fetch_day"))


FETCH_RESULT_SCHEMA = T.StructType(
    RESPONSE_SCHEMA.fields
    + [
        T.StructField("status", T.StringType(), True),
        T.StructField("attempts", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _arrow_schema() -> pa.Schema:
    return pa.schema([
        ("response_id", pa.int64()),
        ("request_id", pa.int64()),
        ("location_id", pa.int32()),
        ("latitude", pa.float64()),
        ("longitude", pa.float64()),
        ("elevation", pa.float64()),
        ("timezone", pa.binary()),
        ("UtcOffsetSeconds", pa.int32()),
        ("hourly", pa.struct([
            ("time", pa.int64()),
            ("time_end", pa.int64()),
            ("interval", pa.int32()),
            ("variables", pa.list_(pa.list_(pa.float32()))),
        ])),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("status", pa.string()),
        ("attempts", pa.int32()),
        ("error", pa.string()),
    ])


def _with_retries(transport: Transport, request: dict, retries: int, backoff: float) -> tuple[dict | None, int, str | None]:
    error = None
    for attempt in range(1, retries + 2):
        try:
            return transport(request), attempt, None
        except Exception as exc:  # the transport's failure is recorded, the task goes on
            error = f"{type(exc).__name__}: {exc}"
            if getattr(exc, "permanent", False):
                return None, attempt, error
            if attempt <= retries:
                time.sleep(backoff * (2 ** (attempt - 1)))
    return None, retries + 1, error


def fetch_archive(requests: DataFrame, transport: Transport, retries: int = 5, backoff: float = 0.2,
                  partitions: int | None = None, batch_rows: int = 64) -> DataFrame:
    """One response row per request, fetched in parallel with retries.

    ``transport(request)`` receives the request as a dict and returns the
    response fields (``latitude``, ``longitude``, ``elevation``, ``timezone``
    text or bytes, ``UtcOffsetSeconds``, ``hourly`` dict with ``time``,
    ``time_end``, ``interval``, ``variables``). ``status`` is 'ok' or
    'failed' with the last ``error``; ``response_id`` is the request id.
    """
    # The task code (this module's retry loop and transports) travels with the
    # task by value, so executors need not have the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = partitions or max(1, requests.sparkSession.sparkContext.defaultParallelism)
    spread = requests.repartition(n, "request_id")
    schema = _arrow_schema()

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for batch in batches:
            for req in batch.to_pylist():
                body, attempts, error = _with_retries(transport, req, retries, backoff)
                row = {"request_id": req["request_id"], "response_id": req["request_id"],
                       "location_id": req.get("location_id"), "attempts": attempts, "error": error,
                       "status": "ok" if body is not None else "failed",
                       "fetched_at": time.time_ns() // 1000}
                if body is not None:
                    tz = body.get("timezone")
                    hourly = dict(body.get("hourly") or {})
                    hourly["variables"] = [
                        None if arr is None else [None if x is None else float(x) for x in arr]
                        for arr in (hourly.get("variables") or [])
                    ]
                    row.update({
                        "latitude": body.get("latitude"), "longitude": body.get("longitude"),
                        "elevation": body.get("elevation"),
                        "timezone": tz.encode("utf-8") if isinstance(tz, str) else tz,
                        "UtcOffsetSeconds": body.get("UtcOffsetSeconds"),
                        "hourly": hourly,
                    })
                out.append(row)
                if len(out) >= batch_rows:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return spread.mapInArrow(fetch_batches, FETCH_RESULT_SCHEMA)


def fetch_pending(requests: DataFrame, landed: DataFrame, transport: Transport, **kwargs) -> DataFrame:
    """The landed responses and one fetch for each parameter set that they do not serve.

    ``status`` is 'landed', 'ok' or 'failed'; failures keep their ``error``, so a
    caller can store the new responses and see what is still missing.
    """
    todo = pending_requests(requests, landed)
    first = todo.groupBy(*REQUEST_PARAMETERS).agg(F.min("request_id").alias("request_id"))
    fetched = fetch_archive(first, transport, **kwargs)
    return landed.select(*RESPONSE_SCHEMA.names, F.lit("landed").alias("status")).unionByName(fetched, allowMissingColumns=True)


class FolderTransport:
    """Serves landed responses from a folder of JSON lines partitioned by request.

    The layout is the one ``DataFrame.write.partitionBy('request_id').json``
    produces: ``<folder>/request_id=<id>/part-*.json``; the first line found
    is the response. Used for offline runs and replays; a request without a
    landed response is a permanent failure.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, request: dict) -> dict:
        from pyarrow import fs

        # The folder may be a path or a URI of any storage that Arrow reads.
        uri = self.folder if "://" in self.folder else "file://" + os.path.abspath(self.folder.removeprefix("file:"))
        store, root = fs.FileSystem.from_uri(uri)
        part_dir = fs.FileSelector(f"{root}/request_id={request['request_id']}", allow_not_found=True)
        parts = sorted(f.path for f in store.get_file_info(part_dir) if f.path.endswith(".json"))
        if not parts:
            raise PermanentFetchError(f"no landed response for request {request['request_id']}")
        for path in parts:
            with store.open_input_stream(path) as stream:
                for line in stream.read().splitlines():
                    if line.strip():
                        return json.loads(line)
        raise PermanentFetchError(f"empty landed response for request {request['request_id']}")


class HttpArchiveTransport:
    """Fetches an hourly archive response over HTTP(S) from a caller-supplied endpoint.

    The endpoint takes latitude, longitude, start_date, end_date, hourly
    (comma-separated variable names) and timezone as query parameters and
    returns the response as JSON with those fields.
    """

    def __init__(self, base_url: str, timeout_s: float = 30.0):
        self.base_url = base_url
        self.timeout_s = timeout_s

    def __call__(self, request: dict) -> dict:
        from urllib.parse import urlencode
        from urllib.request import urlopen

        query = urlencode({
            "latitude": request["latitude"],
            "longitude": request["longitude"],
            "start_date": str(request["start_date"]),
            "end_date": str(request["end_date"]),
            "hourly": ",".join(request["hourly_variables"]),
            "timezone": request["timezone"],
        })
        with urlopen(f"{self.base_url}?{query}", timeout=self.timeout_s) as resp:
            return json.loads(resp.read().decode("utf-8"))
