"""The partitioned archive fetch: retries, permanent failures and result rows."""

import datetime as dt
import sys

from pyspark import cloudpickle

from wxhouse.operators.fetch import PermanentFetchError, fetch_archive
from wxhouse.schemas import REQUEST_SCHEMA


class FlakyTransport:
    """Made-up transport: fails a number of times per request before answering."""

    def __init__(self, failures: dict):
        self.failures = dict(failures)
        self.calls: dict = {}

    def __call__(self, request):
        rid = request["request_id"]
        self.calls[rid] = self.calls.get(rid, 0) + 1
        plan = self.failures.get(rid, 0)
        if plan == "missing":
            raise PermanentFetchError("no such response")
        if self.calls[rid] <= plan:
            raise ConnectionError("temporary failure")
        return {
            "latitude": 35.0, "longitude": 139.0, "elevation": 5.0, "timezone": "JST", "UtcOffsetSeconds": 32400,
            "hourly": {"time": 0, "time_end": 7200, "interval": 3600,
                       "variables": [[1.0, "NaN"]] + [[0.0, 1.0]] * 11},
        }


def _requests(spark, ids):
    rows = [(i, 1, None, 35.0, 139.0, dt.date(2024, 1, 1), dt.date(2024, 1, 2), ["temperature_2m"], "auto", None)
            for i in ids]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_retries_then_succeeds_and_stops_on_permanent_failures(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    transport = FlakyTransport({1: 0, 2: 2, 3: "missing", 4: 99})
    got = {r["request_id"]: r for r in fetch_archive(_requests(spark, [1, 2, 3, 4]), transport,
                                                     retries=3, backoff=0.01, partitions=2).collect()}
    assert (got[1]["status"], got[1]["attempts"]) == ("ok", 1)
    assert (got[2]["status"], got[2]["attempts"]) == ("ok", 3)
    assert (got[3]["status"], got[3]["attempts"]) == ("failed", 1) and "no such response" in got[3]["error"]
    assert (got[4]["status"], got[4]["attempts"]) == ("failed", 4) and "temporary failure" in got[4]["error"]
    ok = got[2]
    assert ok["timezone"] == b"JST" and ok["hourly"]["interval"] == 3600
    first = ok["hourly"]["variables"][0]
    assert first[0] == 1.0 and first[1] != first[1]


def test_fetch_pending_reuses_landed_responses(spark):
    from wxhouse.operators.fetch import fetch_pending
    from wxhouse.schemas import RESPONSE_SCHEMA

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    requests = _requests(spark, [1, 2, 3]).union(
        spark.createDataFrame([(4, 2, None, 36.0, 139.0, dt.date(2024, 1, 1), dt.date(2024, 1, 2), ["x"], "auto", None)],
                              REQUEST_SCHEMA)
    )
    landed = spark.createDataFrame(
        [(100, 1, 1, 35.0, 139.0, 5.0, b"JST", 32400, (0, 3600, 3600, [[1.0]] * 12), None)], RESPONSE_SCHEMA
    )
    transport = FlakyTransport({4: 1})
    got = fetch_pending(requests, landed, transport, retries=1, backoff=0.01, partitions=2).collect()
    # Requests 1-3 share parameters, so the landed response serves all of them;
    # only request 4 is fetched (after one retry).
    assert sorted(r["request_id"] for r in got) == [1, 4]
    assert {r["request_id"]: r["status"] for r in got} == {1: "landed", 4: "ok"}
