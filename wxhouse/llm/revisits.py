"""Resolve "not modified" captures of a web archive to the full response they repeat.

A revisit record says that a page had not changed since an earlier capture. It
is joined to the latest earlier full response of the same canonical URL; if the
validators agree, it takes over that response's payload and its headers, with
the newer values of the headers that a 304 answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored payload: a 304 answer must not change them.
FIXED_HEADERS = ["content-length", "content-encoding", "content-type", "content-range", "transfer-encoding"]
#: Captures of one URL are ordered within spans of this many seconds, so a page captured very often spreads over tasks.
SPAN_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, default port, fragment, final slash and tracking parameters; the others sorted."""
    plain = F.regexp_replace(F.trim(url), r"#.*$|^(?i)https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), "/+$", "")
    given = F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike("^(?i)(?:utm_[a-z]+|gclid|fbclid)=")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def resolve_revisits(records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per revisit record, with the response that it repeats.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (response
    or revisit), ``headers`` (map with lower-case names) and ``payload``; more
    columns are ignored. The result has ``record_id``, ``url_key``,
    ``captured_at``, ``response_id``, ``outcome``, ``headers`` and ``payload``.

    ``outcome`` is ``resolved``; ``changed`` if the latest earlier response has
    another entity tag (or, without tags, another modification time);
    ``unchecked`` if they share no validator; or ``missing`` without an earlier
    response. Only resolved rows get a payload and merged headers; others keep
    their own headers. Of responses captured at the same time, the one with the
    largest id counts. A null URL or time finds nothing. Entity tags compare
    weakly, so a ``W/`` before one does not matter. Rows with the same id count once.
    """
    keyed = records.where("kind in ('response', 'revisit')").select(
        "record_id", "kind", "captured_at", "headers", "payload", canonical_url(F.col("url")).alias("url_key"), F.unix_micros("captured_at").alias("at"))
    revisits = keyed.where("kind = 'revisit'").select("record_id", "url_key", "captured_at", "headers").dropDuplicates(["record_id"])
    # Only times and ids are ordered; headers and payloads join the few rows that need them.
    times = keyed.where("url_key is not null and at is not null").select(
        "url_key", F.expr(f"at div {span_seconds * 1_000_000}").alias("span"), "at", "record_id", "kind", F.when(F.col("kind") == "response", F.struct("at", "record_id")).alias("response"))
    earlier = Window.partitionBy("url_key", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = times.withColumn("within", F.max("response").over(earlier)).where("kind = 'revisit'")
    spans = times.groupBy("url_key", "span").agg(F.max("response").alias("last"))
    spans = spans.withColumn("before", F.max("last").over(Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)))
    latest = within.join(spans, ["url_key", "span"]).select("record_id", F.coalesce("within", "before")["record_id"].alias("response_id"))
    responses = keyed.where("kind = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("full"), F.col("payload").alias("full_payload")).dropDuplicates(["response_id"])
    strong = lambda value: F.regexp_replace(value, "^W/", "")
    same = lambda name: strong(F.col("headers")[name]) == strong(F.col("full")[name])
    outcome = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(F.coalesce(same("etag"), same("last-modified")).isNull(), "unchecked")
        .when(F.coalesce(same("etag"), same("last-modified")), "resolved").otherwise("changed"))
    newer = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("full", lambda name, _: ~F.array_contains(F.map_keys(newer), name)), newer)
    found = revisits.join(latest.groupBy("record_id").agg(F.max("response_id").alias("response_id")), "record_id", "left").join(responses, "response_id", "left").withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return found.select(
        "record_id", "url_key", "captured_at", "response_id", "outcome",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("full_payload")).alias("payload"))
