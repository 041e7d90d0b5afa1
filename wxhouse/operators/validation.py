"""Strict validation of posted record bodies, and the delivery report.

Validation splits posts into valid ones (coerced to typed observations)
and rejected ones (with the failing field names). It is one projection of
one JSON parse per body, so valid and rejected outputs come from the same
scan; callers that write both sides persist the validated frame first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wxhouse.functions.jsonfields import lenient_value, parse_body, validate_records
from wxhouse.functions.timefns import parse_local_text, parse_utc_text
from wxhouse.schemas import OBSERVATION_FIELDS, STRING


def validate_posts(posts: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """``keep`` columns, ``valid``, ``errors`` (failing fields in wire order, or ['body']) and the coerced fields."""
    checked = validate_records(posts, body_col, list(keep))
    return checked.select(
        *keep,
        (F.size("errors") == 0).alias("valid"),
        "errors",
        *[n for n, _ in OBSERVATION_FIELDS],
    )


def delivery_report(validated: DataFrame) -> DataFrame:
    """Posts counted by outcome ('sent' or 'rejected') and reason (first failing field, '' when sent)."""
    status = F.when(F.col("valid"), F.lit("sent")).otherwise(F.lit("rejected"))
    reason = F.when(F.col("valid"), F.lit("")).otherwise(F.try_element_at(F.col("errors"), F.lit(1)))
    return validated.groupBy(status.alias("status"), reason.alias("reason")).agg(F.count(F.lit(1)).alias("posts"))


def delivery_counts(validated: DataFrame, name: str = "delivery"):
    """Attach observed counts by outcome and reason to ``validated``.

    Returns ``(frame, observation)``: writing ``frame`` fills
    ``observation.get`` with ``sent``, ``rejected`` and one count per reason
    (each field name and ``body``) in the same pass, so the report needs no
    extra scan. :func:`report_from_counts` turns the counts into report rows.
    """
    obs = Observation(name)
    reasons = ["body"] + [n for n, _ in OBSERVATION_FIELDS]
    first = F.try_element_at(F.col("errors"), F.lit(1))
    metrics = [
        F.count(F.when(F.col("valid"), 1)).alias("sent"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
        *[F.count(F.when(~F.col("valid") & (first == r), 1)).alias(f"reason:{r}") for r in reasons],
    ]
    return validated.observe(obs, *metrics), obs


def report_from_counts(spark, counts: dict):
    """Report rows (status, reason, posts) from observed delivery counts; zero counts are left out."""
    rows = []
    if counts.get("sent"):
        rows.append(("sent", "", int(counts["sent"])))
    for key, value in counts.items():
        if key.startswith("reason:") and value:
            rows.append(("rejected", key[len("reason:"):], int(value)))
    return spark.createDataFrame(rows, "status string, reason string, posts bigint")


def parse_post_times(posts: DataFrame, body_col: str = "body") -> DataFrame:
    """post_id, date_UTC (instant; offset applied, UTC when absent) and date (local clock).

    Only posts whose body is one JSON object give a row; a missing,
    non-string or unparsable time gives null.
    """
    body = parse_body(F.col(body_col))
    parsed = posts.select("post_id", body.alias("_b")).where(F.col("_b").isNotNull())

    def text(name):
        v = F.col("_b")[name]
        return F.when(F.schema_of_variant(v) == "STRING", lenient_value(v, STRING))

    return parsed.select(
        "post_id",
        parse_utc_text(text("date_UTC"), allow_missing_offset=True).alias("date_UTC"),
        parse_local_text(text("date")).alias("date"),
    )


