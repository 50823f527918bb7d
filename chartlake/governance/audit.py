"""Queries over the patient service's access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import truncate_to_utc_hour
from chartlake.governance.consent import has_valid_purpose
from chartlake.operators.ordering import as_of_join, paginate

DOSSIER_ENDPOINT = "/patients/"
DEFAULT_REQUEST_LIMIT = 200
HOURLY_KEY = ("window_start", "route", "purpose")
HOURLY_COUNTS = {
    "requests": "true",
    "refused": "response_status IN (401, 403)",
    "with_reason": "refusal_reason IS NOT NULL",
    "anonymous": "user_id IS NULL",
}


def get_latest_accesses(audit_log: DataFrame, limit: int) -> DataFrame:
    """Return the latest requests by access time rather than insertion order, with null timestamps last."""
    return paginate(
        audit_log, [F.desc_nulls_last("accessed_at"), F.desc("audit_id")], limit
    )


def check_against_consent(audit_log: DataFrame, consent_log: DataFrame) -> DataFrame:
    """Check each dossier request against its patient key's consent as of the access time."""
    requests = audit_log.filter(
        F.col("endpoint").startswith(DOSSIER_ENDPOINT)
        & has_valid_purpose()
        & F.col("accessed_at").isNotNull()
    ).selectExpr(
        "audit_id",
        f"substr(endpoint, {len(DOSSIER_ENDPOINT) + 1}) AS patient_key",
        "purpose",
        "accessed_at",
        "response_status = 200 AS served",
        "response_status = 403 AND refusal_reason IS NOT NULL AS refused",
    )
    history = consent_log.filter(has_valid_purpose())
    key = ["patient_key", "purpose"]
    joined = as_of_join(
        requests,
        history,
        key,
        "accessed_at",
        "recorded_at",
        tie_break="consent_id",
        name="decision",
    )
    return joined.withColumn(
        "allowed", F.expr("coalesce(decision.granted, false)")
    ).selectExpr(
        "audit_id",
        "patient_key",
        "purpose",
        "decision.consent_id",
        "allowed",
        """CASE WHEN served AND NOT allowed THEN 'served_without_consent'
                WHEN refused AND allowed THEN 'refused_despite_consent' ELSE 'ok' END AS finding""",
    )


def count_requests_by_hour(audit_log: DataFrame) -> DataFrame:
    """Count requests, refusals and anonymous calls per UTC hour, route and declared purpose."""
    group_keys = (
        truncate_to_utc_hour("accessed_at"),
        F.substring_index("endpoint", "/", 2),
        F.col("purpose"),
    )
    return (
        audit_log.filter("accessed_at IS NOT NULL")
        .groupBy(*(key.alias(name) for key, name in zip(group_keys, HOURLY_KEY)))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in HOURLY_COUNTS.items()
            )
        )
    )
