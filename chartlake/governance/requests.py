"""Authorization and audit logging for patient dossier requests."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.governance.audit import DOSSIER_ENDPOINT
from chartlake.governance.consent import get_active_grants, has_valid_purpose
from chartlake.operators.joins import lookup, salted_lookup
from chartlake.sources.lake import GOVERNANCE, Lake
from chartlake.sources.store import AppendLog

_TRAIL_SCHEMA = """request_id bigint, user_id bigint, username string, endpoint string, method string,
    ip_address string, master_patient_id string, purpose string, response_status int, refusal_reason string,
    answered_at timestamp"""


def request_trail(lake: Lake) -> AppendLog:
    """Return the audit trail of all processed dossier requests, whether served or refused."""
    return AppendLog(
        lake.spark, lake.path(GOVERNANCE, "dossier_requests"), _TRAIL_SCHEMA
    )


def dossier_requests(audit_log: DataFrame) -> DataFrame:
    """Extract dossier requests from the audit log, dropping the original response and access time."""
    requests = audit_log.filter(
        F.col("endpoint").startswith(DOSSIER_ENDPOINT)
    ).withColumnRenamed("audit_id", "request_id")
    return requests.drop("response_status", "refusal_reason", "accessed_at")


def authorize_requests(
    requests: DataFrame, decisions: DataFrame, consent_log: DataFrame
) -> DataFrame:
    """Return an audit trail row per request. Access requires a known user, a valid purpose and active consent.

    Unknown and non-consenting patients get the same refusal, so it doesn't reveal whether a patient exists.
    """
    grants = get_active_grants(consent_log, decisions).groupBy("master_patient_id")
    granted_purposes = grants.agg(F.collect_set("purpose").alias("granted_purposes"))
    patients = lookup(
        decisions.select("patient_key", "master_patient_id"),
        granted_purposes,
        ["master_patient_id"],
    )
    keyed_requests = requests.withColumn(
        "patient_key", F.substr("endpoint", F.lit(len(DOSSIER_ENDPOINT) + 1))
    )

    is_valid = F.coalesce(
        F.col("user_id").isNotNull() & has_valid_purpose(), F.lit(False)
    )
    status = (
        F.when(F.col("user_id").isNull(), HTTPStatus.UNAUTHORIZED)
        .when(~is_valid, HTTPStatus.UNPROCESSABLE_ENTITY)
        .when(F.array_contains("granted_purposes", F.col("purpose")), HTTPStatus.OK)
        .otherwise(HTTPStatus.FORBIDDEN)
    )
    reason = F.when(
        status == HTTPStatus.FORBIDDEN,
        F.concat(F.lit("consent not granted for purpose "), "purpose"),
    )
    return salted_lookup(
        keyed_requests, patients, ["patient_key"], "left", spread_by="request_id"
    ).select(
        "request_id",
        "user_id",
        F.expr("nvl2(user_id, username, 'anonymous') AS username"),
        "endpoint",
        "method",
        F.expr("coalesce(ip_address, 'unknown') AS ip_address"),
        "master_patient_id",
        F.when(is_valid, F.col("purpose")).alias("purpose"),
        status.alias("response_status"),
        reason.alias("refusal_reason"),
        F.now().alias("answered_at"),
    )
