"""Consent-filtered access to patient data for a declared purpose."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.governance.consent import (
    get_consenting_masters,
    validate_purpose,
    with_consents,
)
from chartlake.index.masters import MASTER_FIELDS, MASTER_KEY, aggregate_links_by_master
from chartlake.operators.joins import lookup, salted_lookup
from chartlake.operators.ordering import paginate
from chartlake.session import materialize, metadata_frame
from chartlake.sources.files import utc_now
from chartlake.sources.lake import GOVERNANCE, Lake
from chartlake.sources.store import AppendLog

MAX_PAGE_SIZE = 100
EXTRACT_COLUMNS = (
    "master_patient_id",
    "patient_uuid",
    "encounter_id",
    "diagnosis_code",
    "admission_date",
    "visit_type",
    "gender",
    "age_tranche",
    "mortality",
)

_DISCLOSURE_SCHEMA = """operation string, purpose string, disclosed bigint, withheld bigint, username string,
    refusal_reason string, accessed_at timestamp"""


def disclosure_log(lake: Lake) -> AppendLog:
    """Return the audit log of searches, single-dossier lookups and extracts."""
    return AppendLog(
        lake.spark, lake.path(GOVERNANCE, "disclosures"), _DISCLOSURE_SCHEMA
    )


def record_disclosure(
    lake: Lake,
    operation: str,
    purpose: str | None,
    disclosed: int,
    withheld: int,
    user: str | None = None,
    refusal_reason: str | None = None,
) -> None:
    """Append an audit entry with the user, operation, purpose, disclosed and withheld counts, and refusal reason."""
    reason = refusal_reason or (
        f"consent not granted for purpose {purpose}" if withheld else None
    )
    entry = {
        "operation": operation,
        "purpose": purpose,
        "disclosed": disclosed,
        "withheld": withheld,
    }
    entry |= {
        "username": user or lake.spark.sparkContext.sparkUser(),
        "refusal_reason": reason,
    }
    disclosure_log(lake).append(
        metadata_frame(
            lake.spark, [entry | {"accessed_at": utc_now()}], _DISCLOSURE_SCHEMA
        )
    )


@dataclass(frozen=True)
class PatientSearch:
    """Parameters for a paginated patient search. An empty ``term`` matches all patients."""

    purpose: str
    term: str = ""
    page: int = 1
    size: int = 25

    def __post_init__(self) -> None:
        validate_purpose(self.purpose)
        if self.page < 1:
            raise ValueError(f"pages are numbered from 1, not {self.page}")
        if not 1 <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(
                f"a page holds 1 to {MAX_PAGE_SIZE} patients, not {self.size}"
            )


def search_patients(
    lake: Lake,
    masters: DataFrame,
    decisions: DataFrame,
    consent_log: DataFrame,
    search: PatientSearch,
    user: str | None = None,
) -> DataFrame:
    """Return a sorted page of consenting masters whose name, national id or master id contains the search term.

    The consent filter runs before pagination, so hidden patients leave no gaps. Each row includes the number
    of visible matches (``total``) and withheld matches (``hidden``); both are written to the audit log.
    """
    search_text = F.lower(F.concat_ws(" ", "full_name", "cin", "master_patient_id"))
    consenting = get_consenting_masters(
        consent_log, decisions, search.purpose
    ).withColumn("visible", F.lit(True))
    candidates = masters.filter(
        search_text.contains(F.lower(F.lit(search.term)))
    ).select(*MASTER_KEY, *MASTER_FIELDS)
    matches = materialize(candidates.join(consenting, list(MASTER_KEY), "left"))

    total, hidden = matches.selectExpr(
        "count(visible)", "count(*) - count(visible)"
    ).first()
    record_disclosure(lake, "patient_search", search.purpose, total, hidden, user)
    page = paginate(
        matches.filter("visible"),
        [F.lower("full_name"), *MASTER_KEY],
        search.size,
        search.page,
    )
    return page.selectExpr(
        "bigint(list_rank) AS list_rank",
        *MASTER_KEY,
        *MASTER_FIELDS,
        f"{total}L AS total",
        f"{hidden}L AS hidden",
    )


def dossiers(
    masters: DataFrame, decisions: DataFrame, consent_log: DataFrame, purpose: str
) -> DataFrame:
    """Return each consenting master with its identity links and full consent history, newest first.

    The consent filter runs before aggregation to avoid building arrays for excluded patients.
    """
    decisions = materialize(decisions.drop("explanation", "founder_key"))
    authorized_decisions = lookup(
        decisions,
        get_consenting_masters(consent_log, decisions, purpose),
        MASTER_KEY,
        "left_semi",
    )
    return build_dossiers(masters, authorized_decisions, consent_log)


def build_dossiers(
    masters: DataFrame, authorized_decisions: DataFrame, consent_log: DataFrame
) -> DataFrame:
    """Build dossiers for the masters in ``authorized_decisions``. The caller is responsible for authorization."""
    linked = masters.select(*MASTER_KEY, *MASTER_FIELDS).join(
        aggregate_links_by_master(authorized_decisions), list(MASTER_KEY)
    )
    return with_consents(linked, consent_log, authorized_decisions)


def export_events(
    lake: Lake,
    events: DataFrame,
    decisions: DataFrame,
    consent_log: DataFrame,
    purpose: str,
    hot_key_source: DataFrame | None = None,
) -> DataFrame:
    """Export events, without names, for masters who consent to ``purpose``, and log disclosed and withheld counts.

    Skewed patient keys are salted. ``hot_key_source`` is an optional DataFrame that is cheaper to scan for
    those keys than ``events``.
    """
    decisions = materialize(decisions.select("patient_key", *MASTER_KEY))
    consenting = lookup(
        decisions,
        get_consenting_masters(consent_log, decisions, purpose),
        MASTER_KEY,
        "left_semi",
    )
    master_lookup = consenting.withColumnRenamed("patient_key", "source_patient_id")
    joined = salted_lookup(
        events,
        master_lookup,
        ["source_patient_id"],
        "left",
        "encounter_id",
        hot_key_source,
    )

    metrics = Observation()
    observed = joined.select(*EXTRACT_COLUMNS).observe(
        metrics,
        F.count("master_patient_id").alias("disclosed"),
        F.count_if(F.isnull("master_patient_id")).alias("withheld"),
    )
    extract = lake.table("extracts", purpose).replace(
        observed.filter("master_patient_id IS NOT NULL")
    )
    record_disclosure(lake, "event_extract", purpose, **metrics.get)
    return extract
