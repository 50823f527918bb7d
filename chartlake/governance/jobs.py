"""Consent and audit jobs that read from a directory of input tables.

Jobs that persist data write to ``lake``, or to a new lake if none is provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.governance import access, audit, consent, requests
from chartlake.governance.registry import PatientRegistry
from chartlake.identity.jobs import read_patients, read_records, read_resolution
from chartlake.index.masters import MASTER_FIELDS, build_golden_records
from chartlake.mapping.entities import ENCOUNTER
from chartlake.operators.ordering import paginate
from chartlake.plans.index_load import load_index
from chartlake.session import materialize, run_concurrently
from chartlake.sources.lake import Lake
from chartlake.sources.tables import read_table
from chartlake.zones.gold import build_events
from chartlake.zones.jobs import REPORT_DATE, read_entities, read_enriched_consent
from chartlake.zones.silver import UUID_SEED


def _read_consent_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consent_log")


def consent_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current consent decision for each patient key and purpose, including refusals."""
    return consent.get_current_consent(_read_consent_log(spark, data_dir))


def consent_validation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store decisions with a known patient and valid purpose; quarantine and return the rest."""
    known_keys = materialize(read_records(spark, data_dir).select("patient_key"))
    return consent.ingest_consent_decisions(
        lake or Lake.fresh(spark), _read_consent_log(spark, data_dir), known_keys
    )


def consent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consent decisions and grants, per purpose and overall."""
    decisions = read_resolution(spark, data_dir).decisions()
    return consent.compute_consent_totals(
        consent.map_consent_to_masters(
            _read_consent_log(spark, data_dir), decisions, keep_unknown=True
        )
    )


def consent_list(
    spark: SparkSession, data_dir: str, limit: int = consent.DEFAULT_DECISION_LIMIT
) -> DataFrame:
    """Return the first ``limit`` consent decisions in master id order, per purpose and overall."""
    return consent.list_consents_by_purpose(
        read_enriched_consent(spark, data_dir), limit
    )


def consent_recent(
    spark: SparkSession, data_dir: str, limit: int = consent.DEFAULT_DECISION_LIMIT
) -> DataFrame:
    """Return the most recent decisions of known patients, with their names, for consent monitoring."""
    enriched_consent = read_enriched_consent(spark, data_dir).filter(
        "master_patient_id IS NOT NULL"
    )
    return paginate(
        enriched_consent, [F.desc("recorded_at"), F.desc("consent_id")], limit
    )


def consented_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consenting masters for each purpose, with the decision that granted consent."""
    resolution = read_resolution(spark, data_dir, carried=["full_name"])
    grants = consent.get_active_grants(
        _read_consent_log(spark, data_dir), resolution.decisions()
    )
    enriched_grants = grants.join(resolution.founding_records(), "master_patient_id")
    return enriched_grants.select(
        "master_patient_id", "purpose", "full_name", "consent_id", "recorded_at"
    )


def consent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale decisions that the patient has reversed elsewhere, so that source systems can update them."""
    return consent.find_superseded_decisions(
        _read_consent_log(spark, data_dir), read_resolution(spark, data_dir).decisions()
    )


def consent_seed_missing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Seed missing decisions in a demo copy of the consent history, and return the rows added by this run."""
    resolution = read_resolution(spark, data_dir)
    demo_history = (lake or Lake.fresh(spark)).table("demo", "consent")
    if not demo_history.exists():
        history = consent.map_consent_to_masters(
            _read_consent_log(spark, data_dir),
            resolution.decisions(),
            keep_unknown=True,
        )
        demo_history.replace(history.selectExpr("*", "int(NULL) AS bucket"))
    new_rows = consent.seed_missing_consent(demo_history, resolution.master_ids())
    return new_rows.select("master_patient_id", "purpose", "bucket", "granted")


def patient_search_page(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    term: str = "R",
    purpose: str = "research",
    page: int = 2,
    size: int = 25,
) -> DataFrame:
    """Return one page of masters that match ``term`` and consent to ``purpose``."""
    search = access.PatientSearch(purpose, term, page, size)
    resolution = read_resolution(spark, data_dir, carried=MASTER_FIELDS)
    masters = build_golden_records(resolution)
    decisions = resolution.decisions()
    return access.search_patients(
        lake or Lake.fresh(spark),
        masters,
        decisions,
        _read_consent_log(spark, data_dir),
        search,
    )


def patient_dossier(
    spark: SparkSession, data_dir: str, purpose: str = "api_access"
) -> DataFrame:
    """Return the golden record, identity links and consent history of each patient who consents to ``purpose``."""
    consent.validate_purpose(purpose)
    resolution = read_resolution(spark, data_dir, carried=MASTER_FIELDS)
    return access.dossiers(
        build_golden_records(resolution),
        resolution.decisions(),
        _read_consent_log(spark, data_dir),
        purpose,
    )


def research_extract(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export care events from all source systems for patients who currently consent to research."""
    entities, resolution = run_concurrently(
        spark,
        lambda: read_entities(spark, data_dir),
        lambda: read_resolution(spark, data_dir),
    )
    events = build_events(entities, REPORT_DATE)
    consent_log = _read_consent_log(spark, data_dir)
    hot_key_source = entities[ENCOUNTER].select(
        F.substring_index(UUID_SEED, "|", -1).alias("source_patient_id")
    )
    return access.export_events(
        lake or Lake.fresh(spark),
        events,
        resolution.decisions(),
        consent_log,
        "research",
        hot_key_source,
    )


def dossier_request_trail(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay logged dossier requests against the stored index and consent history, and return the audit trail."""
    lake = lake or Lake.fresh(spark)
    load_index(lake, read_patients(spark, data_dir))
    registry = PatientRegistry(lake)
    registry.record_consent(_read_consent_log(spark, data_dir))
    responses = registry.answer(
        requests.dossier_requests(read_table(spark, data_dir, "access_audit"))
    )
    lake.table("extracts", "dossiers").replace(responses.dossiers)
    return requests.request_trail(lake).read().drop("answered_at")


def audit_latest(
    spark: SparkSession, data_dir: str, limit: int = audit.DEFAULT_REQUEST_LIMIT
) -> DataFrame:
    """Return the most recent accesses to patient data."""
    return audit.get_latest_accesses(read_table(spark, data_dir, "access_audit"), limit)


def audit_consent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dossier request as served without consent, refused despite consent, or compliant."""
    return audit.check_against_consent(
        read_table(spark, data_dir, "access_audit"), _read_consent_log(spark, data_dir)
    )


def audit_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all logged requests and refusals per hour, route and purpose, to backfill or validate the stream."""
    return audit.count_requests_by_hour(read_table(spark, data_dir, "access_audit"))
