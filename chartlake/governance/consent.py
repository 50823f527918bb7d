"""Purpose-based consent. The history is append-only, the latest decision applies, and access is denied by default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.identifiers import stable_bucket
from chartlake.functions.rates import percent
from chartlake.operators.groups import (
    first_per_key,
    greatest_per_key,
    sum_by_label,
    top_per_key,
)
from chartlake.operators.joins import lookup, salted_lookup
from chartlake.session import materialize, run_concurrently
from chartlake.sources.lake import GOVERNANCE, Lake
from chartlake.sources.store import StoredTable, serial_bucket

# The only purposes for which patient data may be used.
PURPOSES = ("api_access", "research", "analytics")
ALL_PURPOSES = "all"
DEFAULT_DECISION_LIMIT = 200

# In demo data, a master consents to a purpose if its bucket (0-9) is below that purpose's threshold.
DEMO_GRANT_THRESHOLDS = {"api_access": 10, "research": 7, "analytics": 4}


def validate_purpose(purpose: str) -> None:
    """Raise ``ValueError`` if ``purpose`` is not in ``PURPOSES``."""
    if purpose not in PURPOSES:
        raise ValueError(
            f"purpose must be one of {', '.join(PURPOSES)}, not {purpose!r}"
        )


def has_valid_purpose() -> Column:
    """Return a predicate that checks whether ``purpose`` exactly matches one of ``PURPOSES``."""
    return F.col("purpose").isin(*PURPOSES)


def get_current_consent(
    history: DataFrame, subject_col: str = "patient_key"
) -> DataFrame:
    """Return the latest decision per subject and valid purpose, by ``recorded_at`` and then ``consent_id``."""
    valid = history.filter(has_valid_purpose())
    latest = greatest_per_key(
        valid, [subject_col, "purpose"], ["recorded_at", "consent_id", "granted"]
    )
    return latest.select(subject_col, "purpose", "consent_id", "granted", "recorded_at")


def consent_table(lake: Lake) -> StoredTable:
    """Return the history table of validated consent decisions, which every access check reads."""
    return lake.table(GOVERNANCE, "consent", bucket=serial_bucket("consent_id"))


def ingest_consent_decisions(
    lake: Lake, incoming: DataFrame, records: DataFrame
) -> DataFrame:
    """Append valid decisions to the history; quarantine and return invalid ones with their ``reason``.

    A decision is valid if its patient key exists in ``records`` and its purpose is in ``PURPOSES``. Decisions
    whose ``consent_id`` is already stored are skipped, so existing rows are never updated or duplicated.
    """
    known_keys = records.selectExpr("patient_key", "patient_key AS stored_key")
    return _validate_and_store(
        lake, incoming, known_keys, "patient_key", "unknown_patient", "consent"
    )


def ingest_master_consent_decisions(
    lake: Lake, incoming: DataFrame, masters: DataFrame
) -> DataFrame:
    """Like :func:`ingest_consent_decisions`, but for decisions keyed by master id instead of patient key.

    Decisions are stored under the founding record's key, which remains stable when masters are renumbered.
    """
    known_keys = masters.selectExpr("master_patient_id", "founder_key AS stored_key")
    return _validate_and_store(
        lake,
        incoming,
        known_keys,
        "master_patient_id",
        "unknown_master",
        "master_consent",
    )


def _validate_and_store(
    lake: Lake,
    incoming: DataFrame,
    known_keys: DataFrame,
    join_key: str,
    unmatched_reason: str,
    quarantine_name: str,
) -> DataFrame:
    is_valid_purpose = F.coalesce(has_valid_purpose(), F.lit(False))
    reason = F.when(F.col("stored_key").isNull(), unmatched_reason).when(
        ~is_valid_purpose, "unknown_purpose"
    )
    joined = salted_lookup(
        incoming, known_keys, [join_key], "left", spread_by="consent_id"
    )
    validated = materialize(joined.withColumn("reason", reason))
    valid = validated.filter("reason IS NULL").withColumn(
        "patient_key", F.col("stored_key")
    )
    _, rejected = run_concurrently(
        lake.spark,
        lambda: store_decisions(lake, valid),
        lambda: lake.quarantine(
            quarantine_name, validated.filter("reason IS NOT NULL").drop("stored_key")
        ),
    )
    return rejected


def store_decisions(lake: Lake, decisions: DataFrame) -> None:
    """Deduplicate decisions by ``consent_id`` and insert those not already in the history."""
    value_cols = ["patient_key", "purpose", "granted", "recorded_at"]
    deduplicated = first_per_key(
        decisions.select("consent_id", *value_cols), ["consent_id"], value_cols
    )
    consent_table(lake).insert_new(deduplicated, ["consent_id"])


def map_consent_to_masters(
    consent_log: DataFrame, decisions: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add ``master_patient_id`` to the consent log, dropping unmatched keys unless ``keep_unknown`` is set."""
    master_lookup = decisions.select("patient_key", "master_patient_id")
    how = "left" if keep_unknown else "inner"
    return salted_lookup(
        consent_log, master_lookup, ["patient_key"], how, spread_by="consent_id"
    )


def with_consents(
    masters: DataFrame, consent_log: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Add a ``consents`` array with each master's consent history, newest first; empty if there is none."""
    consents_sql = """transform(
        sort_array(collect_list(struct(recorded_at, consent_id, purpose, granted)), false),
        each -> struct(each.consent_id, each.purpose, each.granted, each.recorded_at))"""
    histories = (
        map_consent_to_masters(consent_log, decisions)
        .groupBy("master_patient_id")
        .agg(F.expr(consents_sql).alias("consents"))
    )
    joined = masters.join(histories, "master_patient_id", "left")
    return joined.withColumn("consents", F.coalesce("consents", F.array()))


def get_active_grants(consent_log: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return active grants per master and purpose. A later refusal under any linked key revokes the grant."""
    return (
        get_current_consent(
            map_consent_to_masters(consent_log, decisions), "master_patient_id"
        )
        .filter("granted")
        .drop("granted")
    )


def find_superseded_decisions(
    consent_log: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Find decisions that are current for one patient key but were later reversed under another linked key."""
    latest_per_key = materialize(
        map_consent_to_masters(get_current_consent(consent_log), decisions)
    )
    latest_per_master = get_current_consent(
        latest_per_key, "master_patient_id"
    ).selectExpr(
        "master_patient_id",
        "purpose",
        "consent_id AS ruling_consent_id",
        "granted AS ruling_granted",
    )
    conflicts = lookup(
        latest_per_key, latest_per_master, ["master_patient_id", "purpose"], "inner"
    ).filter("granted != ruling_granted")
    return conflicts.select(
        "patient_key",
        "purpose",
        "master_patient_id",
        "consent_id",
        "granted",
        "ruling_consent_id",
        "ruling_granted",
    )


def get_consenting_masters(
    consent_log: DataFrame, decisions: DataFrame, purpose: str
) -> DataFrame:
    """Return the ids of masters with an active grant for ``purpose``."""
    validate_purpose(purpose)
    return get_active_grants(
        consent_log.filter(F.col("purpose") == purpose), decisions
    ).select("master_patient_id")


def _explode_purpose_filters(history: DataFrame) -> DataFrame:
    """Emit each row with ``purpose_filter`` set to 'all', and again with its own purpose if that is valid."""
    filters = F.array_compact(
        F.array(F.lit(ALL_PURPOSES), F.when(has_valid_purpose(), F.col("purpose")))
    )
    return history.select(F.explode(filters).alias("purpose_filter"), "*")


def compute_consent_totals(history: DataFrame) -> DataFrame:
    """Compute decision, grant and distinct master counts and the consent rate, per purpose and overall.

    ``history`` must include ``master_patient_id``.
    """
    counts = (
        _explode_purpose_filters(history)
        .groupBy(F.col("purpose_filter").alias("purpose"))
        .agg(
            F.count("*").alias("total_consents"),
            F.count_if("granted").alias("granted_count"),
            F.count_distinct("master_patient_id").alias("patients"),
        )
    )
    totals = sum_by_label(counts, "purpose", [ALL_PURPOSES, *PURPOSES])
    return totals.withColumn(
        "consent_rate", percent("granted_count", "total_consents", 1)
    )


def list_consents_by_purpose(enriched_consent: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` decisions per purpose and overall, sorted by master id and then newest first."""
    exploded = _explode_purpose_filters(
        enriched_consent.filter("master_patient_id IS NOT NULL")
    )
    sort_order = [
        F.asc("master_patient_id"),
        F.desc("recorded_at"),
        F.desc("consent_id"),
    ]
    ranked = top_per_key(exploded, ["purpose_filter"], sort_order, limit, "list_rank")
    return ranked.select("purpose_filter", "list_rank", *enriched_consent.columns)


def seed_missing_consent(demo_history: StoredTable, masters: DataFrame) -> DataFrame:
    """Append a deterministic synthetic decision for each master and purpose that has none; return the new rows.

    For demo copies only. Synthetic rows can be distinguished from real ones by their non-null ``bucket``.
    """
    synthetic = masters.select(
        "master_patient_id",
        stable_bucket("master_patient_id").alias("bucket"),
        F.explode(
            F.map_from_arrays(
                F.lit(list(DEMO_GRANT_THRESHOLDS)),
                F.lit(list(DEMO_GRANT_THRESHOLDS.values())),
            )
        ),
    ).selectExpr(
        "master_patient_id",
        "key AS purpose",
        "bucket",
        "bucket < value AS granted",
        "now() AS recorded_at",
    )
    join_keys = ["master_patient_id", "purpose"]
    new_rows = materialize(
        synthetic.join(
            demo_history.read().select(*join_keys).distinct(), join_keys, "left_anti"
        )
    )
    demo_history.append(new_rows)
    return new_rows
