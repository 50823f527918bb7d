"""Resolve records to master patients.

The result is equivalent to processing records sequentially in ingest order: each record is assigned to its
best-matching earlier master, or creates a new one and becomes its *founder*. Three distributed steps replace
that loop: find the founders, assign every other record to its best founder, and number the founders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.identifiers import master_id
from chartlake.identity.graph import (
    MatchGraph,
    is_exact,
    score_token_match,
    with_blocking_tokens,
    filter_match_candidates,
)
from chartlake.identity.keys import extract_patient_key, with_exact_cluster
from chartlake.identity.scoring import FULL_POINTS
from chartlake.identity.settings import BY_NATIONAL_ID, MatchSettings
from chartlake.operators.independent_set import greedy_independent_set
from chartlake.operators.joins import lookup, shuffled
from chartlake.operators.key_filter import KeyFilter
from chartlake.operators.ordering import with_row_number
from chartlake.session import materialize

MATCH_METHODS = ("new_master", "exact", "probabilistic")
RECORD_COLUMNS = ("patient_key", "source_system", "source_patient_id")
DECISION_COLUMNS = (
    *RECORD_COLUMNS,
    "master_patient_id",
    "match_method",
    "match_score",
    "explanation",
)

# Order key prefix for masters from earlier batches. Sorts before every source system's rank letter.
_KNOWN_MASTER_PREFIX = "0"


@dataclass(frozen=True)
class Resolution:
    """The resolved ``records``, their founder assignments (``choices``), and the numbered ``founders``."""

    records: DataFrame
    choices: DataFrame
    founders: DataFrame
    settings: MatchSettings

    def decisions(self) -> DataFrame:
        """Return each record's master, match method, score and explanation, plus the master's ``founder_key``."""
        masters_df = self.founders.select(
            F.col("order_key").alias("founder"),
            master_id("master_number").alias("master_patient_id"),
            "founder_key",
        )
        threshold = self.settings.threshold
        identifier = self.settings.identifier
        explanation_sql = f"""CASE match_method
            WHEN 'new_master' THEN 'no earlier master matches exactly or scores {threshold} or more'
            WHEN 'exact' THEN 'same matching key, or same birth date and {identifier}, as ' || founder_key
            ELSE 'best score, ' || string(match_score) || ', with ' || founder_key END"""
        decisions_df = lookup(self.choices, shuffled(masters_df), ["founder"], "inner")
        return decisions_df.withColumn(
            "patient_key", extract_patient_key("order_key")
        ).selectExpr(
            "patient_key",
            "source_system",
            "substr(patient_key, length(source_system) + 2) AS source_patient_id",
            "master_patient_id",
            "match_method",
            "match_score",
            "founder_key",
            f"{explanation_sql} AS explanation",
        )

    def master_ids(self) -> DataFrame:
        """Return the ``master_patient_id`` of every master."""
        return self.founders.select(
            master_id("master_number").alias("master_patient_id")
        )

    def numbered_records(self, fields: Sequence[str]) -> DataFrame:
        """Return all records' pass-through ``fields``, with ``master_number`` and ``record_count`` set for founders."""
        counts_df = self.choices.groupBy(F.col("founder").alias("order_key")).agg(
            F.count("*").alias("record_count")
        )
        masters_df = self.founders.drop("founder_key").join(
            shuffled(counts_df), "order_key"
        )
        records = self.records.select("order_key", "source_system", *fields)
        founder_filter = KeyFilter.of(self.founders, ["order_key"])
        numbered_df = founder_filter.apply_to_passing(
            records, lambda df: df.join(shuffled(masters_df), "order_key", "left")
        )
        return numbered_df.withColumn(
            "patient_key", extract_patient_key("order_key")
        ).drop("order_key")

    def founding_records(self) -> DataFrame:
        """Return each master's founder record, with its ``master_number`` and ``master_patient_id``."""
        numbered_df = lookup(
            self.records,
            shuffled(self.founders.drop("founder_key")),
            ["order_key"],
            "inner",
        )
        return numbered_df.withColumn("master_patient_id", master_id("master_number"))


def _assign_founders(graph: MatchGraph) -> DataFrame:
    """Assign each record a ``founder``, possibly itself, with the match method and score.

    Exact matches take precedence over any score. Ties are broken by matching name prefix, then by earliest master.
    """

    def build_sort_key(candidate: Column) -> Column:
        return F.struct(
            (~is_exact(candidate.token)).alias("inexact"),
            (
                -score_token_match(
                    candidate.token, candidate.common, candidate.letters, graph.settings
                )
            ).alias("negated_points"),
            (candidate.chosen.name_prefix != F.col("name_prefix")).alias(
                "other_prefix"
            ),
            candidate.chosen.order_key.alias("founder"),
        )

    candidates_df = greedy_independent_set(
        graph.token_graph("name_prefix", "source_system")
    )
    return materialize(
        candidates_df.withColumn(
            "best", F.array_min(F.transform("rivals", build_sort_key))
        ).selectExpr(
            "order_key",
            "source_system",
            "coalesce(best.founder, order_key) AS founder",
            "if(best IS NULL, 'new_master', if(best.inexact, 'probabilistic', 'exact')) AS match_method",
            f"coalesce(-best.negated_points / {FULL_POINTS}, 1D) AS match_score",
        )
    )


def _number_founders(assignments_df: DataFrame, start: int = 1) -> DataFrame:
    founders_df = assignments_df.filter("founder = order_key").select("order_key")
    return with_row_number(
        founders_df, ["order_key"], "master_number", start
    ).withColumn("founder_key", extract_patient_key("order_key"))


def resolve_graph(graph: MatchGraph) -> Resolution:
    """Resolve the records of a match graph."""
    assignments_df = _assign_founders(graph)
    return Resolution(
        graph.records, assignments_df, _number_founders(assignments_df), graph.settings
    )


def resolve(
    records: DataFrame,
    settings: MatchSettings = BY_NATIONAL_ID,
    carried: Sequence[str] = (),
) -> Resolution:
    """Resolve canonical records. The result is independent of physical row order.

    ``carried`` lists the columns to pass through to the result; other columns unused by matching are never read.
    """
    return resolve_graph(MatchGraph.of(records, settings, carried))


def resolve_by_cluster(
    records: DataFrame, settings: MatchSettings = BY_NATIONAL_ID
) -> DataFrame:
    """Resolve only the anchor of each exact-match cluster and propagate its master to the other members."""
    key_columns = ("birth_date", settings.identifier, "name_key", "has_identity")
    keyed_df = materialize(
        with_blocking_tokens(records, settings, ("source_patient_id", *key_columns))
    )
    clustered_df = materialize(
        with_exact_cluster(keyed_df, settings).drop(*key_columns)
    )
    anchor_graph = MatchGraph.of_tokens(
        clustered_df.filter("patient_key = anchor_key"), settings
    )
    decisions_df = (
        resolve_graph(anchor_graph)
        .decisions()
        .withColumnRenamed("patient_key", "anchor_key")
        .drop(*RECORD_COLUMNS)
    )
    return lookup(
        clustered_df.select(*RECORD_COLUMNS, "anchor_key"),
        decisions_df,
        ["anchor_key"],
        "inner",
    ).selectExpr(
        *RECORD_COLUMNS,
        "master_patient_id",
        "if(patient_key = anchor_key, match_method, 'exact') AS match_method",
        "if(patient_key = anchor_key, match_score, 1D) AS match_score",
        "founder_key",
        "if(patient_key = anchor_key, explanation, 'same matching key as the anchor ' || anchor_key) AS explanation",
    )


def resolve_arrivals(
    incoming_df: DataFrame,
    known_df: DataFrame,
    max_master_number: int,
    settings: MatchSettings,
) -> Resolution:
    """Incrementally resolve a materialized batch against known masters.

    Both inputs must be tokenized with ``settings``, and ``known_df`` must include all existing founder records in
    the batch's islands. Those that could match are ordered before all incoming records, so earlier decisions never
    change. New masters are numbered from ``max_master_number + 1``; only they appear in ``founding_records()``.
    """
    known_order_key = F.expr(
        f"'{_KNOWN_MASTER_PREFIX}' || lpad(master_number, 19, '0')"
    )
    candidates_df = filter_match_candidates(known_df, incoming_df, settings).withColumn(
        "order_key", known_order_key
    )
    match_columns = (
        "patient_key",
        "source_system",
        "order_key",
        "name_prefix",
        "tokens",
        "island",
        "master_number",
    )
    combined_df = materialize(
        candidates_df.unionByName(incoming_df, allowMissingColumns=True).select(
            *match_columns
        )
    )

    is_known = F.col("order_key").startswith(_KNOWN_MASTER_PREFIX)
    assignments_df = _assign_founders(
        MatchGraph.of_tokens(combined_df, settings)
    ).filter(~is_known)
    new_founders_df = _number_founders(assignments_df, start=max_master_number + 1)
    known_founders_df = combined_df.filter(is_known).selectExpr(
        "order_key", "master_number", "patient_key AS founder_key"
    )
    return Resolution(
        incoming_df,
        assignments_df,
        new_founders_df.unionByName(known_founders_df),
        settings,
    )
