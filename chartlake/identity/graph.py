"""Token-based match graph whose size scales with the number of records rather than the number of pairs.

Each record has a few blocking *tokens*:

* one exact-match token, shared by all records with the same birth date and identifier or, if either is
  missing, the same matching key;
* one token per sufficient agreement, built from its field values (the *block*) and the lowercased name.

Tokens in the same block are *similar* when their names meet the similarity threshold. Two records match if and only
if they have equal or similar tokens, so each pair of names is compared once regardless of how many records use them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.identity.keys import extract_patient_key, with_match_keys
from chartlake.identity.scoring import FULL_POINTS, points, find_sufficient_agreements
from chartlake.identity.settings import BY_NATIONAL_ID, MatchSettings
from chartlake.operators.components import with_component
from chartlake.operators.groups import GroupSizes, find_hot_keys, group_sizes, stack
from chartlake.operators.joins import TILE_ROWS, lookup, shuffled, tiled_join
from chartlake.operators.similarity_join import (
    MAX_BLOCK_TEXTS,
    similar_texts,
    similar_texts_in_small_blocks,
    tolerates_edits,
)
from chartlake.operators.token_graph import ISLAND_ITEMS, TokenGraph, with_token_parts
from chartlake.session import materialize

# A token starts with its type: this prefix, or the index of its agreement. Parts are tab-delimited
# because normalized text never contains tabs.
_EXACT_TOKEN_PREFIX = "="


def with_blocking_tokens(
    records: DataFrame,
    settings: MatchSettings = BY_NATIONAL_ID,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Project canonical records to their keys, ``tokens``, ``island`` and the ``carried`` pass-through columns.

    ``island`` is a coarse blocking key that any two matching records must share: by default, the birth date.
    """
    agreements = find_sufficient_agreements(settings)
    birth_date_sql = "string(birth_date)"
    identifier_sql = f"nullif({settings.identifier}, '')"
    field_exprs = {
        "birth_date": birth_date_sql,
        "identifier": identifier_sql,
        "city": "city_key",
    }

    def build_token(token_type: object, *parts: str) -> str:
        return "concat(" + r", '\t', ".join([f"'{token_type}'", *parts]) + ")"

    matching_key_sql = build_token(
        _EXACT_TOKEN_PREFIX,
        f"coalesce({birth_date_sql}, '')",
        settings.identifier,
        "name_key",
    )
    tokens = [
        f"coalesce({build_token(_EXACT_TOKEN_PREFIX, birth_date_sql, identifier_sql)}, {matching_key_sql})"
    ]
    tokens += [
        build_token(i, *map(field_exprs.get, agreement.fields), "lower_name")
        for i, agreement in enumerate(agreements)
    ]
    tokens_sql = f"if(has_identity, array_compact(array({', '.join(tokens)})), array({build_token(_EXACT_TOKEN_PREFIX, 'order_key')}))"

    required_fields = [
        field
        for field in ("birth_date", "identifier")
        if all(field in agreement.fields for agreement in agreements)
    ]
    island_sql = f"coalesce({build_token('+', *map(field_exprs.get, required_fields))}, tokens[0])"
    output_columns = (
        "patient_key",
        "source_system",
        "order_key",
        "name_prefix",
        *carried,
        "tokens",
    )
    return (
        with_match_keys(records, settings)
        .withColumn("tokens", F.expr(tokens_sql))
        .selectExpr(*output_columns, f"{island_sql} AS island")
    )


def _get_agreement_attribute(
    token: Column, settings: MatchSettings, attribute: str, data_type: str
) -> Column:
    """Look up an attribute of the token's agreement; return null for an exact-match token."""
    values = ", ".join(
        repr(getattr(agreement, attribute))
        for agreement in find_sufficient_agreements(settings)
    )
    return F.get(
        F.expr(f"cast(array({values}) AS array<{data_type}>)"),
        F.ascii(token) - ord("0"),
    )


def is_exact(token: Column) -> Column:
    """Return whether ``token`` is an exact-match token."""
    return token.startswith(_EXACT_TOKEN_PREFIX)


def score_token_match(
    token: Column, common: Column, letters: Column, settings: MatchSettings
) -> Column:
    """Return the score, in points, of two records matched on ``token``.

    ``common`` is the number of characters the names share and ``letters`` is their combined length.
    Null values mean the names are identical.
    """
    fuzzy_points = points(
        common,
        letters,
        _get_agreement_attribute(token, settings, "bonus", "int"),
        settings,
    )
    return F.coalesce(
        fuzzy_points,
        _get_agreement_attribute(token, settings, "equal_name_points", "int"),
        F.lit(FULL_POINTS),
    )


def _min_name_similarities(settings: MatchSettings) -> dict[str, float]:
    return {
        str(i): agreement.minimum
        for i, agreement in enumerate(find_sufficient_agreements(settings))
    }


def _explode_token_parts(
    records: DataFrame, settings: MatchSettings, *kept: str
) -> DataFrame:
    return with_token_parts(
        records.selectExpr(*kept, "explode(tokens) AS token"),
        _min_name_similarities(settings),
    )


def filter_match_candidates(
    known_df: DataFrame, records: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Filter ``known_df`` to the rows that could match any of ``records``. Both inputs must be tokenized."""

    def get_blocking_keys(df: DataFrame) -> DataFrame:
        blocking_key = F.when(
            tolerates_edits("text", "minimum"), F.col("block")
        ).otherwise(F.col("token"))
        return _explode_token_parts(df, settings, "order_key").select(
            "order_key", blocking_key.alias("neighbourhood")
        )

    query_keys_df = get_blocking_keys(records).select("neighbourhood").distinct()
    return known_df.join(
        lookup(
            get_blocking_keys(known_df), query_keys_df, ["neighbourhood"], "left_semi"
        ),
        "order_key",
        "left_semi",
    )


@dataclass(frozen=True)
class MatchGraph:
    """Match graph over materialized, tokenized ``records``.

    An island's size bounds the size of its blocks and token groups, so ``islands`` is enough to detect skew.
    """

    records: DataFrame
    islands: GroupSizes
    settings: MatchSettings
    island_items: int = ISLAND_ITEMS

    @classmethod
    def of(
        cls,
        records: DataFrame,
        settings: MatchSettings = BY_NATIONAL_ID,
        carried: Sequence[str] = (),
    ) -> MatchGraph:
        """Build a graph from canonical records, passing through the ``carried`` columns."""
        return cls.of_tokens(
            materialize(with_blocking_tokens(records, settings, carried)), settings
        )

    @classmethod
    def of_tokens(cls, records: DataFrame, settings: MatchSettings) -> MatchGraph:
        """Build a graph from records that are already tokenized and materialized."""
        return cls(records, group_sizes(records, ["island"]), settings)

    def token_graph(self, *columns: str) -> TokenGraph:
        """Convert to a ``TokenGraph`` for the generic operators, including ``columns`` in its items."""
        items_df = self.records.select("order_key", "island", "tokens", *columns)
        return TokenGraph(
            items_df,
            _min_name_similarities(self.settings),
            self.islands,
            self.island_items,
        )

    def _links(self) -> DataFrame:
        """Return all edges between similar tokens, in both directions. Only needed to enumerate every pair."""
        names_df = (
            _explode_token_parts(self.records, self.settings)
            .filter("minimum IS NOT NULL")
            .drop("token")
        )
        all_blocks_small = self.islands.largest <= MAX_BLOCK_TEXTS
        pairs_df = (
            similar_texts_in_small_blocks(names_df, self.islands.rows)
            if all_blocks_small
            else similar_texts(names_df)
        )
        return pairs_df.selectExpr(
            "common",
            "length(text || other) AS letters",
            "block || text AS a",
            "block || other AS b",
        ).selectExpr("common", "letters", "stack(2, a, b, b, a) AS (token, other)")

    def pairs(self) -> DataFrame:
        """Return each matching pair once, earlier record first, with its match method and score.

        Pairs never span islands, so only records in skewed islands incur the cost of a tiled join.
        """
        max_island_size = min(MAX_BLOCK_TEXTS, TILE_ROWS)
        hot_keys_df = (
            find_hot_keys(self.records, ["island"], max_island_size)
            if self.islands.largest > max_island_size
            else None
        )
        if hot_keys_df is None:
            return self._pairs()
        unskewed_df, skewed_df = (
            lookup(self.records, hot_keys_df, ["island"], how)
            for how in ("left_anti", "left_semi")
        )
        unskewed_graph = replace(
            self,
            records=unskewed_df,
            islands=self.islands._replace(largest=max_island_size),
        )
        return unskewed_graph._pairs().unionByName(
            replace(self, records=materialize(skewed_df))._pairs()
        )

    def _pairs(self) -> DataFrame:
        tokens_df = self.records.selectExpr(
            "order_key AS earlier", "explode(tokens) AS token"
        )
        fuzzy_tokens_df = _explode_token_parts(
            self.records, self.settings, "order_key AS earlier"
        )
        fuzzy_tokens_df = fuzzy_tokens_df.filter(
            tolerates_edits("text", "minimum")
        ).select(*tokens_df.columns)
        linked_df = lookup(
            fuzzy_tokens_df, shuffled(self._links()), ["token"], "inner"
        ).withColumn("token", F.col("other"))
        weight = score_token_match(
            *map(F.col, ("token", "common", "letters")), self.settings
        )
        left_df = stack([tokens_df, linked_df]).select(
            "earlier", "token", weight.alias("weight")
        )
        right_df = tokens_df.withColumnRenamed("earlier", "later")
        if self.islands.largest <= TILE_ROWS:
            matches_df = left_df.join(shuffled(right_df), "token")
        else:
            matches_df = tiled_join(materialize(left_df), right_df, ["token"])
        pairs_df = (
            matches_df.filter("earlier < later")
            .groupBy("earlier", "later")
            .agg(
                F.bool_or(is_exact(F.col("token"))).alias("is_exact"),
                F.max("weight").alias("points"),
            )
        )
        return pairs_df.select(
            extract_patient_key("earlier").alias("left_key"),
            extract_patient_key("later").alias("right_key"),
            F.expr("if(is_exact, 'exact', 'probabilistic') AS match_method"),
            F.expr(f"if(is_exact, 1D, points / {FULL_POINTS}) AS match_score"),
        )

    def components(self) -> DataFrame:
        """Assign each record to its connected component, keyed by the component's earliest record."""
        members_df = materialize(
            with_component(self.token_graph("source_system"))
        ).select(
            extract_patient_key("order_key").alias("patient_key"),
            "source_system",
            extract_patient_key("root").alias("component_key"),
        )
        sizes_df = members_df.groupBy("component_key").agg(
            F.count("*").alias("component_size"),
            F.count_distinct("source_system").cast("int").alias("source_count"),
        )
        return lookup(
            members_df.drop("source_system"),
            shuffled(sizes_df),
            ["component_key"],
            "inner",
        )
