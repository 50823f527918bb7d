"""Supervised pairwise matching model trained on labelled identities.

The rule-based matcher only rewards agreement, but twins and relatives are distinguished by *dis*agreement: a
different given name, gender or id number despite the same family name, birth date or phone. The features therefore
encode mismatches and missing values separately, and a random forest learns their interactions.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import fold
from chartlake.identity.comparison import compare_pairs, generate_candidate_pairs
from chartlake.identity.settings import BY_NATIONAL_ID
from chartlake.operators.joins import lookup
from chartlake.sources.lake import Lake

TEST_PERSON_MODULUS = 5
log = logging.getLogger(__name__)

TREES, DEPTH, SEED = 24, 9, 7

_MISSING = -1


def _edit_distance_sql(left: str, right: str) -> str:
    return (
        f"coalesce(if({left} = {right}, 0, levenshtein({left}, {right})), {_MISSING})"
    )


def _field_distance_sql(field: str) -> str:
    return _edit_distance_sql(f"a.{field}", f"b.{field}")


def _swapped_name_distance_sql(swapped_side: str, other_side: str) -> str:
    return _edit_distance_sql(
        f"{swapped_side}.family || {swapped_side}.given", f"{other_side}.name_key"
    )


def _agreement_sql(field: str) -> str:
    return f"coalesce(int(a.{field} = b.{field}), {_MISSING})"


FEATURES = {
    "name_closeness": "name_similarity",
    "name_edits": _field_distance_sql("name_key"),
    "given_edits": _field_distance_sql("given"),
    "family_edits": _field_distance_sql("family"),
    "swapped_edits": f"greatest({_swapped_name_distance_sql('a', 'b')}, {_swapped_name_distance_sql('b', 'a')})",
    "given_inside": f"coalesce(int(contains(a.name_key, b.given)) + int(contains(b.name_key, a.given)), {_MISSING})",
    "same_initial": f"coalesce(int(left(a.given, 1) = left(b.given, 1)), {_MISSING})",
    "shorter_given": "least(coalesce(length(a.given), 0), coalesce(length(b.given), 0))",
    "birth_edits": _field_distance_sql("birth_text"),
    "cin_edits": _field_distance_sql("cin"),
    "phone_edits": _field_distance_sql("phone"),
    "city_agrees": _agreement_sql("city_key"),
    "gender_agrees": _agreement_sql("known_gender"),
    "address_agrees": _agreement_sql("address_hash"),
}


def build_pair_features(
    keyed_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return candidate pairs with the ``FEATURES`` columns and the rule-based prediction, ``by_rule``.

    ``passthrough_cols`` are included from both records, prefixed with ``left_`` and ``right_``.
    """
    derived_cols = {
        "given": F.nullif(fold("first_name"), F.lit("")),
        "family": F.nullif(fold("last_name"), F.lit("")),
        "birth_text": F.expr("string(birth_date)"),
        "known_gender": F.expr("nullif(gender, '')"),
        "address_hash": F.expr("if(address = '', NULL, xxhash64(lower(address)))"),
    }
    return compare_pairs(
        generate_candidate_pairs(
            keyed_df.withColumns(derived_cols), [*derived_cols, *passthrough_cols]
        )
    ).selectExpr(
        "left_key",
        "right_key",
        f"same_birth AND same_cin OR score >= {BY_NATIONAL_ID.threshold} AS by_rule",
        *(f"double({expression}) AS {name}" for name, expression in FEATURES.items()),
        *(f"a.{name} AS left_{name}" for name in passthrough_cols),
        *(f"b.{name} AS right_{name}" for name in passthrough_cols),
    )


def build_labelled_pairs(keyed_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the output of :func:`build_pair_features` with ``label`` and ``split`` columns.

    The split is by the left record's ground truth id, so a person's true matches never span train and test.
    Labels are joined before pairing, because pairs can far outnumber records.
    """
    labelled_df = lookup(
        keyed_df, labels_df.toDF("patient_key", "person"), ["patient_key"]
    )
    return build_pair_features(labelled_df, ["person"]).selectExpr(
        "* EXCEPT (left_person, right_person)",
        "double(left_person = right_person) AS label",
        f"""CASE WHEN left_person IS NULL OR right_person IS NULL THEN 'unlabelled'
                 WHEN left_person % {TEST_PERSON_MODULUS} = 0 THEN 'test' ELSE 'train' END AS split""",
    )


def _with_feature_vector(pairs_df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        pairs_df
    )


def train(train_df: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a random forest on pairs with a ``label``. Return None unless both classes are present."""
    if train_df.select("label").distinct().count() < 2:
        return None
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, seed=SEED, probabilityCol="chances"
    )
    return classifier.fit(_with_feature_vector(train_df))


def save_model(lake: Lake, model: RandomForestClassificationModel) -> None:
    """Save a new model version and mark it as current, keeping earlier versions."""
    path = lake.path("models", f"pair_model_{uuid.uuid4().hex[:12]}")
    model.save(path)
    lake.journal("pair_model").save({"path": path, "features": list(FEATURES)})


def load_model(lake: Lake) -> RandomForestClassificationModel | None:
    """Load the latest model saved in the lake, or return None if there is none.

    Use this model for scoring: a freshly trained one references its SparkSession, which can break task serialization.
    """
    entry = lake.journal("pair_model").latest()
    return RandomForestClassificationModel.load(entry["path"]) if entry else None


def score(
    pairs_df: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add ``probability`` and ``is_match`` to pairs with features. Fall back to ``by_rule`` if there is no model."""
    if model is None:
        log.warning(
            "no pair model has been trained, so the fixed rule scores the pairs"
        )
        scored_df = pairs_df.withColumn("probability", F.col("by_rule").cast("double"))
    else:
        probability = vector_to_array(F.col("chances"))[1]
        scored_df = model.transform(_with_feature_vector(pairs_df)).select(
            *pairs_df.columns, probability.alias("probability")
        )
    return scored_df.withColumn("is_match", F.col("probability") >= 0.5)
