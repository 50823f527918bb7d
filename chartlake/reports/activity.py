"""Hospital activity reports. GOLD events passed to these functions must already be filtered to a scope."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.ages import ADMISSION_AGE_GROUPS, admission_age_group
from chartlake.functions.dates import leading_date, month_label
from chartlake.functions.rates import percent, ratio_or_zero
from chartlake.operators.groups import sum_by_label
from chartlake.operators.ordering import paginate
from chartlake.session import materialize

SEXES = ("male", "female")
ALL_LABEL = "all"
DEFAULT_PERIOD_DAYS = 365
INFANT_DAYS = 365

# Default number of diagnoses in each view.
RANKED_DIAGNOSES = 5
HEATMAP_DIAGNOSES = 15
PAGE_DIAGNOSES = 20

# Fallback service for diagnoses without a category.
OTHER_SERVICE = "Autre"

# 2**14 registers give a standard error of about 0.8%.
HLL_BITS = 14

_IS_DECEASED = "mortality = 1"
_IS_OBSTETRIC = "startswith(diagnosis_code, 'O')"
_DIAGNOSIS_KEY = ("diagnosis_code", "diagnosis")


@dataclass(frozen=True)
class Scope:
    """A report filter: admissions from ``start`` to ``end`` inclusive, optionally limited to one sex."""

    start: date
    end: date
    sex: str | None = None

    def __post_init__(self) -> None:
        if self.sex is not None and self.sex not in SEXES:
            raise ValueError(f"sex must be one of {', '.join(SEXES)}, not {self.sex!r}")
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def up_to(
        cls, end: date, start: date | None = None, sex: str | None = None
    ) -> Scope:
        """Create a scope ending on ``end``. ``start`` defaults to 365 days earlier."""
        return cls(start or end - timedelta(days=DEFAULT_PERIOD_DAYS), end, sex)

    def of(self, events: DataFrame) -> DataFrame:
        """Filter ``events`` to this scope."""
        period_events = events.filter(
            F.col("admission_date").between(self.start, self.end)
        )
        return (
            period_events.filter(F.col("gender") == self.sex)
            if self.sex
            else period_events
        )


def _with_total_row(
    counts: DataFrame, label_col: str, always: Sequence[str] = ()
) -> DataFrame:
    """Add an 'all' total row to ``counts``. That row and the labels in ``always`` appear even with zero counts."""
    exploded = counts.withColumn(
        label_col, F.explode(F.array(label_col, F.lit(ALL_LABEL)))
    )
    return sum_by_label(
        exploded.dropna(subset=label_col), label_col, [ALL_LABEL, *always]
    )


def admissions(events: DataFrame) -> DataFrame:
    """Compute admission counts and infant and maternal mortality percentages, overall and by sex."""
    is_infant_death = (
        f"{_IS_DECEASED} AND datediff(admission_date, birth_date) <= {INFANT_DAYS}"
    )
    is_maternal_death = f"{_IS_DECEASED} AND gender = 'female' AND {_IS_OBSTETRIC}"
    per_gender = events.groupBy(
        F.when(F.col("gender").isin(*SEXES), F.col("gender")).alias("sex_filter")
    ).agg(
        F.count("*").alias("total_admissions"),
        F.expr(f"count_if({is_infant_death}) AS infants"),
        F.expr(f"count_if({is_maternal_death}) AS mothers"),
    )
    return _with_total_row(per_gender, "sex_filter", always=SEXES).select(
        "sex_filter",
        "total_admissions",
        percent("infants", "total_admissions", 2).alias("infant_mortality"),
        percent("mothers", "total_admissions", 2).alias("maternal_mortality"),
    )


def diagnoses_by_age(events: DataFrame) -> DataFrame:
    """Count cases per diagnosis and age group at admission. ``total`` includes unknown ages."""
    diagnosed_events = events.filter("diagnosis_code IS NOT NULL").withColumn(
        "age_group", admission_age_group("admission_date", "birth_date")
    )
    count_exprs = (
        F.expr(f"count_if(age_group = '{group}') AS {group}")
        for group in ADMISSION_AGE_GROUPS
    )
    return diagnosed_events.groupBy(*_DIAGNOSIS_KEY).agg(
        *count_exprs, F.count("*").alias("total")
    )


def _top_diagnoses(diagnoses: DataFrame, size: int, page: int = 1) -> DataFrame:
    return paginate(
        diagnoses, [F.desc("total"), *map(F.asc_nulls_last, _DIAGNOSIS_KEY)], size, page
    )


def diagnosis_ranking(events: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent diagnoses."""
    return _top_diagnoses(
        diagnoses_by_age(events).select(*_DIAGNOSIS_KEY, "total"), limit
    )


def diagnosis_heatmap(events: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent diagnoses in long format, with one row per diagnosis and age group."""
    wide_df = _top_diagnoses(diagnoses_by_age(events), limit)
    long_df = wide_df.unpivot(
        ["list_rank", *_DIAGNOSIS_KEY, "total"],
        list(ADMISSION_AGE_GROUPS),
        "age_group",
        "cases",
    )
    return long_df.select("list_rank", *_DIAGNOSIS_KEY, "age_group", "cases", "total")


def diagnosis_page(events: DataFrame, page: int, size: int) -> DataFrame:
    """Return one page of diagnosis counts by age group, with the total number of diagnoses."""
    diagnoses = materialize(diagnoses_by_age(events))
    return _top_diagnoses(diagnoses, size, page).withColumn(
        "total_groups", diagnoses.agg(F.count("*")).scalar()
    )


def mortality(events: DataFrame) -> DataFrame:
    """Compute cases, deaths and the death rate (as a percentage) by service and diagnosis."""
    service = F.coalesce("category", F.lit(OTHER_SERVICE)).alias("service")
    counts = (
        events.filter("diagnosis_code IS NOT NULL")
        .groupBy(service, *_DIAGNOSIS_KEY)
        .agg(F.count("*").alias("cases"), F.expr(f"count_if({_IS_DECEASED}) AS deaths"))
    )
    return counts.withColumn("death_rate", F.col("deaths") * 100 / F.col("cases"))


def maternity(events: DataFrame) -> DataFrame:
    """Aggregate female admissions, deliveries, maternal deaths and live births by month, with a total row."""
    monthly = (
        events.filter("gender = 'female'")
        .groupBy(month_label("admission_date").alias("month"))
        .agg(
            F.count("*").alias("total"),
            F.expr(f"count_if({_IS_OBSTETRIC}) AS deliveries"),
            F.expr(f"count_if({_IS_OBSTETRIC} AND {_IS_DECEASED}) AS maternal_deaths"),
            F.sum("live_births").alias("live_births_total"),
        )
    )
    death_rate = ratio_or_zero(F.col("maternal_deaths") * 100, "deliveries")
    return _with_total_row(monthly, "month").withColumn(
        "maternal_death_rate", death_rate
    )


def positivity_rates(observations: DataFrame) -> DataFrame:
    """Compute each lab test's positivity rate and the treatment rate among its positives."""
    counts = (
        observations.filter("lab_test != ''")
        .groupBy("lab_test")
        .agg(
            F.count("*").alias("tests"),
            F.expr("count_if(lab_positive = 1) AS positives"),
            F.expr("count_if(lab_positive = 1 AND treated = 1) AS treated_positives"),
        )
    )
    return counts.withColumns(
        {
            "positivity_rate": percent("positives", "tests", 1),
            "treatment_rate": percent("treated_positives", "positives", 1),
        }
    )


def active_patients(care_records: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct patient counts per system, by month and overall.

    A single scan builds a fixed-size HyperLogLog sketch per month; these are merged for the overall estimate.
    """
    with_month = care_records.filter("patient_ref != ''").withColumn(
        "month", month_label(leading_date("record_date"))
    )
    monthly = with_month.groupBy("source_system", "month").agg(
        F.count("month").alias("row_count"),
        F.hll_sketch_agg("patient_ref", HLL_BITS).alias("sketch"),
    )
    return (
        monthly.filter("row_count > 0")
        .withColumn("month", F.explode(F.array("month", F.lit(ALL_LABEL))))
        .groupBy("source_system", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
    )
