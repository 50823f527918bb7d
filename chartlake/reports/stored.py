"""Reports that read the stored tables of a built lake, without rerunning identity resolution or joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartlake.governance import consent
from chartlake.mapping.entities import PATIENT
from chartlake.reports import activity, duplicates
from chartlake.reports.activity import Scope
from chartlake.sources.lake import GOLD, IDENTITY, Lake
from chartlake.zones.gold import read_events
from chartlake.zones.silver import entity_table


def read_gold_events(lake: Lake, scope: Scope) -> DataFrame:
    """Read the GOLD events in ``scope``, scanning only the files for the years it covers."""
    return scope.of(read_events(lake, range(scope.start.year, scope.end.year + 1)))


@dataclass(frozen=True)
class LakeReports:
    """Reports for one ``lake``. ``scope`` filters the admissions in the activity reports."""

    lake: Lake
    scope: Scope

    def admissions(self) -> DataFrame:
        """Report admissions with infant and maternal mortality rates, overall and by sex."""
        return activity.admissions(self._events())

    def top_diagnoses(self, limit: int = activity.RANKED_DIAGNOSES) -> DataFrame:
        """Return the most frequent diagnoses."""
        return activity.diagnosis_ranking(self._events(), limit)

    def diagnosis_heatmap(self, limit: int = activity.HEATMAP_DIAGNOSES) -> DataFrame:
        """Return the most frequent diagnoses by age at admission, with one row per heatmap cell."""
        return activity.diagnosis_heatmap(self._events(), limit)

    def diagnosis_page(
        self, page: int = 1, size: int = activity.PAGE_DIAGNOSES
    ) -> DataFrame:
        """Return one page of diagnosis counts by age group."""
        return activity.diagnosis_page(self._events(), page, size)

    def mortality(self) -> DataFrame:
        """Report cases, deaths and death rate by service and diagnosis."""
        return activity.mortality(self._events())

    def maternity(self) -> DataFrame:
        """Report deliveries, maternal deaths and live births by month."""
        return activity.maternity(self._events())

    def duplicates(self) -> DataFrame:
        """Report patient and master counts, duplicate rate and each match method's share."""
        return duplicates.duplicate_metrics(entity_table(self.lake, PATIENT).read())

    def source_overlap(self) -> DataFrame:
        """Count master patients for each combination of source systems."""
        return duplicates.count_source_overlap(
            self.lake.table(IDENTITY, "decisions").read()
        )

    def consent_stats(self) -> DataFrame:
        """Report consent totals and the consent rate, per purpose and overall."""
        return consent.compute_consent_totals(self.lake.table(GOLD, "consent").read())

    def consent_list(self, limit: int = consent.DEFAULT_DECISION_LIMIT) -> DataFrame:
        """Return the first ``limit`` consent records ordered by master patient, unfiltered and per purpose."""
        return consent.list_consents_by_purpose(
            self.lake.table(GOLD, "consent").read(), limit
        )

    def _events(self) -> DataFrame:
        return read_gold_events(self.lake, self.scope)
