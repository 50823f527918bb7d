"""Audited access to a previously loaded master patient index."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.governance.access import (
    PatientSearch,
    dossiers,
    build_dossiers,
    record_disclosure,
    search_patients,
)
from chartlake.governance.consent import (
    ingest_consent_decisions,
    ingest_master_consent_decisions,
    consent_table,
    validate_purpose,
    with_consents,
)
from chartlake.governance.requests import authorize_requests, request_trail
from chartlake.index.masters import (
    MASTER_KEY,
    aggregate_links_by_master,
    links_to_decisions,
)
from chartlake.operators.groups import stack
from chartlake.operators.joins import lookup
from chartlake.session import materialize
from chartlake.sources.lake import Lake
from chartlake.sources.tables import SCHEMAS

_PROFILE_FIELDS = ("first_name", "last_name", "full_name", "birth_date", "gender")


class ConsentRefusedError(PermissionError):
    """Raised when there is no active consent for the declared purpose."""


class UnknownMasterError(LookupError):
    """Raised when a master id is not found in the index."""


class DossierResponses(NamedTuple):
    """Audit ``trail`` rows for a batch of requests, and ``dossiers`` for masters with at least one served request."""

    trail: DataFrame
    dossiers: DataFrame
