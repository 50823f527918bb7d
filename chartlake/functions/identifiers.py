"""Normalization of personal identifiers and derivation of the keys used in the lake."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.text import as_column, digits, tidy

MASTER_ID_PREFIX = "PAT-"
COUNTRY_CALLING_CODE = "261"

# Gender values recognized in the SILVER zone, and the extended lists used by the patient index.
MALE_WORDS = ("m", "h", "homme", "male")
FEMALE_WORDS = ("f", "femme", "female")
INDEX_MALE_WORDS = (*MALE_WORDS, "masculin")
INDEX_FEMALE_WORDS = (*FEMALE_WORDS, "feminin")


def national_id(text: Column | str) -> Column:
    """Normalize a national id to its digits. Return '' unless it has 6 to 12 digits."""
    return F.regexp_extract(digits(text), r"\A[0-9]{6,12}\z", 0)


def phone_number(text: Column | str) -> Column:
    """Normalize a phone number to its digits, converting international format to '0' plus the last nine digits."""
    return F.regexp_replace(
        digits(text), rf"\A(?={COUNTRY_CALLING_CODE})[0-9]{{2,}}([0-9]{{9}})\z", "0$1"
    )


def gender_letter(text: Column | str) -> Column:
    """Normalize gender to 'M' or 'F', or '' if it is missing or unrecognized."""
    gender = F.lower(tidy(text))
    return (
        F.when(gender.isin(*INDEX_MALE_WORDS), "M")
        .when(gender.isin(*INDEX_FEMALE_WORDS), "F")
        .otherwise("")
    )


def gender_word(text: Column | str) -> Column:
    """Normalize gender to 'male' or 'female'; unrecognized values are only trimmed and lowercased."""
    gender = F.lower(F.trim(text))
    return (
        F.when(gender.isin(*MALE_WORDS), "male")
        .when(gender.isin(*FEMALE_WORDS), "female")
        .otherwise(gender)
    )


def patient_key(source_system: Column | str, local_id: Column | str) -> Column:
    """Build a key that is unique across source systems, such as ``clinic_57``; null if the id is null."""
    return F.concat(source_system, F.lit("_"), local_id)


def uuid_seed(source_system: Column | str, key: Column | str) -> Column:
    """Build the hash input for a patient's uuid; null if the key is null."""
    return F.concat(source_system, F.lit("|"), key)


def patient_uuid(seed: Column | str) -> Column:
    """Hash a :func:`uuid_seed` with SHA-256 to get a deterministic patient pseudonym."""
    return F.sha2(seed, 256)


def master_id(number: Column | str) -> Column:
    """Format a master patient number as its public id, zero-padded to at least four digits, e.g. ``PAT-0042``."""
    text = as_column(number).cast("string")
    return F.concat(
        F.lit(MASTER_ID_PREFIX), F.repeat(F.lit("0"), 4 - F.length(text)), text
    )


def master_number(identifier: Column | str) -> Column:
    """Extract the number from a master patient id; the inverse of :func:`master_id`."""
    return F.substr(identifier, F.lit(len(MASTER_ID_PREFIX) + 1)).cast("long")


def stable_bucket(text: Column | str, num_buckets: int = 10) -> Column:
    """Return a deterministic hash bucket in ``[0, num_buckets)`` from the first eight hex digits of the SHA-1."""
    return (F.conv(F.sha1(text).substr(1, 8), 16, 10).cast("long") % num_buckets).cast(
        "int"
    )
