"""String cleaning and normalization."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a source column or table name so it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def tidy(text: Column | str) -> Column:
    """Collapse runs of Unicode whitespace to a single space and trim; '' for null."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")), F.lit("")
    )


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def digits(text: Column | str) -> Column:
    """Remove all characters except 0-9; '' for null."""
    return F.coalesce(F.regexp_replace(text, "[^0-9]+", ""), F.lit(""))


def sort_words(text: Column | str) -> Column:
    """Sort the words in code point order and join them with single spaces."""
    return F.array_join(F.sort_array(F.split(tidy(text), " ")), " ")


def fold(text: Column | str) -> Column:
    """Normalize text to a-z and 0-9 using Unicode NFKD, lowercasing it and stripping accents and punctuation."""

    def fold_to_ascii(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.ascii_lower(pc.utf8_normalize(texts, "NFKD")), "[^a-z0-9]+", ""
        )

    return F.arrow_udf(fold_to_ascii, "string")(text)
