"""General-purpose string expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.regexp_substr(text, F.lit("(?s).+"))


def name_match_key(name: Column | str) -> Column:
    """Build a match key from a name by keeping only Unicode letters, digits and underscores.

    Punctuation-only names return null, so they do not match each other.
    """
    return null_if_empty(F.regexp_replace(name, r"[^\p{L}\p{Nd}\p{Nl}_]+", ""))


def digit_match_key(text: Column | str) -> Column:
    """Keep only the digits 0-9 so that differently formatted numbers match. Return null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", ""))


def composite_key(columns: Sequence[Column]) -> Column:
    """Build a string key that matches if and only if all ``columns`` match, and is null if any of them is null."""
    string_cols = [col.cast("string") for col in columns]
    length_suffixes = (
        F.concat(F.lit(":"), F.octet_length(col).cast("string"))
        for col in string_cols[1:]
    )
    return F.concat(*string_cols, *length_suffixes)


def remove_chinese_characters(text: Column | str) -> Column:
    """Remove common Chinese characters (U+4E00 to U+9FA5) from ``text``."""
    return F.regexp_replace(text, r"[\x{4e00}-\x{9fa5}]+", "")


def escape_sql_quotes(text: Column | str) -> Column:
    """Escape single quotes in ``text`` for use in a SQL string literal."""
    return F.replace(text, F.lit("'"), F.lit("''"))


def normalize_table_name(name: Column | str) -> Column:
    """Lowercase a table name and strip its schema qualifier."""
    return F.lower(F.substring_index(name, ".", -1))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, a compact key for long strings in shuffles and joins."""
    return F.unhex(F.sha2(text, 256))


def bigrams(text: Column | str) -> Column:
    """Return the distinct character bigrams of ``text``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(..))."), 1))
