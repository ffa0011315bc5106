"""Column expressions for word tokenization. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split ``text`` into an array of words. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``. Null input returns zero."""
    return F.size(words(text)).cast("long")
