"""Parse Chinese free text of the form ``key：value，key：value。`` into typed attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.functions.numbers import small_count
from tallyhouse.functions.text import null_if_empty

# Delimiters used in the text, and the pattern for floor counts such as 地上十二层.
SENTENCE_END = "。"
ATTRIBUTE_SEPARATORS = r"[,，;；（）\p{IsWhite_Space}]"
LIST_SEPARATOR = "、"
FLOORS_PATTERN = r"(?s)\A地(.{0,4})层"


def extract_attributes(text: Column | str) -> Column:
    """Extract (``position``, ``attr_key``, ``raw_value``, ``number_text``, ``unit``) structs from the first sentence.

    A segment with multiple colons is split at the last one that has text on both sides.
    """
    key_value_pattern = r"(?s)\A(.+):(.+)\z"
    normalized = F.replace(
        F.replace(F.substring_index(text, SENTENCE_END, 1), F.lit(" ")),
        F.lit("："),
        F.lit(":"),
    )
    segments = F.filter(
        F.split(normalized, ATTRIBUTE_SEPARATORS),
        lambda segment: segment.rlike(key_value_pattern),
    )

    def parse_segment(segment: Column, index: Column) -> Column:
        return let(
            F.regexp_extract(segment, key_value_pattern, 2),
            lambda value: F.struct(
                (index + 1).alias("position"),
                F.regexp_extract(segment, key_value_pattern, 1).alias("attr_key"),
                value.alias("raw_value"),
                F.coalesce(
                    _extract_measurement_part(value, 1),
                    F.when(value.rlike(r"\A[0-9]"), value),
                ).alias("number_text"),
                _extract_measurement_part(value, 2).alias("unit"),
            ),
        )

    return F.transform(segments, parse_segment)


def parse_attribute_values(attributes: Column) -> Column:
    """Derive ``kind`` (list, floors or number) and ``amount`` from ``extract_attributes`` output, dropping invalid values."""

    def parse_value(attribute: Column) -> Column:
        value = attribute["raw_value"]
        number_text = attribute["number_text"]
        is_list = value.contains(LIST_SEPARATOR)
        is_floors = value.rlike(FLOORS_PATTERN)
        floor_count = let(
            F.substr(F.regexp_extract(value, FLOORS_PATTERN, 1), F.lit(2)), small_count
        )
        number = F.when(
            number_text.rlike(r"\A(?=.*[1-9])[0-9]++\.?[0-9]*+\z"),
            number_text.cast("double"),
        )
        return F.struct(
            *(
                attribute[name].alias(name)
                for name in ["position", "attr_key", "raw_value"]
            ),
            F.when(is_list, "list")
            .when(is_floors, "floors")
            .otherwise("number")
            .alias("kind"),
            F.when(is_list, None)
            .when(is_floors, floor_count)
            .otherwise(number)
            .alias("amount"),
        )

    return F.filter(
        F.transform(attributes, parse_value),
        lambda value: (value["kind"] == "list") | value["amount"].isNotNull(),
    )


def _extract_measurement_part(value: Column, group: int) -> Column:
    """Extract the number (group 1) or unit (group 2) of the first measurement. Values with a dot match only decimals."""
    decimal_match = F.regexp_extract(
        value, r"(?<![0-9])([0-9]++\.[0-9]++)([^0-9]++)", group
    )
    integer_match = F.regexp_extract(value, r"(?<![0-9])([0-9]++)([^0-9]++)", group)
    return null_if_empty(
        F.when(value.contains("."), decimal_match).otherwise(integer_match)
    )
