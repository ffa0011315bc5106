"""Parse the free-text building size descriptions on certificates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.attributes import extract_attributes, parse_attribute_values
from tallyhouse.functions.binding import once
from tallyhouse.functions.numbers import is_numeric, extract_unsigned_numbers
from tallyhouse.functions.records import find_last
from tallyhouse.functions.text import remove_chinese_characters

# Maps each building table column to its attribute keys in the size descriptions.
DEFAULT_ALIASES = {
    "floor_area": ["建筑面积", "总建筑面积"],
    "land_area": ["用地面积"],
    "counted_area": ["计容面积", "其中计容面积"],
    "uncounted_area": ["不计容面积"],
    "footprint_area": ["基底面积"],
    "area_above": ["地上建筑面积", "其中地上建筑面积"],
    "area_below": ["地下建筑面积", "地下室建筑面积", "其中地下室建筑面积"],
    "height": ["建筑高度"],
    "floors_below": [],
    "floors_above": ["建筑层数", "地上"],
}


def scale_attributes(certificates: DataFrame) -> DataFrame:
    """Return one row per key-value pair in ``scale_text``, with the value's number and unit."""
    return certificates.select("id", F.inline(extract_attributes("scale_text")))


def scale_values(certificates: DataFrame) -> DataFrame:
    """Return the attributes that have a parseable value, with their kind and amount."""
    return certificates.select(
        "id", F.inline(parse_attribute_values(extract_attributes("scale_text")))
    )


def building_scale(
    certificates: DataFrame,
    extra_aliases: Mapping[str, Sequence[str]] | None = None,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one row per certificate with its areas, height and floor counts, using the last valid value of each.

    ``extra_aliases`` adds keys to existing columns or defines new columns. If floor counts are listed for
    several buildings, ``floors_raw`` holds the unparsed list. The ``keep`` columns are passed through.
    """
    aliases = _merge_aliases(extra_aliases or {})

    def find_last_attribute(column: str, is_list: bool) -> Column:
        keys = aliases[column]
        return find_last(
            "found",
            lambda attr: attr["attr_key"].isin(keys)
            & (attr["amount"].isNull() == is_list),
        )

    return certificates.select(
        *keep,
        once(parse_attribute_values(extract_attributes("scale_text"))).alias("found"),
    ).select(
        *keep,
        *(
            find_last_attribute(column, is_list=False)["amount"].alias(column)
            for column in aliases
        ),
        find_last_attribute("floors_above", is_list=True)["raw_value"].alias(
            "floors_raw"
        ),
    )


def scale_key_counts(
    certificates: DataFrame, extra_aliases: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Count occurrences of each attribute key and report its target column, to help find missing aliases."""
    extracted = certificates.select(
        once(extract_attributes("scale_text")).alias("found")
    )
    usable_positions = once(parse_attribute_values(F.col("found"))["position"])
    attributes = extracted.withColumn("usable", usable_positions).select(
        "usable", F.inline("found")
    )
    key = F.col("attr_key")
    target_columns = [
        F.when(key.isin(keys), column)
        for column, keys in _merge_aliases(extra_aliases or {}).items()
    ]
    return attributes.groupBy(key).agg(
        F.coalesce(*target_columns).alias("loaded_as"),
        F.expr("count(*) AS mentions"),
        F.expr("count_if(array_contains(usable, position)) AS usable_values"),
        F.expr("min(raw_value) AS example"),
    )


def scale_numbers(certificates: DataFrame) -> DataFrame:
    """Extract every number from ``scale_text``, including text without keys, such as road and pipe descriptions."""
    numbers = certificates.select(
        "id", F.posexplode(extract_unsigned_numbers("scale_text"))
    )
    return numbers.selectExpr("id", "pos + 1 AS position", "col.*")


def scale_text_screen(certificates: DataFrame) -> DataFrame:
    """Strip Chinese characters, leaving codes such as pipe sizes, and flag whether the original text is numeric."""
    return certificates.select(
        "id",
        remove_chinese_characters("scale_text").alias("stripped_text"),
        is_numeric("scale_text").alias("is_numeric"),
    )


def _merge_aliases(extra_aliases: Mapping[str, Sequence[str]]) -> dict[str, list[str]]:
    columns = {**DEFAULT_ALIASES, **extra_aliases}
    return {
        column: [*DEFAULT_ALIASES.get(column, []), *extra_aliases.get(column, [])]
        for column in columns
    }
