"""Entry points for the certificate jobs and reports, run against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.spread import widen
from tallyhouse.plans.certificates import fields, jobs, scale
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.parquet_table import create_scratch_table


def certificate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw certificates into a fixed-schema table and return its contents."""
    table = create_scratch_table(spark, "certificates")
    jobs.load_certificates(widen(read_input(spark, data_dir, "certificates")), table)
    return table.read()


def certificate_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the field names in the raw certificates and report which ones the load ignores."""
    return fields.field_counts(read_input(spark, data_dir, "certificates"))


def building_scale_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each certificate's areas, height and floor counts as typed columns."""
    return scale.building_scale(_read_scale_texts(spark, data_dir))


def scale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw key-value pairs in the size descriptions, for debugging the parser."""
    return scale.scale_attributes(_read_scale_texts(spark, data_dir))


def scale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable values in the size descriptions, typed and with Chinese numerals converted."""
    return scale.scale_values(_read_scale_texts(spark, data_dir))


def scale_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in the size descriptions and report which ones the building table ignores."""
    return scale.scale_key_counts(_read_scale_texts(spark, data_dir))


def scale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every number from the size descriptions."""
    return scale.scale_numbers(read_input(spark, data_dir, "certificates"))


def scale_text_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip Chinese characters from each size description and flag whether the original is numeric."""
    return scale.scale_text_screen(read_input(spark, data_dir, "certificates"))


def _read_scale_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen(read_input(spark, data_dir, "certificates").select("id", "scale_text"))
