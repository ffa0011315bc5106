"""Entry points that run permit jobs and reports against a warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.spread import widen
from tallyhouse.plans.permits import backfill, jobs, match_model, matching, reports
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.sources.parquet_table import create_scratch_table

# Manual matches for permits issued on or after this date are held out for model evaluation.
HOLDOUT_START_DATE = date(2022, 1, 1)


def permit_code_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full permit repair: backfill codes, append manual permits and match against the registry."""
    target = create_scratch_table(spark, "permits")
    jobs.refresh_permits(
        *_read_repair_inputs(spark, data_dir),
        target,
        create_scratch_table(spark, "licence-rejects")
    )
    return target.read()


def permit_code_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permits with codes backfilled from the ranked source lists."""
    permits, sources = read_inputs(spark, data_dir, "permits", "permit_sources")
    target = create_scratch_table(spark, "permits")
    jobs.backfill_permits(
        permits, sources, target, create_scratch_table(spark, "licence-rejects")
    )
    return target.read()


def backfill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licences for which a single backfill lookup returns conflicting values."""
    permits, sources = read_inputs(spark, data_dir, "permits", "permit_sources")
    return backfill.conflicts(permits, backfill.build_licence_candidates(sources))


def manual_permit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manually maintained permits to a scratch copy of the permits table."""
    permits, sources = read_inputs(spark, data_dir, "permits", "permit_sources")
    target = create_scratch_table(spark, "permits")
    target.replace(permits)
    jobs.append_manual_permits(sources, target)
    return target.read()


def permit_detail_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a scratch copy of the permits table with dates and prices from the licence details list."""
    permits, sources = read_inputs(spark, data_dir, "permits", "permit_sources")
    target = create_scratch_table(spark, "permits")
    target.replace(permits)
    jobs.update_details(sources, target)
    return target.read()


def permit_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the final repair stage, which fills codes from matching registry entries."""
    target = create_scratch_table(spark, "permits")
    jobs.match_permits(
        *map(widen, read_inputs(spark, data_dir, "permits", "project_registry")), target
    )
    return target.read()


def permit_number_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest works codes by project code and planning permit number."""
    return matching.permit_number_match(
        *read_inputs(spark, data_dir, "permits", "project_registry")
    )


def fuzzy_works_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered works for permit names with typos or extra words."""
    return matching.fuzzy_works_match(
        *map(widen, read_inputs(spark, data_dir, "permits", "project_registry"))
    )


def registry_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each licence's most likely registered works using a model trained on older manual matches."""
    return match_model.predict_works(
        *_read_repair_inputs(spark, data_dir), HOLDOUT_START_DATE
    )


def licence_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licence's candidate works codes from all permits and source lists."""
    return reports.licence_code_pairs(
        *read_inputs(spark, data_dir, "permits", "permit_sources")
    )


def licence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster licences that conflicting sources link through shared works codes."""
    return reports.licence_clusters(licence_code_pairs(spark, data_dir))


def permit_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report works code coverage after the repair, by issue year and match method."""
    return reports.code_coverage(
        jobs.repair_permits(*_read_repair_inputs(spark, data_dir))
    )


def _read_repair_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    permits, sources, registry = read_inputs(
        spark, data_dir, "permits", "permit_sources", "project_registry"
    )
    return widen(permits), sources, widen(registry)
