"""Build the warehouse dependency graph from the execution log and track how it changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.functions.sql_tables import DEFAULT_SCHEMA
from tallyhouse.functions.sql_text import mask_date_literals
from tallyhouse.functions.text import normalize_table_name
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.joins import many_to_many_join, skew_join
from tallyhouse.operators.ordered import previous_row, scan
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.spread import spread
from tallyhouse.plans.lineage.statements import (
    script_lineage,
    table_pairs,
    with_lineage,
    written_tables,
)
from tallyhouse.plans.runs.log import (
    RUN_ORDER,
    STEP_KEY,
    get_latest_successful_runs,
    filter_identifiable_runs,
    is_successful,
)
from tallyhouse.plans.volumes.snapshots import SNAPSHOT_ORDER, TABLE, usable
from tallyhouse.scratch import materialize

EDGE_KEY = ["source_table", "target_table"]
EDGE_AGGREGATES = {
    "run_count": "sum(run_count)",
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
}


def edges_per_job(log: DataFrame) -> DataFrame:
    """Return the successful run count and first and last run times for each lineage edge and job.

    Excludes self-loops and edges into unqualified tables, which are mostly temporary.
    """
    return _extract_job_edges(_aggregate_successful_scripts(log))


def merge_job_edges(job_edges: DataFrame) -> DataFrame:
    """Merge partial aggregates from different runs into one row per edge and job."""
    aggregates = (F.expr(expr).alias(name) for name, expr in EDGE_AGGREGATES.items())
    return job_edges.groupBy(*EDGE_KEY, "function_name").agg(*aggregates)


def aggregate_edges_across_jobs(job_edges: DataFrame) -> DataFrame:
    """Aggregate the output of ``edges_per_job`` to one row per edge."""
    return job_edges.groupBy(*EDGE_KEY).agg(
        F.expr("sum(run_count) AS run_count"),
        F.expr("count(function_name) AS job_count"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )


def table_dependencies(log: DataFrame) -> DataFrame:
    """Return each source-to-target edge with its run count, job count, and first and last run times."""
    return aggregate_edges_across_jobs(edges_per_job(log))


def job_dependencies(log: DataFrame) -> DataFrame:
    """Return job pairs where one writes a table that the other reads, based on their latest successful runs."""
    latest_runs = get_latest_successful_runs(
        log.select(*STEP_KEY, *RUN_ORDER, "sql_status", "sql_code").dropna(
            subset="function_name"
        )
    )
    table_access = materialize(
        _explode_pairs(latest_runs.select("function_name", "sql_code").distinct())
        .selectExpr(
            "function_name",
            "stack(2, target_table, true, source_table, false) AS (table_name, writes)",
        )
        .distinct()
    )
    writers = table_access.where("writes").selectExpr(
        "table_name", "function_name AS upstream_job"
    )
    readers = table_access.where("NOT writes").selectExpr(
        "table_name", "function_name AS downstream_job"
    )
    # Group both directions of a job pair together to detect mutual dependencies.
    directions = [
        f"named_struct('upstream_job', {upstream}, 'downstream_job', {downstream},"
        f" 'shared_tables', count_if(upstream_job = {upstream}),"
        f" 'first_table', min(table_name) FILTER (WHERE upstream_job = {upstream}),"
        f" 'mutual', bool_or(upstream_job = {downstream}))"
        for upstream, downstream in [("job_a", "job_b"), ("job_b", "job_a")]
    ]
    return (
        many_to_many_join(readers, writers, TABLE)
        .where("upstream_job != downstream_job")
        .selectExpr(
            "*",
            "least(upstream_job, downstream_job) AS job_a",
            "greatest(upstream_job, downstream_job) AS job_b",
        )
        .groupBy("job_a", "job_b")
        .agg(F.expr(f"array({', '.join(directions)}) AS directions"))
        .selectExpr("inline(directions)")
        .where("shared_tables > 0")
    )


def lineage_drift(log: DataFrame) -> DataFrame:
    """Return the edges that each successful run added or removed since the previous run of its step.

    A run without SQL has no edges. Runs whose script was truncated in the log are skipped, since they
    would falsely report removed edges.
    """

    def extract_pairs_if_complete(lineage: Column) -> Column:
        is_truncated = F.arrays_overlap(
            F.array_compact(lineage["error"]), F.lit(["unclosed", "unbalanced"])
        )
        return F.when(~is_truncated, table_pairs(lineage))

    successful_runs = (
        filter_identifiable_runs(log).where(is_successful()).fillna("", ["sql_code"])
    )
    runs = with_lineage(successful_runs, "pairs", extract_pairs_if_complete).where(
        "pairs IS NOT NULL"
    )
    history = materialize(runs.select("id", *STEP_KEY, "begin_time", "pairs"))
    return (
        scan(history, STEP_KEY, RUN_ORDER, {"before": previous_row("pairs")})
        .where("pairs != before.pairs")
        .selectExpr(
            "*",
            "stack(2, 'added', array_except(pairs, before.pairs),"
            " 'removed', array_except(before.pairs, pairs)) AS (change, changed)",
        )
        .selectExpr("id", *STEP_KEY, "begin_time", "inline(changed)", "change")
    )


def table_usage(snapshots: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return each monitored table's latest row count and usage: source, sink, intermediate or unused."""
    row_counts = usable(snapshots).selectExpr(
        "lower(table_name) AS table_name", "row_count", *SNAPSHOT_ORDER
    )
    degrees = (
        dependencies.selectExpr(
            "stack(2, target_table, source_table, true, source_table, target_table, false) AS (own, other, inward)"
        )
        .select(normalize_table_name("own").alias("table_name"), "other", "inward")
        .distinct()
        .groupBy("table_name")
        .agg(
            F.expr("count_if(inward) AS fed_by"),
            F.expr("count_if(NOT inward) AS feeds"),
        )
    )
    usage_expr = """
        CASE WHEN fed_by = 0 AND feeds = 0 THEN 'unused'
             WHEN fed_by = 0 THEN 'source'
             WHEN feeds = 0 THEN 'sink'
             ELSE 'intermediate' END
    """
    return (
        latest_per_key(row_counts, TABLE, SNAPSHOT_ORDER)
        .join(degrees, TABLE, "left")
        .fillna(0, ["fed_by", "feeds"])
        .selectExpr(
            "table_name", "row_count", "fed_by", "feeds", f"{usage_expr} AS usage"
        )
    )


def stale_tables(log: DataFrame, tolerance: timedelta = timedelta(days=1)) -> DataFrame:
    """Return edges whose source was written more than ``tolerance`` after the target was last loaded from it.

    A stale target keeps a plausible row count, so row count monitoring alone would not detect it.
    Every successful statement that modifies the source's rows counts as a write, even if it reads no table.
    """
    scripts = materialize(_aggregate_successful_scripts(log))
    edges = aggregate_edges_across_jobs(_extract_job_edges(scripts)).selectExpr(
        *EDGE_KEY, "last_seen AS last_fed"
    )
    latest_writes = (
        spread(scripts, ["sql_code"])
        .select(
            F.explode(written_tables(F.col("sql_code"))).alias("source_table"),
            "last_seen",
        )
        .groupBy("source_table")
        .agg(F.expr("max(last_seen) AS source_written"))
    )
    lag_seconds = seconds_between(F.col("last_fed"), F.col("source_written")).cast(
        "double"
    )
    return (
        skew_join(edges, latest_writes, ["source_table"])
        .where(lag_seconds > tolerance.total_seconds())
        .withColumn("hours_behind", lag_seconds / 3600)
    )


def _aggregate_successful_scripts(log: DataFrame) -> DataFrame:
    """Aggregate successful run counts and times per job and script, ignoring differences in date literals."""
    return (
        log.where(is_successful() & F.col("sql_code").isNotNull())
        .groupBy(
            "function_name", mask_date_literals(F.col("sql_code")).alias("sql_code")
        )
        .agg(
            F.expr("count(*) AS run_count"),
            F.expr("min(begin_time) AS first_seen"),
            F.expr("max(begin_time) AS last_seen"),
        )
    )


def _extract_job_edges(scripts: DataFrame) -> DataFrame:
    edges = _explode_pairs(scripts).where(
        (F.col("source_table") != F.col("target_table"))
        & ~F.col("target_table").startswith(f"{DEFAULT_SCHEMA}.")
    )
    return merge_job_edges(edges)


def _explode_pairs(scripts: DataFrame) -> DataFrame:
    """Explode each job's distinct ``sql_code`` into one row per source-target pair."""
    pairs = let(script_lineage(F.col("sql_code")), table_pairs)
    return (
        spread(scripts, ["function_name", "sql_code"])
        .select("*", F.inline(pairs))
        .drop("sql_code")
    )
