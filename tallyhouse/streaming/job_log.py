"""Streaming jobs over the execution log: flow diagrams, dependencies, failure windows and job runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.flows.diagrams import RUN_COLUMNS, flow_documents
from tallyhouse.plans.lineage.dependencies import (
    EDGE_KEY,
    EDGE_AGGREGATES,
    aggregate_edges_across_jobs,
    edges_per_job,
)
from tallyhouse.plans.lineage.statements import lineage_errors
from tallyhouse.plans.runs.log import (
    JOB,
    RUN_ORDER,
    STEP_KEY,
    SUCCESS,
    failed,
    filter_finished_runs,
    get_latest_successful_runs,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.json_folder import JsonFolder
from tallyhouse.sources.parquet_table import ParquetTable, Rollup, by_day
from tallyhouse.sources.table import Load, Table
from tallyhouse.streaming.feeds import Feed

DEFAULT_WINDOW = timedelta(hours=3)
DEFAULT_RUN_GAP = timedelta(minutes=30)

# With this layout, a batch reads only runs that ended since its oldest record and rewrites only the affected days.
JOB_RUN_LAYOUT = by_day("last_step_at")

_LATEST_RUN_ROLLUP = Rollup.latest(
    STEP_KEY, [*RUN_COLUMNS, "batch_no"], [*RUN_ORDER, "-batch_no"]
)
_JOB_EDGE_ROLLUP = Rollup([*EDGE_KEY, *JOB], EDGE_AGGREGATES)
_DEPENDENCY_ROLLUP = Rollup(EDGE_KEY, EDGE_AGGREGATES | {"job_count": "sum(job_count)"})


def refresh_flows(
    feed: Feed,
    latest_runs: ParquetTable,
    diagrams: JsonFolder,
    success_status: str = SUCCESS,
) -> StreamingQuery:
    """Maintain the latest successful run of each step and regenerate the diagrams of jobs that changed."""

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        batch_runs = materialize(
            get_latest_successful_runs(batch_df.select(*RUN_COLUMNS), success_status)
        )
        latest_runs.accumulate(
            batch_runs.withColumn("batch_no", F.lit(load_id.sequence).cast("long")),
            _LATEST_RUN_ROLLUP,
            load_id,
        )
        # The stored batch numbers identify the changed jobs, even if the merge was committed before a restart.
        stored_runs = materialize(
            latest_runs.read_matching(batch_runs.select(*JOB).distinct())
        )
        changed_jobs = (
            stored_runs.where(F.col("batch_no") == load_id.sequence)
            .select(*JOB)
            .distinct()
        )
        diagrams.update(
            changed_jobs.toDF("name"),
            flow_documents(skew_join(stored_runs, changed_jobs, JOB, "left_semi")),
        )

    return feed.follow(process_batch, latest_runs, diagrams)


def track_dependencies(
    feed: Feed, job_edges: ParquetTable, dependencies: ParquetTable, quarantine: Table
) -> StreamingQuery:
    """Update the dependency graph incrementally, parsing each script only in the batch it arrives in.

    ``job_edges`` stores per-job aggregates, which are needed to count each job only once per edge. It is written
    last, so a replayed batch still treats the same jobs as new to an edge.
    """
    keys = _JOB_EDGE_ROLLUP.keys

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        quarantine.append(lineage_errors(batch_df), load_id)
        batch_edges = materialize(edges_per_job(batch_df))
        existing = job_edges.create(batch_edges.schema).read_matching(
            batch_edges.select(*keys)
        )
        flagged = skew_join(
            batch_edges,
            existing.selectExpr(*keys, "true AS is_known"),
            keys,
            "left",
            nulls_match=True,
        )
        edge_increments = flagged.withColumn(
            "function_name", F.expr("if(is_known, NULL, function_name)")
        )
        dependencies.accumulate(
            aggregate_edges_across_jobs(edge_increments), _DEPENDENCY_ROLLUP, load_id
        )
        job_edges.accumulate(batch_edges, _JOB_EDGE_ROLLUP, load_id)

    return feed.follow(process_batch, job_edges, dependencies, quarantine)


def count_failures(
    feed: Feed, windows: ParquetTable, duration: timedelta = DEFAULT_WINDOW
) -> StreamingQuery:
    """Maintain run and failure counts per job and tumbling window. Read the result with ``get_failing_windows``.

    Windows without failures are also stored, because their run count is needed if a failure arrives late.
    """

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("function_name", "window_start").agg(
            F.expr("sum(runs) AS runs"),
            F.expr("sum(failures) AS failures"),
            F.expr("max(last_failure_id) AS last_failure_id"),
        )

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        runs = (
            filter_finished_runs(batch_df)
            .dropna(subset=JOB)
            .withColumn("window_start", _tumbling_window(duration)["start"])
        )
        counts = runs.selectExpr(
            "*",
            "1 AS runs",
            "int(failed) AS failures",
            "if(failed, id, NULL) AS last_failure_id",
        )
        windows.merge(
            aggregate_counts(counts),
            lambda stored, new: aggregate_counts(stored.union(new)),
            load_id,
        )

    return feed.follow(process_batch, windows)


def get_failing_windows(windows: DataFrame) -> DataFrame:
    """Return windows with at least one failure. ``alarm`` is true unless successes outnumber failures."""
    return windows.where("failures > 0").withColumn(
        "alarm", F.expr("2 * failures >= runs")
    )


def stitch_job_runs(
    feed: Feed, job_runs: ParquetTable, gap: timedelta = DEFAULT_RUN_GAP
) -> StreamingQuery:
    """Sessionize each job's step records into runs, grouping consecutive records at most ``gap`` apart.

    A late record can bridge two stored runs, which are then merged. Only runs that share a job and a day
    with a new record are reprocessed.
    """

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        # Records in the same gap-sized window always belong to one run. Pre-aggregating them leaves
        # one fragment per window to sort, however many records a job has.
        fragments = materialize(
            batch_df.dropna(subset=[*JOB, "begin_time"])
            .groupBy("function_name", _tumbling_window(gap))
            .agg(
                F.expr("min(begin_time) AS started_at"),
                F.expr("max(begin_time) AS last_step_at"),
                F.expr("count(*) AS step_rows"),
                F.count_if(failed()).alias("failures"),
            )
            .drop("window")
        )
        adjacent_runs = _find_adjacent_runs(
            fragments, job_runs.create(fragments.schema), gap
        )
        merged_runs = materialize(
            _merge_run_fragments(adjacent_runs.union(fragments), gap)
        )

        def replace_runs(stored: DataFrame, _: DataFrame) -> DataFrame:
            return stored.join(adjacent_runs, [*JOB, "started_at"], "left_anti").union(
                merged_runs
            )

        job_runs.merge(adjacent_runs.union(merged_runs), replace_runs, load_id)

    return feed.follow(process_batch, job_runs)


def _find_adjacent_runs(
    fragments: DataFrame, job_runs: ParquetTable, gap: timedelta
) -> DataFrame:
    """Return the stored runs within ``gap`` of a day on which the same job has a fragment."""

    def explode_days(runs: DataFrame, margin: timedelta) -> DataFrame:
        days = F.sequence(
            (F.col("started_at") - margin).cast("date"),
            (F.col("last_step_at") + margin).cast("date"),
        )
        return runs.withColumn("day", F.explode(days))

    (min_started_at,) = fragments.agg(F.min("started_at")).first()
    if min_started_at is None:
        return fragments
    recent_runs = job_runs.read_after(
        "last_step_at", min_started_at - gap - timedelta.resolution
    )
    job_days = explode_days(fragments, timedelta(0)).select(*JOB, "day").distinct()
    return (
        skew_join(
            explode_days(recent_runs, gap), job_days, job_days.columns, "left_semi"
        )
        .drop("day")
        .distinct()
    )


def _tumbling_window(duration: timedelta) -> Column:
    return F.window("begin_time", f"{duration.total_seconds()} seconds")


def _merge_run_fragments(fragments: DataFrame, gap: timedelta) -> DataFrame:
    job_window = Window.partitionBy(*JOB).orderBy("started_at")
    previous_end = F.max("last_step_at").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_run = (F.col("started_at") - previous_end <= F.lit(gap)).eqNullSafe(True)
    return (
        fragments.withColumn("opens_run_at", F.when(~is_same_run, F.col("started_at")))
        .withColumn("started_at", F.max("opens_run_at").over(job_window))
        .groupBy("function_name", "started_at")
        .agg(
            F.expr("max(last_step_at) AS last_step_at"),
            F.expr("sum(step_rows) AS step_rows"),
            F.expr("sum(failures) AS failures"),
        )
    )
