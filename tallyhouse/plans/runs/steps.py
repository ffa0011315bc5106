"""Reports on job steps and their runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.sql_text import DATE_LITERAL
from tallyhouse.functions.text import digest, trim_whitespace
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import (
    key_sum,
    preceding_values,
    previous_row,
    row_number,
    scan,
)
from tallyhouse.operators.ranking import top_per_key, top_rows
from tallyhouse.operators.series import with_overlap_count
from tallyhouse.plans.runs.log import (
    JOB,
    RUN_ORDER,
    STEP_KEY,
    failed,
    filter_finished_runs,
    get_latest_successful_runs,
    filter_identifiable_runs,
    is_successful,
)
from tallyhouse.scratch import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def get_latest_successful_steps(log: DataFrame) -> DataFrame:
    """Return each step's latest successful run, with ``step_no`` giving its log order within the job."""
    detail_cols = [
        "id",
        "work_step",
        "work_table",
        "tab_counts",
        "begin_time",
        "end_time",
        "fun_time",
        "sql_code",
    ]
    latest_runs = materialize(
        get_latest_successful_runs(log.select(*STEP_KEY, *detail_cols, "sql_status"))
    )
    numbered_runs = scan(latest_runs, JOB, ["id"], {"step_no": row_number()})
    return numbered_runs.selectExpr(*STEP_KEY, "int(step_no) AS step_no", *detail_cols)


def slowest_steps(log: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` slowest steps by the duration of their latest successful run."""
    latest_runs = get_latest_successful_runs(
        log.select(*STEP_KEY, *RUN_ORDER, "work_step", "fun_time", "sql_status")
    )
    timed_runs = latest_runs.where(is_finite("fun_time")).select(
        *STEP_KEY, "work_step", "id", "fun_time"
    )
    return top_rows(timed_runs, [-F.col("fun_time"), *STEP_KEY], top_n)


def get_top_failure_messages(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each job's ``top_n`` most frequent failure messages, masking numbers to group similar messages."""
    message = F.regexp_replace(trim_whitespace("sql_log"), "[0-9]+", "#")
    message_counts = (
        log.where(failed() & F.col("sql_log").isNotNull())
        .groupBy("function_name", message.alias("message"))
        .agg(F.expr("count(*) AS failures"), F.expr("min(id) AS first_id"))
    )
    top_messages = top_per_key(
        message_counts, JOB, [F.desc("failures"), "first_id"], top_n
    )
    return top_messages.select(
        "function_name", "place", "message", "failures", "first_id"
    )


def step_health(log: DataFrame) -> DataFrame:
    """Compute each step's failure rate and the number of failures since its last success."""
    runs = filter_finished_runs(log).select(
        *STEP_KEY, "failed", F.struct(*RUN_ORDER).alias("run")
    )
    successes = (
        runs.where("NOT failed")
        .groupBy(*STEP_KEY)
        .agg(F.expr("count(*) AS successes"), F.expr("max(run) AS last"))
    )
    failures = skew_join(
        runs.where("failed"),
        successes.drop("successes"),
        STEP_KEY,
        "left",
        nulls_match=True,
    )
    in_streak = "failed AND (last IS NULL OR run > last)"
    return (
        failures.unionByName(successes, allowMissingColumns=True)
        .groupBy(*STEP_KEY)
        .agg(
            F.expr("sum(coalesce(successes, 1)) AS runs"),
            F.expr("count_if(failed) AS failures"),
            F.expr("count_if(failed) / sum(coalesce(successes, 1)) AS failure_share"),
            F.expr("max(last.begin_time) AS last_success"),
            F.expr(f"count_if({in_streak}) AS failing_streak"),
            F.expr(f"min(run.begin_time) FILTER (WHERE {in_streak}) AS failing_since"),
        )
    )


def runtime_regressions(
    log: DataFrame, baseline_runs: int = 7, min_slowdown: float = 2.0
) -> DataFrame:
    """Find successful runs that took at least ``min_slowdown`` times the median of the previous ``baseline_runs``."""
    timed_runs = filter_identifiable_runs(log).where(
        is_successful() & is_finite("fun_time") & (F.col("fun_time") > 0)
    )
    runs = scan(
        timed_runs.select("id", *STEP_KEY, "begin_time", "fun_time"),
        STEP_KEY,
        RUN_ORDER,
        {"recent": preceding_values("fun_time", baseline_runs)},
    )
    sorted_durations = F.sort_array("recent")
    lower = F.get(sorted_durations, (baseline_runs - 1) // 2)
    upper = F.get(sorted_durations, baseline_runs // 2)
    return (
        runs.where(F.size("recent") == baseline_runs)
        .withColumn("baseline", lower + (upper - lower) / 2)
        .where(F.col("fun_time") >= F.col("baseline") * min_slowdown)
        .withColumn("slowdown", F.expr("fun_time / baseline"))
        .drop("recent")
    )


def estimate_runtime_quantiles(log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each job's step duration quantiles using a sketch with a relative rank error of ``1 / accuracy``."""
    timed_runs = log.where(is_successful() & is_finite("fun_time")).where(
        "function_name IS NOT NULL AND fun_time >= 0"
    )
    estimates = F.percentile_approx("fun_time", list(QUANTILES.values()), accuracy)
    return timed_runs.groupBy("function_name").agg(
        F.expr("count(*) AS runs"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.expr("max(fun_time) AS max_seconds"),
    )


def overlapping_writes(log: DataFrame) -> DataFrame:
    """Find concurrent runs on the same table and count how many other runs each one overlaps."""
    runs = log.where("work_table IS NOT NULL AND begin_time < end_time").selectExpr(
        "id",
        "lower(work_table) AS table_name",
        "function_name",
        "begin_time",
        "end_time",
    )
    return with_overlap_count(
        runs, ["table_name"], "id", "begin_time", "end_time"
    ).where("overlap_count > 0")


def build_script_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each step's SQL, with one row per period in which it was unchanged.

    Changes to date literals are ignored. Runs are compared by hash, so the SQL text is shuffled once per
    distinct script rather than once per run.
    """
    runs = (
        filter_identifiable_runs(log)
        .where("sql_code IS NOT NULL")
        .select(
            *STEP_KEY,
            *RUN_ORDER,
            F.regexp_replace("sql_code", DATE_LITERAL, "'?'").alias("script"),
        )
        .withColumn("digest", digest("script"))
    )
    history = scan(
        materialize(runs.drop("script")),
        STEP_KEY,
        RUN_ORDER,
        {
            "run_no": row_number(),
            "all_runs": key_sum(F.lit(1)),
            "before": previous_row("digest"),
        },
    )
    changes = materialize(
        history.where("digest IS DISTINCT FROM before.digest").drop("before")
    )
    # Sort newest first so that the previous row is the version that superseded this one.
    versions = scan(
        changes,
        STEP_KEY,
        [-F.col("run_no")],
        {
            "age": row_number(),
            "versions": key_sum(F.lit(1)),
            "next": previous_row("run_no", "begin_time"),
        },
    )
    scripts = runs.select("script").distinct().withColumn("digest", digest("script"))
    return skew_join(versions, scripts, ["digest"]).selectExpr(
        *STEP_KEY,
        "int(versions - age + 1) AS version_no",
        "script",
        "coalesce(next.run_no, all_runs + 1) - run_no AS runs",
        "begin_time AS valid_from",
        "next.begin_time AS valid_to",
    )
