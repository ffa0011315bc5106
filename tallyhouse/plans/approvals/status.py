"""Current workflow stage, step and latest action for each approval item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import latest_per_key

STEP_KEY = ["flow_code", "flow_version", "step_code", "step_version"]
STAGE_KEY = ["flow_code", "flow_version", "stage_no"]

STAGE_COLUMNS = ["milestone_type", "standard_stage_no", "stage_name"]
STEP_COLUMNS = ["is_milestone", "standard_step_code", "step_name"]
ACTION_COLUMNS = [
    "serial_no",
    "status",
    "status_name",
    "office",
    "handler",
    "handled_at",
    "opinion",
]

# The statuses that close an item.
DECISIONS = ["approved", "refused", "withdrawn"]
ACTION_ORDER = ["handled_at IS NULL", "handled_at", "serial_no"]


def get_latest_actions(history: DataFrame) -> DataFrame:
    """Return the latest action for each item. A null timestamp is treated as later than any other."""
    actions = history.where("item_id IS NOT NULL").select("item_id", *ACTION_COLUMNS)
    return latest_per_key(
        actions, ["item_id"], [F.expr(sort_expr) for sort_expr in ACTION_ORDER]
    )


def get_item_departments(items: DataFrame) -> DataFrame:
    """Return the department responsible for each item, taking the first by code point if there are several."""
    valid_items = items.where("item_id IS NOT NULL AND department IS NOT NULL")
    return valid_items.groupBy("item_id").agg(F.expr("min(department) AS department"))


def get_latest_status(
    items: DataFrame, history: DataFrame, flow_defs: DataFrame
) -> DataFrame:
    """Return one row per works code and item, with its stage, step and latest action, if any.

    Items whose step or stage is undefined are dropped. Conflicting definitions or item rows resolve to
    the smallest values, in column order. Each lookup is deduplicated on its join key before the join,
    so conflicting rows never cause fan-out.
    """
    stages = _min_per_key(
        _filter_definitions(flow_defs, "stage"), STAGE_KEY, STAGE_COLUMNS
    )
    steps = _filter_definitions(flow_defs, "step").select(
        *STEP_KEY, "stage_no", *STEP_COLUMNS
    )
    step_lookup = _min_per_key(
        skew_join(steps, stages, STAGE_KEY), STEP_KEY, [*STAGE_COLUMNS, *STEP_COLUMNS]
    )
    enriched_items = _min_per_key(
        skew_join(items, step_lookup, STEP_KEY),
        ["works_code", "item_id"],
        [*STAGE_COLUMNS, *STEP_COLUMNS, "department", *STEP_KEY],
    )
    return skew_join(
        enriched_items, get_latest_actions(history), ["item_id"], "left"
    ).select(
        *STAGE_COLUMNS,
        *STEP_COLUMNS,
        *ACTION_COLUMNS,
        "department",
        "item_id",
        "works_code",
        *STEP_KEY
    )


def find_rejected_rows(
    items: DataFrame, history: DataFrame, flow_defs: DataFrame
) -> DataFrame:
    """Return the rows that are unmatched or ambiguous in ``get_latest_status``, with the reason in ``problem``.

    The full source row is preserved in the ``item`` or ``action`` struct.
    """
    stage_counts = (
        _filter_definitions(flow_defs, "stage")
        .distinct()
        .groupBy(*STAGE_KEY)
        .agg(F.expr("count(*) AS stages"))
    )
    match_counts = (
        skew_join(
            _filter_definitions(flow_defs, "step").distinct(),
            stage_counts,
            STAGE_KEY,
            "left",
        )
        .groupBy(*STEP_KEY)
        .agg(F.expr("sum(coalesce(stages, 0)) AS places"))
    )
    reject_reason = "CASE WHEN places IS NULL THEN 'no_step' WHEN places = 0 THEN 'no_stage' ELSE 'ambiguous' END"
    rejected_items = (
        skew_join(items, match_counts, STEP_KEY, "left")
        .where("places IS DISTINCT FROM 1")
        .select(
            F.expr(reject_reason).alias("problem"),
            "item_id",
            F.struct(*items.columns).alias("item"),
        )
    )
    orphan_actions = skew_join(
        history, items.select("item_id").distinct(), ["item_id"], "left_anti"
    ).select(
        F.lit("unknown_item").alias("problem"),
        "item_id",
        F.struct(*history.columns).alias("action"),
    )
    return rejected_items.unionByName(orphan_actions, allowMissingColumns=True)


def _filter_definitions(flow_defs: DataFrame, kind: str) -> DataFrame:
    return flow_defs.where(F.col("def_kind") == kind)


def _min_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*value_cols)).alias("smallest"))
        .select(*keys, "smallest.*")
    )
