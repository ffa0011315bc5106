"""Build each job's flow diagram: a sequence of stages, each containing its steps' timings and statements."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import sql_text
from tallyhouse.functions.binding import let
from tallyhouse.functions.numbers import format_shortest_decimal
from tallyhouse.operators.ordered import (
    WindowMeasure,
    key_max,
    key_sum,
    previous_row,
    running_max,
    running_sum,
    scan,
)
from tallyhouse.operators.spread import spread
from tallyhouse.plans.lineage.statements import catalog_entries
from tallyhouse.plans.runs.log import JOB
from tallyhouse.scratch import materialize
from tallyhouse.sources.json_folder import JsonDocuments

# The start and end nodes of every diagram, and the label template for timing nodes.
START_KEY, START_LABEL = 0, "Start"
END_KEY, END_LABEL = -10000, "End"
TIMING_LABEL = "0. 执行时间: %ss"

# The GraphLinksModel that diagram viewers load: its constant properties and the style for each node kind.
MODEL_CLASS = "GraphLinksModel"
MODEL_PORTS = {"linkFromPortIdProperty": "fromPort", "linkToPortIdProperty": "toPort"}
MODEL_POSITION = "-986 -754"
NODE_STYLES = {
    "start": {"category": "Ellipse", "fill": "green"},
    "stage": {"color": "blue", "isGroup": True, "tipInfo": ""},
    "timing": {"category": "RoundedRectangle", "tipInfo": ""},
    "statement": {"fill": "lightgreen", "isGroup": False},
    "end": {"category": "Ellipse", "fill": "tomato"},
}

# The log columns needed to build a diagram.
RUN_COLUMNS = [
    "function_name",
    "work_id",
    "id",
    "work_step",
    "begin_time",
    "fun_time",
    "sql_code",
    "sql_status",
]

_IS_STAGE_START = "work_step IS DISTINCT FROM before.work_step"


def filter_diagram_runs(latest_runs: DataFrame) -> DataFrame:
    """Filter the latest successful step runs to those with a non-null job and stage."""
    return latest_runs.where("function_name IS NOT NULL AND work_step IS NOT NULL")


def flow_nodes(latest_runs: DataFrame, stage_order: Column | None = None) -> DataFrame:
    """Build every job's diagram nodes from the latest successful run of each step.

    Steps with the same title form a stage. Stages are sorted by ``stage_order``, an expression over
    ``work_step``, then by title in code point order, so by default "10" precedes "2". Apart from the
    start and end nodes, a job's nodes are numbered from 1 in reading order.
    """
    return spread(_assign_node_keys(latest_runs, stage_order), ["id"]).select(
        "function_name", F.inline(_nodes_of_run())
    )


def _nodes_of_run() -> Column:
    """Build the node array for a run from ``_assign_node_keys``. A job's first run also emits the start and end nodes."""
    script = F.expr("coalesce(sql_code, '')")
    timing_label = F.format_string(
        TIMING_LABEL, F.coalesce(format_shortest_decimal("fun_time"), F.lit("nan"))
    )
    statements = let(
        sql_text.split_statements(script),
        lambda stmts: F.arrays_zip(
            catalog_entries(stmts)["title"].alias("title"),
            stmts["raw_text"].alias("raw_text"),
        ),
    )
    stage_key = F.col("stage.key")
    timing_key = F.expr("last_key - own_nodes + 1")
    statement_nodes = F.transform(
        statements,
        lambda stmt, index: _node_struct(
            timing_key + index + 1,
            "statement",
            stmt["title"],
            stmt["raw_text"],
            stage_key,
        ),
    )
    is_first_run = F.isnull("before")
    other_nodes = F.array(
        F.when(is_first_run, _node_struct(START_KEY, "start", START_LABEL)),
        F.when(is_first_run, _node_struct(END_KEY, "end", END_LABEL)),
        F.when(
            F.expr(_IS_STAGE_START),
            _node_struct(stage_key, "stage", F.col("stage.label")),
        ),
        F.when(
            F.col("own_nodes") > 0,
            _node_struct(timing_key, "timing", timing_label, group=stage_key),
        ),
    )
    return F.concat(F.array_compact(other_nodes), statement_nodes)


def flow_links(latest_runs: DataFrame, stage_order: Column | None = None) -> DataFrame:
    """Build the links between each job's ``flow_nodes``, from the start node through the stages to the end node."""
    stage_start_flag = F.expr(f"int({_IS_STAGE_START})")
    stage_measures = {
        "stage_no": running_sum(stage_start_flag),
        "stages": key_sum(stage_start_flag),
        "last": previous_row("stage"),
    }
    start_sql = f"struct({START_KEY}L AS key, '{START_LABEL}' AS label)"
    end_sql = f"struct({END_KEY}L AS key, '{END_LABEL}' AS label)"
    stage_link_sql = f"struct(stage_no AS link_no, coalesce(last.stage, {start_sql}) AS source, stage AS target)"
    end_link_sql = (
        f"struct(stage_no + 1 AS link_no, stage AS source, {end_sql} AS target)"
    )
    links_sql = f"if(stage_no < stages, array({stage_link_sql}), array({stage_link_sql}, {end_link_sql}))"
    return (
        _assign_node_keys(latest_runs, stage_order, stage_measures)
        .where(_IS_STAGE_START)
        .selectExpr("function_name", f"inline({links_sql})")
        .selectExpr(
            "function_name",
            "int(link_no) AS link_no",
            "source.key AS from_key",
            "target.key AS to_key",
            "source.label AS from_label",
            "target.label AS to_label",
        )
    )


def flow_documents(
    latest_runs: DataFrame, stage_order: Column | None = None
) -> JsonDocuments:
    """Serialize each job's ``flow_nodes`` and ``flow_links`` as a JSON document named after the job.

    Each run serializes its own nodes and links, so a job is never aggregated into a single row.
    """

    def build_link_element(
        position: Column, source: Column, target: Column | int
    ) -> Column:
        properties = F.struct(
            source.alias("from"), F.lit(target).alias("to"), F.lit("").alias("tipInfo")
        )
        return _json_element(1, position, properties)

    # Stage keys are ascending, so they also serve as the sort key for links.
    stage_key = F.col("stage.key")
    last_stage_key = F.col("last_stage")
    links = F.array(
        F.when(
            F.expr(_IS_STAGE_START),
            build_link_element(
                stage_key, F.coalesce("earlier.stage.key", F.lit(START_KEY)), stage_key
            ),
        ),
        F.when(
            F.isnull("before"),
            build_link_element(last_stage_key + 1, last_stage_key, END_KEY),
        ),
    )
    elements = F.concat(
        F.transform(_nodes_of_run(), _node_element), F.array_compact(links)
    )
    runs = _assign_node_keys(
        latest_runs,
        stage_order,
        {"earlier": previous_row("stage"), "last_stage": key_max(stage_key)},
    )
    return JsonDocuments(
        {
            "class": MODEL_CLASS,
            **MODEL_PORTS,
            "modelData": {"position": MODEL_POSITION},
        },
        ["nodeDataArray", "linkDataArray"],
        spread(runs, ["id"]).select(
            F.col("function_name").alias("name"), F.inline(elements)
        ),
    )


def _node_element(node: Column) -> Column:
    def get_style_property(prop: str) -> Column:
        values_by_kind = (
            (kind, style[prop]) for kind, style in NODE_STYLES.items() if prop in style
        )
        return F.coalesce(
            *(F.when(node["kind"] == kind, value) for kind, value in values_by_kind)
        )

    properties = F.struct(
        node["node_key"].alias("key"),
        node["label"].alias("text"),
        *(
            get_style_property(prop).alias(prop)
            for prop in ["category", "fill", "color", "isGroup"]
        ),
        F.coalesce(node["tip"], get_style_property("tipInfo")).alias("tipInfo"),
        node["group_key"].alias("group"),
    )
    return _json_element(
        0,
        F.when(node["kind"] == "end", sys.maxsize).otherwise(node["node_key"]),
        properties,
    )


def _json_element(array_no: int, position: Column, properties: Column) -> Column:
    json_text = F.to_json(properties, {"ignoreNullFields": "true"})
    return F.struct(
        F.lit(array_no).alias("array_no"),
        position.alias("position"),
        json_text.alias("element"),
    )


def describe_documents(files: DataFrame) -> DataFrame:
    """Return each diagram read from a ``JsonFolder`` with its node count, link count and stage labels."""
    schema = "nodeDataArray array<struct<text: string, isGroup: boolean>>, linkDataArray array<struct<to: bigint>>"
    return files.withColumn("model", F.from_json("document", schema)).selectExpr(
        "name AS function_name",
        "document",
        "size(model.nodeDataArray) AS node_count",
        "size(model.linkDataArray) AS link_count",
        "filter(model.nodeDataArray, node -> node.isGroup).text AS stage_labels",
    )


def _assign_node_keys(
    latest_runs: DataFrame,
    stage_order: Column | None,
    *extra_passes: dict[str, WindowMeasure],
) -> DataFrame:
    """Return the diagram runs, each with the key of its last node and the key and label of its ``stage``.

    ``own_nodes`` counts a run's timing and statement nodes. A stage's first run emits the stage node before them.
    """
    run_node_count = F.coalesce(
        F.array_size(sql_text.split_statements("sql_code")) + 1, F.lit(0)
    )
    # Omit the step ID prefix if the title already starts with a digit.
    label_sql = "concat(if(work_step RLIKE '^[0-9]', '', coalesce(work_id, '')), ' ', work_step)"
    new_stage_sql = f"if({_IS_STAGE_START}, struct(last_key - own_nodes AS key, {label_sql} AS label), NULL)"
    sort_columns = ["work_step", "id"]
    return scan(
        materialize(
            filter_diagram_runs(latest_runs).withColumn("own_nodes", run_node_count)
        ),
        JOB,
        sort_columns if stage_order is None else [stage_order, *sort_columns],
        {"before": previous_row("work_step")},
        {"last_key": running_sum(F.expr(f"int({_IS_STAGE_START}) + own_nodes"))},
        {"stage": running_max(F.expr(new_stage_sql))},
        *extra_passes,
    )


def _node_struct(
    key: Column | int,
    kind: str,
    label: Column | str,
    tooltip: Column | None = None,
    group: Column | None = None,
) -> Column:
    fields = (F.lit(value) for value in [key, kind, label, tooltip, group])
    return F.struct(*fields).cast(
        "struct<node_key bigint, kind string, label string, tip string, group_key bigint>"
    )
