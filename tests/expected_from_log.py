"""Expected results of the lineage and flow queries, computed from log rows in pure Python."""

import math
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

from tests.brute_force import extract_lineage_edges, statements


def successes(log_rows: list[dict]) -> list[dict]:
    """Return the successful runs, oldest first."""
    successful_runs = [run for run in log_rows if run["sql_status"] == "成功"]
    return sorted(
        successful_runs, key=lambda run: (run["begin_time"] or datetime.min, run["id"])
    )


def latest_runs(log_rows: list[dict]) -> list[dict]:
    """Return the latest successful run of each step."""
    return list(
        {
            (run["function_name"], run["work_id"]): run for run in successes(log_rows)
        }.values()
    )


def build_dependency_rows(log_rows: list[dict]) -> list[tuple]:
    """Build the expected rows of ``table_dependencies``."""
    runs_by_edge = defaultdict(list)
    for run in successes(log_rows):
        for source, target in extract_lineage_edges(run["sql_code"]):
            if source != target and not target.startswith("<default>."):
                runs_by_edge[source, target].append(run)
    rows = []
    for edge, runs in runs_by_edge.items():
        begin_times = [run["begin_time"] for run in runs if run["begin_time"]]
        jobs = {run["function_name"] for run in runs} - {None}
        rows.append(
            (
                *edge,
                len(runs),
                len(jobs),
                min(begin_times, default=None),
                max(begin_times, default=None),
            )
        )
    return rows


def get_diagram_runs(log_rows: list[dict]) -> dict[str, list[dict]]:
    """Return the runs in each job's diagram, in display order."""
    diagram_runs = [
        run
        for run in latest_runs(log_rows)
        if None not in (run["function_name"], run["work_step"])
    ]
    runs_by_job = defaultdict(list)
    for run in sorted(diagram_runs, key=lambda run: (run["work_step"], run["id"])):
        runs_by_job[run["function_name"]].append(run)
    return runs_by_job


def build_diagram_nodes(runs: list[dict]) -> list[tuple]:
    """Build one job's ordered diagram nodes as (key, kind, label, tooltip, group) tuples."""
    nodes = [(0, "start", "Start", None, None)]
    title = None
    stage_key = None
    for run in runs:
        if run["work_step"] != title:
            title, stage_key = run["work_step"], len(nodes)
            prefix = (
                "" if title.startswith(tuple("0123456789")) else run["work_id"] or ""
            )
            nodes.append((stage_key, "stage", f"{prefix} {title}", None, None))
        if run["sql_code"] is not None:
            seconds = plain_decimal(run["fun_time"]) or "nan"
            nodes.append(
                (len(nodes), "timing", f"0. 执行时间: {seconds}s", None, stage_key)
            )
            for ordinal, statement in enumerate(statements(run["sql_code"]), start=1):
                nodes.append(
                    (
                        len(nodes),
                        "statement",
                        statement.title(ordinal),
                        statement.raw_text,
                        stage_key,
                    )
                )
    return [*nodes, (-10000, "end", "End", None, None)]


def build_diagram_links(nodes: list[tuple]) -> list[tuple[tuple, tuple]]:
    """Return the diagram's links as pairs of consecutive top-level nodes."""
    return list(pairwise(node for node in nodes if node[4] is None))


def build_diagram_document(runs: list[dict]) -> dict:
    """Build the JSON document for one job's diagram."""
    nodes = build_diagram_nodes(runs)

    def build_node_data(
        key: int, kind: str, label: str, tooltip: str | None, group: int | None
    ) -> dict:
        return {"key": key, "text": label} | {
            "start": {"category": "Ellipse", "fill": "green"},
            "end": {"category": "Ellipse", "fill": "tomato"},
            "stage": {"color": "blue", "isGroup": True, "tipInfo": ""},
            "timing": {"category": "RoundedRectangle", "tipInfo": "", "group": group},
            "statement": {
                "fill": "lightgreen",
                "isGroup": False,
                "tipInfo": tooltip,
                "group": group,
            },
        }[kind]

    return {
        "class": "GraphLinksModel",
        "linkFromPortIdProperty": "fromPort",
        "linkToPortIdProperty": "toPort",
        "modelData": {"position": "-986 -754"},
        "nodeDataArray": [build_node_data(*node) for node in nodes],
        "linkDataArray": [
            {"from": source[0], "to": target[0], "tipInfo": ""}
            for source, target in build_diagram_links(nodes)
        ],
    }


def plain_decimal(value: float | None) -> str | None:
    """Format a double as its shortest decimal without an exponent, or return None if it is null or non-finite."""
    if value is None or not math.isfinite(value):
        return None
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else f"{text}.0"
