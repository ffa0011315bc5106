"""Test flow diagram generation and export."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.flows import diagrams, queries
from tallyhouse.plans.flows.jobs import export_flows
from tallyhouse.sources import schemas
from tallyhouse.sources.json_folder import JsonDocuments, JsonFolder, build_file_name
from tests.expected_from_log import (
    build_diagram_document,
    build_diagram_links,
    build_diagram_nodes,
    get_diagram_runs,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, records


@pytest.fixture
def runs_by_job(warehouse):
    return get_diagram_runs(records(warehouse, "exec_log"))


def create_log_df(spark, *runs: dict):
    defaults = {
        "work_id": "w1",
        "work_step": "load",
        "begin_time": datetime(2024, 1, 1),
        "sql_status": "成功",
    }
    return create_df(
        spark,
        schemas.EXEC_LOG,
        [defaults | {"id": run_id} | run for run_id, run in enumerate(runs)],
    )


def test_flow_nodes(spark, warehouse, runs_by_job):
    expected = [
        (job, *node)
        for job, runs in runs_by_job.items()
        for node in build_diagram_nodes(runs)
    ]
    assert_same_rows(queries.flow_nodes(spark, warehouse), expected)


def test_flow_links(spark, warehouse, runs_by_job):
    expected = [
        (job, link_no, src[0], dst[0], src[2], dst[2])
        for job, runs in runs_by_job.items()
        for link_no, (src, dst) in enumerate(
            build_diagram_links(build_diagram_nodes(runs)), start=1
        )
    ]
    assert_same_rows(queries.flow_links(spark, warehouse), expected)


def test_job_flow_export(spark, warehouse, runs_by_job):
    exported = queries.job_flow_export(spark, warehouse).collect()
    assert sorted(row.function_name for row in exported) == sorted(runs_by_job)
    for row in exported:
        document = build_diagram_document(runs_by_job[row.function_name])
        assert json.loads(row.document) == document
        assert (row.node_count, row.link_count) == (
            len(document["nodeDataArray"]),
            len(document["linkDataArray"]),
        )
        assert row.stage_labels == [
            node["text"] for node in document["nodeDataArray"] if node.get("isGroup")
        ]


def test_stage_order_supports_numeric_sorting(spark):
    runs_df = create_log_df(
        spark,
        *(
            {"function_name": "job", "work_id": title, "work_step": title}
            for title in ["10 b", "2 a"]
        ),
    )
    nodes_df = diagrams.flow_nodes(
        runs_df, stage_order=F.expr("int(split(work_step, ' ')[0])")
    )
    assert_same_rows(
        nodes_df.where("kind = 'stage'").select("node_key", "label"),
        [(1, " 2 a"), (2, " 10 b")],
    )


def test_job_names_cannot_cause_path_traversal_or_collisions(spark, tmp_path):
    names = [
        "../../up",
        "/root",
        "a/b",
        "a_b",
        "A_B",
        "",
        ".",
        "_hidden",
        "作业",
        "任务",
        "x" * 999,
    ]
    folder = JsonFolder(spark, str(tmp_path / "flows"))
    export_flows(
        create_log_df(spark, *({"function_name": name} for name in names)), folder
    )
    files = {Path(folder.locate(name)).resolve() for name in names}
    assert len(files) == len(names)
    assert files == set((tmp_path / "flows" / "files").resolve().rglob("*.json"))


def test_rerun_replaces_previous_files(spark, tmp_path):
    folder = JsonFolder(spark, str(tmp_path))
    export_flows(
        create_log_df(spark, {"function_name": "kept"}, {"function_name": "retired"}),
        folder,
    )
    export_flows(
        create_log_df(
            spark, {"function_name": "kept", "work_step": "new", "sql_status": "ok"}
        ),
        folder,
        "ok",
    )
    assert [row.name for row in folder.read().collect()] == ["kept"]
    assert folder.locate("retired") is None
    assert (
        json.loads(Path(folder.locate("kept")).read_text())["nodeDataArray"][1]["text"]
        == "w1 new"
    )
    assert list((tmp_path / "files").iterdir()) == [
        tmp_path / "files" / build_file_name("kept")
    ]
    assert folder.retired_files().isEmpty()


def test_preexisting_files_are_overwritten_but_never_deleted(spark, tmp_path):
    log_df = create_log_df(
        spark, {"function_name": "kept"}, {"function_name": "retired"}
    )
    export_flows(log_df, JsonFolder(spark, str(tmp_path)))
    (tmp_path / "files" / "notes.json").write_text("{}")
    reopened_folder = JsonFolder(spark, str(tmp_path))
    export_flows(log_df, reopened_folder)
    export_flows(
        create_log_df(spark, {"function_name": "kept", "work_step": "new"}),
        reopened_folder,
    )
    filenames = {path.name for path in (tmp_path / "files").iterdir()}
    assert filenames == {
        build_file_name("kept"),
        build_file_name("retired"),
        "notes.json",
    }
    assert_same_rows(
        reopened_folder.read().select("name", F.col("document").contains("w1 new")),
        [("kept", True)],
    )
    assert_same_rows(
        reopened_folder.retired_files(),
        [(str(tmp_path / "files" / build_file_name("retired")),)],
    )
    reader = JsonFolder(spark, str(tmp_path))
    assert reader.locate("kept") == str(tmp_path / "files" / build_file_name("kept"))
    assert (
        reader.locate("retired") is None
        and JsonFolder(spark, str(tmp_path / "unused")).locate("kept") is None
    )


def test_large_job_is_streamed_to_file_without_collect_list(
    spark, tmp_path, split_everything
):
    steps = [{"work_id": f"w{i}", "work_step": f"step {i % 40}"} for i in range(3_000)]
    log_df = create_log_df(
        spark,
        *(
            step | {"function_name": "large", "sql_code": "select 1; drop table a.b;"}
            for step in steps
        ),
    )
    documents = diagrams.flow_documents(log_df)
    folder = JsonFolder(spark, str(tmp_path))
    assert "collect_list" not in get_physical_plan(documents.parts())
    folder.replace(documents)
    [runs] = get_diagram_runs(log_df.toArrow().to_pylist()).values()
    assert json.loads(
        Path(folder.locate("large")).read_text()
    ) == build_diagram_document(runs)


def test_json_documents_include_empty_arrays(spark, tmp_path):
    elements = [("first", 0, 2, '"y"'), ("first", 0, 1, '"x"'), ("last", 2, 0, "{}")]
    elements += [("ends", 0, 0, "1"), ("ends", 2, 0, "3")]
    elements_df = create_df(
        spark, "name string, array_no int, position bigint, element string", elements
    )
    folder = JsonFolder(spark, str(tmp_path))
    folder.replace(JsonDocuments({}, ["a", "b", "c"], elements_df))
    assert dict(folder.read().collect()) == {
        "first": '{"a":["x","y"],"b":[],"c":[]}',
        "last": '{"a":[],"b":[],"c":[{}]}',
        "ends": '{"a":[1],"b":[],"c":[3]}',
    }
