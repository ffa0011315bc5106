"""Test aggregation of measures at caller-specified grains."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.grains import aggregate_by_grains
from tests.support import assert_same_rows, create_df

SCHEMA = "office string, handler string, hours int"
ROWS = [
    ("north", "ann", 1),
    ("north", None, 2),
    (None, "ann", 4),
    (None, None, 8),
    (None, None, 8),
]


def aggregate_hours(spark, rows: list[tuple], **grains: list[str]):
    measures = {"hours": F.sum("hours"), "handlers": F.count_distinct("handler")}
    return aggregate_by_grains(create_df(spark, SCHEMA, rows), grains, measures)


def test_null_keys_are_distinct_from_subtotals(spark):
    actual_df = aggregate_hours(
        spark, ROWS, person=["handler"], desk=["office", "handler"], everyone=[]
    )
    assert actual_df.columns == ["grain", "handler", "office", "hours", "handlers"]
    desk_rows = [
        ("ann", "north", 1, 1),
        (None, "north", 2, 0),
        ("ann", None, 4, 1),
        (None, None, 16, 0),
    ]
    rollup_rows = [
        ("person", "ann", None, 5, 1),
        ("person", None, None, 18, 0),
        ("everyone", None, None, 23, 1),
    ]
    assert_same_rows(actual_df, [*(("desk", *row) for row in desk_rows), *rollup_rows])


def test_grains_with_same_columns_produce_separate_rows(spark):
    actual_df = aggregate_hours(
        spark, ROWS[:1], one=["office", "handler"], other=["handler", "office"]
    )
    assert_same_rows(
        actual_df, [(name, "north", "ann", 1, 1) for name in ("one", "other")]
    )


def test_empty_input_returns_only_grand_totals(spark):
    assert_same_rows(
        aggregate_hours(spark, [], office=["office"], total=[]),
        [("total", None, None, 0)],
    )
    assert_same_rows(aggregate_hours(spark, [], total=[]), [("total", None, 0)])
    assert aggregate_hours(spark, [], office=["office"]).isEmpty()


@pytest.mark.parametrize("grains", [{}, {"by_hours": ["hours"]}])
def test_rejects_missing_grains_and_column_name_collisions(spark, grains):
    with pytest.raises(ValueError, match="at least one grain"):
        aggregate_hours(spark, ROWS, **grains)
