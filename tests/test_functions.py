"""Compare column expressions with Python's string and number handling on generated input."""

import unicodedata

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import numbers, page_text, sql_text, text
from tests.brute_force import statements
from tests.expected_from_log import plain_decimal
from tests.support import create_df

# Each example triggers a Spark job, so values are tested in batches.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def many(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=120)


def text_batch_strategy(*tokens: str) -> st.SearchStrategy:
    return many(st.lists(st.sampled_from(tokens), max_size=12).map("".join))


def evaluate_column(
    spark, column: Column, values: list, data_type: str = "string"
) -> list:
    rows = (
        create_df(spark, f"position int, x {data_type}", enumerate(values))
        .select("position", column)
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row[0])]


@batch_settings
@given(many(st.floats() | st.none()))
@example(
    [
        0.0,
        -0.0,
        1.0,
        100.0,
        0.001,
        1e-5,
        1e7,
        2e23,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        22.457,
    ]
)
def test_format_shortest_decimal_matches_python_digits(session, values):
    assert evaluate_column(
        session, numbers.format_shortest_decimal("x"), values, "double"
    ) == list(map(plain_decimal, values))


@batch_settings
@given(text_batch_strategy("1", "0", ".", "_", "e", "-", "+", " ", "inf", "NaN", "d"))
@example(["1_0.0_1e-1_0", "1._0", "Infinity", "infinit", "9" * 100_000])
def test_is_numeric_matches_python_float_parsing(session, values):
    def parses_as_float(value: str) -> bool:
        try:
            float(value)
        except ValueError:
            return False
        return True

    assert evaluate_column(session, numbers.is_numeric("x"), values) == list(
        map(parses_as_float, values)
    )


@batch_settings
@given(
    text_batch_strategy(
        "a",
        " ",
        "\n",
        ";",
        "'",
        '"',
        "$",
        "$$",
        "-",
        "--",
        "/*",
        "*/",
        "/",
        "(",
        ")",
        "'2024-01-01'",
    )
)
def test_split_statements_matches_reference_parser(session, scripts):
    def with_parse_error(stmt: Column) -> Column:
        return stmt.withField(
            "error", sql_text.get_unparseable_reason(stmt.raw_text, stmt.clean_text)
        )

    expected = [
        [(stmt.raw_text, stmt.clean_text, stmt.error) for stmt in statements(script)]
        for script in scripts
    ]
    assert (
        evaluate_column(
            session,
            F.transform(sql_text.split_statements("x"), with_parse_error),
            scripts,
        )
        == expected
    )


@batch_settings
@given(
    text_batch_strategy(
        "a",
        " ",
        "\n",
        ";",
        "'",
        '"',
        "$$",
        "--",
        "/*",
        "*/",
        "(",
        "'2024-01-01'",
        "'2024-01-01'",
    )
)
def test_date_masking_preserves_statement_count_and_parse_errors(session, scripts):
    def get_parse_errors(script: Column) -> Column:
        return F.transform(
            sql_text.split_statements(script),
            lambda stmt: sql_text.get_unparseable_reason(
                stmt.raw_text, stmt.clean_text
            ),
        )

    assert all(
        evaluate_column(
            session,
            get_parse_errors(F.col("x"))
            == get_parse_errors(sql_text.mask_date_literals(F.col("x"))),
            scripts,
        )
    )


def test_date_masking_preserves_quoted_identifiers(spark):
    script = """select '2024-01-01' from a."t'2024-01-02'" where b = '2024-01-03'"""
    expected = """select '' from a."t'2024-01-02'" where b = ''"""
    assert evaluate_column(
        spark, sql_text.mask_date_literals(F.col("x")), [script]
    ) == [expected]


def test_parses_all_chinese_numerals_below_100(spark):
    expected = {"两": 2, "十": 10, "拾两": 12, "0042": 42} | dict.fromkeys(
        ["", "二三", "十十", "2十", "一百"]
    )
    for digits, ten in [("零一二三四五六七八九", "十"), ("零壹贰叁肆伍陆柒捌玖", "拾")]:
        expected |= {digit: value for value, digit in enumerate(digits)}
        expected |= {
            f"{digits[n // 10]}{ten}{digits[n % 10]}".removesuffix("零"): n
            for n in range(10, 100)
        }
    assert evaluate_column(
        spark, numbers.small_count(F.col("x")), list(expected)
    ) == list(expected.values())


def test_name_match_key_preserves_unicode_letters_and_digits(spark):
    chars = list("aÉ楼𠀀７7Ⅱ_-（)\u3000 ²①\u0301")
    allowed_categories = {"Lu", "Ll", "Lo", "Nd", "Nl"}
    expected = [
        (
            char
            if char == "_" or unicodedata.category(char) in allowed_categories
            else None
        )
        for char in chars
    ]
    assert evaluate_column(spark, text.name_match_key("x"), chars) == expected


def test_composite_key_avoids_collisions_and_propagates_nulls(spark):
    parts = [["ab", "c"], ["a", "bc"], ["abc", ""], ["abc:1", ""], ["a", None]]
    *keys, null_key = evaluate_column(
        spark,
        text.composite_key([F.col("x")[0], F.col("x")[1]]),
        parts,
        "array<string>",
    )
    assert len(set(keys)) == 4 and null_key is None


def test_clean_page_removes_very_long_notes_block(spark):
    page = "标题\n1、首条\n" + "说明\n" * 200_000 + "末行"
    assert evaluate_column(spark, page_text.clean_page("x", []), [page]) == ["标题末行"]
