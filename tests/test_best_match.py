"""Tests comparing the best-match search with a brute-force Python reference that scores every pair."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.functions.text import bigrams
from tallyhouse.operators.best_match import BlockingFeature, MatchSpace, JaccardFeature
from tests.brute_force import extract_bigrams
from tests.support import assert_same_rows, create_df

MATCH_FIELDS = ["project", "name", "number"]
BLOCKING_KEYS = {
    "by_project": ["project"],
    "by_name": ["name"],
    "by_both": ["project", "number"],
}
FEATURES = {
    "like_name": JaccardFeature("name", bigrams, doubt=2),
    "like_project": JaccardFeature("project", bigrams),
    "same_number": JaccardFeature("number"),
    **{name: BlockingFeature(key_fields) for name, key_fields in BLOCKING_KEYS.items()},
}
WEIGHTS = dict(zip(FEATURES, [4, 0.5, 1, 2, 3, 0.25]))

_MATCH_FIELDS_TYPE = "struct<project: string, name: string, number: string>"


def build_match_space(
    spark, queries: list[tuple], candidates: list[tuple]
) -> MatchSpace:
    queries_df = create_df(spark, f"clues {_MATCH_FIELDS_TYPE}", zip(queries))
    return MatchSpace(
        queries_df,
        create_df(spark, f"answer string, clues {_MATCH_FIELDS_TYPE}", candidates),
        FEATURES,
    )


def enumerate_candidate_pairs(
    queries: list[tuple], candidates: list[tuple]
) -> list[tuple[tuple, str, dict]]:
    """Return the query fields, candidate ID and features of each pair that shares a blocking key."""

    def get_blocking_keys(fields: tuple) -> set[tuple]:
        keys = (
            (name, *(fields[MATCH_FIELDS.index(field)] for field in key_fields))
            for name, key_fields in BLOCKING_KEYS.items()
        )
        return {key for key in keys if None not in key}

    def jaccard_similarity(
        left: str | None, right: str | None, smoothing: int
    ) -> Fraction:
        left_bigrams = extract_bigrams(left or "")
        right_bigrams = extract_bigrams(right or "")
        return Fraction(
            len(left_bigrams & right_bigrams),
            max(len(left_bigrams | right_bigrams) + smoothing, 1),
        )

    keys_by_candidate = {
        (candidate_id, fields): get_blocking_keys(fields)
        for candidate_id, fields in candidates
        if candidate_id is not None
    }
    block_sizes = Counter(key for keys in keys_by_candidate.values() for key in keys)
    pairs = []
    for query, query_keys in {
        fields: get_blocking_keys(fields) for fields in queries
    }.items():
        for (candidate_id, candidate), candidate_keys in keys_by_candidate.items():
            if shared_keys := query_keys & candidate_keys:
                similarities = [
                    jaccard_similarity(query[1], candidate[1], 2),
                    jaccard_similarity(query[0], candidate[0], 0),
                ]
                same_number = int(query[2] is not None and query[2] == candidate[2])
                features = dict(zip(FEATURES, [*similarities, same_number, 0, 0, 0]))
                pairs.append(
                    (
                        query,
                        candidate_id,
                        features
                        | {
                            key[0]: Fraction(1, block_sizes[key]) for key in shared_keys
                        },
                    )
                )
    return pairs


def select_best_matches(pairs: list[tuple], weights: dict) -> list[tuple]:
    best_by_query = {}
    for query, candidate_id, features in pairs:
        sort_key = (
            -sum(Fraction(weights[name]) * value for name, value in features.items()),
            candidate_id,
        )
        best_by_query[query] = min(sort_key, best_by_query.get(query, sort_key))
    return [
        (*query, candidate_id, float(-negated_score))
        for query, (negated_score, candidate_id) in best_by_query.items()
    ]


@pytest.fixture(scope="module")
def tangle() -> tuple[list[tuple], list[tuple]]:
    """Generate queries and candidates with nulls and duplicates. A small alphabet makes overlaps and ties common."""
    rng = random.Random(3)

    def generate_fields() -> tuple:
        name = "".join(rng.choices("abc", k=rng.randrange(7))) + rng.choice(
            ["", "", "", "z"]
        )
        project = rng.choice(
            ["line", "line", "line", "lines", None, f"p{rng.randrange(20)}"]
        )
        return (
            project,
            rng.choice([name] * 9 + [None]),
            rng.choice(["1", "1", "2", None, str(rng.randrange(99))]),
        )

    candidates = [
        (rng.choice([f"w{rng.randrange(300)}"] * 30 + [None]), generate_fields())
        for _ in range(400)
    ]
    queries = [
        *(generate_fields() for _ in range(300)),
        ("line", "xyz", None),
        ("line", "xy", "1"),
        (None, None, "1"),
    ]
    return queries + queries[:9], candidates + candidates[:9]


@pytest.mark.usefixtures("scalable_plans")
def test_search_matches_brute_force(spark, tangle):
    space = build_match_space(spark, *tangle)
    pairs = enumerate_candidate_pairs(*tangle)
    expected = [
        (*query, candidate_id, *map(float, features.values()))
        for query, candidate_id, features in pairs
    ]
    assert_same_rows(space.all_pairs().select("clues.*", "answer", *FEATURES), expected)
    tie_prone_weights = dict.fromkeys(FEATURES, 0) | {
        "same_number": 1,
        "like_project": 1,
    }
    for weights, small_block in [
        (WEIGHTS, 16),
        (WEIGHTS | {"by_name": 0}, 0),
        (tie_prone_weights, 3),
    ]:
        result_df = space.search(weights, small_block).best.select(
            "clues.*", "answer", "merit"
        )
        assert_same_rows(result_df, select_best_matches(pairs, weights))
    with pytest.raises(ValueError, match="never lower"):
        space.search(WEIGHTS | {"by_name": -1})


def test_comparisons_scale_linearly_when_all_candidates_share_a_project(spark):
    def count_comparisons(size: int) -> int:
        rng = random.Random(size)
        alphabet = [chr(0x4E00 + i) for i in range(200)]
        names = [
            f"轨道{''.join(rng.choices(alphabet, k=6))}站{i % 5}号楼"
            for i in range(size)
        ]
        candidates = [(f"w{i:05}", ("line", name, "1")) for i, name in enumerate(names)]
        mistyped = {
            f"{name[:4]}x{name[5:]}": candidate_id
            for candidate_id, (_, name, _) in candidates
        }
        dissimilar = {f"unknown {i}x": "w00000" for i in range(size // 10)}
        expected = mistyped | dissimilar
        result = build_match_space(
            spark, [("line", name, "1") for name in expected], candidates
        ).search(WEIGHTS)
        assert_same_rows(result.best.select("clues.name", "answer"), expected.items())
        return result.comparisons

    for size in (500, 5_000):
        assert count_comparisons(size) < 5 * size


def test_pairs_are_not_shuffled_when_queries_are_compared_with_most_candidates(
    spark, monkeypatch, capsys
):
    size = 250
    rng = random.Random(5)
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet
    rows = [
        ("line", "".join(rng.choices("abcdef", k=12)), None) for _ in range(2 * size)
    ]
    queries = rows[:size]
    candidates = [(f"w{i}", fields) for i, fields in enumerate(rows[size:])]

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        writer._df.collect()
        writer._df.explain("formatted")
        shuffle_row_counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([^,)]+)", capsys.readouterr().out
                ),
            )
        )
        original_write(writer, path)

    space = build_match_space(spark, queries, candidates)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    result = space.search(WEIGHTS)
    assert_same_rows(
        result.best.select("clues.*", "answer", "merit"),
        select_best_matches(enumerate_candidate_pairs(queries, candidates), WEIGHTS),
    )
    assert result.comparisons > size * size / 2
    assert max(shuffle_row_counts) < 20 * size


@pytest.mark.usefixtures("split_everything")
def test_best_matches_are_unchanged_when_long_lists_are_split_across_tasks(
    spark, tangle
):
    queries = tangle[0][:40]
    candidates = tangle[1][:60]
    result = build_match_space(spark, queries, candidates).search(
        WEIGHTS, small_block=0
    )
    assert_same_rows(
        result.best.select("clues.*", "answer", "merit"),
        select_best_matches(enumerate_candidate_pairs(queries, candidates), WEIGHTS),
    )


def test_sampling_keeps_all_positives_and_reweights_negatives(spark, tangle):
    pairs = enumerate_candidate_pairs(*tangle)
    labels = {query: candidate_id for query, candidate_id, _ in pairs}
    examples_df = build_match_space(spark, *tangle).examples(
        create_df(spark, f"clues {_MATCH_FIELDS_TYPE}, label string", labels.items()),
        40,
    )
    examples_pdf = examples_df.toPandas()
    num_positives = sum(
        labels[query] == candidate_id for query, candidate_id, _ in pairs
    )
    assert examples_pdf.weight[examples_pdf.hit].sum() == num_positives
    assert len(examples_pdf) < len(
        pairs
    ) / 2 and examples_pdf.weight.sum() == pytest.approx(len(pairs), rel=0.3)
