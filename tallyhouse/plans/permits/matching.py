"""Match permits to the project registry by name, address and planning permit number."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    composite_key,
    digest,
    digit_match_key,
    name_match_key,
)
from tallyhouse.operators.joins import skew_join, update_from
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.scratch import materialize

# Names up to these lengths are too ambiguous to match without an address.
SHORT_PROJECT_NAME_LENGTH = 3
SHORT_WORKS_NAME_LENGTH = 10

# Length of the permit hash shuffled with each lookup key. Hashes do not compress, and 128 bits are enough.
_PERMIT_ID_BYTES = 16


@dataclass(frozen=True)
class MatchRule:
    """A rule that fills a null ``target`` with the minimum registry ``code`` among rows matching on all ``keys``."""

    target: str
    code: str
    keys: Sequence[tuple[Column, Column]]
    """Join keys as (permit expression, registry expression) pairs. Nulls never match."""


def default_rules() -> list[MatchRule]:
    """Return the match rules for ``prj_code_force`` and ``sub_prj_code_force``, highest confidence first."""
    project_name = F.col("prj_name")
    works_name = F.col("sub_prj_name")
    same_address = (F.col("construction_address"), F.col("address"))
    same_project = (F.col("prj_code_auto"), F.col("project_code"))
    works_key = name_match_key(works_name)
    registry_key = name_match_key("works_name")
    is_short_project = F.length(project_name) <= SHORT_PROJECT_NAME_LENGTH
    is_short_works = F.length(works_name) <= SHORT_WORKS_NAME_LENGTH
    # A short name cannot equal a long one, so only short registry names need to be indexed with their address.
    short_project = F.when(
        F.length("project_name") <= SHORT_PROJECT_NAME_LENGTH, F.col("project_name")
    )
    short_works = F.when(
        F.length(registry_key) <= SHORT_WORKS_NAME_LENGTH, registry_key
    )
    project_keys = [
        [(F.when(~is_short_project, project_name), F.col("project_name"))],
        [(F.when(is_short_project, project_name), short_project), same_address],
        [(F.col("prj_land_planning_permit"), F.col("planning_permit"))],
    ]
    works_keys = [
        [same_project, (works_name, F.col("works_name"))],
        [same_project, (works_key, registry_key)],
        [(F.when(~is_short_works, works_key), registry_key)],
        [(F.when(is_short_works, works_key), short_works), same_address],
    ]
    return [
        *(MatchRule("prj_code_force", "project_code", keys) for keys in project_keys),
        *(MatchRule("sub_prj_code_force", "works_code", keys) for keys in works_keys),
    ]


def match_registry(
    permits: DataFrame, registry: DataFrame, rules: Sequence[MatchRule] | None = None
) -> DataFrame:
    """Return all permits, filling each null target column from its first matching rule.

    All rules are evaluated in a single join. The registry is aggregated into an index with one row per
    key and one code per rule, so a key shared by several rules is shuffled once. Each permit emits one
    lookup key per rule, and the wide permit rows are shuffled only to join the matches back. Keys are
    evaluated on the input permits; call this twice if one rule depends on another's result.
    """
    rules = default_rules() if rules is None else rules
    targets = list(dict.fromkeys(rule.target for rule in rules))

    def build_index_entry(rule_no: int, rule: MatchRule) -> Column:
        key = composite_key([registry_expr for _, registry_expr in rule.keys])
        return F.struct(
            F.lit(rule_no).alias("rule_no"),
            key.alias("key"),
            F.col(rule.code).alias("code"),
        )

    def build_lookup_key(rule: MatchRule) -> Column:
        return F.when(
            F.isnull(rule.target),
            composite_key([permit_expr for permit_expr, _ in rule.keys]),
        )

    def select_first_match(target: str) -> Column:
        rule_numbers = ", ".join(
            str(rule_no) for rule_no, rule in enumerate(rules) if rule.target == target
        )
        return F.expr(
            f"min_by(code, rule_no) FILTER (WHERE rule_no IN ({rule_numbers})) AS _{target}"
        )

    min_codes = (
        F.expr(f"min(code) FILTER (WHERE rule_no = {rule_no})")
        for rule_no in range(len(rules))
    )
    index = (
        registry.select(
            F.inline(
                F.array(
                    *(
                        build_index_entry(rule_no, rule)
                        for rule_no, rule in enumerate(rules)
                    )
                )
            )
        )
        .where("code IS NOT NULL AND key IS NOT NULL")
        .groupBy("key")
        .agg(F.array(*min_codes).alias("codes"))
    )
    with_id = permits.withColumn(
        "_permit", F.substring(digest(F.to_json(F.struct("*"))), 1, _PERMIT_ID_BYTES)
    )
    lookup_keys = F.posexplode(F.array(*map(build_lookup_key, rules))).alias(
        "rule_no", "key"
    )
    lookups = with_id.select(
        "_permit", F.spark_partition_id().alias("_split"), lookup_keys
    ).where("key IS NOT NULL")
    # A permit's matches come from different tasks, so repartition before aggregating to avoid a sort in the join stage.
    # Duplicate permits are grouped per input partition so that a heavily duplicated row does not skew one task.
    matches = (
        skew_join(lookups, index, ["key"])
        .selectExpr("_permit", "_split", "rule_no", "codes[rule_no] AS code")
        .where("code IS NOT NULL")
        .repartition("_permit", "_split")
        .groupBy("_permit", "_split")
        .agg(*map(select_first_match, targets))
        .drop("_split")
    )
    updates = {name: F.coalesce(name, f"_{name}") for name in targets}
    return update_from(with_id, matches, ["_permit"], updates).drop("_permit")


def permit_number_match(permits: DataFrame, registry: DataFrame) -> DataFrame:
    """Suggest works codes for unmatched permits by project code and planning permit number.

    Works in the same project often share a number, so suggestions need manual review and are never persisted.
    """
    unmatched_permits = permits.where("sub_prj_code_force IS NULL").selectExpr(
        "builders_license",
        "prj_land_planning_permit",
        "coalesce(prj_code_auto, prj_code_force) AS project_code",
    )
    candidates = registry.where("works_code IS NOT NULL").selectExpr(
        "project_code", "planning_permit AS prj_land_planning_permit", "works_code"
    )
    matches = unmatched_permits.dropna(
        subset=["project_code", "prj_land_planning_permit"]
    )
    permit_number = F.col("prj_land_planning_permit")
    for rule, key in {
        "exact": permit_number,
        "digits": digit_match_key(permit_number),
    }.items():
        min_codes = candidates.groupBy("project_code", key.alias("key")).agg(
            F.min("works_code").alias(rule)
        )
        matches = skew_join(
            matches.withColumn("key", key), min_codes, ["project_code", "key"], "left"
        )
    return matches.where("coalesce(exact, digits) IS NOT NULL").selectExpr(
        *unmatched_permits.columns,
        "coalesce(exact, digits) AS works_code",
        "if(exact IS NULL, 'digits', 'exact') AS match_rule",
    )


def fuzzy_works_match(
    permits: DataFrame, registry: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Fuzzy-match permit names that have no exact match against the works names in the registry."""
    registry_works = materialize(
        registry.where("works_code IS NOT NULL")
        .groupBy(name_match_key("works_name").alias("registry_name"))
        .agg(F.expr("min(works_code) AS works_code"))
        .where(F.length("registry_name") > SHORT_WORKS_NAME_LENGTH)
    )
    registry_names = registry_works.select("registry_name")
    permit_names = (
        permits.select(name_match_key("sub_prj_name").alias("permit_name"))
        .where(F.length("permit_name") > SHORT_WORKS_NAME_LENGTH)
        .distinct()
        .join(registry_names.toDF("permit_name"), "permit_name", "left_anti")
    )
    pairs = skew_join(
        find_similar_texts(permit_names, registry_names, threshold),
        registry_works,
        ["registry_name"],
    )
    return pairs.select("permit_name", "registry_name", "works_code", "similarity")
