"""Classify URLs with rules, falling back to gradient-boosted trees on lexical features when no rule matches.

Both training and inference use only column expressions, aggregations and joins.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import once
from tallyhouse.llm.boosting import BoostingSettings, Node, fit_trees, probability
from tallyhouse.llm.frames import (
    Stored,
    join_lookup,
    store,
    unique_column_name,
    with_struct_fields,
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Target-encoded affixes: three suffixes and the first path directory. Each maps to its URL component and regex.
_AFFIXES = {
    "top_level": ("host", r"(?:^|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
    "section": ("path", r"\A/([^/]*+)/"),
}

# Pseudo-count used to smooth each affix's block rate towards the global block rate.
_PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier trained by ``fit_url_model``."""

    trees: Sequence[Node]
    affixes: Stored
    """Lookup table from each hashed ``affix`` to the smoothed block rate (``share``) of its labelled URLs."""
    blocked_share: float
    """Smoothed block rate across all labelled URLs, used as the default for unknown affixes."""


def apply_url_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path extends
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties in rule length
    go to the first rule. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = urls.withColumns(
        {"host": F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )
    match_exprs = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_exprs.append(F.when(is_match, result))
    return with_struct_fields(parsed_df, F.coalesce(*match_exprs))


def fit_url_model(
    labelled_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> UrlModel:
    """Train a model that predicts ``blocked`` from ``url``. Rows with a null label are ignored.

    The input is not deduplicated, so each duplicate row counts as a separate example.
    """
    train_df = apply_url_rules(
        labelled_df.select("url", "blocked").where("blocked IS NOT NULL"), []
    )
    (prior_rate,) = train_df.selectExpr(
        "(count_if(blocked) + 1) / (count(*) + 2)"
    ).first()
    smoothed_rate = (F.count_if("blocked") + _PRIOR_EXAMPLES * prior_rate) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    affix_stats = store(
        train_df.select(
            F.explode(F.array(*map(_affix_hash, _AFFIXES))).alias("affix"), "blocked"
        )
        .groupBy("affix")
        .agg(F.count("*").alias("seen"), smoothed_rate.alias("share"))
        # Drop rare affixes to limit target leakage: their block rate mostly reflects each example's own label.
        .where(F.col("seen") >= _PRIOR_EXAMPLES)
    )
    features_df = _with_features(train_df, affix_stats, prior_rate, "features").select(
        "features.*", "blocked"
    )
    return UrlModel(
        fit_trees(features_df, features_df.columns[:-1], "blocked", settings),
        affix_stats,
        prior_rate,
    )


def classify_urls(
    urls: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_url_rules`` and add the model's ``block_chance``, which sets the verdict if no rule matches.

    Null URLs are scored as empty strings, and identical URLs get identical verdicts. A probability equal to
    ``threshold`` is allowed, so a model trained on no examples blocks nothing. URLs are never truncated,
    existing columns with the output names are overwritten, and empty input produces empty output.
    """
    features_col = unique_column_name(urls, "features")
    features_df = _with_features(
        apply_url_rules(urls, rules), model.affixes, model.blocked_share, features_col
    )
    scored_df = features_df.withColumn(
        "block_chance", probability(model.trees, F.col(features_col))
    ).drop(features_col)
    prediction = F.when(F.col("block_chance") > threshold, "block").otherwise("allow")
    return scored_df.withColumn("verdict", F.coalesce("verdict", prediction))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the characters in ``text``, in bits, or zero for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - frequency * F.log(frequency) / math.log(2)

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _lexical_features() -> dict[str, Column]:
    """Build features from ``url``, ``host`` and ``path``, scaled because the trees split on integers."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def percent_digits(text: Column) -> Column:
        return 100 * count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digits": percent_digits(url),
        "host_digits": percent_digits(host),
        "url_entropy": 32 * entropy(url),
        "host_entropy": 32 * entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": F.length(query),
    }


def _affix_hash(kind: str) -> Column:
    component, pattern = _AFFIXES[kind]
    return F.xxhash64(F.lit(kind), F.regexp_extract(component, pattern, 1))


def _with_features(
    df: DataFrame, affix_stats: Stored, prior_rate: float, output_col: str
) -> DataFrame:
    """Add all lexical and affix features to ``df`` as a struct column named ``output_col``."""
    features, temp_cols = _lexical_features(), []
    for kind in _AFFIXES:
        key_col = unique_column_name(df, f"{kind}_key")
        rate_col = unique_column_name(df, f"{kind}_share")
        lookup = affix_stats.select(f"affix AS {key_col}", f"share AS {rate_col}")
        df = join_lookup(
            df.withColumn(key_col, _affix_hash(kind)), lookup, [key_col], "left"
        )
        features[f"{kind}_blocked"] = 100 * F.coalesce(rate_col, F.lit(prior_rate))
        temp_cols += [key_col, rate_col]
    feature_struct = F.struct(
        *(value.cast("int").alias(name) for name, value in features.items())
    )
    return df.withColumn(output_col, once(feature_struct)).drop(*temp_cols)
