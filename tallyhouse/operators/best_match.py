"""Exact top-1 record matching under a weighted similarity score, using branch and bound.

A query (``question``) can match any reference record (``entry``) that shares a blocking key with it, and one block may
hold a third of all entries. Small blocks are scored exhaustively. Large blocks get an inverted index with one posting
list per term. With a query's posting lists in a block ordered from shortest to longest, an entry that is absent from
the earlier lists can share only the remaining terms, which gives an upper bound (``ceiling``) on its score. Lists are
scanned cheapest first and pruned when their bound is below the current best score (see Turtle and Flood, "Query
evaluation: strategies and optimizations", 1995, and Xiao, Wang, Lin and Shang, "Top-k set similarity joins", 2009).

A query with a good match therefore needs only a few comparisons, regardless of block size. Many comparisons are needed
only when a query is about equally dissimilar to every entry in a block. Those pairs are filtered in the task that
generates them, mostly by bitmap alone (see Sandes, Teodoro and Melo, "Bitmap filter", 2017), so shuffle and storage
volumes scale with the number of queries and entries in the scanned lists rather than with their product.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.binding import once
from tallyhouse.functions.text import composite_key
from tallyhouse.operators.joins import many_to_many_join, skew_join
from tallyhouse.scratch import materialize, materialize_and_count

# Blocks with at most this many entries are cheaper to score exhaustively than to index.
SMALL_BLOCK_SIZE = 16

# A query's comparison budget starts at SMALL_BLOCK_SIZE and grows by this factor each round.
_BUDGET_GROWTH = 8

# Scores are fixed-point integers so they compare exactly with upper bounds. Weights are rounded to a multiple of
# 1 / _WEIGHT_STEPS, and _UNITS_PER_STEP adds precision for integer division.
_WEIGHT_STEPS = 1 << 20
_UNITS_PER_STEP = 1 << 16

_LOTS = 1 << 52

# Blocks are identified by two independent hashes of the blocking key (96 bits in total), much smaller than the key.
_BLOCK_COLUMNS = ["block_no", "key", "check"]

# ``rivals`` holds the entry count of each of a query's blocks, or null for an empty block.
_QUERY_COLUMNS = ["question", "clues", "rivals"]


@dataclass(frozen=True)
class BlockingFeature:
    """Exact match on a set of non-null attributes, scored as 1 / the number of matching entries."""

    clues: Sequence[str]
    split: ClassVar[None] = None
    doubt: ClassVar[int] = 0

    def key(self, attributes: Column) -> Column:
        return composite_key([attributes[name] for name in self.clues])

    def terms(self, attributes: Column) -> Column:
        return _as_set(self.key(attributes))


@dataclass(frozen=True)
class JaccardFeature:
    """Jaccard similarity of the terms in one attribute, or zero if there are no terms."""

    clue: str
    split: Callable[[Column], Column] | None = None
    """Tokenizer that returns distinct terms. By default the whole string is one term, so the feature tests equality."""
    doubt: int = 0
    """Smoothing constant added to the denominator, since short strings can match by chance."""

    @property
    def clues(self) -> Sequence[str]:
        return [self.clue]

    def terms(self, attributes: Column) -> Column:
        return F.coalesce(
            (self.split or _as_set)(attributes[self.clue].cast("string")), F.array()
        )


@dataclass(frozen=True)
class MatchResult:
    """Result of a best-match search."""

    best: DataFrame
    """The best ``answer`` and its score (``merit``) for each distinct ``clues`` that shares a block with an entry."""
    comparisons: int
    """An upper bound on the number of pairs that were scored."""


class MatchSpace:
    """Queries and entries to match, each with an attribute struct (``clues``). Entries also carry an ``answer``.

    Rows are deduplicated, and entries with a null answer are dropped. Terms are much larger than their source
    attributes, so they are recomputed after each join instead of being stored and shuffled.
    """

    def __init__(
        self,
        queries: DataFrame,
        entries: DataFrame,
        features: Mapping[str, BlockingFeature | JaccardFeature],
    ):
        self._features = dict(
            sorted(
                features.items(), key=lambda item: isinstance(item[1], JaccardFeature)
            )
        )
        self._blocks = [
            feature
            for feature in self._features.values()
            if isinstance(feature, BlockingFeature)
        ]
        self._doubts = [feature.doubt for feature in self._features.values()]
        self._splits = {
            i: feature
            for i, feature in enumerate(self._features.values())
            if feature.split
        }
        # Every other block is nested in an outer block, so the outer blocks cover all candidates.
        key_sets = [set(block.clues) for block in self._blocks]
        self._outer = {
            i: keys
            for i, keys in enumerate(key_sets)
            if not any(other < keys for other in key_sets)
        }
        # Assign entry IDs in answer order so they can be used as tie-breakers.
        valid_entries = (
            entries.where("answer IS NOT NULL").select("answer", "clues").distinct()
        )
        self._entries = _with_unique_id(
            valid_entries.orderBy("answer", "clues"), "entry"
        )
        self._questions = materialize(
            self._with_rivals(
                _with_unique_id(queries.select("clues").distinct(), "question")
            )
        )

    def all_pairs(self) -> DataFrame:
        """Return ``clues``, ``answer`` and features for every pair that shares a block. Quadratic in block size."""
        query_blocks = self._branches(self._questions, self._outer).select(
            "question", *_BLOCK_COLUMNS
        )
        entry_blocks = materialize(
            self._in_blocks(self._entries, self._outer).select("entry", *_BLOCK_COLUMNS)
        )
        pairs = (
            many_to_many_join(materialize(query_blocks), entry_blocks, _BLOCK_COLUMNS)
            .select("question", "entry")
            .distinct()
        )
        return self._described(
            _join_pair_attributes(pairs, self._questions, self._entries)
        )

    def examples(
        self, labelled_queries: DataFrame, samples_per_block: int
    ) -> DataFrame:
        """Build training pairs (features, ``hit`` and ``weight``) from queries with ``clues`` and a known ``label``.

        All positive pairs that share a block are included. In blocks with more than ``samples_per_block`` entries,
        negatives are downsampled to about that many and weighted by their inverse sampling probability.
        """
        labels = skew_join(
            labelled_queries.groupBy("clues", "label").count(),
            self._questions.drop("question"),
            ["clues"],
        )
        labels = _with_unique_id(labels, "question")
        block_indices = range(len(self._blocks))
        query_blocks = materialize(
            self._branches(labels, block_indices).select(
                "question", *_BLOCK_COLUMNS, "size"
            )
        )
        # An entry has the same sampling hash in every block, so a pair's smallest block sets its sampling probability.
        sample_hash = F.pmod(F.xxhash64("answer", "clues"), F.lit(_LOTS))
        entry_blocks = self._in_blocks(
            self._entries.withColumn("lot", sample_hash), block_indices
        ).select(*_BLOCK_COLUMNS, "entry", "lot")
        sampled = skew_join(
            _disable_broadcast(entry_blocks),
            query_blocks.drop("question").distinct(),
            _BLOCK_COLUMNS,
        )
        sampled = materialize(
            sampled.where(f"lot / {_LOTS} * size < {samples_per_block}").select(
                *_BLOCK_COLUMNS, "entry"
            )
        )
        positives = skew_join(
            labels, self._entries.selectExpr("answer AS label", "entry"), ["label"]
        )
        pairs = (
            skew_join(query_blocks, sampled, _BLOCK_COLUMNS)
            .select("question", "entry")
            .union(positives.select("question", "entry"))
        )
        min_block_size = 1 / F.array_max(
            F.array(*list(self._features)[: len(self._blocks)])
        )
        is_match = F.col("answer") == F.col("label")
        weight = F.col("count") * F.when(is_match, 1).otherwise(
            F.greatest(min_block_size / samples_per_block, F.lit(1))
        )
        pair_features = self._described(
            _join_pair_attributes(pairs.distinct(), labels, self._entries),
            "label",
            "count",
        )
        return pair_features.select(
            *self._features, is_match.alias("hit"), weight.alias("weight")
        )

    def search(
        self, weights: Mapping[str, float], small_block: int = SMALL_BLOCK_SIZE
    ) -> MatchResult:
        """Find the entry with the highest weighted feature sum for each query, breaking ties by smallest answer.

        Weights must be non-negative for the upper bounds to hold. ``small_block`` affects only performance.
        """
        if min(weights.values()) < 0:
            raise ValueError("more agreement must never lower a score")
        scaled_weights = [
            round(weights[name] * _WEIGHT_STEPS) * _UNITS_PER_STEP
            for name in self._features
        ]
        query_blocks = self._branches(self._questions, self._outer)
        is_small = F.col("size").between(2, small_block)
        entry_blocks = self._in_blocks(self._entries, self._outer).select(
            "entry", *_BLOCK_COLUMNS
        )
        pairs = skew_join(
            query_blocks.where(is_small),
            _disable_broadcast(entry_blocks),
            _BLOCK_COLUMNS,
        ).select("question", "entry")
        # Any number of entries can tie by matching only the blocking key, so use the first entry as the baseline.
        seed_pairs = query_blocks.where(~is_small).selectExpr(
            "question", "firsts[block_no] AS entry"
        )
        pairs, comparisons = materialize_and_count(pairs.union(seed_pairs).distinct())
        best = _select_best_matches(
            self._scored(
                _join_pair_attributes(pairs, self._questions, self._entries),
                scaled_weights,
            )
        )
        best, num_unresolved = materialize_and_count(
            self._with_is_open(best, scaled_weights, small_block), "is_open"
        )
        matches = best.where("NOT is_open").drop("is_open")
        if num_unresolved:
            remaining_matches, cost = self._search_lists(
                best.where("is_open").drop("is_open"), scaled_weights, small_block
            )
            matches = matches.unionByName(remaining_matches)
            comparisons = comparisons + cost
        matches = skew_join(matches, self._entries.select("entry", "answer"), ["entry"])
        score = (F.col("merit") / (_WEIGHT_STEPS * _UNITS_PER_STEP)).alias("merit")
        return MatchResult(matches.select("clues", "answer", score), comparisons)

    def _search_lists(
        self, best: DataFrame, scaled_weights: list[int], small_block: int
    ) -> tuple[DataFrame, int]:
        """Search the posting lists of large blocks and return the updated best matches and the comparison count."""
        large_blocks = self._branches(best.select(*_QUERY_COLUMNS), self._outer).where(
            F.col("size") > small_block
        )
        entry_blocks = self._in_blocks(self._entries.drop("answer"), self._outer)
        entry_blocks = materialize(
            skew_join(
                entry_blocks,
                materialize(large_blocks.select(*_BLOCK_COLUMNS).distinct()),
                _BLOCK_COLUMNS,
                "left_semi",
            )
        )
        entries = materialize(
            self._with_bits(entry_blocks.select("entry", "clues").distinct(), "their")
        )
        index = self._in_lists(
            entry_blocks.withColumn("terms", once(self._terms("clues"))), scaled_weights
        )
        index = materialize(index.select("list", "entry", "n_terms"))
        posting_lists = _prune_candidate_lists(
            self._lists(large_blocks, index, scaled_weights, small_block), best
        )
        comparisons = 0

        def update_best_matches(best: DataFrame, scored: DataFrame) -> DataFrame:
            return materialize(
                _select_best_matches(best.union(scored.select(*best.columns)))
            )

        # Entries that share only the longest posting lists can also tie, so score each list's first entry up front.
        for predicate in ("is_shortest", "NOT is_shortest"):
            seed_pairs = posting_lists.where(predicate).selectExpr(
                "question", "first AS entry"
            )
            seed_pairs, cost = materialize_and_count(seed_pairs.distinct())
            if cost:
                best = update_best_matches(
                    best,
                    self._scored(
                        _join_pair_attributes(
                            seed_pairs, best.select(*_QUERY_COLUMNS), entries
                        ),
                        scaled_weights,
                    ),
                )
                posting_lists = _prune_candidate_lists(
                    posting_lists.where(f"size > 1 OR NOT ({predicate})"), best
                )
                comparisons = comparisons + cost
        while round_costs := posting_lists.groupBy("turn").agg(F.sum("size")).collect():
            current_round, cost = min(round_costs)
            active_lists = posting_lists.where(F.col("turn") == current_round).select(
                "question", "list"
            )
            postings = skew_join(
                index.select("list", "entry"),
                active_lists.select("list").distinct(),
                ["list"],
                "left_semi",
            )
            queries = self._with_bits(
                best.selectExpr(*_QUERY_COLUMNS, "(-merit AS loss, entry) AS to_beat"),
                "our",
            )
            join_inputs = materialize(
                active_lists.join(queries, "question")
            ), materialize(postings.join(_rename_entry_attributes(entries), "entry"))
            best = update_best_matches(
                best,
                self._better(
                    many_to_many_join(*join_inputs, ["list"], cost), scaled_weights
                ),
            )
            posting_lists = _prune_candidate_lists(
                posting_lists.where(F.col("turn") > current_round), best
            )
            comparisons = comparisons + cost
        return best, comparisons

    def _terms(self, attributes_col: str) -> Column:
        """Extract one array of terms per feature from an attribute struct."""
        return F.array(
            *(
                feature.terms(F.col(attributes_col))
                for feature in self._features.values()
            )
        )

    def _in_blocks(self, df: DataFrame, block_indices: Iterable[int]) -> DataFrame:
        """Explode rows with ``clues`` into one row per non-null blocking key, for the given blocking features."""
        keys = (
            F.struct(
                F.lit(i).alias("block_no"), self._blocks[i].key(df.clues).alias("key")
            )
            for i in block_indices
        )
        keyed = df.select("*", F.inline(F.array(*keys))).where("key IS NOT NULL")
        return keyed.withColumns({"key": F.xxhash64("key"), "check": F.hash("key")})

    def _with_rivals(self, queries: DataFrame) -> DataFrame:
        """Add block sizes (``rivals``) and outer blocks' first entries (``firsts``); drop queries with no candidates."""
        block_indices = range(len(self._blocks))
        block_stats = self._in_blocks(self._entries, block_indices).groupBy(
            *_BLOCK_COLUMNS
        )
        first_entry = F.min(
            F.when(F.col("block_no").isin(*self._outer), F.col("entry"))
        )
        block_stats = block_stats.agg(
            F.expr("count(*) AS rivals"), first_entry.alias("firsts")
        )
        query_blocks = skew_join(
            self._in_blocks(queries, block_indices).drop("clues"),
            _disable_broadcast(block_stats),
            _BLOCK_COLUMNS,
        )
        aggregates = (
            F.array(
                *(
                    F.expr(f"max({name}) FILTER (WHERE block_no = {i})")
                    for i in block_indices
                )
            ).alias(name)
            for name in ("rivals", "firsts")
        )
        return queries.join(
            query_blocks.repartition("question").groupBy("question").agg(*aggregates),
            "question",
        )

    def _branches(self, queries: DataFrame, block_indices: Iterable[int]) -> DataFrame:
        """Explode queries into one row per non-empty block of the given blocking features, with its ``size``."""
        return (
            self._in_blocks(queries, block_indices)
            .withColumn("size", F.expr("rivals[block_no]"))
            .where("size > 0")
        )

    def _at_best(self, scaled_weights: list[int]) -> list[Column]:
        """Return each feature's maximum score, reached by an entry with exactly the row's ``terms``."""
        return [
            F.expr(
                f"{_feature_weight_sql(i, scaled_weights)} * size(terms[{i}]) div greatest(size(terms[{i}]) + {smoothing}, 1)"
            )
            for i, smoothing in enumerate(self._doubts)
        ]

    def _may_count(self, small_block: int) -> list[Column]:
        """Check whether each feature can add to the score of an entry outside the query's small outer blocks."""

        def can_contribute(i: int, feature: BlockingFeature | JaccardFeature) -> Column:
            enclosing_blocks = [
                block_idx
                for block_idx, keys in self._outer.items()
                if keys <= set(feature.clues)
            ]
            conditions = [
                f"rivals[{block_idx}] > {small_block}"
                for block_idx in enclosing_blocks
                if not feature.split
            ]
            conditions.append(
                f"rivals[{i}] > 0" if isinstance(feature, BlockingFeature) else "true"
            )
            return F.expr(f"({' AND '.join(conditions)}) IS TRUE")

        return [
            can_contribute(i, feature)
            for i, feature in enumerate(self._features.values())
        ]

    def _with_is_open(
        self, best: DataFrame, scaled_weights: list[int], small_block: int
    ) -> DataFrame:
        """Flag queries whose large blocks could contain an entry that ties or beats their ``best`` match."""
        contributions = zip(self._may_count(small_block), self._at_best(scaled_weights))
        upper_bound = reduce(
            add,
            (
                F.when(can_contribute, max_score).otherwise(0)
                for can_contribute, max_score in contributions
            ),
        )
        has_large_block = F.array_max("rivals") > small_block
        best = best.withColumn(
            "terms", once(F.when(has_large_block, self._terms("clues")))
        )
        return best.withColumn(
            "is_open", has_large_block & (upper_bound >= F.col("merit"))
        ).drop("terms")

    def _is_settled(self, feature_idx: int) -> Column:
        """Check whether a feature depends only on the blocking key and is therefore constant within the row's block."""
        attributes = set(list(self._features.values())[feature_idx].clues)
        return F.col("block_no").isin(
            [
                i
                for i, block in enumerate(self._blocks)
                if attributes <= set(block.clues)
            ]
        )

    def _in_lists(self, df: DataFrame, scaled_weights: list[int]) -> DataFrame:
        """Explode ``terms`` into one row per posting ``list``, skipping features that cannot rank the block's entries."""
        discriminating_terms = [
            F.when(
                ~self._is_settled(i),
                F.struct(F.lit(i).alias("feature_no"), F.col("terms")[i].alias("own")),
            )
            for i in range(len(scaled_weights))
        ]
        return (
            df.select("*", F.inline(F.array(*discriminating_terms)))
            .where(F.lit(scaled_weights)[F.col("feature_no")] > 0)
            .selectExpr(
                "* EXCEPT (terms, own)", "size(own) AS n_terms", "explode(own) AS term"
            )
            .withColumn("list", F.xxhash64(*_BLOCK_COLUMNS, "feature_no", "term"))
        )

    def _lists(
        self,
        large_blocks: DataFrame,
        index: DataFrame,
        scaled_weights: list[int],
        small_block: int,
    ) -> DataFrame:
        """Compute ``size``, ``first`` entry, upper bound (``ceiling``) and scan round (``turn``) per query and list."""
        effective_weights = F.array(
            *(
                F.expr(_feature_weight_sql(i, scaled_weights))
                for i in range(len(scaled_weights))
            )
        )
        constant_scores = (
            F.when(self._is_settled(i), max_score).otherwise(0)
            for i, max_score in enumerate(self._at_best(scaled_weights))
        )
        query_blocks = large_blocks.withColumn("terms", once(self._terms("clues")))
        query_blocks = query_blocks.withColumns(
            {"settled": reduce(add, constant_scores), "worth": effective_weights}
        )
        query_terms = self._in_lists(query_blocks, scaled_weights).where(
            F.array(*self._may_count(small_block))[F.col("feature_no")]
        )
        smoothing = F.lit(self._doubts)[F.col("feature_no")].alias("doubt")
        feature_weight = F.expr("worth[feature_no] AS worth")
        query_terms = query_terms.select(
            "question",
            "block_no",
            "feature_no",
            "list",
            "settled",
            "n_terms",
            smoothing,
            feature_weight,
        )
        aggregates = map(
            F.expr,
            ["count(*) AS size", "min(entry) AS first", "min(n_terms) AS fewest_terms"],
        )
        posting_lists = skew_join(
            _disable_broadcast(query_terms),
            index.groupBy("list").agg(*aggregates),
            ["list"],
        ).repartition("question")

        def longest_first_window(*keys: str) -> WindowSpec:
            return Window.partitionBy("question", *keys).orderBy(F.desc("size"), "list")

        def upper_bound_sql(overlap: str) -> str:
            """Build SQL for a feature's maximum score at this overlap, given entries have at least ``fewest`` terms."""
            return f"worth * {overlap} div (n_terms + greatest(fewest - {overlap}, 0) + doubt)"

        feature_window = longest_first_window("block_no", "feature_no")
        full_feature_window = feature_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cost_window = Window.partitionBy("question").orderBy("size", F.desc("list"))
        return (
            posting_lists.withColumn("shared", F.row_number().over(feature_window))
            .withColumn("fewest", F.min("fewest_terms").over(full_feature_window))
            .withColumn(
                "gain",
                F.expr(
                    f"{upper_bound_sql('shared')} - {upper_bound_sql('(shared - 1)')}"
                ),
            )
            .withColumn(
                "ceiling",
                F.col("settled") + F.sum("gain").over(longest_first_window("block_no")),
            )
            .withColumn("spent", F.sum("size").over(cost_window))
            .withColumn(
                "turn",
                F.expr(
                    f"ceil(log({_BUDGET_GROWTH}, greatest(spent / {SMALL_BLOCK_SIZE}, 1)))"
                ),
            )
            .selectExpr(
                "question",
                "list",
                "size",
                "first",
                "ceiling",
                "turn",
                "spent = size AS is_shortest",
            )
        )

    def _with_bits(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add a term count and a 64-bit bitmap for each tokenized feature. Each term hashes to one bit."""
        bitmap = F.expr(
            "aggregate(terms, 0L, (bits, term) -> bits | shiftleft(1L, pmod(hash(term), 64)))"
        )
        for i, feature in self._splits.items():
            df = df.withColumn("terms", once(feature.terms(F.col("clues"))))
            df = df.withColumns(
                {f"{prefix}_size_{i}": F.size("terms"), f"{prefix}_bits_{i}": bitmap}
            ).drop("terms")
        return df

    def _with_fractions(
        self, pairs: DataFrame, overlap_sql: str, total_terms_sql: str
    ) -> DataFrame:
        """Add each feature's numerator (``shared_<n>``) and denominator (``of_<n>``).

        For tokenized features, ``overlap_sql`` and ``total_terms_sql`` are templates for the intersection size and
        the sum of both sides' term counts, with ``{0}`` as the feature index.
        """
        numerators, denominators = {}, {}
        for i, feature in enumerate(self._features.values()):
            if feature.split:
                intersection_size = overlap_sql.format(i)
                union_size = f"{total_terms_sql.format(i)} - shared_{i}"
            else:
                all_equal = " AND ".join(
                    f"string(clues.`{attribute}`) = string(theirs.`{attribute}`)"
                    for attribute in feature.clues
                )
                intersection_size = f"if({all_equal}, 1, 0)"
                union_size = "1"
            numerators[f"shared_{i}"] = F.expr(intersection_size)
            denominators[f"of_{i}"] = F.expr(
                f"greatest({union_size} + {feature.doubt}, 1) * coalesce(get(rivals, {i}), 1)"
            )
        return pairs.withColumns(numerators).withColumns(denominators)

    def _compared(self, pairs: DataFrame) -> DataFrame:
        """Add the exact numerator and denominator of every feature to each pair."""
        for i, feature in self._splits.items():
            query_terms = feature.terms(F.col("clues"))
            entry_terms = feature.terms(F.col("theirs"))
            pairs = pairs.withColumn(
                f"terms_{i}",
                once(F.struct(query_terms.alias("ours"), entry_terms.alias("theirs"))),
            )
        overlap_sql = "size(array_intersect(terms_{0}.ours, terms_{0}.theirs))"
        return self._with_fractions(
            pairs, overlap_sql, "size(terms_{0}.ours) + size(terms_{0}.theirs)"
        )

    def _shares_a_block(self) -> Column:
        return F.expr(" OR ".join(f"shared_{i} = 1" for i in self._outer))

    def _described(self, pairs: DataFrame, *extra_cols: str) -> DataFrame:
        features = (
            f"shared_{i} / of_{i} AS `{name}`" for i, name in enumerate(self._features)
        )
        return (
            self._compared(pairs)
            .where(self._shares_a_block())
            .selectExpr("clues", "answer", *extra_cols, *features)
        )

    def _scored(self, pairs: DataFrame, scaled_weights: list[int]) -> DataFrame:
        return (
            self._compared(pairs)
            .where(self._shares_a_block())
            .withColumn("merit", _match_score(scaled_weights))
        )

    def _better(self, pairs: DataFrame, scaled_weights: list[int]) -> DataFrame:
        """Return scored pairs that outrank ``to_beat``, tokenizing only those that pass the bitmap filter."""
        # A bit set on only one side implies at least one term that is missing from the other side.
        max_overlap_sql = (
            "least(our_size_{0} - bit_count(our_bits_{0} & ~their_bits_{0}),"
            " their_size_{0} - bit_count(their_bits_{0} & ~our_bits_{0}))"
        )
        bounded = self._with_fractions(
            pairs, max_overlap_sql, "our_size_{0} + their_size_{0}"
        )
        is_better = "(-merit AS loss, entry) < to_beat"
        candidates = bounded.withColumn("merit", _match_score(scaled_weights)).where(
            is_better
        )
        return self._scored(
            candidates.select(*_QUERY_COLUMNS, "entry", "theirs", "to_beat"),
            scaled_weights,
        ).where(is_better)


def _as_set(value: Column) -> Column:
    return F.when(value.isNull(), F.array()).otherwise(F.array(value))


def _with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def _disable_broadcast(exploded: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark's size estimate ignores the explode, so it would broadcast far too many rows."""
    return exploded.hint("merge")


def _rename_entry_attributes(entries: DataFrame) -> DataFrame:
    return entries.withColumnRenamed("clues", "theirs")


def _join_pair_attributes(
    pairs: DataFrame, queries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join all query and entry columns onto ID pairs, renaming the entry's ``clues`` to ``theirs``."""
    return skew_join(pairs, _rename_entry_attributes(entries), ["entry"]).join(
        queries, "question"
    )


def _feature_weight_sql(feature_idx: int, scaled_weights: list[int]) -> str:
    return (
        f"({scaled_weights[feature_idx]}L div coalesce(get(rivals, {feature_idx}), 1))"
    )


def _match_score(scaled_weights: list[int]) -> Column:
    return F.expr(
        " + ".join(
            [
                "0L",
                *(
                    f"{weight}L * shared_{i} div of_{i}"
                    for i, weight in enumerate(scaled_weights)
                    if weight
                ),
            ]
        )
    )


def _prune_candidate_lists(posting_lists: DataFrame, best: DataFrame) -> DataFrame:
    """Keep the posting lists that could beat their query's ``best`` score or tie it with a lower entry ID."""
    candidates = posting_lists.join(best, "question").where(
        "(-ceiling, first) < (-merit, entry)"
    )
    return materialize(candidates.select(*posting_lists.columns))


def _select_best_matches(scored: DataFrame) -> DataFrame:
    best = scored.groupBy(*_QUERY_COLUMNS).agg(
        F.expr("min((-merit AS loss, entry)) AS winner")
    )
    return best.selectExpr(*_QUERY_COLUMNS, "-winner.loss AS merit", "winner.entry")
