"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Similar sets must share one of their rarest shingles, so only those prefixes are joined. Length,
positional and suffix filters prune the candidate pairs, and each remaining pair is verified once.

Identical sets are collapsed into one equivalence class before the join, so exact duplicates are
never paired. Grouping first compares each set with the pivot of each of its prefix shingles, then
joins only sets still in different components. A large group of near duplicates therefore costs
about one pair per member.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer
words than the shingle width is a single shingle. A null or blank text has no shingles and matches
nothing. Texts are never truncated, and the threshold is inclusive. Each row is a separate document
regardless of its id, other columns are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    chunk_slices,
)
from tallymart.llm.components import connected_components
from tallymart.llm.expressions import row_key, unique_column_name
from tallymart.llm.shingles import build_shingle_sets, prefix_lengths
from tallymart.llm.workspace import Workspace
from tallymart.operators.joins import lookup, salted_join
from tallymart.operators.sizing import can_broadcast
from tallymart.session import materialize

_POSTINGS_SCHEMA = (
    "shingle long, node long, size long, rest long, parity_0 long, parity_1 long"
)
_POSTING_FIELDS = ("node", "size", "rest", "parity_0", "parity_1")
_TILE_POSTINGS = 256


class SimilarityJoin(NamedTuple):
    """`members` has (id, n_shingles, class_id); `links` has (left_id, right_id, similarity)."""

    members: DataFrame
    links: DataFrame


def _prefix_postings(batches: Iterator[pa.RecordBatch], threshold: Fraction):
    """Yield batches of postings, with one row per stored prefix shingle.

    `rest` is the length of the set's suffix starting at that shingle. The suffix is also hashed
    into 128 buckets, and the parity bitmaps mark the buckets with an odd number of shingles.
    """
    for batch in batches:
        for chunk in chunk_slices(batch["shingles"].offsets.to_numpy()):
            sets = batch[chunk]
            shingles = sets["shingles"].flatten().to_numpy()
            sizes = sets["size"].to_numpy()
            offsets = counts_to_offsets(sets["shingles"].value_lengths().to_numpy())
            counts = prefix_lengths(sizes, threshold) - (sizes - np.diff(offsets))
            positions = concat_ranges(offsets[:-1], counts)
            row_indices = offsets_to_parent_indices(counts_to_offsets(counts))
            postings = {
                "shingle": shingles[positions],
                "node": sets["node"].take(row_indices),
                "size": sizes[row_indices],
                "rest": offsets[row_indices + 1] - positions,
            }
            for half in (0, 1):
                bits = (shingles >> 6 & 1 ^ half) << (shingles & 63)
                prefix_xor = np.bitwise_xor.accumulate(np.append(0, bits))
                postings[f"parity_{half}"] = (
                    prefix_xor[offsets[row_indices + 1]] ^ prefix_xor[positions]
                )
            yield pa.record_batch(postings)


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold, given the overlap of two sets and the sum of their sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _candidate_filter(threshold: Fraction) -> Column:
    """Build the filter on postings `a` and `b`. Similar sets pass at their first common shingle."""
    a, b = F.col("a"), F.col("b")
    # Each bucket with mismatched parity holds at least one shingle found in only one suffix.
    min_differences = sum(
        F.bit_count(a[name].bitwiseXOR(b[name])) for name in ("parity_0", "parity_1")
    )
    length_bound = F.least(a["size"], b["size"])
    position_bound = F.least(a["rest"], b["rest"])
    suffix_bound = F.shiftright(a["rest"] + b["rest"] - min_differences, 1)
    return _meets_threshold(
        F.least(length_bound, position_bound, suffix_bound),
        a["size"] + b["size"],
        threshold,
    )


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    endpoints = F.least("a.node", "b.node").alias("left"), F.greatest(
        "a.node", "b.node"
    ).alias("right")
    return matches.select(*endpoints).where("left < right").distinct()


class _SimilarityIndex:
    """The stored shingle sets, equivalence classes and prefix postings of one corpus."""

    def __init__(
        self,
        docs: DataFrame,
        ids: str,
        text_column: str,
        width: int,
        threshold: float,
        workspace: Workspace,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be in (0, 1]"
            )
        self._work = workspace
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        rows = docs.select(ids, row_key(ids, text_column), text_column).toDF(
            "id", "key", "text"
        )
        self.sets = build_shingle_sets(rows, width, self._threshold, workspace)
        self.classes = workspace.store(
            self.sets.where(F.isnotnull("digest"))
            .groupBy("digest", "size")
            .agg(
                F.min("id").alias("class_id"), F.any_value("shingles").alias("shingles")
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        build_postings = partial(_prefix_postings, threshold=self._threshold)
        self._postings = workspace.store(
            self.classes.select("node", "size", "shingles").mapInArrow(
                build_postings, _POSTINGS_SCHEMA
            )
        )

    def all_links(self) -> DataFrame:
        """Return (left, right, similarity) for every pair of similar classes."""
        labelled_postings = self._postings.withColumn("label", F.col("node"))
        return self._verified(
            self._work.store(self._candidates_across(labelled_postings))
        )

    def components(self) -> DataFrame:
        """Return (digest, class_id, label) per class, with one label per connected component."""
        pivot_pairs = self._work.store(self._candidates_with_pivots())
        pivot_components = connected_components(self._verified(pivot_pairs), self._work)
        cross_pairs = self._candidates_across(
            self._work.store(self._labelled(self._postings, pivot_components))
        )
        unchecked_pairs = self._work.store(
            cross_pairs.join(pivot_pairs, ["left", "right"], "left_anti")
        )
        links = (
            self._verified(unchecked_pairs)
            .select("left", "right")
            .union(pivot_components)
        )
        classes = self.classes.select("node", "digest", "class_id")
        return self._work.store(
            self._labelled(classes, connected_components(links, self._work))
        )

    @staticmethod
    def _labelled(rows: DataFrame, components: DataFrame) -> DataFrame:
        label = F.coalesce("component", "node")
        return (
            rows.join(components, "node", "left")
            .withColumn("label", label)
            .drop("component")
        )

    def _candidates_with_pivots(self) -> DataFrame:
        """Return candidate pairs between each set and the pivots of its prefix shingles.

        A shingle's pivot is the set with the fewest rarer shingles, as it is the likeliest original.
        """
        postings = self._postings.select(
            "shingle", F.struct(*_POSTING_FIELDS).alias("a")
        )
        pivot_order = F.struct(F.col("a.size") - F.col("a.rest"), "a.node")
        pivots = postings.groupBy("shingle").agg(
            F.min_by("a", pivot_order).alias("b"), F.count("*")
        )
        shared_pivots = pivots.toDF("shingle", "b", "n").where("n > 1")
        matches = salted_join(postings, shared_pivots, "shingle", "inner")
        return _distinct_pairs(matches.where(_candidate_filter(self._threshold)))

    def _candidates_across(self, postings: DataFrame) -> DataFrame:
        """Return all pairs with different labels that share a prefix shingle and pass the filters.

        Postings with a shingle's most common label are never joined with each other. Frequent
        shingles are split into tiles to spread the work across tasks.
        """
        label_stats = postings.groupBy("shingle", "label").agg(
            F.count("*").alias("n"), F.min("size").alias("smallest")
        )
        shingle_stats = label_stats.groupBy("shingle").agg(
            F.max(F.struct("n", "label")).alias("main"),
            F.sum("n").alias("total"),
            F.min("smallest").alias("smallest"),
        )
        can_match = _meets_threshold(
            F.col("rest"), F.col("size") + F.col("smallest"), self._threshold
        )
        candidate_postings = self._work.store(
            salted_join(
                postings, shingle_stats.where("total > main.n"), "shingle", "inner"
            ).where(can_match)
        )

        is_main = F.col("label") == F.col("main.label")
        posting = F.struct(*_POSTING_FIELDS, "label", is_main.alias("is_main"))
        n_tile_rows = F.ceil((F.col("total") - F.col("main.n")) / _TILE_POSTINGS)
        n_tile_columns = F.ceil(F.col("total") / _TILE_POSTINGS)

        def hash_to_tile(n_tiles: Column) -> Column:
            return F.pmod(F.xxhash64("node"), n_tiles)

        def explode_tiles(n_tiles: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_tiles - 1))

        minority_postings = candidate_postings.where(~is_main)
        minority_postings = minority_postings.select(
            "shingle", hash_to_tile(n_tile_rows), explode_tiles(n_tile_columns), posting
        )
        all_postings = candidate_postings.select(
            "shingle", explode_tiles(n_tile_rows), hash_to_tile(n_tile_columns), posting
        )
        join_keys = ["shingle", "row", "column"]
        return _distinct_pairs(
            minority_postings.toDF(*join_keys, "a")
            .join(all_postings.toDF(*join_keys, "b"), join_keys)
            .where("a.label != b.label AND (b.is_main OR a.node < b.node)")
            .where(_candidate_filter(self._threshold))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self.classes.select("node", F.struct("size", "shingles"))
        paired_sets = lookup(pairs, sets.toDF("left", "a"), "left", "inner")
        paired_sets = lookup(
            paired_sets, sets.toDF("right", "b"), "right", "inner", like=pairs
        )
        overlap = F.size(F.array_intersect("a.shingles", "b.shingles")).cast("long")
        pair_stats = paired_sets.select(
            "left", "right", overlap, F.col("a.size") + F.col("b.size")
        )
        pair_stats = self._work.store(
            pair_stats.toDF("left", "right", "overlap", "sizes")
        )
        links = pair_stats.where(
            _meets_threshold(F.col("overlap"), F.col("sizes"), self._threshold)
        )
        return links.selectExpr(
            "left", "right", "overlap / (sizes - overlap) AS similarity"
        )


def similarity_join(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityJoin:
    """Return each row's equivalence class and all similar pairs of distinct shingle sets.

    A class is identified by its smallest id. The number of links can be quadratic in the number of
    near duplicates; use `near_duplicate_groups` if only the groups are needed.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = _SimilarityIndex(
            docs, id_column, text_column, width, threshold, workspace
        )
        links = index.all_links()
        for side in ("left", "right"):
            class_ids = index.classes.select("node", "class_id").toDF(
                side, f"{side}_id"
            )
            links = workspace.store(lookup(links, class_ids, side))
        endpoints = "left_id", "right_id"
        links = links.select(F.least(*endpoints), F.greatest(*endpoints), "similarity")
        classes = index.classes.select("digest", "class_id")
        members = lookup(index.sets.drop("shingles"), classes, "digest").select(
            "id", "size", F.coalesce("class_id", "id")
        )
        return SimilarityJoin(
            materialize(members.toDF(id_column, "n_shingles", "class_id")),
            materialize(links.toDF(*endpoints, "similarity")),
        )


def _label_components(join: _SimilarityIndex) -> DataFrame:
    """Return (id, key, size, label) per row. The label is null for rows that cannot match."""
    return lookup(join.sets.drop("shingles"), join.components(), "digest").select(
        "id", "key", "size", "label"
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `component_size` of each row.

    A row's connected component contains the row itself and all rows transitively linked to it, and
    is identified by its smallest id. Shingles have `width` words. See the module docstring for edge
    cases.
    """
    with Workspace(docs.sparkSession) as workspace:
        rows = workspace.store(
            _label_components(
                _SimilarityIndex(
                    docs, id_column, text_column, width, threshold, workspace
                )
            )
        )
        groups = rows.groupBy("label").agg(
            F.min("id").alias("least"), F.count("*").alias("n")
        )
        result = lookup(rows, groups, "label").select(
            "id", "size", F.coalesce("least", "id"), F.coalesce("n", F.lit(1))
        )
        return materialize(
            result.toDF(id_column, "n_shingles", "component_id", "component_size")
        )


def _by_key(rows: DataFrame, keys: DataFrame, how: str, like: DataFrame) -> DataFrame:
    """Join on the single column of `keys`. `like` holds the join keys of `rows`, without the text."""
    [key_column] = keys.columns
    if can_broadcast(keys):
        return rows.join(F.broadcast(keys), key_column, how)
    return salted_join(rows, keys, key_column, how, like=like, dealt_by=key_column)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each group of near duplicates.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. Rows without words are always kept.
    """
    key_column = unique_column_name(docs, "_key")
    drop_flag_column = unique_column_name(docs, "_goes")
    with Workspace(docs.sparkSession) as workspace:
        index = _SimilarityIndex(
            docs, id_column, text_column, width, threshold, workspace
        )
        labelled_rows = _label_components(index).where(F.isnotnull("label"))
        key_counts = workspace.store(
            labelled_rows.groupBy("label", "id", "key").count()
        )
        first_key = F.min_by("key", F.struct(F.isnull("id"), "id", "key")).alias(
            "first"
        )
        with_first_key = lookup(
            key_counts, key_counts.groupBy("label").agg(first_key), "label"
        )
        duplicate_keys = with_first_key.where("key != first OR count > 1").selectExpr(
            "key", "key != first"
        )
        duplicate_keys = materialize(
            workspace.store(duplicate_keys.toDF(key_column, drop_flag_column))
        )

        keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
        all_keys = index.sets.select("key").toDF(key_column)
        deduplicated = _by_key(
            keyed_docs, duplicate_keys.select(key_column), "left_anti", all_keys
        )
        if not (
            repeated_first_keys := duplicate_keys.where(
                ~F.col(drop_flag_column)
            ).select(key_column)
        ).isEmpty():
            deduplicated = deduplicated.union(
                _by_key(
                    keyed_docs, repeated_first_keys, "left_semi", all_keys
                ).dropDuplicates([key_column])
            )
    return deduplicated.drop(key_column)
