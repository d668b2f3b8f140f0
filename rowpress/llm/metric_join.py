"""An exact Jaccard self-join on word shingles, using metric space partitioning.

Jaccard distance satisfies the triangle inequality. Pivots partition a region into Voronoi cells. If two
sets are within radius r of each other, each is at most 2r farther from the other's pivot than from its
own. Sets in that window are replicated so that every pair is compared in the lower-indexed of its two
cells. Cells are split recursively: by Spark while they are too large for one task, then within the task.

A large cluster of near-duplicates cannot be split into cells. However, sets within r/2 of a centroid are
all within r of each other, so they are linked without pairwise comparison.

Unrelated texts are at distance 1 from every pivot and would fall in every cell's window. The recursion
therefore starts from regions of sets that share a rare shingle, which introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from rowpress.llm.common import arrays
from rowpress.llm.common.frames import materialize
from rowpress.llm.common.regions import JaccardSimilarityJoin, Sets, append_mark_if
from rowpress.llm.common.words import hash_shingles, tokenize_whitespace
from rowpress.storage import ManagedFolder

# Accept a split only if it leaves at most this fraction of the pairs. This also bounds the recursion depth.
_SPLIT_THRESHOLD = 0.8
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True, kw_only=True)
class MetricJoin(JaccardSimilarityJoin):
    """Links documents by their shingles of ``shingle_words`` words; see :meth:`JaccardSimilarityJoin.link`.

    Tokenization splits on ASCII whitespace and lowercases A-Z. A text with fewer words forms one shingle.
    Each split uses up to ``n_pivots`` pivots, and groups of up to ``leaf_sets`` sets are compared directly.
    """

    shingle_words: int = 5
    n_pivots: int = 8
    leaf_sets: int = 16

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_whitespace(texts)
        return arrays.sort_and_deduplicate_lists(
            *hash_shingles(words.hashes, words.counts, self.shingle_words)
        )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.percent / 100

    def cells(
        self, sets: Sets, pivots: Sets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign sets to cells, returning the set index, cell index and replica flag of each assignment."""
        distances = _jaccard_distances(sets, pivots)
        nearest_pivot = distances.argmin(axis=1)
        max_distance = distances.min(axis=1) + 2 * self.radius + _FLOAT_TOLERANCE
        set_idx, cell_idx = np.nonzero(
            (distances <= max_distance[:, None])
            & (np.arange(len(pivots)) <= nearest_pivot[:, None])
        )
        return set_idx, cell_idx, cell_idx != nearest_pivot[set_idx]

    def divide(
        self, members_df: DataFrame, sets_df: DataFrame, folder: ManagedFolder
    ) -> DataFrame:
        leaf_dfs = []
        while not (
            oversized_df := materialize(
                self.slices(members_df).filter("n_slices > 1"), folder
            )
        ).isEmpty():
            assignments_df = materialize(
                self._place(members_df.join(oversized_df, "region"), sets_df), folder
            )
            cell_sizes_df = assignments_df.groupBy("region", "cell").agg(
                count("*").alias("members")
            )
            pair_counts_df = (
                cell_sizes_df.groupBy("region")
                .agg(F.sum(F.pow("members", 2)).alias("pairs"))
                .join(oversized_df, "region")
            )
            splittable_df = materialize(
                pair_counts_df.filter(
                    col("pairs") <= _SPLIT_THRESHOLD * F.pow("n_sets", 2)
                ),
                folder,
            )
            leaf_dfs.append(
                _add_core_regions(
                    members_df.join(splittable_df, "region", "anti"), assignments_df
                )
            )
            if splittable_df.isEmpty():
                break
            reassigned_df = members_df.join(splittable_df, "region", "semi").join(
                assignments_df, ["region", "doc_id"]
            )
            subregion = concat_ws("/", "region", "cell")
            marks = append_mark_if(col("visitor"), xxhash64(subregion))
            members_df = materialize(
                reassigned_df.select(
                    subregion.alias("region"), "doc_id", "size", marks, "certain"
                ),
                folder,
            )
        else:
            leaf_dfs.append(members_df)
        return materialize(reduce(DataFrame.union, leaf_dfs), folder)

    def divide_in_task(
        self, sets: Sets, marks: Sets
    ) -> Iterator[tuple[np.ndarray, Sets]]:
        rng = np.random.default_rng(0)
        stack = [(np.arange(len(sets)), marks)]
        while stack:
            members, marks = stack.pop()
            if len(members) > self.leaf_sets:
                pivots = [sets[i] for i in rng.permutation(members)[: self.n_pivots]]
                set_idx, cell_idx, replica_mask = self.cells(
                    [sets[i] for i in members], pivots
                )
                if (np.bincount(cell_idx) ** 2).sum() <= _SPLIT_THRESHOLD * len(
                    members
                ) ** 2:
                    mark = rng.integers(1 << 63)
                    new_marks = [
                        np.append(marks[i], mark) if is_replica else marks[i]
                        for i, is_replica in zip(set_idx, replica_mask)
                    ]
                    for cell_rows in (
                        np.flatnonzero(cell_idx == cell) for cell in np.unique(cell_idx)
                    ):
                        stack.append(
                            (
                                members[set_idx[cell_rows]],
                                [new_marks[i] for i in cell_rows],
                            )
                        )
                    continue
            yield members, marks

    def _place(self, members_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Assign the members of oversized regions to cells, replicating each region's pivots to all its slices."""
        member_hash = xxhash64("region", "doc_id")
        pivots_df = (
            members_df.groupBy(
                "region", "n_slices", pmod(member_hash, lit(self.n_pivots))
            )
            .agg(F.min(struct(member_hash, "doc_id"))["doc_id"].alias("doc_id"))
            .selectExpr(
                "region",
                "explode(sequence(0L, n_slices - 1)) AS slice",
                "doc_id",
                "true AS is_pivot",
            )
        )
        sliced_df = members_df.select(
            "region", pmod(member_hash, "n_slices"), "doc_id", lit(False)
        )

        def assign_cells(rows):
            rows = rows.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
            n_pivots = int(rows["is_pivot"].to_numpy().sum())
            elements = [
                np.frombuffer(value, np.uint64)
                for value in rows["elements"].to_pylist()
            ]
            set_idx, cell_idx, replica_mask = self.cells(elements, elements[:n_pivots])
            is_central = (
                _jaccard_distances(elements, [_majority_centroid(elements[:n_pivots])])[
                    :, 0
                ]
                <= self.radius / 2 - _FLOAT_TOLERANCE
            )
            key_columns = {
                name: rows[name].take(set_idx) for name in ("region", "doc_id")
            }
            assignments = pa.table(
                {
                    **key_columns,
                    "cell": cell_idx,
                    "visitor": replica_mask,
                    "central": is_central[set_idx],
                }
            )
            return assignments.filter(set_idx >= n_pivots)

        joined_df = pivots_df.union(sliced_df).join(
            sets_df.select("doc_id", "elements"), "doc_id"
        )
        schema = (
            "region string, doc_id long, cell long, visitor boolean, central boolean"
        )
        return joined_df.groupBy("region", "slice").applyInArrow(assign_cells, schema)


def _jaccard_distances(sets: Sets, pivots: Sets) -> np.ndarray:
    """Compute the Jaccard distance from every set to every pivot."""
    elements = np.concatenate(sets)
    sizes = np.array([len(members) for members in sets])
    overlaps = [
        arrays.list_sums(arrays.find_sorted(pivot, elements) >= 0, sizes)
        for pivot in pivots
    ]
    return np.stack(
        [
            1 - overlap / (sizes + len(pivot) - overlap)
            for overlap, pivot in zip(overlaps, pivots)
        ],
        axis=1,
    )


def _majority_centroid(pivots: Sets) -> np.ndarray:
    """Return the elements in a majority of pivots. For near-duplicates this recovers the original, even if absent."""
    elements, counts = np.unique(np.concatenate(pivots), return_counts=True)
    return elements[2 * counts > len(pivots)]


def _add_core_regions(members_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Copy the unmarked sets near each region's centroid into a ``certain`` region, and mark them in the original."""
    central_df = assignments_df.filter("central AND NOT visitor").select(
        "region", "doc_id", "central"
    )
    joined_df = members_df.join(central_df, ["region", "doc_id"], "left")
    in_core = col("central") & (size("marks") == 0)
    marks = append_mark_if(in_core, xxhash64("region", lit("core")))
    certain = explode(when(in_core, lit([False, True])).otherwise(lit([False])))
    return joined_df.select("region", "doc_id", "size", marks, certain.alias("certain"))
