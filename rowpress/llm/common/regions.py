"""Base implementation of an exact set-similarity self-join. Subclasses supply the partitioning step.

1. Documents with identical sets are deduplicated to one representative.
2. Each representative is assigned to a few initial *regions*, such that any two similar sets share one.
3. The subclass partitions the regions using its own strategy.
4. Regions too large for a task are split into tiles, and the sets in each tile are compared exactly.
5. Tiles emit a spanning forest and link counts instead of all pairs, and the forests are merged.

A set may be assigned to several regions. Each assignment carries *marks*, and two sets are compared only
where their marks are disjoint. Every partitioning step marks its replicas so that each pair is compared exactly once.
A step may also flag a region as *certain*: all its sets are known to match and are linked without comparison.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowpress.llm.common import arrays, exchange
from rowpress.llm.common.components import connected_components
from rowpress.llm.common.frames import (
    prepare_texts,
    materialize,
    total_text_bytes,
    make_text_udf,
)
from rowpress.llm.common.words import blocks
from rowpress.storage import ManagedFolder, create_scratch_folder

ASSIGNMENT_SCHEMA = (
    "region string, doc_id long, size long, marks array<long>, certain boolean"
)
MAX_REGION_LOAD = 800_000

# Per-set overhead added to the element count. Bounds the sets per task, and hence the intersection matrix size.
_SET_LOAD = 512
_MATRIX_COLUMNS = 2048
_BYTES_PER_ELEMENT = 6
_EDGE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())]
)

Sets = Sequence[np.ndarray]


@dataclass(frozen=True, kw_only=True)
class JaccardSimilarityJoin:
    """Links documents whose sets satisfy ``100 * intersection >= percent * union``.

    ``region_load`` limits the set elements compared per task, and ``shard_records`` the elements counted per task.
    """

    percent: int = 80
    region_load: int = MAX_REGION_LOAD
    shard_records: int = exchange.RECORDS_PER_SHARD

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must lie between 1 and 100, not {self.percent}")

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit elements of each text's set, and the set sizes."""
        raise NotImplementedError

    def divide(
        self, assignments: DataFrame, sets: DataFrame, folder: ManagedFolder
    ) -> DataFrame:
        """Partition regions with Spark. ``assignments`` and the result follow :data:`ASSIGNMENT_SCHEMA`."""
        raise NotImplementedError

    def divide_in_task(
        self, sets: Sets, marks: Sets
    ) -> Iterable[tuple[np.ndarray, Sets]]:
        """Partition a region that fits in one task into comparison groups of (member indices, member marks)."""
        return [(np.arange(len(sets)), marks)]

    def link(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, set ``size``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of similar
        documents, including exact duplicates. Empty sets match nothing. Rows with a null id are dropped,
        and rows that share an id are deduplicated, keeping the greatest text.
        """
        texts = prepare_texts(docs)
        with create_scratch_folder(docs.sparkSession, "set-join") as folder:
            profiles = materialize(self._profiles(texts), folder)
            aggs = (
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("prefix").alias("prefix"),
            )
            representatives = materialize(
                profiles.filter("size > 0").groupBy("size", "digest").agg(*aggs), folder
            )
            sets = materialize(
                self._with_elements(_compute_prefix_seeds(representatives), texts),
                folder,
            )
            assignments = self.divide(_assign_initial_regions(sets), sets, folder)
            verified_edges = self._compare(
                self.tiles(assignments.filter("NOT certain")), sets
            )
            edges = materialize(
                verified_edges.union(
                    _guaranteed_edges(assignments.filter("certain"), sets)
                ),
                folder,
            )
            roots = connected_components(
                edges.filter("root < node").select("node", "root"), folder
            )
            degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            components = representatives.withColumnRenamed("doc_id", "node").join(
                roots, "node", "left"
            )
            result = profiles.join(
                components.join(degrees, "node", "left"), ["size", "digest"], "left"
            ).selectExpr(
                "doc_id",
                "size",
                "coalesce(root, node, doc_id) AS component_id",
                "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
            )
            return materialize(result)

    def slices(self, assignments: DataFrame) -> DataFrame:
        """Return ``n_sets`` and ``n_slices`` per region: one slice if it fits a task, else enough that any two fit."""
        load = F.sum(col("size") + _SET_LOAD)
        n_slices = when(load <= self.region_load, 1).otherwise(
            ceil(2 * load / self.region_load)
        )
        aggs = count("*").alias("n_sets"), least(n_slices, count("*")).alias("n_slices")
        return assignments.groupBy("region").agg(*aggs)

    def tiles(self, assignments: DataFrame) -> DataFrame:
        """Return the ``tile``, ``doc_id`` and ``marks`` to compare, with one tile per pair of slices in a region.

        Sets that share a region's most frequent mark (the hot mark) get dedicated slices. These slices are
        never compared with each other, so the work grows only linearly with the number of such sets.
        """
        mark_counts = (
            assignments.select("region", explode("marks").alias("mark"))
            .groupBy("region", "mark")
            .count()
        )
        hot_marks = mark_counts.groupBy("region").agg(
            F.max(struct("count", "mark")).alias("crowd")
        )
        stats = (
            self.slices(assignments)
            .filter("n_sets > 1")
            .join(hot_marks, "region", "left")
        )
        hot_fraction = coalesce("crowd.count", lit(0)) / col("n_sets")
        n_outer, n_inner = (
            ceil(col("n_slices") * fraction)
            for fraction in (1 - hot_fraction, hot_fraction)
        )
        regions = stats.select(
            "region",
            "crowd.mark",
            "n_slices",
            n_outer.alias("n_outer"),
            n_inner.alias("n_inner"),
        )

        is_split = col("n_slices") > 1
        row_hash = xxhash64("region", "doc_id")
        is_hot = is_split & array_contains("marks", col("mark"))
        slice_id = when(is_hot, col("n_outer") + pmod(row_hash, "n_inner")).otherwise(
            pmod(row_hash, "n_outer")
        )
        n_tiles = col("n_outer") + when(
            is_split & (slice_id < col("n_outer")), col("n_inner")
        ).otherwise(0)
        other_slice_id = col("other")
        return (
            assignments.join(regions.filter("n_outer > 0"), "region")
            .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
            .select(
                concat_ws(
                    " ",
                    "region",
                    least(slice_id, other_slice_id),
                    greatest(slice_id, other_slice_id),
                ).alias("tile"),
                "doc_id",
                append_mark_if(
                    slice_id != other_slice_id,
                    xxhash64("region", lit("slice"), slice_id),
                ),
            )
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each set's size, digest and ``prefix``: its rarest elements, which any similar set must intersect.

        Elements that occur only once in the corpus count toward the prefix length but are omitted. Most
        documents end up with an empty prefix, which proves that they have no match.
        """

        def extract_elements(block):
            elements, sizes = self.sets_of(block["text"])
            digests = [
                arrays.list_sums(values, sizes)
                for values in (elements, arrays.mix64(elements))
            ]
            return elements, [block["doc_id"].to_numpy(), sizes, *digests]

        def build_profiles(metadata, counts, element_ids):
            doc_ids, sizes, *digests = metadata
            max_missing = sizes * (100 - self.percent) // 100
            prefix_lengths = np.clip(
                max_missing + 1 - arrays.list_sums(counts == 1, sizes), 0, sizes
            )
            set_indices = arrays.parent_indices(sizes)
            shared = np.flatnonzero((counts > 1) & (prefix_lengths[set_indices] > 0))
            shared = shared[
                np.lexsort([element_ids[shared], counts[shared], set_indices[shared]])
            ]
            starts = arrays.offsets(
                np.bincount(set_indices[shared], minlength=len(sizes))
            )[:-1]
            digest = arrays.to_binary_array(
                np.stack(digests, axis=1), np.full(len(sizes), 2)
            )
            prefix = arrays.to_list_array(
                element_ids[shared[arrays.ranges(starts, prefix_lengths)]],
                prefix_lengths,
            )
            return pa.table(
                {"doc_id": doc_ids, "size": sizes, "digest": digest, "prefix": prefix}
            )

        n_shards = exchange.shard_count(
            total_text_bytes(texts) // _BYTES_PER_ELEMENT, self.shard_records
        )
        schema = "doc_id long, size long, digest binary, prefix array<long>"
        return exchange.with_frequencies(
            texts, n_shards, extract_elements, build_profiles, schema
        )

    def _with_elements(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        elements_udf = make_text_udf(
            lambda block: arrays.to_binary_array(*self.sets_of(block)), "binary"
        )
        return (
            members.join(texts, "doc_id")
            .withColumn("elements", elements_udf("text"))
            .drop("text")
        )

    def _compare(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        def compare_tiles(batches):
            rows = (
                row
                for block in blocks(batches, "elements")
                for row in block.to_pylist()
            )
            tile_edges = (
                self._links_in(list(tile))
                for _, tile in itertools.groupby(rows, itemgetter("tile"))
            )
            for edges in itertools.batched(
                itertools.chain.from_iterable(tile_edges), 1024
            ):
                yield pa.record_batch(list(np.concatenate(edges, axis=1)), _EDGE_SCHEMA)

        joined = tiles.join(sets.select("doc_id", "copies", "elements"), "doc_id")
        partitioned = joined.repartition("tile").sortWithinPartitions("tile", "doc_id")
        return partitioned.mapInArrow(
            compare_tiles, "node long, root long, n_links long"
        )

    def _links_in(self, tile: list[dict]) -> Iterator[np.ndarray]:
        """Yield the ids, local component roots and link counts of the linked sets in each group of a tile."""
        doc_ids, copies = (
            np.array([row[name] for row in tile]) for name in ("doc_id", "copies")
        )
        sets = [np.frombuffer(row["elements"], np.uint64) for row in tile]
        for members, marks in self.divide_in_task(
            sets, [np.array(row["marks"], np.int64) for row in tile]
        ):
            intersections = pairwise_intersection_sizes(
                [sets[member] for member in members]
            )
            sizes = np.array([len(sets[member]) for member in members])
            adjacency = (100 + self.percent) * intersections >= self.percent * (
                sizes[:, None] + sizes
            )
            if adjacency.any():
                adjacency &= pairwise_intersection_sizes(marks) == 0
                nodes = doc_ids[members]
                edges = np.stack(
                    [
                        nodes,
                        nodes[_component_roots(adjacency)],
                        adjacency @ copies[members],
                    ]
                )
                yield edges[:, adjacency.any(axis=1)]


def append_mark_if(condition: Column, mark: Column) -> Column:
    """Append ``mark`` to the ``marks`` column where ``condition`` is true."""
    return (
        when(condition, array_append("marks", mark))
        .otherwise(col("marks"))
        .alias("marks")
    )


def pairwise_intersection_sizes(sets: Sets) -> np.ndarray:
    """Compute pairwise intersection sizes using incidence matrix products. The diagonal is set to zero."""
    elements = np.concatenate(sets)
    set_indices = arrays.parent_indices([len(members) for members in sets])
    order = np.argsort(elements, kind="stable")
    counts = arrays.find_runs(arrays.changes(elements[order]))[1]
    rows = set_indices[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    offsets = arrays.offsets(counts)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(counts), _MATRIX_COLUMNS):
        end = min(start + _MATRIX_COLUMNS, len(counts))
        incidence = np.zeros((len(sets), end - start), np.float32)
        incidence[
            rows[offsets[start] : offsets[end]],
            arrays.parent_indices(counts[start:end]),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, 0)
    return intersections


def _compute_prefix_seeds(representatives: DataFrame) -> DataFrame:
    """Compute each set's ``seeds``: for every shared prefix element, the smallest id whose prefix contains it."""
    exploded = representatives.select(
        "doc_id", "size", "copies", explode("prefix").alias("element")
    )
    seeds = exploded.groupBy("element").agg(
        F.min("doc_id").alias("seed"), F.max("doc_id").alias("last")
    )
    grouped = exploded.join(seeds.filter("seed < last"), "element").groupBy(
        "doc_id", "size", "copies"
    )
    return grouped.agg(sort_array(collect_set("seed")).alias("seeds"))


def _assign_initial_regions(sets: DataFrame) -> DataFrame:
    """Assign one region per seed. Earlier seeds become marks, so a pair is compared only at its first shared seed."""
    return sets.select("*", posexplode("seeds").alias("earlier", "seed")).selectExpr(
        "CAST(seed AS string) AS region",
        "doc_id",
        "size",
        "slice(seeds, 1, earlier) AS marks",
        "false AS certain",
    )


def _guaranteed_edges(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    members = assignments.join(sets.select("doc_id", "copies"), "doc_id")
    totals = members.groupBy("region").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all_copies")
    )
    return members.join(totals, "region").selectExpr(
        "doc_id AS node", "root", "all_copies - copies AS n_links"
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the smallest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
