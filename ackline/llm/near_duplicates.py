"""Exact Jaccard similarity join on word shingles, using pigeonhole blocking of parity sketches.

Identical shingle sets are deduplicated into one *node*. Nodes that share a sketch block fall in
the same bucket, and buckets with the same *pivot* (the member with the highest total block
frequency) form a group. Each group is verified in tiles of bounded size: candidates are filtered
by the Hamming distance of their folded sketches, then compared on the shingles themselves.
Shingles and sets are compared by their 64-bit hashes.

Finding connected components avoids an all-pairs comparison within a near-duplicate cluster. Each
node is first compared with one pivot, and only buckets that still span multiple components are
searched further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.llm.components import find_component_roots
from ackline.llm.expressions import indices, row_key, sanitize_text
from ackline.llm.parity import ShingleSets, max_symmetric_difference, sketch_blocks
from ackline.llm.shuffles import (
    compute_local_key_status,
    settle,
    filter_shared_key_rows,
    prefilter_by_key,
)
from ackline.llm.words import chunk_batches
from ackline.plans.joins import join_aggregate

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
# Approximate shingles on each of a tile's two sides. A set counts as its size plus SET_OVERHEAD.
TILE_SHINGLES = 1 << 20
SET_OVERHEAD = 256
LINK_SCHEMA = "a long, b long, jaccard double"


def find_near_duplicate_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and near-duplicate ``component_id``.

    Two documents are connected if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. A text without words matches nothing. ``component_id`` is the
    smallest non-null id in the connected component, so it is null only if all of its ids are null.
    """
    members = _SimilarityJoin(docs, width, percent).members_by_component()
    min_ids = members.groupBy("root").agg(F.min("row.doc_id").alias("first"))
    return join_aggregate(members, min_ids, ["root"], "left").select(
        "row.doc_id",
        "n_shingles",
        F.coalesce("first", "row.doc_id").alias("component_id"),
    )


def keep_one_per_component(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each component unchanged.

    Rows with the same id and text are reduced to one. All other rows without words are kept.
    """
    members = _SimilarityJoin(docs, width, percent).members_by_component()
    min_row = F.min_by("row", F.struct(F.col("row.doc_id").isNull(), "row")).alias(
        "row"
    )
    empty_text_key = F.when(F.col("root").isNull(), F.col("row"))
    representatives = members.groupBy("root", empty_text_key).agg(min_row).select("row")
    keyed_docs = docs.select(row_key(), F.struct("*").alias("doc")).dropDuplicates(
        ["row"]
    )
    return keyed_docs.join(representatives, "row").select("doc.*")


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join on one representative of each distinct shingle set.

    Returns the pairs (``left_id``, ``right_id``, ``jaccard``) and each row's ``doc_id`` with its
    ``representative_id``. Unlike components, the number of pairs is quadratic in cluster size.
    """
    join = _SimilarityJoin(docs, width, percent)
    nodes = join.buckets.select(
        F.col("pivot.node").alias("group"), "node", "size"
    ).distinct()
    groups = settle(nodes).withColumns({"label": F.col("node"), "probes": F.lit(True)})
    edges = join.verify(groups, every_pair=True)
    min_ids = join.members.groupBy("node").agg(F.min("row.doc_id").alias("id"))
    for side in ("a", "b"):
        edges = join_aggregate(edges, min_ids.toDF(side, f"{side}_id"), [side], "inner")
    ids = F.sort_array(F.array("a_id", "b_id"))
    pairs = edges.select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
    ).distinct()
    membership = join_aggregate(join.members, min_ids, ["node"], "left").select(
        "row.doc_id", F.coalesce("id", "row.doc_id").alias("representative_id")
    )
    return pairs, membership


class _SimilarityJoin:
    """The intermediate DataFrames of one similarity join, each materialized on first use."""

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        if width < 1 or not 50 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 50 and at most 100"
            )
        self._texts = docs.select(row_key(), sanitize_text())
        self._tasks = _ExecutorTasks(width, percent)

    @cached_property
    def members(self) -> DataFrame:
        """Each ``row`` with its ``n_shingles`` and ``node`` (null if the text has no words)."""
        schema = "row struct<doc_id: long, text_hash: long>, n_shingles long, node long"
        return settle(self._texts.mapInArrow(self._tasks.name_sets, schema))

    @cached_property
    def buckets(self) -> DataFrame:
        """The ``node``s for each blocking ``key``, with their ``size`` and the bucket's ``pivot``.

        Uses prefix filtering: a node that must share ``need`` blocks with a match can drop its
        ``need - 1`` most frequent blocks. This keeps widely quoted passages from forming buckets.
        """
        schema = "key long, node long, size int, need int, standing byte"
        blocks = self._texts.select("text").mapInArrow(self._tasks.cut_sketches, schema)
        sketch_cols = ["node", "size", "need"]
        candidates = settle(
            filter_shared_key_rows(blocks, "node")
            .groupBy(*sketch_cols)
            .agg(F.collect_set("key").alias("keys"))
            .filter(F.size("keys") >= F.col("need"))
        ).select(*sketch_cols, F.explode("keys").alias("key"))
        rarest_blocks = F.slice("blocks", 1, F.size("blocks") - F.col("need") + 1)
        prefixes = settle(
            join_aggregate(
                candidates, candidates.groupBy("key").count(), ["key"], "inner"
            )
            .groupBy(*sketch_cols)
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "key"))).alias("blocks"),
                F.sum("count").alias("typicality"),
            )
            .select("node", "size", "typicality", F.inline(rarest_blocks))
            .filter(F.col("count") > 1)
            .drop("count")
        )
        pivot = F.max(F.struct("typicality", "node", "size")).alias("pivot")
        pivots = (
            prefixes.groupBy("key")
            .agg(pivot, F.count("*").alias("n"))
            .filter(F.col("n") > 1)
        )
        return settle(
            join_aggregate(prefixes, pivots, ["key"], "inner").drop("typicality", "n")
        )

    @cached_property
    def sets(self) -> DataFrame:
        """The ``shingles`` of each ``node`` in a bucket, computed from one representative text."""
        node_rows = self.members.groupBy("node").agg(F.min("row").alias("row"))
        candidates = settle(
            node_rows.join(self.buckets.select("node").distinct(), "node")
        )
        texts = prefilter_by_key(
            self._texts, candidates, "row.text_hash"
        ).dropDuplicates(["row"])
        texts = texts.join(candidates, "row").select("node", "text")
        return settle(
            texts.mapInArrow(self._tasks.list_sets, "node long, shingles array<long>")
        )

    def members_by_component(self) -> DataFrame:
        """Return ``members`` with the ``root`` node of each row's connected component.

        A group whose probes do not fit in one tile needs a full grid of tiles. To reduce that
        cost, it is first salted into single-tile subgroups, repeating as long as each round at
        least halves the number of probes in oversized groups.
        """
        edges = settle(self.verify(self._around_pivots()))
        groups = self._divided(
            edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        )
        prev_n_probes = inf
        while (
            0
            < (n_probes := groups.filter("crowded AND probes").count())
            <= prev_n_probes / 2
        ):
            salt = F.pmod(F.xxhash64("node", F.lit(n_probes)), "n_tiles")
            salted = groups.filter("crowded").withColumn(
                "group", F.xxhash64("group", salt)
            )
            edges = settle(edges.union(self.verify(salted)))
            prev_n_probes = n_probes
            groups = self._divided(find_component_roots(edges))
        roots = find_component_roots(edges.union(self.verify(groups)))
        joined = self.members.join(roots, "node", "left")
        return settle(
            joined.select("row", "n_shingles", F.coalesce("root", "node").alias("root"))
        )

    def verify(self, groups: DataFrame, every_pair: bool = False) -> DataFrame:
        """Within each ``group``, compare nodes flagged ``probes`` with nodes of another ``label``.

        Returns edges from the probe's label ``a`` to the matching node's label ``b``. Unless
        ``every_pair`` is set, each tile emits only a spanning forest of its labels.
        """
        probe_weight = F.sum(F.when(F.col("probes"), _node_weight()))
        # Probes are replicated to every grid column, so fewer probes allow narrower columns.
        column_capacity = F.least(
            probe_weight + TILE_SHINGLES // 16, F.lit(TILE_SHINGLES)
        )
        grids = groups.groupBy("group").agg(
            F.ceil(probe_weight / TILE_SHINGLES).cast("int").alias("rows"),
            F.ceil(F.sum(_node_weight()) / column_capacity)
            .cast("int")
            .alias("columns"),
        )
        tile_assignments = join_aggregate(groups, grids, ["group"], "inner").select(
            "group", F.explode(_assign_tiles()).alias("tile"), "node", "label", "probes"
        )
        tasks = self._tasks

        def verify_tile(tile: pa.Table) -> pa.Table:
            return tasks.compare(tile, every_pair)

        tiles = tile_assignments.join(self.sets, "node").groupBy("group", "tile")
        return tiles.applyInArrow(verify_tile, LINK_SCHEMA)

    def _around_pivots(self) -> DataFrame:
        """Group each node under its highest-``typicality`` pivot, which is the only probe."""
        non_pivots = self.buckets.filter(F.col("node") != F.col("pivot.node"))
        nodes = non_pivots.groupBy("node", "size").agg(F.max("pivot").alias("pivot"))
        endpoints = F.array(
            F.struct("node", "size"), F.struct("pivot.node", "pivot.size")
        )
        groups = nodes.select(
            F.col("pivot.node").alias("group"), F.inline(endpoints)
        ).distinct()
        is_pivot = F.col("node") == F.col("group")
        return settle(groups).withColumns({"label": F.col("node"), "probes": is_pivot})

    def _divided(self, roots: DataFrame) -> DataFrame:
        """Group buckets with multiple ``roots``. Nodes outside a group's largest component probe."""
        group = F.col("pivot.node").alias("group")
        label = F.coalesce("root", "node").alias("label")
        joined = self.buckets.join(roots, "node", "left")
        labelled = settle(joined.select("key", group, "node", "size", label))
        key_flags = labelled.groupBy("key").agg(
            (F.min("label") < F.max("label")).alias("divided")
        )
        members = join_aggregate(
            labelled, key_flags.filter("divided"), ["key"], "inner"
        )
        groups = settle(members.select("group", "node", "size", "label").distinct())
        label_weights = groups.groupBy("group", "label").agg(
            F.sum(_node_weight()).alias("weight")
        )
        group_stats = label_weights.groupBy("group").agg(
            F.max(F.struct("weight", "label"))["label"].alias("largest"),
            F.ceil(F.sum("weight") / TILE_SHINGLES).alias("n_tiles"),
            (F.sum("weight") - F.max("weight") > TILE_SHINGLES).alias("crowded"),
        )
        with_stats = join_aggregate(groups, group_stats, ["group"], "inner")
        return settle(
            with_stats.withColumn("probes", F.col("label") != F.col("largest"))
        )


def _node_weight() -> Column:
    """Return the tile capacity a node uses: its size plus overhead, capped at ``TILE_SHINGLES``."""
    return F.least(F.col("size") + SET_OVERHEAD, F.lit(TILE_SHINGLES))


def _assign_tiles() -> Column:
    """Return a node's tile ids in its group's grid: one column, plus one row if it is a probe."""

    def get_tile_id(row: Column, column: Column) -> Column:
        return row.cast("long") * F.col("columns") + column

    node_row = F.pmod(F.hash("node"), "rows")
    node_column = F.pmod(F.xxhash64("node"), "columns")
    column_tiles = F.transform(
        indices(F.col("rows")), lambda row: get_tile_id(row, node_column)
    )
    row_tiles = F.transform(
        indices(F.col("columns")), lambda column: get_tile_id(node_row, column)
    )
    return F.when(F.col("probes"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )


class _ExecutorTasks:
    """The similarity join steps that run on executors."""

    def __init__(self, width: int, percent: int) -> None:
        self._width, self._percent = width, percent

    def name_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = ShingleSets.of_texts(chunk["text"], self._width)
            nodes = pa.array(sets.fingerprints(), mask=sets.sizes == 0)
            yield pa.record_batch(
                {"row": chunk["row"], "n_shingles": sets.sizes, "node": nodes}
            )

    def list_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = ShingleSets.of_texts(chunk["text"], self._width)
            yield pa.record_batch({"node": chunk["node"], "shingles": sets.to_lists()})

    def cut_sketches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = ShingleSets.of_texts(chunk["text"], self._width)
            unique_indices = np.unique(sets.fingerprints(), return_index=True)[1]
            sets = sets.take(unique_indices[sets.sizes[unique_indices] > 0])
            keys, set_indices, min_shared_blocks = sketch_blocks(sets, self._percent)
            nodes = sets.fingerprints()[set_indices]
            yield pa.record_batch(
                {
                    "key": keys.view(np.int64),
                    "node": nodes,
                    "size": sets.sizes.astype(np.int32)[set_indices],
                    "need": min_shared_blocks.astype(np.int32),
                    "standing": compute_local_key_status(keys, nodes),
                }
            )

    def compare(self, tile: pa.Table, every_pair: bool) -> pa.Table:
        tile = tile.sort_by("node")
        sets = ShingleSets.of_lists(tile["shingles"].combine_chunks())
        sizes = sets.sizes
        sketches = sets.folded_sketches()
        labels = tile["label"].to_numpy()
        roots = labels.copy()
        is_pending = np.ones(len(labels), bool)
        edges = {"a": [], "b": [], "jaccard": []}
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            is_pending[probe] = False
            max_distances = max_symmetric_difference(
                sizes + sizes[probe], self._percent
            )
            passes_size_filter = np.abs(sizes - sizes[probe]) <= max_distances
            candidates = np.flatnonzero(
                is_pending & passes_size_filter & (roots != roots[probe])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
                axis=1
            )
            for candidate in candidates[distances <= max_distances[candidates]]:
                if roots[candidate] == roots[probe]:
                    continue
                overlap = sets.overlap(probe, candidate)
                union_size = sizes[probe] + sizes[candidate] - overlap
                if 100 * overlap >= self._percent * union_size:
                    edges["a"].append(labels[probe])
                    edges["b"].append(labels[candidate])
                    edges["jaccard"].append(overlap / union_size)
                    if not every_pair:
                        roots[roots == roots[candidate]] = roots[probe]
        return pa.table(
            edges, schema=pa.schema({"a": "int64", "b": "int64", "jaccard": "double"})
        )
