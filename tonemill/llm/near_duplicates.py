"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact verification.

Candidate pairs are never materialised as rows. Documents are grouped into tiles of bounded size.
Within a tile, documents that share a band are compared by odd sketch and, if they pass, by their
full shingle sets. Each tile emits only the connected components it has merged.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Overlapping LSH buckets are merged into neighbourhoods, so a document is shuffled roughly once
   rather than once per band.
3. A neighbourhood that fits in one tile is fully resolved there. Larger ones are hash-partitioned
   into tiles with two seeds, which connects large clusters of near duplicates in linear time.
4. Exact counts of shared shingles prune, in linear time, the members that cannot gain another
   link, such as pages that share only a template.
5. In each large neighbourhood, the remaining members outside the largest component are compared
   with all other remaining members.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    RaggedArray,
    sizes_to_bounds,
    map_text_chunks,
    mix64,
    concat_ranges,
    shingle_sets,
)
from tonemill.llm.components import find_component_roots
from tonemill.llm.lanes import salted_lookup_join, with_group_aggregates
from tonemill.llm.odd_sketch import SketchConfig
from tonemill.llm.words import WORD_PATTERN
from tonemill.storage import Workspace, stage

_SIGNATURES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>, "
    "sketch array<bigint>"
)
_SHINGLES_SCHEMA = "doc_id bigint, component bigint, shingle bigint"
_MEMBER_COLUMNS = ["neighbourhood", "doc_id"]

# A document takes one slot in a tile, plus an extra slot per this many shingles.
_SHINGLES_PER_SLOT = 1000


@dataclass(frozen=True)
class NearDuplicates:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``similarity``.

    A tile holds one or two blocks of about ``block_rows`` short documents, or fewer long ones.

    Null texts and texts without words have no shingles and are never linked. Texts are never
    truncated. Rows with the same ``doc_id`` are treated as copies of one document, rows with a null
    ``doc_id`` are dropped, and empty input gives an empty result. A pair exactly at the threshold
    is linked. Other columns are ignored, regardless of their names.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketching: SketchConfig = SketchConfig()
    block_rows: int = 800

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1.")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, kept`` for each document.

        The smallest ``doc_id`` in a group is its ``component_id`` and is marked as kept.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
            F.isnotnull("doc_id")
        )
        with Workspace(docs.sparkSession) as workspace:
            raw_signatures = workspace.stage(
                map_text_chunks(texts, self._sign, _SIGNATURES_SCHEMA)
            )
            signatures = workspace.stage(_with_representative(raw_signatures))
            workspace.discard(raw_signatures)
            representatives = signatures.where(
                "doc_id = representative AND n_shingles > 0"
            )
            nonempty_texts = texts.where(F.col("text").rlike(WORD_PATTERN))
            roots = self._roots(representatives, nonempty_texts, workspace).toDF(
                "representative", "root"
            )
            members = signatures.select("doc_id", "n_shingles", "representative")
            by_doc = salted_lookup_join(
                members, roots, "representative", "doc_id"
            ).groupBy("doc_id")
            result = by_doc.agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min(F.coalesce("root", "representative")).alias("component_id"),
            )
            return stage(
                result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
            )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per group, preserving all columns."""
        kept_ids = self.groups(docs).where("kept").select("doc_id")
        kept_docs = docs.where(F.isnotnull("doc_id")).join(
            kept_ids, "doc_id", "left_semi"
        )
        return kept_docs.dropDuplicates(["doc_id"]).to(docs.schema)

    def _sign(self, chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk["text"], self.shingle_words)
        buckets, sketches = self.sketching.summarise(sets)
        nonempty = sets.sizes > 0
        fingerprints = np.zeros((len(sets), 2), np.uint64)
        for i, hashes in enumerate([sets.values, mix64(sets.values)]):
            fingerprints[nonempty, i] = np.add.reduceat(
                hashes, sets.bounds[:-1][nonempty]
            )
        # Fingerprint empty sets by doc_id so they match nothing, including other empty sets.
        fingerprints[~nonempty, 0] = (
            chunk["doc_id"].to_numpy().view(np.uint64)[~nonempty]
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": sets.sizes,
            "fingerprint": [row.tobytes() for row in fingerprints],
            "buckets": buckets.to_arrow(),
            "sketch": sketches.to_arrow(),
        }

    def _roots(
        self, representatives: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return ``node, root`` for each representative connected to one with a smaller id."""
        neighbourhoods = _assign_neighbourhoods(
            workspace.stage(_find_shared_buckets(representatives))
        )
        enriched = neighbourhoods.join(
            representatives.drop("representative"), "doc_id"
        ).join(texts, "doc_id")
        candidates = workspace.stage(enriched.dropDuplicates(["doc_id"]))
        members = with_group_aggregates(
            candidates.withColumn("neighbourhood", F.explode("neighbourhood")),
            "neighbourhood",
            "doc_id",
            self._blocks(F.sum(_slot_count())).alias("blocks"),
        )

        is_large = F.col("blocks") > 1
        first_tile, second_tile = (
            _tile_key(F.lit(seed), _hash_to_block(F.col("blocks"), seed))
            for seed in (0, 1)
        )
        tiles = F.when(is_large, F.array(first_tile, second_tile)).otherwise(
            F.array(first_tile)
        )
        singletons = members.withColumn("component", F.col("doc_id"))
        roots = find_component_roots(self._links(singletons, tiles), workspace)

        labelled = members.where(is_large).join(
            roots.toDF("doc_id", "component"), "doc_id", "left"
        )
        oversized = workspace.stage(
            labelled.withColumn("component", F.coalesce("component", "doc_id"))
        )
        if oversized.isEmpty():
            return roots
        unresolved = workspace.stage(self._with_enough_in_common(oversized, workspace))
        return find_component_roots(
            roots.union(self._links_across_components(unresolved)), workspace
        )

    def _with_enough_in_common(
        self, members: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Filter to members that share enough shingles with other components to form a link.

        This exact test runs in linear time and prunes neighbourhoods inflated by boilerplate.
        """

        def explode_shingles(chunk: pa.RecordBatch) -> dict:
            sets = shingle_sets(chunk["text"], self.shingle_words)
            id_columns = {
                name: chunk[name].take(sets.rows) for name in ("doc_id", "component")
            }
            return {**id_columns, "shingle": sets.to_arrow().values}

        docs = members.select("doc_id", "component", "text").dropDuplicates(["doc_id"])
        spans_components = (F.min("component") != F.max("component")).alias("mixed")
        shingles = map_text_chunks(docs, explode_shingles, _SHINGLES_SCHEMA)
        shared = with_group_aggregates(
            shingles, "shingle", "doc_id", spans_components, having=F.col("mixed")
        )
        counts = shared.groupBy("doc_id").agg(F.count("*").alias("n_shared"))
        with_counts = members.select("neighbourhood", "doc_id", "n_shingles").join(
            counts, "doc_id"
        )
        candidates = workspace.stage(
            with_counts.where(self._reaches(F.col("n_shared"), F.col("n_shingles")))
        )
        return members.join(
            self._with_partner_in_reach(candidates), _MEMBER_COLUMNS, "left_semi"
        )

    def _with_partner_in_reach(self, members: DataFrame) -> DataFrame:
        """Filter to members whose neighbourhood contains a set of compatible size.

        With ``n_shared`` shared shingles, a set can only link to sets up to a maximum size
        (``reach``), and two sets must each satisfy the other's limit. The window runs over one row
        per size rather than one per member.
        """
        numerator, denominator = self._threshold
        max_size = F.floor(
            F.col("n_shared") * (numerator + denominator) / numerator
        ) - F.col("n_shingles")
        with_max_size = members.withColumn("size", max_size)
        size_entries = F.stack(F.lit(2), "n_shingles", "size", "size").alias(
            "size", "reach"
        )
        by_size = with_max_size.select("neighbourhood", size_entries).groupBy(
            "neighbourhood", "size"
        )
        size_window = Window.partitionBy("neighbourhood").orderBy("size")
        key = F.struct("neighbourhood", "size").alias("key")
        running_max = by_size.agg(F.max("reach").alias("reach")).select(
            key, F.max("reach").over(size_window).alias("partner_reach")
        )
        joined = salted_lookup_join(
            with_max_size.select("*", key), running_max, "key", "doc_id"
        )
        return joined.where(F.col("partner_reach") >= F.col("n_shingles")).select(
            _MEMBER_COLUMNS
        )

    def _links_across_components(self, members: DataFrame) -> DataFrame:
        """Compare each pair of blocks in a neighbourhood, unless both are in its largest component."""
        component_sizes = members.groupBy("neighbourhood", "component").agg(
            F.sum(_slot_count()).alias("places")
        )
        layouts = component_sizes.groupBy("neighbourhood").agg(
            F.max(F.struct("places", "component"))["component"].alias("largest"),
            self._blocks(F.sum("places") - F.max("places")).alias("outer"),
            self._blocks(F.max("places")).alias("inner"),
        )
        n_outer, n_inner = F.col("outer"), F.col("inner")
        outside_largest = F.col("component") != F.col("largest")
        block = F.when(outside_largest, _hash_to_block(n_outer, 2)).otherwise(
            n_outer + _hash_to_block(n_inner, 2)
        )
        other_blocks = F.sequence(
            F.lit(0), F.when(outside_largest, n_outer + n_inner).otherwise(n_outer) - 1
        )
        tiles = F.transform(
            F.array_remove(other_blocks, block),
            lambda other: _tile_key(F.least(block, other), F.greatest(block, other)),
        )
        with_layout = salted_lookup_join(members, layouts, "neighbourhood", "doc_id")
        return self._links(with_layout.where(n_outer > 0), tiles)

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        tile = F.explode(tiles).alias("tile")
        tiled = members.select(
            "neighbourhood", tile, "component", "buckets", "sketch", "text"
        )
        grouped = tiled.groupBy("neighbourhood", "tile")
        return grouped.applyInArrow(
            lambda table: self._join_up(table), "node bigint, root bigint"
        )

    def _join_up(self, tile: pa.Table) -> pa.Table:
        """Merge a tile's linked components, mapping each to the smallest one it connects to."""
        initial_labels = tile["component"].to_numpy()
        buckets, sketches = (
            tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
            for name in ("buckets", "sketch")
        )
        get_shingle_sets = cache(
            lambda: _TileShingleSets(tile["text"].combine_chunks(), self.shingle_words)
        )
        labels = initial_labels.copy()
        for row in range(1, len(tile)):
            candidates = np.flatnonzero(labels[:row] != labels[row])
            candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
            passes_sketch = self.sketching.may_reach(
                sketches[candidates], sketches[row], self.similarity
            )
            candidates = candidates[passes_sketch]
            if len(candidates):
                matches = candidates[
                    self._reaches(*get_shingle_sets().overlaps(row, candidates))
                ]
                merged_labels = np.append(labels[matches], labels[row])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        nodes, first_rows = np.unique(initial_labels, return_index=True)
        changed = nodes != labels[first_rows]
        return pa.table({"node": nodes[changed], "root": labels[first_rows][changed]})

    def _blocks(self, n_slots: Column) -> Column:
        return F.ceil(n_slots / self.block_rows)

    @property
    def _threshold(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot drop a pair exactly at it."""
        return Fraction(self.similarity).limit_denominator(10_000).as_integer_ratio()

    def _reaches(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        numerator, denominator = self._threshold
        return intersection * denominator >= union * numerator


class _TileShingleSets:
    """A tile's shingle sets, dictionary-encoded so that intersections are table lookups."""

    def __init__(self, texts: pa.Array, width: int):
        sets = shingle_sets(texts, width)
        unique_hashes, codes = np.unique(sets.values, return_inverse=True)
        self._sets = RaggedArray(codes, sets.bounds)
        self._sizes = sets.sizes
        self._is_held = np.zeros(len(unique_hashes), bool)

    def overlaps(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``row`` with each of ``other_rows``."""
        sizes = self._sizes[other_rows]
        self._is_held[self._sets[row]] = True
        hits = self._is_held[
            self._sets.values[concat_ranges(self._sets.bounds[other_rows], sizes)]
        ]
        self._is_held[self._sets[row]] = False
        intersection = np.add.reduceat(
            hits, sizes_to_bounds(sizes)[:-1], dtype=np.int64
        )
        return intersection, sizes + self._sizes[row] - intersection


def _with_representative(signatures: DataFrame) -> DataFrame:
    min_doc_id = F.min("doc_id").alias("representative")
    return with_group_aggregates(signatures, "fingerprint", "doc_id", min_doc_id).drop(
        "fingerprint"
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, bucket_size`` for buckets with at least two members."""
    members = representatives.select(F.explode("buckets").alias("bucket"), "doc_id")
    size = F.count("*").alias("bucket_size")
    return with_group_aggregates(
        members, "bucket", "doc_id", size, having=F.col("bucket_size") > 1
    )


def _assign_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return each document's list of neighbourhoods.

    A bucket's neighbourhood is the largest bucket that any of its members belongs to.
    """
    largest_bucket = F.max(F.struct("bucket_size", "bucket")).over(
        Window.partitionBy("doc_id")
    )
    with_largest = members.select("bucket", "doc_id", largest_bucket.alias("largest"))
    neighbourhood = F.max("largest")["bucket"].alias("neighbourhood")
    assigned = with_group_aggregates(with_largest, "bucket", "doc_id", neighbourhood)
    return assigned.groupBy("doc_id").agg(
        F.collect_set("neighbourhood").alias("neighbourhood")
    )


def _slot_count() -> Column:
    return 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT)


def _hash_to_block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_blocks)


def _tile_key(first: Column, second: Column) -> Column:
    return F.struct(first.cast("bigint").alias("first"), second.alias("second"))
