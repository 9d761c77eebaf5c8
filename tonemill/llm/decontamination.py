"""Detect short benchmark items contained in long documents.

An item embedded in a long document has high containment but very low Jaccard similarity, so a
single fixed MinHash length would miss it. Items and documents are therefore partitioned by set
size, as in LSH Ensemble (Zhu et al., 2016). For each pair of partitions, the containment threshold
is converted to a Jaccard threshold, which determines the signature length. Signatures use one
permutation hashing (Li, Owen and Zhang, 2012): the minimum hash in each of ``2 ** bits`` bins, so
a long signature costs no more than a short one. Every candidate is verified by exact containment.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    RaggedArray,
    sizes_to_bounds,
    isin_sorted,
    map_text_chunks,
    concat_ranges,
    shingle_sets,
    to_signed,
)
from tonemill.llm.key_filter import BloomFilter
from tonemill.operators.joins import fits_broadcast
from tonemill.settings import MAX_BROADCAST_BYTES, HOT_KEY_ROWS
from tonemill.storage import Workspace, stage

_MATCHES_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, containment double"
_SHINGLE_SET_FIELDS = "size_class int, shingles array<bigint>, depths array<tinyint>"
_ITEM_SETS_SCHEMA = (
    f"item_id bigint, n_bytes bigint, needed bigint, {_SHINGLE_SET_FIELDS}"
)
_DOC_SETS_SCHEMA = (
    f"doc_id bigint, text_hash bigint, probes array<bigint>, {_SHINGLE_SET_FIELDS}"
)

# An array has fewer than 2 ** 31 elements.
_NUM_SIZE_CLASSES = 31

# Per-item overhead counted against the block size, in addition to the item's text.
_ITEM_OVERHEAD_BYTES = 32

_PREFILTER_BITS = 22


@dataclass(frozen=True)
class Decontamination:
    """Match documents to benchmark items by the fraction of each item's shingles they contain.

    A pair matches when that fraction is at least ``containment``. ``miss_chance`` bounds the false
    negative probability for a pair at the threshold. Items have columns ``item_id, text``, and
    their signatures are computed on the executors. If the items fit in ``block_bytes``, they are
    sent to the document tasks as a single index, avoiding a shuffle. Otherwise, the signatures of
    both sides are joined. Either way, the search scans the documents once.

    Null texts and texts without words never match. A text shorter than a shingle matches only an
    identical word sequence. Texts are never truncated. Duplicate rows count once, items with a
    null id are ignored, and documents with a null id are matched as usual. If there are no items,
    every document is clean; if there are no documents, the result is empty. Other columns are
    ignored, regardless of their names.
    """

    shingle_words: int = 5
    containment: float = 0.8
    miss_chance: float = 1e-9
    block_bytes: int = 8 << 20

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id, item_id, containment`` for every verified pair."""
        return self._matches(docs, items).drop("text_hash")

    def report(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id, contaminated, n_items`` and the best ``item_id, containment`` per row.

        Ties are broken by the smallest item id. Clean documents have a null item and containment 0.
        """
        best_item_id = F.min(F.struct(-F.col("containment"), "item_id"))["item_id"]
        doc_matches = self._matches(docs, items).groupBy(
            _null_safe_doc_key(F.col("text_hash")).alias("key")
        )
        doc_matches = doc_matches.agg(
            F.count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("containment").alias("containment"),
        )
        keyed_docs = docs.select(
            "doc_id", _null_safe_doc_key(F.xxhash64("text")).alias("key")
        )
        return keyed_docs.join(doc_matches, "key", "left").select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
        )

    def keep(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that match no item, preserving all columns."""
        matched = self._matches(docs, items).select("doc_id", "text_hash").distinct()
        matched = F.broadcast(matched) if fits_broadcast(matched) else matched
        same_id = docs["doc_id"].eqNullSafe(matched["doc_id"])
        return docs.join(
            matched,
            same_id & (F.xxhash64(docs["text"]) == matched["text_hash"]),
            "anti",
        )

    def signature_bits(self, item_class: int, doc_class: int) -> int:
        """Return the minimum number of bin bits that meets ``miss_chance`` for two size classes.

        A size class covers sets of ``2 ** class`` up to twice as many shingles.
        """
        min_item_size = 2**item_class
        max_doc_size = 2 ** (doc_class + 1) - 1
        n_shared = int(self.needed(min_item_size))
        union_size = max_doc_size + 2 * min_item_size - n_shared
        jaccard = n_shared / union_size
        for bits in range(1, 64):
            load_factor = union_size / 2**bits
            occupancy = -math.expm1(-load_factor)
            # The first estimate applies when bins hold several shared shingles, else the second.
            p_no_bin_match = (
                (1 - jaccard * occupancy) ** 2**bits if 2**bits < n_shared else 0
            )
            p_no_shared_sampled = max(1 - occupancy / load_factor, 0) ** n_shared
            if max(p_no_bin_match, p_no_shared_sampled) <= self.miss_chance:
                return bits
        return 64

    def needed(self, item_sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of an item's shingles that a document must contain to match."""
        threshold = Fraction(self.containment).limit_denominator(10_000)
        return -(-item_sizes * threshold.numerator // threshold.denominator)

    def _matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        )
        valid_items = (
            items.select(F.col("item_id").cast("bigint"), "text").dropna().distinct()
        )
        with Workspace(spark) as workspace:
            item_sets = map_text_chunks(
                valid_items, self._item_sets, _ITEM_SETS_SCHEMA
            ).where(F.size("shingles") > 0)
            item_sets = workspace.stage(
                item_sets.withColumn("item", F.monotonically_increasing_id())
            )
            n_bytes = item_sets.agg(
                F.sum(F.col("n_bytes") + _ITEM_OVERHEAD_BYTES)
            ).first()[0]
            if n_bytes is None:
                matches = spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)
            elif n_bytes <= self.block_bytes:
                index = _ItemIndex(self, item_sets.toArrow())
                matches = workspace.stage(
                    map_text_chunks(texts, index.search, _MATCHES_SCHEMA)
                )
            else:
                matches = workspace.stage(self._joined(texts, item_sets, workspace))
            return stage(matches.distinct())

    def _item_sets(self, chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk["text"], self.shingle_words)
        depths = _min_signature_bits(sets, np.arange(len(sets.values)), sets.rows)
        return {
            "item_id": chunk["item_id"],
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "needed": self.needed(sets.sizes),
            "size_class": _size_class(sets.sizes),
            "shingles": sets.to_arrow(),
            "depths": RaggedArray(depths.astype(np.int8), sets.bounds).to_arrow(),
        }

    def _doc_sets(self, item_filter: BloomFilter, chunk: pa.RecordBatch) -> dict:
        """Compute the shingle set of each document.

        ``probes`` are the shingles that pass the Bloom filter; ``depths`` is aligned with them.
        """
        sets = shingle_sets(chunk["text"], self.shingle_words)
        passes_filter = item_filter.may_hold(to_signed(sets.values))
        probes = sets.where(passes_filter)
        depths = _min_signature_bits(sets, np.flatnonzero(passes_filter), probes.rows)
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "probes": probes.to_arrow(),
            "size_class": _size_class(sets.sizes),
            "shingles": sets.to_arrow(),
            "depths": RaggedArray(depths.astype(np.int8), probes.bounds).to_arrow(),
        }

    def _joined(
        self, texts: DataFrame, item_sets: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Find the same matches as ``_ItemIndex`` using joins, without collecting the items."""
        postings = _explode_signatures(item_sets, "item", "shingles")
        item_filter = BloomFilter.of(
            postings, MAX_BROADCAST_BYTES.get(texts.sparkSession) // 2
        )
        doc_sets = map_text_chunks(
            texts, partial(self._doc_sets, item_filter), _DOC_SETS_SCHEMA
        )
        doc_sets = doc_sets.where(F.size("probes") > 0)
        doc_sets = workspace.stage(
            doc_sets.withColumn("doc", F.monotonically_increasing_id())
        )

        classes = range(_NUM_SIZE_CLASSES)
        bits_json = json.dumps(
            [[self.signature_bits(i, d) for d in classes] for i in classes]
        )
        bits = F.from_json(F.lit(bits_json), "array<array<int>>")
        bits = bits[F.col("item_class")][F.col("doc_class")]
        pairs = _salted_join(
            _explode_signatures(doc_sets, "doc", "probes"), postings, workspace
        )
        pairs = pairs.where(F.greatest("doc_depth", "item_depth") <= bits)
        candidates = workspace.stage(pairs.select("doc", "item").distinct())

        item_shingles = item_sets.select(
            "item", "item_id", "needed", F.col("shingles").alias("wanted")
        )
        joined = candidates.join(item_shingles, "item").join(doc_sets, "doc")
        joined = joined.withColumn(
            "held", F.size(F.array_intersect("shingles", "wanted"))
        )
        containment = (F.col("held") / F.size("wanted")).alias("containment")
        verified = joined.where(F.col("held") >= F.col("needed"))
        return verified.select("doc_id", "text_hash", "item_id", containment)


def _explode_signatures(sets: DataFrame, side: str, hashes_col: str) -> DataFrame:
    """Return one row per hash with its set id, size class, ``key`` and depth."""
    entries = F.inline(F.arrays_zip(hashes_col, "depths")).alias("key", f"{side}_depth")
    return sets.select(side, F.col("size_class").alias(f"{side}_class"), entries)


def _salted_join(
    probes: DataFrame, postings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join on ``key``, salting both sides of hot keys that produce too many pairs for one task."""
    pairs_per_task = HOT_KEY_ROWS.get(probes.sparkSession)
    key_counts = probes.groupBy("key").agg(F.count("*").alias("n_docs"))
    key_counts = key_counts.join(
        postings.groupBy("key").agg(F.count("*").alias("n_items")), "key"
    )
    n_salts = F.ceil(F.col("n_docs") / pairs_per_task * F.col("n_items"))
    n_doc_salts = F.least("n_docs", n_salts)
    hot_keys = key_counts.where(n_salts > 1).select(
        "key",
        n_doc_salts.alias("doc_shares"),
        F.ceil(n_salts / n_doc_salts).alias("item_shares"),
    )
    hot_keys = workspace.stage(hot_keys)
    hot_keys = F.broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.join(hot_keys, "key", "left").fillna(1, ["doc_shares", "item_shares"])
        salt = F.pmod(F.xxhash64(side), F.col(f"{side}_shares")).alias(f"{side}_salt")
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_shares") - 1))
        df = df.select("*", salt, other_salts.alias(f"{other_side}_salt"))
        return df.drop("doc_shares", "item_shares")

    probes = add_salts(probes, "doc", "item")
    postings = add_salts(postings, "item", "doc")
    return probes.join(postings, ["key", "doc_salt", "item_salt"])


def _null_safe_doc_key(text_hash: Column) -> Column:
    """Build a join key that lets rows with a null id join to their own matches."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), text_hash.alias("text_hash")
    )


class _ItemIndex:
    """Inverted index over one block of items, with shingle postings for each size partition."""

    def __init__(self, settings: Decontamination, items: pa.Table):
        self._settings = settings
        self._ids = items["item_id"].to_numpy()
        shingles = pc.list_flatten(items["shingles"]).to_numpy().view(np.uint64)
        self._sets = RaggedArray(
            shingles,
            sizes_to_bounds(pc.list_value_length(items["shingles"]).to_numpy()),
        )
        self._sizes = self._sets.sizes
        item_rows = self._sets.rows
        classes = _size_class(self._sizes)[item_rows]
        depths = pc.list_flatten(items["depths"]).to_numpy()
        order = np.argsort(self._sets.values, kind="stable")
        self._postings = {}
        for item_class in np.unique(classes).tolist():
            indices = order[classes[order] == item_class]
            self._postings[item_class] = (
                self._sets.values[indices],
                item_rows[indices],
                depths[indices],
            )
        self._may_hold = np.zeros(1 << _PREFILTER_BITS, bool)
        self._may_hold[self._sets.values >> (64 - _PREFILTER_BITS)] = True

    def search(self, chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk["text"], self._settings.shingle_words)
        probes = RaggedArray(np.arange(len(sets.values)), sets.bounds)
        probes = probes.where(self._may_hold[sets.values >> (64 - _PREFILTER_BITS)])
        probes = probes.where(self._is_posted(sets.values[probes.values]))
        doc_rows, item_ids, containments = [], [], []
        for row in np.flatnonzero(probes.sizes):
            candidates = self._candidates(sets, row, probes[row])
            n_shared = self._shingles_held(sets[row], candidates)
            is_match = n_shared >= self._settings.needed(self._sizes[candidates])
            doc_rows.extend([row] * is_match.sum())
            item_ids.extend(self._ids[candidates[is_match]])
            containments.extend((n_shared / self._sizes[candidates])[is_match])
        doc_keys = chunk.select(["doc_id", "text_hash"]).take(
            pa.array(doc_rows, pa.int64())
        )
        return {
            **doc_keys.to_pydict(),
            "item_id": item_ids,
            "containment": containments,
        }

    def _is_posted(self, hashes: np.ndarray) -> np.ndarray:
        masks = [
            isin_sorted(hashes, item_hashes)
            for item_hashes, _, _ in self._postings.values()
        ]
        return reduce(np.logical_or, masks, np.zeros(len(hashes), bool))

    def _candidates(
        self, sets: RaggedArray, row: int, positions: np.ndarray
    ) -> np.ndarray:
        """Return the items whose signature matches the document's in at least one bin."""
        hashes = sets.values[positions]
        depths = _min_signature_bits(sets, positions, row)
        doc_class = int(_size_class(len(sets[row])))
        candidates = []
        for item_class, (item_hashes, item_rows, item_depths) in self._postings.items():
            bits = self._settings.signature_bits(item_class, doc_class)
            signature = hashes[depths <= bits]
            starts = np.searchsorted(item_hashes, signature)
            hits = concat_ranges(
                starts, np.searchsorted(item_hashes, signature, "right") - starts
            )
            candidates.append(item_rows[hits[item_depths[hits] <= bits]])
        return np.unique(np.concatenate(candidates))

    def _shingles_held(
        self, doc_shingles: np.ndarray, item_rows: np.ndarray
    ) -> np.ndarray:
        shingles = self._sets.values[
            concat_ranges(self._sets.bounds[item_rows], self._sizes[item_rows])
        ]
        item_sets = RaggedArray(shingles, sizes_to_bounds(self._sizes[item_rows]))
        return item_sets.where(isin_sorted(shingles, doc_shingles)).sizes


def _size_class(sizes: np.ndarray | int) -> np.ndarray:
    """Return ``floor(log2(sizes))``."""
    return np.frexp(sizes)[1] - 1


def _min_signature_bits(
    sets: RaggedArray, positions: np.ndarray, rows: np.ndarray | int
) -> np.ndarray:
    """Return each hash's depth: the fewest bin bits at which it is part of the signature.

    A hash is in the signature when it is the minimum of its bin. Bins are defined by leading bits,
    so the depth is the first bit at which the hash differs from the next smaller one.
    """
    diff_bits = sets.values[positions] ^ sets.values[positions - 1]
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    return np.where(positions == sets.bounds[rows], 0, 65 - np.bitwise_count(diff_bits))
