"""Deduplicate repeated passages using a sparse suffix array.

Each window of ``min_words`` words selects its minimiser: the position whose next ``prefix_words``
words have the lowest hash. Identical windows select the same position, so only those suffixes
(about one in fourteen) need sorting. Adjacent sorted suffixes that share a prefix are compared
word by word in both directions.

The sort order depends only on the right context, so when three or more suffixes share a prefix,
the best match to the left may not be adjacent. Such suffixes are marked ``crowded``. Any of their
windows not matched by a neighbour are compared in full in a final pass, making the result exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    RaggedArray,
    TokenizedTexts,
    sizes_to_bounds,
    map_text_chunks,
    concat_ranges,
    to_signed,
    hash_windows,
    find_word_boundaries,
)
from tonemill.llm.lanes import with_group_aggregates
from tonemill.storage import Workspace, stage

_SUFFIXES_SCHEMA = "prefix bigint, continuation int, doc_id bigint, place int"
_NEIGHBOURS_SCHEMA = "doc_id bigint, place int, earlier_id bigint, earlier_place int"
_EXCERPTS_SCHEMA = "doc_id bigint, start int, earlier_id bigint, words binary"
_MATCHES_SCHEMA = "doc_id bigint, start int, end int, earlier_id bigint, window bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, shares_passage boolean, n_removed_words bigint, "
    "removed array<struct<start: int, end: int>>, text string"
)


@dataclass(frozen=True)
class RepeatedPassages:
    """Remove every sequence of ``min_words`` words that already occurred in any document.

    Documents are ordered by ``doc_id`` and the first occurrence is kept. Matching is case-sensitive
    and ignores differences in whitespace between words.

    Null, empty and short texts are returned unchanged, and long text is never truncated. Rows with
    the same ``doc_id`` are treated as copies of one document, rows with a null id are dropped, and
    empty input gives an empty result. Other columns are ignored.
    """

    min_words: int = 50
    prefix_words: int = 24

    def __post_init__(self):
        if not 1 <= self.prefix_words <= self.min_words:
            raise ValueError("prefix_words must lie between 1 and min_words.")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, shares_passage, n_removed_words, removed`` and the remaining ``text``.

        ``removed`` lists end-exclusive code point ranges in the original text.
        ``shares_passage`` flags every document that shares a passage with another document,
        including the one that keeps the first occurrence.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
            F.isnotnull("doc_id")
        )
        with Workspace(docs.sparkSession) as workspace:
            suffixes = workspace.stage(
                map_text_chunks(texts, self._suffixes, _SUFFIXES_SCHEMA)
            )
            ordered = suffixes.repartitionByRange(*suffixes.columns)
            ordered = ordered.sortWithinPartitions(*suffixes.columns)
            neighbours = workspace.stage(
                ordered.mapInArrow(_compare_adjacent_suffixes, _NEIGHBOURS_SCHEMA)
            )
            matches = workspace.stage(self._extended(neighbours, texts, workspace))
            duplicates = stage(_group_spans_by_document(self._completed(matches)))
        rows = texts.join(duplicates, "doc_id", "left").dropDuplicates(["doc_id"])
        return map_text_chunks(rows, _remove_spans, _RESULT_SCHEMA)

    @property
    def _reach(self) -> int:
        """Maximum number of words a window extends past its minimiser's prefix on either side."""
        return self.min_words - self.prefix_words

    def _minimisers(self, prefixes: RaggedArray) -> RaggedArray:
        """Return the index in ``prefixes`` of each window's minimum hash, leftmost on ties."""
        minima = prefixes.values << 32 | np.arange(
            len(prefixes.values), dtype=np.uint64
        )
        width = 1
        while width <= self._reach:
            step = min(width, self._reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        counts = np.maximum(prefixes.sizes - self._reach, 0)
        indices = minima[concat_ranges(prefixes.bounds[:-1], counts)].astype(np.uint32)
        return RaggedArray(indices.astype(np.int64), sizes_to_bounds(counts))

    def _suffixes(self, chunk: pa.RecordBatch) -> dict:
        """Return the minimiser suffixes, keyed by hashes of the prefix and the words after it."""
        prefixes = hash_windows(
            TokenizedTexts.of(chunk["text"], lower=False).hashes, self.prefix_words
        )
        minimisers = self._minimisers(prefixes)
        distinct = minimisers.where(np.diff(minimisers.values, prepend=-1) != 0)
        rows = distinct.rows
        next_indices = distinct.values + self.prefix_words
        has_next = next_indices < prefixes.bounds[rows + 1]
        return {
            "prefix": to_signed(prefixes.values[distinct.values]),
            "continuation": prefixes.values.take(next_indices, mode="clip").astype(
                np.int32
            )
            * has_next,
            "doc_id": chunk["doc_id"].take(rows),
            "place": distinct.values - prefixes.bounds[rows],
        }

    def _extended(
        self, neighbours: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Join an excerpt around each earlier suffix to its later neighbour and compare them.

        A suffix has at most two neighbours, so the data collected per document is bounded by the
        document's length.
        """
        doc_ids = neighbours.select(
            F.explode(F.array("doc_id", "earlier_id")).alias("doc_id")
        )
        texts = texts.join(doc_ids.distinct(), "doc_id", "left_semi")
        texts = workspace.stage(texts.dropDuplicates(["doc_id"]))

        is_pair = F.isnotnull("earlier_id")
        request = F.struct(F.col("doc_id").alias("later_id"), "place", "earlier_place")
        requests = (
            neighbours.where(is_pair).groupBy("earlier_id").agg(F.collect_list(request))
        )
        source_texts = texts.join(requests.toDF("doc_id", "requests"), "doc_id")
        excerpts = map_text_chunks(source_texts, self._quote, _EXCERPTS_SCHEMA).groupBy(
            "doc_id"
        )
        excerpt = F.struct("start", "earlier_id", "words")
        excerpts = excerpts.agg(F.collect_list(excerpt).alias("quotes"))
        crowded = neighbours.where(~is_pair).groupBy("doc_id")
        crowded = crowded.agg(F.collect_list("place").alias("crowded"))
        enriched = texts.join(excerpts, "doc_id", "left").join(
            crowded, "doc_id", "left"
        )
        return map_text_chunks(enriched, self._extend, _MATCHES_SCHEMA)

    def _quote(self, chunk: pa.RecordBatch) -> dict:
        words = TokenizedTexts.of(chunk["text"], lower=False).hashes
        excerpts = []
        for row, document in enumerate(chunk.drop_columns("text").to_pylist()):
            alignments = defaultdict(list)
            for later_id, later_pos, earlier_pos in map(
                dict.values, document["requests"]
            ):
                shift = later_pos - earlier_pos
                start = max(earlier_pos - self._reach, 0, -shift)
                alignments[later_id, shift].append(
                    (start, earlier_pos + self.min_words)
                )
            excerpts.extend(
                (
                    later_id,
                    start + shift,
                    document["doc_id"],
                    words[row][start:end].tobytes(),
                )
                for (later_id, shift), spans in alignments.items()
                for start, end in _merge_spans(spans)
            )
        return _rows_to_columns(excerpts, "doc_id", "start", "earlier_id", "words")

    def _extend(self, chunk: pa.RecordBatch) -> dict:
        """Return excerpt matches of at least ``min_words`` words, then the unresolved windows."""
        words = TokenizedTexts.of(chunk["text"], lower=False).hashes
        prefixes = hash_windows(words, self.prefix_words)
        windows = hash_windows(words, self.min_words)
        is_crowded = RaggedArray(np.zeros(len(prefixes.values), bool), prefixes.bounds)
        is_matched = RaggedArray(np.zeros(len(windows.values), bool), windows.bounds)
        matches = []
        for row, document in enumerate(chunk.drop_columns("text").to_pylist()):
            positions = np.array(document["crowded"] or [], int)
            is_crowded[row][positions[positions < len(is_crowded[row])]] = True
            for offset, earlier_id, excerpt in map(
                dict.values, document["quotes"] or []
            ):
                for start, end in _find_matching_runs(
                    words[row], offset, excerpt, self.min_words
                ):
                    matches.append((document["doc_id"], start, end, earlier_id, None))
                    is_matched[row][start : end - self.min_words + 1] = True

        minimisers = self._minimisers(prefixes).values
        unresolved = np.flatnonzero(is_crowded.values[minimisers] & ~is_matched.values)
        rows = windows.rows[unresolved]
        starts = unresolved - windows.bounds[rows]
        unresolved_windows = {
            "doc_id": chunk["doc_id"].take(rows),
            "start": pa.array(starts),
            "end": pa.array(starts + self.min_words),
            "earlier_id": pa.nulls(len(rows), pa.int64()),
            "window": pa.array(to_signed(windows.values[unresolved])),
        }
        return {
            name: pa.concat_arrays(
                [pa.array(values, pa.int64()), unresolved_windows[name]]
            )
            for name, values in _rows_to_columns(matches, *unresolved_windows).items()
        }

    def _completed(self, matches: DataFrame) -> DataFrame:
        """Return ``doc_id, start, end, earlier_id`` of matches and duplicate unresolved windows."""
        location = F.struct("doc_id", "start")
        duplicate_windows = with_group_aggregates(
            matches.where(F.isnotnull("window")).select("doc_id", "start", "window"),
            "window",
            "doc_id",
            F.min(location).alias("first"),
            F.count("*").alias("n"),
            having=F.col("n") > 1,
        )
        later_occurrences = duplicate_windows.where(location != F.col("first")).select(
            "doc_id", "start", F.col("start") + self.min_words, F.col("first.doc_id")
        )
        return matches.where(F.isnull("window")).drop("window").union(later_occurrences)


def _compare_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair adjacent suffixes that share a prefix, and also emit crowded suffixes unpaired.

    A run of equal prefixes is crowded if it has more than two suffixes or may cross a batch
    boundary. Unpaired rows have a null ``earlier_id`` and ``earlier_place``.
    """
    for batch in filter(len, batches):
        prefix, ids, positions = (
            batch[name].to_numpy() for name in ("prefix", "doc_id", "place")
        )
        same_prefix = prefix[1:] == prefix[:-1]
        run_ids = sizes_to_bounds(~same_prefix)
        crowded = np.flatnonzero(
            (np.bincount(run_ids)[run_ids] > 2)
            | (run_ids == 0)
            | (run_ids == run_ids[-1])
        )

        left = np.flatnonzero(
            same_prefix & ((ids[1:] != ids[:-1]) | (positions[1:] != positions[:-1]))
        )
        same_doc = ids[left] == ids[left + 1]
        is_ascending = np.where(
            same_doc, positions[left] < positions[left + 1], ids[left] < ids[left + 1]
        )
        later = np.concatenate([left + is_ascending, crowded])
        earlier = pa.concat_arrays(
            [pa.array(left + ~is_ascending), pa.nulls(len(crowded), pa.int64())]
        )
        suffixes = batch.select(["doc_id", "place"])
        yield pa.RecordBatch.from_arrays(
            [*suffixes.take(later).columns, *suffixes.take(earlier).columns],
            ["doc_id", "place", "earlier_id", "earlier_place"],
        )


def _find_matching_runs(
    words: np.ndarray, offset: int, excerpt: bytes, min_words: int
) -> list[list[int]]:
    """Return ranges of at least ``min_words`` words matching ``excerpt`` aligned at ``offset``."""
    excerpt_words = np.frombuffer(excerpt, np.uint64)
    doc_words = words[offset : offset + len(excerpt_words)]
    changes = np.diff(
        doc_words == excerpt_words[: len(doc_words)], prepend=False, append=False
    )
    runs = offset + np.flatnonzero(changes).reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= min_words].tolist()


def _group_spans_by_document(duplicates: DataFrame) -> DataFrame:
    """Return ``doc_id, shares_passage`` and ``spans``, the word ranges to remove."""
    both_sides = F.stack(F.lit(2), "doc_id", F.array("start", "end"), "earlier_id")
    is_cross_doc = (F.col("doc_id") != F.col("earlier_id")).alias("across")
    return (
        duplicates.select(is_cross_doc, both_sides.alias("doc_id", "span"))
        .groupBy("doc_id")
        .agg(
            F.bool_or("across").alias("shares_passage"),
            F.collect_list("span").alias("spans"),
        )
    )


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    rows = []
    for document in chunk.to_pylist():
        text, spans = document["text"], list(_merge_spans(document["spans"] or []))
        removed, n_words = (
            _to_character_ranges(text, spans) if text and spans else ([], 0)
        )
        if removed:
            bounds = [0, *(bound for span in removed for bound in span), len(text)]
            text = "".join(
                text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
            )
        rows.append(
            (
                document["doc_id"],
                bool(document["shares_passage"]),
                n_words,
                removed,
                text,
            )
        )
    return _rows_to_columns(
        rows, "doc_id", "shares_passage", "n_removed_words", "removed", "text"
    )


def _to_character_ranges(
    text: str, spans: list[tuple[int, int]]
) -> tuple[list[tuple], int]:
    """Convert word ranges to code point ranges, and also return their total word count."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts, ends = find_word_boundaries(np.append(code_points, 0x20))
    spans = [
        (first, min(last, len(starts))) for first, last in spans if first < len(starts)
    ]
    char_ranges = [(int(starts[first]), int(ends[last - 1])) for first, last in spans]
    return char_ranges, sum(last - first for first, last in spans)


def _merge_spans(spans: Iterable) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and yield them in sorted order."""
    current = None
    for start, end in sorted(spans):
        if current and start > current[1]:
            yield current
            current = None
        current = (current[0], max(current[1], end)) if current else (start, end)
    if current:
        yield current


def _rows_to_columns(rows: list[tuple], *names: str) -> dict[str, list]:
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}
