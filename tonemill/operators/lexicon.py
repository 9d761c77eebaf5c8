"""Order-preserving lookup of each word of an array column in a word-keyed table."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill import settings
from tonemill.functions.arrays import let, evaluate_once
from tonemill.operators.joins import join_many_to_one
from tonemill.operators.ordering import Order, take_ordered

TokenLookupFn = Callable[[Column, Column], Column]

_ENTRIES_PER_BUCKET = 8

# Inline entries are serialized as JSON objects, and the parser rejects very long field names.
_MAX_INLINE_KEY_LENGTH = 10_000


class Lexicon:
    """A lookup table with unique string keys, such as a stop list, word index or term weights.

    Exploding, joining and re-aggregating texts would shuffle every word in the corpus, with heavy
    skew on the most frequent words. Instead, entries within the inline limits are embedded in the
    query plan as a literal and looked up per row. If the whole table fits, there is no shuffle.
    Otherwise only the words missing from the inline entries are joined with the table, and
    ``priority`` determines which entries are inlined first.
    """

    def __init__(
        self, df: DataFrame, key: str, value: str | None = None, priority: Order = ()
    ):
        df = df.where(F.isnotnull(key))
        entry_cols = [
            F.col(key).alias("key"),
            (F.col(value) if value else F.lit(True)).alias("value"),
        ]
        self._entries = df.select(*entry_cols)

        max_entries = settings.MAX_INLINE_ENTRIES.get(df.sparkSession)
        candidates_df = (
            take_ordered(df, max_entries + 1, priority)
            if priority
            else df.limit(max_entries + 1)
        )
        collected = _collect_if_small(candidates_df.select(*entry_cols))
        inline_entries = [
            row for row in collected or [] if len(row["key"]) <= _MAX_INLINE_KEY_LENGTH
        ][:max_entries]
        self.is_inline = inline_entries == collected
        self._inline_value = _build_hash_lookup(
            inline_entries, dict(self._entries.dtypes)["value"]
        )

    def translate(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the value for each of ``words``, or null for unmatched words."""
        if self.is_inline:
            return df.withColumn(output_col, F.transform(words, self._inline_value))
        return self._with_join(df, words, output_col, lambda _, values: values)

    def apply(
        self, df: DataFrame, words: Column, output_col: str, result_fn: TokenLookupFn
    ) -> DataFrame:
        """Add ``output_col`` by applying ``result_fn`` to the parallel arrays of words and values."""
        if not self.is_inline:
            return self._with_join(df, words, output_col, result_fn)

        def apply_inline(bound_words: Column) -> Column:
            return let(
                F.transform(bound_words, self._inline_value),
                lambda values: result_fn(bound_words, values),
            )

        return df.withColumn(output_col, let(words, apply_inline))

    def keep(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the elements of ``words`` that are in the table."""
        return self._filter(df, words, output_col, F.isnotnull)

    def remove(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the elements of ``words`` that are not in the table."""
        return self._filter(df, words, output_col, F.isnull)

    def _filter(
        self,
        df: DataFrame,
        words: Column,
        output_col: str,
        predicate: Callable[[Column], Column],
    ) -> DataFrame:
        if self.is_inline:
            filtered_words = F.filter(
                words, lambda word: predicate(self._inline_value(word))
            )
            return df.withColumn(output_col, filtered_words)

        def filter_by_value(bound_words: Column, values: Column) -> Column:
            return F.filter(bound_words, lambda _, index: predicate(values[index]))

        return self._with_join(df, words, output_col, filter_by_value)

    def _with_join(
        self, df: DataFrame, words: Column, output_col: str, result_fn: TokenLookupFn
    ) -> DataFrame:
        """Resolve inline lookup misses with a join, then merge the values back into their rows.

        The row key is a hash of the words and integer columns. It is deterministic, so the input
        need not be materialized, and rows that share a key need the same lookup values.
        """
        integer_cols = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
        row_key = F.unhex(F.md5(F.to_json(F.struct("_words", *integer_cols))))
        keyed_df = df.withColumn("_words", evaluate_once(words)).withColumn(
            "_row", row_key
        )

        def key_if_missing(word: Column, index: Column) -> Column:
            entry = F.struct(index.alias("place"), word.alias("key"))
            return F.when(self._inline_value(word).isNull(), entry)

        def lookup_inline(word: Column, index: Column) -> Column:
            return F.struct(
                index.alias("place"), self._inline_value(word).alias("value")
            )

        misses_df = keyed_df.select(
            "_row", F.inline(F.array_compact(F.transform("_words", key_if_missing)))
        )
        resolved_df = (
            join_many_to_one(misses_df, self._entries, "key", "left")
            .groupBy("_row")
            .agg(F.collect_set(F.struct("place", "value")).alias("_joined"))
        )
        inline_hits = F.filter(
            F.transform("_words", lookup_inline),
            lambda entry: entry["value"].isNotNull(),
        )
        values = F.sort_array(F.concat(inline_hits, F.coalesce("_joined", F.array())))[
            "value"
        ]
        result = let(
            values, lambda bound_values: result_fn(F.col("_words"), bound_values)
        )
        result_df = keyed_df.join(resolved_df, "_row", "left").withColumn(
            output_col, result
        )
        return result_df.drop("_row", "_words", "_joined")


def stop_list(stop_words: DataFrame) -> Lexicon:
    """Deduplicate a stop word table and build a lexicon keyed by ``term``."""
    return Lexicon(stop_words.distinct(), "term")


def _collect_if_small(entries: DataFrame) -> list[dict] | None:
    """Collect row-limited entries with their key hashes, or return None if over the byte limit."""
    serialized = F.to_json(
        F.collect_list(F.struct(F.hash("key").alias("hash"), "key", "value"))
    )
    is_within_limit = F.octet_length(serialized) <= settings.MAX_INLINE_BYTES.get(
        entries.sparkSession
    )
    payload = entries.agg(F.when(is_within_limit, serialized)).first()[0]
    return payload and json.loads(payload)


def _build_hash_lookup(
    entries: list[dict], value_type: str
) -> Callable[[Column], Column]:
    """Build an O(1) lookup from small hash-bucketed maps, since Spark's map lookup is linear."""
    buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for entry in entries:
        buckets[entry["hash"] % len(buckets)][entry["key"]] = entry.get("value")
    schema = f"array<map<string,{value_type}>>"
    bucket_maps = F.from_json(F.lit(json.dumps(buckets)), schema, {"mode": "FAILFAST"})
    return lambda word: bucket_maps[F.pmod(F.hash(word), F.lit(len(buckets)))][word]
