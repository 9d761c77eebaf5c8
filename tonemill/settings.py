"""Size thresholds that select the execution plan. They do not affect results for valid input."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class ConfigLimit:
    """An integer limit that can be overridden by setting ``key`` in the Spark session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set ``values`` in the session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Maximum size of a dictionary that is sent to tasks inlined in an expression.
MAX_INLINE_ENTRIES = ConfigLimit("spark.tonemill.inlineEntries", 100_000)
MAX_INLINE_BYTES = ConfigLimit("spark.tonemill.inlineBytes", 8 * MIB)

# Maximum measured size of the broadcast side of a join.
MAX_BROADCAST_BYTES = ConfigLimit("spark.tonemill.broadcastBytes", 32 * MIB)

# Maximum rows per join key sent to a single task before the key is salted.
HOT_KEY_ROWS = ConfigLimit("spark.tonemill.hotKeyRows", 500_000)

# Maximum size of a multiline CSV record. Larger records are reported as an unclosed quote.
RECORD_BYTES = ConfigLimit("spark.tonemill.recordBytes", 64 * MIB)

# Maximum size of a streaming table that is fully rewritten after every batch.
REWRITE_BYTES = ConfigLimit("spark.tonemill.rewriteBytes", 64 * MIB)

# Size of the weight updates that a single task aggregates after a training pass.
MERGE_BYTES = ConfigLimit("spark.tonemill.mergeBytes", 64 * MIB)
