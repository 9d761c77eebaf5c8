"""Tests for the storage used during training, which adds up across concurrent training runs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tonemill.models import shards
from tonemill.storage import Workspace

ROWS, WORDS, PADDING = 4000, 100, 156


def _create_examples_df(spark):
    positions = F.sequence(F.lit(1), F.lit(WORDS))
    token_ids = F.transform(
        positions, lambda pos: F.pmod(F.xxhash64("id", pos), F.lit(500))
    )
    padded_ids = (
        F.concat(token_ids, F.array_repeat(F.lit(0), PADDING))
        .cast("array<int>")
        .alias("ids")
    )
    label = (F.col("id") % 2).cast("int").alias("label")
    return spark.range(ROWS, numPartitions=2).select(padded_ids, label)


def test_pack_unpack_round_trip_preserves_ids_across_batches():
    sequences_by_batch = [
        [[0, 0], [], [127, 0, 1, 0]],
        [[128], [256, 0]],
        [[70_000, -1, 0]],
        [[]],
        [[-129]],
    ]
    batches = (
        pa.record_batch(
            {"ids": pa.array(sequences, pa.list_(pa.int32()))}
            | dict.fromkeys(["turn", "draw", "label"], np.arange(len(sequences)))
        )
        for sequences in sequences_by_batch
    )
    unpacked = pa.concat_batches(
        list(
            shards.unpack_sequences(
                [pa.concat_batches(list(shards.pack_sequences(batches)))]
            )
        )
    )
    assert unpacked.to_pylist() == [
        {"ids": ids, "label": label}
        for sequences in sequences_by_batch
        for label, ids in enumerate(sequences)
    ]
