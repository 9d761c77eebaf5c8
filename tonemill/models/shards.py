"""Per-shard operations run inside Spark tasks: Adam updates, delta averaging and scoring.

Training state is a matrix with one column per weight. Row 0 holds the weights, and rows 1 and 2
hold Adam's moment estimates. If the state has only the weights row, the moments start at zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tonemill.models.networks import Batch, Network, Weights

DELTA_SCHEMA = "part int, examples bigint, changed binary, changes binary"
PACKED_SCHEMA = (
    "turn bigint, draw bigint, label int, length int, id_bytes int, packed binary"
)

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7

_SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class StateLayout:
    """State matrix layout: ``depth`` rows of flattened arrays, merged in ``parts`` column slices."""

    shapes: dict[str, tuple[int, ...]]
    depth: int
    parts: int

    @property
    def size(self) -> int:
        return sum(math.prod(shape) for shape in self.shapes.values())

    def part(self, index: int) -> slice:
        return slice(
            self.size * index // self.parts, self.size * (index + 1) // self.parts
        )

    def views(self, vector: np.ndarray) -> Weights:
        chunks = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        )
        return {
            name: chunk.reshape(self.shapes[name])
            for name, chunk in zip(self.shapes, chunks)
        }


@dataclass(frozen=True)
class LocalAdamTrainer:
    """Runs mini-batch Adam on a single shard, starting from the global state."""

    network: Network
    layout: StateLayout
    batch_size: int
    learning_rate: float

    def run(
        self, start: np.ndarray, completed_steps: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Train on a shard of packed rows and yield one delta row per part of the layout."""
        delta, num_examples = self.changes(
            start, completed_steps, unpack_sequences(batches)
        )
        for part in range(self.layout.parts if num_examples else 0):
            yield _encode_delta_row(
                part, num_examples, delta[:, self.layout.part(part)]
            )

    def changes(
        self, start: np.ndarray, completed_steps: int, batches: Iterable[pa.RecordBatch]
    ) -> tuple[np.ndarray, int]:
        """Train from ``start`` and return the state delta and the number of examples processed."""
        state = np.zeros((3, self.layout.size), np.float32)
        state[: len(start)] = start
        weights, first_moments, second_moments = (
            self.layout.views(row) for row in state
        )
        num_examples = 0
        for step, batch in enumerate(
            iter_mini_batches(batches, self.batch_size), completed_steps + 1
        ):
            self._step(weights, first_moments, second_moments, batch, step)
            num_examples += len(batch)
        return state[: len(start)] - start, num_examples

    def _step(
        self,
        weights: Weights,
        first_moments: Weights,
        second_moments: Weights,
        batch: pa.RecordBatch,
        step: int,
    ) -> None:
        labels = batch["label"].to_numpy().astype(np.float32)
        gradient = self.network.gradient(weights, _to_batch(batch["ids"]), labels)
        step_size = (
            self.learning_rate * math.sqrt(1 - _BETA_2**step) / (1 - _BETA_1**step)
        )
        for name, values in gradient.values.items():
            # Scale the gradient so a partial final batch is weighted by its actual size.
            grad = values.astype(np.float32, order="C") * (len(batch) / self.batch_size)
            arrays = weights[name], first_moments[name], second_moments[name]
            if name == "embedding" and gradient.rows is not None:
                active_rows = [array.take(gradient.rows, axis=0) for array in arrays]
                _apply_adam_update(*active_rows, grad, step_size)
                for array, updated in zip(arrays, active_rows):
                    put_rows(array, gradient.rows, updated)
            else:
                _apply_adam_update(*arrays, grad, step_size)


def pack_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode ``ids`` as bytes using the narrowest integer type, stripping trailing zero padding."""
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy()
        offsets = batch["ids"].offsets.to_numpy()
        itemsize = np.min_scalar_type(
            min(ids.min(initial=0), -1 - ids.max(initial=0))
        ).itemsize
        buffer, boundaries = (
            ids.astype(f"<i{itemsize}").tobytes(),
            (offsets - offsets[0]).tolist(),
        )
        packed = [
            buffer[start * itemsize : end * itemsize]
            for start, end in pairwise(boundaries)
        ]
        yield pa.record_batch(
            {
                "turn": batch["turn"],
                "draw": batch["draw"],
                "label": batch["label"].cast(pa.int32()),
                "length": pa.array(np.diff(offsets), pa.int32()),
                "id_bytes": np.full(len(batch), itemsize, np.int32),
                "packed": pa.array([row.rstrip(b"\0") for row in packed], pa.binary()),
            }
        )


def unpack_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode packed rows into ``ids`` and ``label``, preserving row order."""
    for batch in batches:
        itemsizes = batch["id_bytes"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(itemsizes, prepend=0)), len(batch)]
        ):
            rows, itemsize = batch[start:end], int(itemsizes[start])
            lengths = rows["length"].to_numpy()
            packed_rows = zip(
                rows["packed"].to_numpy(zero_copy_only=False), lengths.tolist()
            )
            buffer = b"".join(
                [row.ljust(length * itemsize, b"\0") for row, length in packed_rows]
            )
            values = np.frombuffer(buffer, f"<i{itemsize}").astype(np.int32)
            ids = pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)
            yield pa.record_batch({"ids": ids, "label": rows["label"]})


def average_deltas(
    layout: StateLayout, rows: Iterable
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each part's index, total example count and mean delta, weighted by example count."""
    sums, example_counts = {}, {}
    for row in rows:
        part = row["part"]
        bounds = layout.part(row["part"])
        if part not in sums:
            sums[part], example_counts[part] = (
                np.zeros(layout.depth * (bounds.stop - bounds.start)),
                0,
            )
        mask = np.unpackbits(
            np.frombuffer(row["changed"], np.uint8), count=len(sums[part])
        )
        delta = np.frombuffer(row["changes"], np.float32).astype(np.float64)
        np.add.at(sums[part], np.flatnonzero(mask.view(bool)), row["examples"] * delta)
        example_counts[part] += row["examples"]
    for part, total in sums.items():
        mean = (total / example_counts[part]).astype(np.float32)
        yield part, example_counts[part], mean.reshape(layout.depth, -1)


def merge_deltas(
    layout: StateLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce the delta rows from multiple shards to one row per part."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (_encode_delta_row(*averaged) for averaged in average_deltas(layout, rows))


def compute_margins(
    network: Network, snapshots: Sequence[Weights], ids: pa.ListArray
) -> pa.ListArray:
    """Return the logit of each id sequence under each weight snapshot.

    Rounding in matrix products depends on a row's position in its batch. They are computed in
    float64 and downcast to float32 so that identical sequences get identical scores.
    """
    logits = np.empty((len(ids), len(snapshots)), np.float32)
    for snapshot_index, weights in enumerate(snapshots):
        upcast_weights = {
            name: array if name == "embedding" else array.astype(np.float64)
            for name, array in weights.items()
        }
        for start in range(0, len(ids), _SCORING_BATCH_SIZE):
            batch = _to_batch(ids.slice(start, _SCORING_BATCH_SIZE))
            logits[start : start + _SCORING_BATCH_SIZE, snapshot_index] = (
                network.logits(upcast_weights, batch)
            )
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * len(snapshots)
    return pa.ListArray.from_arrays(offsets, logits.ravel())


def put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``matrix[indices] = rows``, copying each row as a block rather than element-wise."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(
        indices, np.ascontiguousarray(rows, matrix.dtype).view(row_dtype)
    )


def _apply_adam_update(
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    grad: np.ndarray,
    step_size: float,
) -> None:
    first_moment += (1 - _BETA_1) * (grad - first_moment)
    second_moment += (1 - _BETA_2) * (grad * grad - second_moment)
    weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)


def _encode_delta_row(
    part: int, num_examples: int, delta: np.ndarray
) -> pa.RecordBatch:
    """Encode a delta as its nonzero values and a bitmask of their positions."""
    mask = delta != 0
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "examples": [num_examples],
            "changed": [np.packbits(mask).tobytes()],
            "changes": [delta.take(np.flatnonzero(mask)).tobytes()],
        }
    )


def _to_batch(ids: pa.ListArray) -> Batch:
    return Batch(
        ids.flatten().to_numpy().astype(np.intp), np.diff(ids.offsets.to_numpy())
    )


def iter_mini_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that training steps do not depend on Spark's Arrow batch size."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) >= batch_size:
            yield pending.slice(0, batch_size)
            pending = pending.slice(batch_size)
    if pending:
        yield pending
