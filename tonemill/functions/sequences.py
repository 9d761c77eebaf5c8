"""Column expressions for arrays of word ids."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reserved tokens use ids 0 to 3. A word's id is its 1-based frequency rank plus RANK_OFFSET.
RESERVED_TOKENS = ("<PAD>", "<START>", "<UNK>", "<UNUSED>")
PAD_ID, START_ID, UNKNOWN_ID = 0, 1, 2
RANK_OFFSET = len(RESERVED_TOKENS) - 1

# Vocabulary sizes of the stored corpus and of the embedding models.
CORPUS_VOCABULARY_SIZE = 100_000
MODEL_VOCABULARY_SIZE = 10_000


def coalesce_ids(ids: Column | str) -> Column:
    """Return the id array, or an empty array if it is null."""
    return F.coalesce(ids, F.array().cast("array<int>"))


def sequence_length(ids: Column | str) -> Column:
    """Return the array length, including null elements; 0 for a null array."""
    return F.size(coalesce_ids(ids))


def replace_oov_ids(
    ids: Column | str, vocabulary_size: int = MODEL_VOCABULARY_SIZE
) -> Column:
    """Replace null, negative and out-of-vocabulary ids with ``UNKNOWN_ID``."""
    return F.transform(
        coalesce_ids(ids),
        lambda x: F.when(x.between(0, vocabulary_size - 1), x).otherwise(UNKNOWN_ID),
    )


def strip_start_tokens(text: Column | str) -> Column:
    """Remove ``<START>`` tokens that precede a word in decoded text."""
    return F.replace(text, F.lit(f"{RESERVED_TOKENS[START_ID]} "), F.lit(""))


@dataclass(frozen=True)
class Padding:
    """Pad or truncate sequences to a fixed length, keeping the ``head`` or ``tail`` of long ones."""

    keep: Literal["head", "tail"]
    length: int
    vocabulary_size: int = MODEL_VOCABULARY_SIZE

    @property
    def name(self) -> str:
        return f"{self.keep}_{self.length}"

    def kept(self, ids: Column | str) -> Column:
        """Truncate the sequence to ``length`` and replace out-of-vocabulary ids."""
        ids = coalesce_ids(ids)
        excess_length = F.greatest(F.size(ids) - self.length, F.lit(0))
        start = {"head": F.lit(1), "tail": excess_length + 1}[self.keep]
        return replace_oov_ids(F.slice(ids, start, self.length), self.vocabulary_size)

    def padded(self, ids: Column | str) -> Column:
        """Truncate the sequence with ``kept``, then right-pad it to ``length``."""
        padding = F.array_repeat(F.lit(PAD_ID), self.length)
        return F.slice(F.concat(self.kept(ids), padding), 1, self.length)


KEEP_HEAD = Padding("head", 250)
KEEP_TAIL = Padding("tail", 256)
