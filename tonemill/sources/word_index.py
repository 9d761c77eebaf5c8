"""Read and write a word index as a single JSON object that maps each word to its rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_word_index(word_index: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with a file containing the index as one JSON object.

    Intended for a fixed-size vocabulary: the object is built by a single task and parsed by one.
    """
    entries = F.sort_array(F.collect_list(F.struct("word", "word_rank")))
    word_index.agg(F.to_json(F.map_from_entries(entries))).write.mode("overwrite").text(
        path
    )


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word, word_rank`` from a JSON file or directory. Malformed JSON fails the job."""
    ranks = F.from_json("value", "map<string,bigint>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        F.explode(ranks).alias("word", "word_rank")
    )
