"""Test word and shingle hashing against pure Python reference implementations."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, reference_shingles, words_of
from tonemill.llm.batches import TokenizedTexts, map_text_chunks, shingle_sets

TEXTS = st.lists(
    st.none() | st.text("aAbé😀\x00 \t\n\x0b\xa0", max_size=60), min_size=1
)


@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    hashes = TokenizedTexts.of(pa.array(["cut off", *texts], pa.string())[1:]).hashes
    words = [words_of(text, lower=True) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({digest for _, digest in pairs})
    )


@given(TEXTS, st.integers(1, 7))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    hashed = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [reference_shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, expected))
    for i, shingles in enumerate(expected):
        assert len(set(hashed[0]) & set(hashed[i])) == len(expected[0] & shingles)


def test_chunks_cover_every_row_once(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 3)
    ids = map_text_chunks(
        docs, lambda chunk: {"id": chunk["doc_id"]}, "id bigint", chunk_bytes=16
    )
    assert sorted(row.id for row in ids.collect()) == list(
        range(3 * len(EDGE_CASE_TEXTS))
    )
