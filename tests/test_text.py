"""Example-based and property-based tests for the tokenisers and array helpers."""

import unicodedata
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import evaluate_column_function
from tonemill.functions import arrays, text
from tonemill.functions.sequences import Padding

CLITICS = ("n't", "'s", "'re", "'ve", "'ll", "'d", "'m")
WHITESPACE = " \t\n\x0b\x0c\r"

fragments = st.sampled_from(
    [*CLITICS, *WHITESPACE, *"nts'-_.É1½\u00a0\u0301’👍𝒷", "do", "N'T"]
)
texts = st.lists(
    st.lists(fragments, max_size=12).map("".join), min_size=100, max_size=100
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def _is_word_char(char):
    return bool(char) and (char == "_" or unicodedata.category(char)[0] in "LN")


def _reference_treebank_tokens(raw_text):
    """Tokenise character by character, as a pure-Python reference for the Treebank tokeniser."""
    lowered, tokens, pos = raw_text.lower(), [], 0

    def match_clitic(start):
        candidates = (c for c in CLITICS if lowered.startswith(c, start))
        return next(
            (c for c in candidates if not _is_word_char(lowered[start + len(c) :][:1])),
            None,
        )

    def continues_word(index):
        return _is_word_char(lowered[index : index + 1]) and not match_clitic(index)

    while pos < len(lowered):
        end = pos + len(match_clitic(pos) or " ")
        while continues_word(pos) and continues_word(
            end + lowered.startswith("-", end)
        ):
            end += 1
        tokens.append(lowered[pos:end])
        pos = end
    return [token for token in tokens if token not in WHITESPACE]


@few_examples
@given(texts)
def test_treebank_tokens_match_reference_implementation(spark, values):
    assert evaluate_column_function(spark, text.treebank_tokens, values) == [
        _reference_treebank_tokens(v) for v in values
    ]


@few_examples
@given(texts)
def test_whitespace_tokens_split_only_on_ascii_whitespace(spark, values):
    expected = [
        [token.decode() for token in v.lower().encode().split()] for v in values
    ]
    assert evaluate_column_function(spark, text.whitespace_tokens, values) == expected


def test_treebank_examples(spark):
    assert evaluate_column_function(
        spark, text.treebank_tokens, ["Shouldn't've, well-made...", None]
    ) == [
        ["should", "n't", "'ve", ",", "well-made", ".", ".", "."],
        [],
    ]


def test_word_tokens_measure_length_in_code_points(spark):
    assert evaluate_column_function(
        spark, text.word_tokens, ["Don't a_b 𝒷 𝒷𝒷 x-ray", None]
    ) == [
        ["don", "a_b", "𝒷𝒷", "ray"],
        [],
    ]


def test_cloud_words_strip_possessives_and_numbers(spark):
    assert evaluate_column_function(
        spark, text.cloud_words, ["'Tis film's's, 1987's 80s ''' actors'"]
    ) == [["tis", "film's", "80s", "actors'"]]


def test_long_text_is_tokenised_without_truncation(spark):
    long_text = "an-" * 200_000 + "end " + "word " * 200_000
    (tokens,) = evaluate_column_function(spark, text.treebank_tokens, [long_text])
    assert len(tokens) == 200_001
    assert "".join(tokens) == long_text.replace(" ", "")


def test_with_word_pairs_appends_bigrams(spark):
    token_lists = [[], ["a"], ["a", "b", "a"]]
    assert evaluate_column_function(
        spark, text.with_word_pairs, token_lists, "array<string>"
    ) == [
        [],
        ["a"],
        ["a", "b", "a", "a b", "b a"],
    ]


def test_tally_counts_each_item(spark):
    item_lists = [[], ["a"], list("mississippi")]
    expected = [
        [{"item": i, "n": n} for i, n in sorted(Counter(v).items())] for v in item_lists
    ]
    assert (
        evaluate_column_function(spark, arrays.tally, item_lists, "array<string>")
        == expected
    )


def test_padding_truncates_correct_side_and_is_idempotent(spark):
    sequences = [None, [], [1, None, -1], [1, 10, 4, 9]]
    for keep, truncated in (("head", [1, 2, 4]), ("tail", [2, 4, 9])):
        padding = Padding(keep, 3, vocabulary_size=10)
        padded = evaluate_column_function(
            spark, padding.padded, sequences, "array<int>"
        )
        assert padded == [[0, 0, 0], [0, 0, 0], [1, 2, 2], truncated]
        assert (
            evaluate_column_function(spark, padding.padded, padded, "array<int>")
            == padded
        )
