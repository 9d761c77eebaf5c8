"""Tokenisers. Each lower-cases its text, keeps order and duplicates, and maps null to no tokens.

Whitespace means the six ASCII characters of Java's ``\\s``; a no-break space is not a delimiter.
Text is never Unicode-normalised. Repeated groups are possessive, so that a token of any length is
matched without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.arrays import map_adjacent_pairs, let

_WORD = r"\p{L}\p{N}_"
_CLITIC = rf"(?:n't|'s|'re|'ve|'ll|'d|'m)(?![{_WORD}])"
_RUN_BEFORE_CLITIC = rf"(?:[{_WORD}&&[^n]]++|n(?!'t(?![{_WORD}])))++"
_HYPHENATED = rf"{_RUN_BEFORE_CLITIC}(?:-{_RUN_BEFORE_CLITIC})*+"
# Fast path: a special case of _HYPHENATED that matches most words at half the cost.
_PLAIN_WORD = r"[a-z]+(?=[ ,.])"
_TREEBANK_TOKEN = rf"({_PLAIN_WORD}|{_HYPHENATED}|{_CLITIC}|\S)\s*"


def _matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens, preserving case."""
    return _matches(text, r"\S+")


def count_tokens(text: Column | str) -> Column:
    """Count the whitespace-delimited tokens."""
    return F.size(split_on_whitespace(text))


def whitespace_tokens(text: Column | str) -> Column:
    """Tokenise on whitespace, leaving punctuation attached."""
    return split_on_whitespace(F.lower(text))


def treebank_tokens(text: Column | str) -> Column:
    """Tokenise into words (keeping inner hyphens), English clitics and other single characters.

    ``shouldn't've`` becomes ``should``, ``n't`` and ``'ve``. Only whitespace is dropped.
    """
    return _matches(F.lower(text), _TREEBANK_TOKEN, group=1)


def word_tokens(text: Column | str) -> Column:
    """Extract runs of two or more letters, numbers or underscores."""
    return _matches(F.lower(text), rf"[{_WORD}][{_WORD}]+")


def cloud_words(text: Column | str) -> Column:
    """Tokenise for a word cloud, dropping punctuation, possessive ``'s`` and digit-only tokens."""
    words = _matches(F.lower(text), rf"[{_WORD}][{_WORD}']*")
    words = F.transform(words, lambda word: _strip_suffix(word, word.endswith("'s"), 2))
    return F.filter(words, lambda word: F.ltrim(word, F.lit("0123456789")) != "")


def singularize(word: Column) -> Column:
    """Strip a trailing ``s`` unless the word ends in ``ss``."""
    return _strip_suffix(word, word.endswith("s") & ~word.endswith("ss"), 1)


def _strip_suffix(word: Column, has_suffix: Column, length: int) -> Column:
    return F.when(has_suffix, F.left(word, F.length(word) - length)).otherwise(word)


def with_word_pairs(tokens: Column) -> Column:
    """Return the tokens followed by their space-joined bigrams."""
    return let(
        tokens,
        lambda words: F.concat(
            words, map_adjacent_pairs(words, lambda a, b: F.concat_ws(" ", a, b))
        ),
    )


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(tokens, " ")
