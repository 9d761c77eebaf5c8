"""Column expressions that extract candidate PII spans and apply weak labeling functions to them.

The patterns use possessive quantifiers and never restart inside a run of letters or digits, so
long runs are matched in linear time without overflowing the stack.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.arrays import let, prefix_scan

# Gazetteers: common email providers and top-level domains, major card issuer prefixes, common
# calling codes, well-known access key prefixes, and frequent given names.
MAIL_DOMAINS = (
    "gmail|hotmail|icloud|outlook|proton|yahoo|com|de|edu|es|fr|gov|net|org|uk"
)
CARD_ISSUERS = "3[47]|4|5[1-5]|6011|65"
CALLING_CODES = "1|7|33|34|39|44|49|52|55|61|81|86|91"
KEY_PREFIXES = "AIza|AKIA|ASIA|ghp_|sk_live_"
GIVEN_NAMES = (
    "Alice|Ana|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elizabeth|Emma|Hans|James|Jane|Jean|"
    "Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Luis|Maria|Marie|Mary|Michael|Mohammed|Paul|"
    "Peter|Pierre|Richard|Robert|Sarah|Sophie|Susan|Thomas|Ursula|William"
)

# Dummy values that look like PII but are not.
PLACEHOLDERS = r"(?i)^(?:no-?reply|john doe|jane doe|0\.0\.0\.0|127\.|123-45-6789)|example$|^[0 -]++$"

# Context words indicating that the following number or name is not PII.
NON_PII_CUES = (
    "build|checksum|commit|doi|hash|invoice|isbn|md5|model|order|release|serial|sha1|sha256|sku|"
    "tracking|version"
)

_CONTEXT_CHARACTERS = 32
_DIGITS = tuple(string.digits)
_ADDRESS_CHARACTER = "[A-Za-z0-9._%+-]"
_MAIL_CUES = "contact|e-?mail|mail|reach|write"
_CARD_CUES = "account|acct|amex|card|credit|debit|iban|mastercard|visa"
_PHONE_CUES = "call|cell|dial|fax|mobile|phone|tel"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value), lambda d: F.length(d).between(16, 19) & _passes_luhn(d)
    )


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


@dataclass(frozen=True)
class EntityType:
    """The extraction pattern and labeling function settings for one PII entity type.

    ``hints`` is a prefilter: a text containing none of these substrings cannot match and is
    skipped. If ``certain`` is set, a span is PII if and only if it passes ``check``; otherwise the
    classifier decides. ``check`` returns null to abstain.
    """

    name: str
    pattern: str
    hints: tuple[str, ...]
    cues: str
    certain: bool = False
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    gazetteer: str | None = None
    must_be_listed: bool = False


ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_ADDRESS_CHARACTER})){_ADDRESS_CHARACTER}++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hints=("@",),
        cues=_MAIL_CUES,
        certain=True,
        check=F.isnotnull,
        layout=r"\.[A-Za-z]{2,}$",
        gazetteer=rf"(?i)[@.](?:{MAIL_DOMAINS})\b",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hints=_DIGITS,
        cues="address|client|host|ip|login|server",
        certain=True,
        check=_is_ip,
        layout="[0-9]{2}",
    ),
    EntityType(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        hints=_DIGITS,
        cues=_CARD_CUES,
        certain=True,
        check=_is_card,
        layout="^[0-9]{4}(?:[ -]?[0-9]{4}){3}$",
        gazetteer=f"^(?:{CARD_ISSUERS}).{{12}}",
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hints=("+",),
        cues=_PHONE_CUES,
        certain=True,
        check=lambda value: F.length(_extract_digits(value)).between(8, 15),
        layout="^.{9,22}$",
        gazetteer=rf"^\+(?:{CALLING_CODES})",
    ),
    EntityType(
        "account",
        "(?<![0-9.])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
        hints=_DIGITS,
        cues=_CARD_CUES,
        check=lambda value: F.when(_passes_luhn(_extract_digits(value)), True),
        layout="^[0-9]{4}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})$",
        gazetteer=f"^(?:{CARD_ISSUERS})",
    ),
    EntityType(
        "telephone",
        r"(?<![0-9.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-][0-9]{2,4}){2,4}(?![0-9])",
        hints=_DIGITS,
        cues=_PHONE_CUES,
        layout=r"^\(?[0-9]{3}\)?.[0-9]{3}[.-][0-9]{4}$|^\(?0[1-9].{10,}$",
    ),
    EntityType(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hints=_DIGITS,
        cues="security|social|ssn",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    EntityType(
        "mailbox",
        rf"(?<!{_ADDRESS_CHARACTER}){_ADDRESS_CHARACTER}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
        r"(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]++)++",
        hints=("[at", "(at"),
        cues=_MAIL_CUES,
        layout="[A-Za-z]{2}$",
        gazetteer=rf"(?i)\b(?:{MAIL_DOMAINS})\b",
    ),
    EntityType(
        "secret",
        rf"(?<!\w)(?={KEY_PREFIXES}|[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{{12,}}+",
        hints=(*_DIGITS, *KEY_PREFIXES.split("|")),
        cues="bearer|key|passwd|password|pwd|secret|token",
        gazetteer=f"^(?:{KEY_PREFIXES})" + r"\w{16}",
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!\p{L}\p{L})\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        hints=(" ",),
        cues="dear|dr|mr|mrs|ms|name|prof|regards|signed",
        gazetteer=f"^(?:{GIVEN_NAMES}) ",
        must_be_listed=True,
    ),
)

# Prior accuracy of each labeling function, in the same order as the ``votes`` array.
LABELER_PRIORS = {
    "regex_check": 0.9,
    "regex_layout": 0.75,
    "gazetteer_listed": 0.75,
    "gazetteer_placeholder": 0.95,
    "context_personal": 0.9,
    "context_impersonal": 0.95,
}

# Shape features that the final classifier uses in addition to a span's entity type and votes.
SHAPE_PATTERNS = ("[0-9]", r"\p{Ll}", r"\p{Lu}", "[ .()-]", "^.{16}")


def find_candidate_spans(text: Column) -> Column:
    """Return the matches of all entity types as ``kind, start, end, votes, shapes`` structs.

    ``kind`` is an index into ``ENTITY_TYPES``. A vote is 1 for PII, -1 for non-PII and 0 to
    abstain. Offsets are zero-based and measured in code points.
    """
    span_arrays = []
    for hints in dict.fromkeys(entity.hints for entity in ENTITY_TYPES):
        matches = [
            _matches(text, i, entity)
            for i, entity in enumerate(ENTITY_TYPES)
            if entity.hints == hints
        ]
        span_arrays.append(
            F.when(reduce(or_, map(text.contains, hints)), F.concat(*matches))
        )
    return F.flatten(F.array_compact(F.array(*span_arrays)))


def _matches(text: Column, entity_index: int, entity: EntityType) -> Column:
    """Return the candidate spans for one entity type.

    Gaps and matches alternate, so the cumulative sum of their lengths gives the offsets.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(ends: Column, value: Column, i: Column) -> Column:
            context = F.lower(F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)))
            return F.struct(
                F.lit(entity_index).alias("kind"),
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                _apply_labelers(entity, value, context).alias("votes"),
                F.array(*(value.rlike(shape) for shape in SHAPE_PATTERNS)).alias(
                    "shapes"
                ),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        return let(
            ends,
            lambda ends: F.transform(
                values, lambda value, i: build_span(ends, value, i)
            ),
        )

    def matches_to_spans(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, entity.pattern))
        return let(gaps, lambda gaps: build_spans(values, gaps))

    return let(F.regexp_extract_all(text, F.lit(entity.pattern), 0), matches_to_spans)


def _apply_labelers(entity: EntityType, value: Column, context: Column) -> Column:
    def vote(
        pattern: str | None, column: Column, on_match: int, default: int = 0
    ) -> Column:
        return (
            F.when(column.rlike(pattern), on_match).otherwise(default)
            if pattern
            else F.lit(0)
        )

    def whole_word_pattern(words: str) -> str:
        return f"(?<![a-z])(?:{words})(?![a-z])"

    check_vote = (
        2 * entity.check(value).cast("int") - 1 if entity.check else F.lit(None)
    )
    return F.array(
        F.coalesce(check_vote, F.lit(0)),
        vote(entity.layout, value, 1, -1),
        vote(entity.gazetteer, value, 1, -entity.must_be_listed),
        vote(PLACEHOLDERS, value, -1),
        vote(whole_word_pattern(entity.cues), context, 1),
        vote(whole_word_pattern(NON_PII_CUES), context, -1),
    )
