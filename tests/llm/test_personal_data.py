"""Test PII detection and redaction. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from tonemill.llm.personal_data import PiiDetector, estimate_reliabilities
from tonemill.llm.queries import personal_data_spans


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}

REDACTIONS = {
    "😀 Write to ann@example.org or 10.2.3.4.": "😀 Write to [EMAIL] or [IP].",
    "Paid with 4111 1111 1111 1111 today": "Paid with [CARD] today",
    "Call +1 (202) 555-0143 or (202) 555-0178": "Call [PHONE] or [TELEPHONE]",
    "root@10.2.3.4 logged in": "[EMAIL] logged in",
    "My card is 9111222233334445": "My card is [ACCOUNT]",
    "Her SSN is 219-09-9999": "Her SSN is [SSN]",
    "bob [at] example [dot] com": "[MAILBOX]",
    "password=f00dfeed1234abcd": "password=[SECRET]",
    "Ask Maria Quill, or Dr. Zed Quill": "Ask [NAME], or Dr. [NAME]",
}

NON_PII_TEXTS = [
    "Order 9111222233334445 has shipped",
    "See commit f00dfeed1234abcd",
    "The id f00dfeed1234abcd stands alone",
    "On 2024-01-15 we counted 12 345 678 stars, and pi is 3.1415926535897932",
    "The Apache License applies in New York",
    "Version 300.1.2.3",
]


def test_unambiguous_spans_match_reference_patterns(spark, small_data, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"1.-+ @a(_é😀\n",
        "255",
        "256",
        "0001",
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "+49",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [*REDACTIONS, *NON_PII_TEXTS, "a@b.c_d@e.f", None, ""]
    texts += corpora.read_texts_by_id(small_data).values()
    data_dir = corpora.write_parquet_tables(tmp_path, documents=enumerate(texts))
    rows = collect_by_id(personal_data_spans(spark, data_dir))
    for doc_id, text in enumerate(texts):
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        ]
        serialized = ",".join(sum(spans, []))
        assert rows[doc_id][1:6] == (
            *map(len, spans),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert rows[doc_id].spans.startswith(serialized)


def test_context_resolves_ambiguous_matches(spark):
    texts = [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    rows = [(None, text) for text in texts] * 2
    docs = corpora.with_colliding_columns(corpora.create_df(spark, "documents", rows))
    redacted = PiiDetector.fit(docs).redact(docs)
    assert redacted.columns == docs.columns
    expected = [*REDACTIONS.values(), *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    assert [row.text for row in redacted.collect()] == expected * 2


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["a" * 300_000 + " @", "1 " * 100_000, "7" * 300_000, "+1" + "(" * 100_000]
    texts = [*runs, "a@b" + ".c" * 50_000, "to a@b.c " * 5_000]
    docs = documents(spark, texts)
    detections = collect_by_id(PiiDetector.fit(docs.limit(0)).find(docs))
    assert [len(detections[i].spans) for i in range(len(texts))] == [
        0,
        0,
        0,
        0,
        1,
        5_000,
    ]
    assert detections[5].spans[-1][:3] == ("email", 44_994, 44_999)


def test_redacts_all_spans_in_long_text(spark):
    rng = random.Random(3)
    sizes = [2047, 2041, 0, 2048, 9000, *(rng.randrange(300) for _ in range(3_000))]
    gaps = ["".join(rng.choices("é😀\n\r x", k=size)) for size in sizes]
    docs = documents(spark, [" a@b.c ".join(gaps)])
    redacted = PiiDetector.fit(docs.limit(0)).redact(docs)
    assert redacted.first().text == " [EMAIL] ".join(gaps)


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (60_000, 1))
    votes = np.where(rng.random((60_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_reliabilities(patterns, counts, np.full(4, 0.75))
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_contradicted_labeler_gets_chance_level_reliability(spark, tmp_path):
    docs = documents(spark, ["order: write to ann@example.org"] * 300)
    model = PiiDetector.fit(docs)
    model.save(spark, str(tmp_path))
    assert PiiDetector.load(spark, str(tmp_path)) == model
    reliabilities = model.reliabilities
    assert (
        reliabilities["context_impersonal"] == 0.5 < reliabilities["context_personal"]
    )
