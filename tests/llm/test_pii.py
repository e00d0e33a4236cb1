"""Test PII spans against reference regexes, and checksum and context rules against examples.

All addresses and numbers here are synthetic, or are the published examples of their formats.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from gridlake.llm import pii, queries
from gridlake.sources.datasets import read_dataset
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import LONG_TEXT, documents, edge_case_rows


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number: str) -> bool:
    weighted_digits = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 13 <= len(extract_digits(t)) <= 19
        and is_luhn_valid(extract_digits(t)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def spans_by_hand(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, *texts: str | None) -> list[list[tuple]]:
    rows = sorted(collect_rows(pii.find_pii(documents(spark, enumerate(texts)))))
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_personal_data_query_counts_and_hashes_core_spans(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in collect_rows(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    ):
        spans = spans_by_hand(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.personal_data(spark, data_dir), expected)


def test_core_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(3)
    fragments = [
        *"0012599..@@++- ()_a🌫",
        "255.",
        "256",
        "1.2.",
        "4111 1111 ",
        "x.y",
        " version ",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(3000)] + [
        "a@b.c_d@e.f"
    ]
    actual = [
        [s[:3] for s in spans if s[0] in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, *texts)
    ]
    assert actual == list(map(spans_by_hand, texts))
    assert {span[0] for spans in actual for span in spans} == REFERENCE_RULES.keys()


EXAMPLES = {
    "pay DE89370400440532013000.": [("iban", "DE89370400440532013000")],
    "GB82 WEST 1234 5698 7654 32 now": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "BE68 5390 0754 7034 BIC follows": [("iban", "BE68 5390 0754 7034")],
    "pay DE88370400440532013000.": [],
    "4111-1111-1111-1111 or 4111-1111-1111-1112": [("card", "4111-1111-1111-1111")],
    "SSN 078-05-1120": [("ssn", "078-05-1120")],
    "part 078-05-1120": [],
    "SSN 000-05-1120": [],
    "routing 123456780, not 123456789": [("routing_number", "123456780")],
    "call (202) 555-0142": [("local_phone", "(202) 555-0142")],
    "call +1 202-555-0142": [("phone", "+1 202-555-0142")],
    "call about order 202-555-0142": [],
    "from 2001:db8::8a2e:7334 at 12:30:45, a::b": [("ipv6", "2001:db8::8a2e:7334")],
}


def test_validates_checksums_and_uses_context_for_ambiguous_types(spark):
    for (text, expected), spans in zip(
        EXAMPLES.items(), collect_pii_spans(spark, *EXAMPLES)
    ):
        assert [(kind, text[start:end]) for kind, start, end, _ in spans] == expected


def test_context_adjusts_scores_without_dropping_core_spans(spark):
    actual = collect_pii_spans(spark, "Server 10.0.0.1", "10.0.0.1", "version 10.0.0.1")
    assert [score for ((*_, score),) in actual] == [1.0, 0.7, 0.5]


@pytest.mark.parametrize("run", ["a", "7", "1 ", "+1", "a.", "a@", "1:"])
def test_scans_repetitive_text_in_linear_time(spark, run):
    text = run * 300_000 + "é 1.2.3.4 a@b.c"
    assert [span[0] for span in collect_pii_spans(spark, text)[0]] == ["email", "ip"]


def test_masking_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    rows = [(90, "🌫 x@10.0.0.1, +1 202 555 0142"), (91, f"{LONG_TEXT} a@example.org")]
    masked_df = pii.mask_pii(documents(spark, edge_case_rows() + rows))
    expected = [(90, "🌫 [EMAIL], [PHONE]"), (91, f"{LONG_TEXT} [EMAIL]")]
    assert_same_rows(
        masked_df,
        [(doc_id, text or "") for doc_id, text in edge_case_rows()] + expected,
    )
    assert collect_pii_spans(spark) == []


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'FF') || 'a@b.c' AS text")
    assert collect_rows(pii.mask_pii(docs_df)) == [(1, "�[EMAIL]")]
