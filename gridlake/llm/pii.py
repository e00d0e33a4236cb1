"""Detect and mask personally identifiable information (PII).

Candidate spans are matched by regex, validated by a checksum or format rule, and scored up or down
by context words. Matches of one kind are leftmost and non-overlapping, and a match that fails
validation is dropped without retrying its substrings. Spans of different kinds may overlap. Offsets
are zero-based code points with exclusive ends. Every pattern runs in time linear in the text length.

Each input row produces one output row, regardless of its id. Null and empty texts have no spans.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from gridlake.llm.batches import Batches, map_texts
from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SCORE = 0.5
CHARS_BEFORE, CHARS_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.2

# Context words suggesting that a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = frozenset(
    "version build release order invoice serial tracking isbn sku sample dummy".split()
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_WORD_PATTERN = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Detection rule for one ``kind`` of PII.

    ``trigger`` is a cheap RE2 prefilter: only texts that match it are searched for ``pattern``.
    Matches validated by ``confirms`` get the base ``score``, which nearby ``context`` words boost.
    """

    kind: str
    trigger: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: str

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                nearby_text = f"{text[max(start - CHARS_BEFORE, 0):start]} {text[end:end + CHARS_AFTER]}"
                nearby_words = set(_WORD_PATTERN.findall(nearby_text.lower()))
                boost = SUPPORT * (not nearby_words.isdisjoint(self.context.split()))
                penalty = DOUBT * (not nearby_words.isdisjoint(NON_PII_CONTEXT_WORDS))
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + boost - penalty, 1.0), 2),
                )


def passes_luhn(digits: Sequence[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(match: str) -> bool:
    """Validate an IBAN's length and ISO 13616 mod-97 checksum."""
    compact = match.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(match: str) -> bool:
    """Validate the 3-7-1 checksum of an ABA routing number."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(match), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# The first four base scores are high enough that context never drops them below MIN_SCORE. The last
# three need a context boost. Lookbehinds prevent a failed run from being retried at each character.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=bool,
        score=0.8,
        context="email mail contact write reply",
    ),
    Recognizer(
        kind="ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=is_ipv4,
        score=0.7,
        context="ip address host client server login",
    ),
    Recognizer(
        kind="card",
        trigger=r"(?:[0-9][ -]?){13}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirms=is_card,
        score=0.75,
        context="card credit debit visa mastercard amex payment cvv",
    ),
    Recognizer(
        kind="phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=is_phone,
        score=0.7,
        context="phone telephone tel call mobile cell fax",
    ),
    Recognizer(
        kind="iban",
        trigger=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]+\b)[A-Z0-9]{1,3})?)\b",
        confirms=is_iban,
        score=0.8,
        context="iban bank account transfer konto compte cuenta",
    ),
    Recognizer(
        kind="ipv6",
        trigger=r":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        confirms=is_ipv6,
        score=0.6,
        context="ip ipv address host client server login",
    ),
    Recognizer(
        kind="ssn",
        trigger=r"[0-9]-[0-9]{2}-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=is_social_security_number,
        score=0.4,
        context="ssn social security taxpayer",
    ),
    Recognizer(
        kind="routing_number",
        trigger=r"[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        confirms=is_routing_number,
        score=0.3,
        context="routing aba bank wire",
    ),
    Recognizer(
        kind="local_phone",
        trigger=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+(-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        confirms=is_phone,
        score=0.3,
        context="phone telephone tel call mobile cell fax",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` scoring >= ``min_score``, ordered by recognizer and start."""

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            spans = pa.array(
                _detect_spans(batch["text"], recognizers, min_score), _ARROW_SPANS_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return map_texts(docs, scan_batches, f"doc_id long, spans {SPANS_TYPE}")


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span replaced by ``[KIND]``, merging overlaps."""

    def mask_batches(batches: Batches) -> Batches:
        for batch in batches:
            spans = _detect_spans(batch["text"], recognizers, min_score)
            masked_texts = pa.array(
                map(_mask_spans, batch["text"].to_pylist(), spans), pa.string()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": masked_texts})

    return map_texts(docs, mask_batches, "doc_id long, text string")


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        candidate_mask = pc.match_substring_regex(texts, recognizer.trigger)
        for row_index in np.flatnonzero(candidate_mask.to_numpy(zero_copy_only=False)):
            detected_spans = recognizer.find(texts[row_index].as_py())
            spans[row_index].extend(
                span for span in detected_spans if span.score >= min_score
            )
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]
