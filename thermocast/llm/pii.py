"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and keywords that precede an
identifier. Parsers run only at those positions. Texts are processed within their partitions, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from string import digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm import pii_parsers as parsers
from thermocast.llm.batches import apply_text_udf
from thermocast.llm.columns import column, text_or_empty


def _case_variants(*keywords: str) -> set[str]:
    return {
        convert_case(keyword)
        for keyword in keywords
        for convert_case in (str.lower, str.upper, str.capitalize, str.title)
    }


# Maps each PII kind to its parser and the anchors that trigger it.
PII_DETECTORS: dict[
    str, tuple[Callable[[str, int, int, int], parsers.Match | None], Iterable[str]]
] = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ipv4, [f".{digit}" for digit in digits]),
    "card": (parsers.card, list(digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in digits]),
    "card_in_run": (parsers.card_in_run, list(digits)),
    "phone_in_run": (parsers.phone_in_run, [f"+{digit}" for digit in digits]),
    "local_phone": (
        parsers.local_phone,
        _case_variants("tel:", "phone:", "telephone:", "mobile:", "fax:"),
    ),
    "ipv6": (parsers.ipv6, [f":{digit}" for digit in hexdigits]),
    "login": (parsers.url_login, ["://"]),
    "secret": (
        parsers.secret,
        _case_variants(
            "password", "passwd", "secret", "token", "api_key", "apikey", "access_key"
        ),
    ),
    "access_key": (parsers.access_key, ["AKIA", "ghp_", "sk_live_"]),
    "iban": (parsers.iban, _case_variants("iban")),
    "account": (
        parsers.account,
        _case_variants("account number", "account no", "account:", "acct", "ssn"),
    ),
    "street": (
        parsers.street,
        [" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard"],
    ),
}

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class PiiScanner:
    """Scans one text at a time for PII spans of the given ``kinds``."""

    def __init__(self, kinds: Sequence[str] = tuple(PII_DETECTORS)):
        if not kinds or set(kinds) - set(PII_DETECTORS):
            raise ValueError(f"Choose kinds among {', '.join(PII_DETECTORS)}")
        self._kinds = list(kinds)
        parsers_by_anchor = defaultdict(list)
        for kind_index, kind in enumerate(kinds):
            parse, anchors = PII_DETECTORS[kind]
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind_index, parse))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for anchor in parsers_by_anchor:
            self._automaton.add_word(anchor)
        self._automaton.make_automaton()
        self._started_by = dict(parsers_by_anchor)

    def spans(self, text: str) -> list[Span]:
        """Return the leftmost non-overlapping spans of each kind, ordered by kind and then start offset."""
        min_starts, matches = [0] * len(self._kinds), []
        for last_index, length in self._automaton.iter(text):
            start, end = last_index + 1 - length, last_index + 1
            for kind_index, parse in self._started_by[text[start:end]]:
                if start >= min_starts[kind_index] and (
                    match := parse(text, start, end, min_starts[kind_index])
                ):
                    min_starts[kind_index] = match.end
                    if match.is_valid:
                        matches.append((kind_index, match.start, match.end))
        return [
            Span(self._kinds[kind_index], start, end)
            for kind_index, start, end in sorted(matches)
        ]

    def masked(self, text: str) -> str | None:
        """Replace spans with placeholders such as ``[EMAIL]``, merging overlaps. Return None if no PII is found."""
        parts, position = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= position:
                parts += [text[position : span.start], f"[{span.kind.upper()}]"]
            position = max(position, span.end)
        return "".join(parts) + text[position:] if parts else None


def find_personal_data(
    docs: DataFrame, kinds: Sequence[str] = tuple(PII_DETECTORS), text_col: str = "text"
) -> DataFrame:
    """Add ``spans``, an array of ``kind``, ``start`` and ``end`` (in code points), ordered by ``kinds`` and then start.

    Spans of different kinds may overlap. A match that fails validation is dropped without trying a shorter one.
    Null and empty texts have no spans, and long texts are scanned in full. Rows, including duplicates, are
    processed independently. Empty input returns no rows. Other columns are preserved, including their nulls;
    an existing ``spans`` column is overwritten.
    """
    scanner = PiiScanner(kinds)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE
        )

    result_type = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    return docs.withColumn(
        "spans", apply_text_udf(scan_batch, result_type, text_or_empty(text_col))
    )


def mask_personal_data(
    docs: DataFrame, kinds: Sequence[str] = tuple(PII_DETECTORS), text_col: str = "text"
) -> DataFrame:
    """Mask ``find_personal_data`` matches with placeholders such as ``[EMAIL]``, preserving nulls and all other data."""
    scanner = PiiScanner(kinds)

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.masked(text) for text in texts.to_pylist()], pa.string()
        )

    # The UDF returns null for unchanged texts, so only modified ones are sent back from Python.
    return docs.withColumn(
        text_col,
        F.coalesce(
            apply_text_udf(mask_batch, "string", text_or_empty(text_col)),
            column(text_col),
        ),
    )
