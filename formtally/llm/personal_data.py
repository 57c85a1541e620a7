"""Detect and mask personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds every *anchor* in a text: at-signs, URL schemes, digits and
keywords that precede an identifier. The ``anchor_parsers`` run only at those positions, to find
the boundaries of the match and validate it. There is no shuffle.

The four ``PLAIN_KINDS`` are detected by format alone. Each is matched left to right without
overlap, and substrings of a span that fails validation are not retried. The other kinds require a
context keyword or stricter validation, and are reported when they extend beyond the plain findings.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from formtally.llm import anchor_parsers as parse
from formtally.llm import identifiers
from formtally.llm.batches import map_values
from formtally.llm.corpus import apply_text_updates, text_or_empty


class Detector(NamedTuple):
    """The ASCII-lowercased ``anchors`` for one kind of PII and the ``parser`` that expands them."""

    anchors: Iterable[str]
    parser: parse.Parser


class Finding(NamedTuple):
    """A PII match of the given ``kind`` at ``text[start:end]``. Offsets are in code points."""

    kind: str
    start: int
    end: int


_parse_number_after_cue = partial(parse.after_cue, parse.DIGIT_GROUP)
_parse_code_after_cue = partial(parse.after_cue, parse.CODE_GROUP)

# Anchors for email addresses (including encoded and obfuscated ones) and street addresses.
AT_SIGNS = ("@", "＠", "%40", "&#64;", "[at]", "(at)", "{at}")
STREET_SUFFIXES = "street st. avenue ave road rd boulevard blvd lane drive court place terrace".split()

DETECTORS = {
    "email": Detector(["@"], parse.email),
    "ip": Detector(string.digits, parse.ipv4),
    "card": Detector(string.digits, parse.card),
    "phone": Detector([f"+{digit}" for digit in string.digits], parse.phone),
    "written_email": Detector(AT_SIGNS, parse.written_email),
    "login": Detector(["://"], parse.login),
    "device_address": Detector([":"], parse.device_address),
    "street_address": Detector(
        [f" {suffix}" for suffix in STREET_SUFFIXES], parse.street_address
    ),
    "local_phone": Detector(
        ["tel", "telephone", "phone", "mobile", "fax", "sms", "callto"],
        _parse_number_after_cue(lambda digits: 7 <= len(digits) <= 12),
    ),
    "named_card": Detector(
        ["card", "visa", "mastercard", "amex"],
        _parse_number_after_cue(identifiers.is_card),
    ),
    "iban": Detector(["iban", "account"], _parse_code_after_cue(identifiers.is_iban)),
    "account": Detector(
        ["account", "acct"],
        _parse_number_after_cue(lambda digits: 8 <= len(digits) <= 20),
    ),
    "routing": Detector(
        ["routing", "aba"], _parse_number_after_cue(identifiers.is_routing_number)
    ),
    "ssn": Detector(
        ["ssn", "social security"],
        _parse_number_after_cue(identifiers.is_social_security_number),
    ),
    "taxpayer": Detector(
        ["ИНН", "инн", "taxpayer"],
        _parse_number_after_cue(identifiers.is_personal_taxpayer_number),
    ),
    "passport": Detector(
        ["passport"],
        _parse_code_after_cue(
            lambda code: 7 <= len(code) <= 10 and code[-5:].isdigit()
        ),
    ),
}
KINDS = tuple(DETECTORS)
PLAIN_KINDS = KINDS[:4]


class Scanner:
    """PII scanner backed by an automaton that maps each anchor to its candidate kinds."""

    def __init__(self) -> None:
        kinds_by_anchor = defaultdict(list)
        for kind, detector in DETECTORS.items():
            for anchor in detector.anchors:
                kinds_by_anchor[anchor].append(kind)
        self._automaton = Automaton()
        for anchor, kinds in kinds_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), kinds))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in ``text``, sorted by start offset and then in ``KINDS`` order."""
        findings, covered_end = [], 0
        for finding in sorted(
            self._expanded(text), key=lambda f: (f.start, KINDS.index(f.kind))
        ):
            if finding.kind in PLAIN_KINDS:
                covered_end = max(covered_end, finding.end)
            elif finding.end <= covered_end:
                continue
            findings.append(finding)
        return findings

    def masked(self, text: str) -> str | None:
        """Replace each span of findings with a placeholder. Return None if nothing is found."""
        parts, cursor = [], 0
        for kind, start, end in self.scan(text):
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def _expanded(self, text: str) -> Iterator[Finding]:
        min_starts = dict.fromkeys(KINDS, 0)
        # Lowercasing the bytes only affects A-Z, so character offsets are preserved.
        for last_index, (length, kinds) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            start = last_index + 1 - length
            for kind in kinds:
                if start < min_starts[kind]:
                    continue
                if match := DETECTORS[kind].parser(
                    text, start, last_index + 1, min_starts[kind]
                ):
                    min_starts[kind] = match.end
                    if match.valid:
                        yield Finding(kind, match.start, match.end)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, findings`` for each input row, regardless of its ID.

    Each finding has ``kind, start, end``. Findings of different kinds may overlap, and those with
    the same start follow ``KINDS`` order. Null and empty texts have no findings. Texts are scanned
    in full, in linear time.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    findings = map_values(Scanner().scan, return_type, text_or_empty())
    return docs.select("doc_id", findings.alias("findings"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Return all rows, with each finding replaced by a placeholder such as ``[EMAIL]``.

    Overlapping findings share the first one's placeholder. Texts without findings, including nulls,
    are unchanged. If there is an ``n_chars`` column, it is updated for rows whose text changed.
    """
    masked_text = map_values(Scanner().masked, "string", text_or_empty())
    return apply_text_updates(
        docs.select("text", struct("*").alias("row")), masked_text
    )
