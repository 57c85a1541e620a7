"""Tests for anchor-based PII detection against reference regexes. All PII here is synthetic."""

import hashlib
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formtally.llm.personal_data import PLAIN_KINDS, Scanner, mask_personal_data
from formtally.llm.queries import personal_data_findings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    generate_prose,
    read_document_texts,
    write_corpus,
)

SCANNER = Scanner()
CARD = "4111 1111 1111 1111"

FRAGMENTS = [
    *"@@..--+ ()%_:a0İ٣\n",
    *[
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "+1",
        "x.org",
        "b@c.de",
        "4111",
        "555 0100",
        "0" * 12,
    ],
    *["[at]", "://", "tel", "card ", " Street", "::", "%40", CARD],
]

# Braces mark the expected span; each value is the expected PII kind.
EXTENDED_PII_CASES = {
    "Write to {jo.doe [at] example [dot] org}.": "written_email",
    "{jo(AT)example.org}, please": "written_email",
    "mailto:{jo%40example.org}?subject=x": "written_email",
    "Пишите: {иван@пример.рф}.": "written_email",
    "ftp://{jo:unreal!}@localhost/file": "login",
    "from {2001:db8::8a2e:370:7334}: refused": "device_address",
    "http://[{2001:db8::1}]:80/": "device_address",
    "adapter {00:00:5E:00:53:AF}.": "device_address",
    "lives at {221B North Example Street, Apt 4, New Town, IL 62704} now": "street_address",
    "at {12 5th Ave}. Then": "street_address",
    "<a href='tel:{555-0100}'>": "local_phone",
    "(Phone no.: {(202) 555-0100})": "local_phone",
    f"Card number is {{{CARD}}} 12 2030": "named_card",
    "IBAN: {GB82 WEST 1234 5698 7654 32} BIC X": "iban",
    '"account_number": "{000123456789}"': "account",
    "ABA routing #{123456780}": "routing",
    "Social Security Number {123-45-6789}.": "ssn",
    "ИНН {001234567887}": "taxpayer",
    "Passport No. {X1234567} ISSUED": "passport",
}
CLEAN_TEXTS = [
    "At 12:30:45 we met @home, on 2024-03-01, for 1,234.56 or 3.14.15",
    "std::vector<int> a = b[1::2]; dead::beef::add; a::b",
    "Version 1.2.3.400, hotel 5550100, discard 12 34, tel 12, account 2024",
    "IBAN GB83 WEST 1234 5698 7654 32, SSN 000-45-6789, routing 123456789, ИНН 001234567890",
    "We walked 3 miles down the Road; the 2 Main Streets; https://example.org/@jo",
    "card 4111 1111 1111 1112, passport CONTROLS, look (at) this",
]


def passes_luhn(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def reference_findings(text):
    """Find each of the ``PLAIN_KINDS`` by running one regex over the entire text."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: max(map(int, value.split("."))) <= 255,
        "card": lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 9 <= len(digits) <= 15,
    }
    findings = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if validators[kind](match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(findings, key=lambda finding: finding[1])


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_plain_kinds_match_reference(fragments):
    text = "".join(fragments)
    findings = SCANNER.scan(text)
    assert [
        finding for finding in findings if finding.kind in PLAIN_KINDS
    ] == reference_findings(text)
    assert all(0 <= start < end <= len(text) for _, start, end in findings)


@pytest.mark.parametrize(("marked", "kind"), EXTENDED_PII_CASES.items())
def test_detects_extended_kinds_with_exact_offsets(marked, kind):
    marked = f"İ🏭 {marked}"
    expected = kind, marked.index("{"), marked.index("}") - 1
    assert SCANNER.scan(re.sub("[{}]", "", marked)) == [expected]


@pytest.mark.parametrize(
    "text",
    [*CLEAN_TEXTS, generate_prose(random.Random(1), 500)],
    ids=lambda text: text[:9],
)
def test_ignores_lookalikes_and_invalid_identifiers(text):
    assert SCANNER.scan(text) == []


def test_reports_extended_kinds_only_when_not_covered_by_plain_findings():
    assert SCANNER.scan(f"card {CARD}") == [("card", 5, 24)]
    assert SCANNER.scan("josé.r@example.org") == [
        ("written_email", 0, 18),
        ("email", 4, 18),
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "1",
        "1.",
        "1 ",
        "+1",
        ":",
        "f:",
        "a%40",
        "://a",
        "tel ",
        " Road",
        "card1",
    ],
)
def test_scans_anchor_dense_text_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.scan(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_report_includes_plain_and_extended_findings(spark, medium_tables, tmp_path):
    texts = [
        *read_document_texts(medium_tables).values(),
        *EDGE_CASE_TEXTS,
        f"+{'0' * 12}@1.2.3.4 tel 555-0100",
    ]
    rows = index_by_doc_id(personal_data_findings(spark, write_corpus(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        findings = reference_findings(text or "")
        plain_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [
            sum(finding[0] == kind for finding in findings) for kind in PLAIN_KINDS
        ]
        all_spans = plain_spans + ",local_phone:26:34" * (text == texts[-1])
        digest = hashlib.sha256(plain_spans.encode()).hexdigest()
        assert rows[doc_id] == (doc_id, *counts, digest, all_spans, bool(all_spans))


def test_masking_merges_overlapping_spans_and_preserves_clean_text(spark):
    rows = [
        (1, f"jo@10.0.0.1 paid with {CARD}.", 0),
        (2, CLEAN_TEXTS[0], -1),
        (3, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    masked = "[EMAIL] paid with [CARD]."
    assert sorted(mask_personal_data(docs).collect()) == [
        (1, masked, len(masked)),
        *rows[1:],
    ]
