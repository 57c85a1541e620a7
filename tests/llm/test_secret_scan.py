"""Tests for secret scanning through nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import random
import re
import tracemalloc
import zlib
from contextlib import suppress
from urllib.parse import quote, quote_plus, unquote_to_bytes

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from formtally.llm import compressed, secret_scan
from formtally.llm.decoders import DecodedText
from formtally.llm.queries import secret_findings
from formtally.llm.secret_scan import redact_secrets, scan_text
from formtally.llm.spans import merge_spans
from tests.llm.corpora import (
    index_by_doc_id,
    generate_prose,
    read_document_texts,
    write_corpus,
)

SECRET = "password = not-real-1"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2

FRAGMENTS = [
    *"%\\uUx{}&#;=+\n0D8f\u200b\uff1d",
    "%25",
    "ud800",
    "H4sIAAAA",
    "token=",
    "f\0" * 9,
]

ENCODERS = {
    "url": lambda data: quote(data, safe="").encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "utf-16": lambda data: data.decode().encode("utf-16-le"),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "deflate": lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS),
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
    "lines": lambda data: b"\n".join(
        data[offset : offset + 76] for offset in range(0, len(data), 76)
    ),
}
COMPRESSIONS = ["gzip", "zlib", "deflate", "bzip2", "xz", "zstd"]
DECODE_ERRORS = (
    ValueError,
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)
DECODERS = [
    unquote_to_bytes,
    lambda data: json.loads(b'"' + data + b'"').encode("latin-1"),
    lambda data: base64.b64decode(data, validate=True),
    *(
        gzip.decompress,
        zlib.decompress,
        bz2.decompress,
        lzma.decompress,
        zstandard.decompress,
    ),
    lambda data: zlib.decompress(data, -zlib.MAX_WBITS),
]


def apply_encodings(text, encodings):
    data = text.encode()
    for encoding in reversed(encodings):
        data = ENCODERS[encoding](data)
    return data.decode()


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ]
    spans = [
        (m.start(), rank, kind, m.end())
        for rank, (kind, matches) in enumerate(matches_by_kind)
        for m in matches
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def brute_force_secret_kinds(data):
    """Return the secret kinds in ``data``, recursively trying every decoder on the whole input."""
    kinds = {span.split(":")[0] for span in reference_spans(data.decode("latin-1"))}
    for decoder in DECODERS:
        with suppress(*DECODE_ERRORS):
            if (decoded := decoder(data)) != data:
                kinds |= brute_force_secret_kinds(decoded)
    return kinds


def compress_with_large_window(codec, content):
    """Return a base64-encoded compressed stream whose header declares a 1 GiB window."""
    if codec == "zstd":
        stream = bytearray(
            zstandard.ZstdCompressor(write_content_size=False).compress(content)
        )
        stream[5] = 20 << 3
    else:
        stream = bytearray(lzma.compress(content, preset=0))
        stream[16] = 36
        stream[20:24] = zlib.crc32(stream[12:20]).to_bytes(4, "little")
    return base64.b64encode(stream).decode()


@pytest.mark.parametrize("seed", range(20))
def test_worklist_scan_matches_recursive_reference(seed):
    rng, encoding_steps = random.Random(seed), [["url"], ["unicode"], ["base64"]]
    encoding_steps += [["base64", codec] for codec in COMPRESSIONS]
    payloads = rng.choices(
        [SECRET, ACCESS_KEY, "key " + "0f" * 20, "nothing to see here"], k=6
    )
    blobs = [
        apply_encodings(text, sum(rng.choices(encoding_steps, k=rng.randint(1, 3)), []))
        for text in payloads
    ]
    findings, offset = scan_text(", and ".join(blobs)), 0
    for blob in blobs:
        detected_kinds = {
            kind
            for kind, start, end, _ in findings
            if offset <= start < end <= offset + len(blob)
        }
        assert detected_kinds == brute_force_secret_kinds(blob.encode())
        offset += len(blob + ", and ")


@pytest.mark.parametrize(
    "encodings",
    [
        *(["url"], ["unicode"], ["base64"], ["url"] * 10, ["base64"] * 12),
        ["base64", "unicode", "url"],
        ["base64", "utf-16", "base64"],
    ],
)
def test_encoded_secret_maps_to_exact_source_span(encodings):
    blob = apply_encodings(SECRET, encodings)
    assert scan_text(f"é🏭 {blob} after") == [("assign", 3, 3 + len(blob), encodings)]


@pytest.mark.parametrize(
    "compression", ["gzip", "zlib", "deflate", "bzip2", "xz", "zstd"]
)
def test_compressed_secret_maps_to_entire_stream(compression):
    encodings = ["base64", compression, "base64", "gzip"]
    blob = apply_encodings(
        apply_encodings(f"key {ACCESS_KEY}\n" * 9, encodings[2:]) + " " * 900,
        encodings[:2],
    )
    assert ("access", 5, 5 + len(blob), encodings) in scan_text(f"data {blob}")


@pytest.mark.parametrize(
    "text",
    [
        f"https://example.org/?q={quote_plus(SECRET)}",
        "api_key&#61;&quot;not-real-2&quot;",
        '{"config": "{\\"token\\": \\"not-real-3\\"}"}',
        "files/v1/"
        + base64.urlsafe_b64encode(b"\xfb\xff " + SECRET.encode()).decode().rstrip("="),
        base64.encodebytes(f"{'.' * 50}{SECRET}".encode()).decode(),
        json.dumps(base64.encodebytes(f"{'.' * 50}{SECRET}".encode()).decode()),
        base64.b64encode(SECRET.encode("utf-16")).decode(),
        base64.b64encode("token=unreal".encode("utf-16-be")).decode(),
        "pass\u200bword\u00a0= not\u00ad-real-4",
        "".join(chr(ord(char) + 0xFEE0) for char in "token=not-real-5"),
        json.dumps("to\u200bken=not-real-6"),
    ],
)
def test_detects_secrets_with_common_obfuscations(text):
    assert not reference_spans(text)
    assert {finding.kind for finding in scan_text(text)} == {"assign"}


def wrap_lines(blob, width, line_break):
    return line_break.join(
        blob[offset : offset + width] for offset in range(0, len(blob), width)
    )


@pytest.mark.parametrize("width", [4, 10, 16, 33, 64, 76])
@pytest.mark.parametrize("line_break", ["\n", "\n    ", " \r\n\t"])
@pytest.mark.parametrize("encodings", [["base64"], ["base64", "gzip"]])
def test_span_covers_line_wrapped_secret_at_any_width_and_indent(
    width, line_break, encodings
):
    secret = "token=" + "-".join(f"unreal{i}" for i in range(20))
    block = wrap_lines(
        apply_encodings(secret, encodings).rstrip("="), width, line_break
    )
    for prefix in "data: ", f"data: |{line_break}", f"Some words{line_break}":
        findings = scan_text(f"{prefix}{block}\nnext: value")
        expected_span = len(prefix), len(prefix + block)
        assert ("assign", *expected_span) in [finding[:3] for finding in findings]
        assert merge_spans(finding[1:3] for finding in findings) == [expected_span]


def test_short_encoded_secret_span_excludes_next_line():
    blob = apply_encodings(SECRET, ["base64"])
    assert scan_text(f"{blob}\nadded words") == [("assign", 0, len(blob), ["base64"])]


def test_span_covers_only_secret_within_base64_run():
    text = apply_encodings(f"{'.' * 30}{SECRET}{' ' * 30}", ["base64"])
    assert scan_text(f"{text} {text}") == [
        ("assign", start + 40, start + 68, ["base64"]) for start in (0, len(text) + 1)
    ]


def test_adjacent_obfuscated_and_plaintext_secrets_each_get_one_full_span():
    obfuscated_key = "\u200b".join(ACCESS_KEY)
    assert scan_text(f"é {obfuscated_key} {ACCESS_KEY}") == [
        ("access", 2, 41, ["unicode"]),
        ("access", 42, 62, []),
    ]


def test_long_secret_span_excludes_next_line():
    assert scan_text(f"{'0f' * 32}\nadded words") == [("hex", 0, 64, [])]


def test_nested_decompression_bomb_is_reported_as_opaque():
    blob = apply_encodings(" " * 5_000_000, ["base64", "gzip", "gzip"])
    assert scan_text(blob, 100_000) == [
        ("opaque", 0, len(blob), ["base64", "gzip", "gzip"])
    ]


@pytest.mark.parametrize("compression", ["zlib", "deflate", "bzip2", "xz", "zstd"])
def test_decompression_bomb_is_reported_for_each_codec(compression):
    blob = apply_encodings(" " * 20_000_000, ["base64", compression])
    assert scan_text(blob, 100_000) == [
        ("opaque", 0, len(blob), ["base64", compression])
    ]


def test_detects_secrets_at_both_ends_of_long_stream():
    blob = apply_encodings(
        f"{SECRET}\n{'log line\n' * 2_300_000}{ACCESS_KEY}", ["base64", "gzip"]
    )
    assert scan_text(blob) == [
        (k, 0, len(blob), ["base64", "gzip"]) for k in ("assign", "access")
    ]


def test_long_clean_stream_with_base64_like_lines_has_no_findings():
    assert (
        scan_text(apply_encodings("log-line\n" * 1_000_000, ["base64", "gzip"])) == []
    )


@pytest.mark.parametrize("compression", ["gzip", "bzip2", "zstd"])
def test_decompression_bomb_is_fully_scanned_in_bounded_memory(compression):
    blob = apply_encodings("." * 25_000_000 + SECRET, ["base64", compression])
    tracemalloc.start()
    try:
        assert {finding.kind for finding in scan_text(blob)} == {"assign"}
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "inner",
    [[], ["gzip"], ["base64"], ["lines", "base64", "xz"], ["url", "base64", "deflate"]],
)
def test_decodes_nested_encodings_across_window_boundaries(monkeypatch, inner):
    monkeypatch.setattr(secret_scan, "OVERLAP_CHARS", 400)
    text = generate_prose(random.Random(2), 300)
    for window_size in range(2000, 2006):
        monkeypatch.setattr(secret_scan, "WINDOW_CHARS", window_size)
        for offset in window_size - 10, len(text):
            blob = apply_encodings(
                f"{text[:offset]} {SECRET} {text[offset:]}", ["base64", "gzip", *inner]
            )
            assert ("assign", 0, len(blob)) in [
                finding[:3] for finding in scan_text(blob)
            ]


@pytest.mark.parametrize("form", ["xz", "zstd"])
def test_large_window_stream_is_scanned_or_reported_as_opaque(monkeypatch, form):
    blob = compress_with_large_window(form, f"{SECRET} {'.' * 2_000_000}".encode())

    def detect_kinds():
        return [
            f.kind for f in scan_text(blob) if f[1:] == (0, len(blob), ["base64", form])
        ]

    assert detect_kinds() == ["assign"]
    monkeypatch.setattr(compressed, "HISTORY_BYTES", 1 << 20)
    assert detect_kinds() == ["assign", "opaque"]


@pytest.mark.parametrize("sentences", [0, 200])
def test_scans_stream_with_invalid_checksum(sentences):
    # Deliberately corrupted for the test.
    stream = bytearray(
        gzip.compress(
            f"{generate_prose(random.Random(1), sentences)} {SECRET}".encode()
        )
    )
    stream[-6] ^= 1
    blob = base64.b64encode(stream).decode()
    assert scan_text(blob) == [("assign", 0, len(blob), ["base64", "gzip"])]


@pytest.mark.parametrize(
    "filler", ["Plain words. ", '{"name":"something","n":1},', "文字"]
)
def test_unrelated_escapes_in_long_line_do_not_exhaust_decode_budget(filler):
    escapes = ["a%20b+c", "%2525", "\\" * 8, "&amp;amp;", "z\u00a0w", ""]
    line = f" {filler * 5000} ".join(escapes)
    assert scan_text(line, 0) == []
    encoded_secret = apply_encodings(SECRET, ["url"])
    assert scan_text(line + encoded_secret, 0) == [
        ("assign", len(line), len(line + encoded_secret), ["url"])
    ]


@given(
    st.lists(
        st.sampled_from(["{0}", "{0}", "%{1:02x}", "\\x{1:02x}", "&#{1};"]), min_size=21
    )
)
def test_detects_secret_with_any_mix_of_escaped_characters(templates):
    escaped_secret = "".join(
        template.format(char, ord(char)) for template, char in zip(templates, SECRET)
    )
    prefix = "Some words (in brackets), and then "
    spans = [
        finding[:3]
        for finding in scan_text(f"{prefix}{escaped_secret} and some more words")
    ]
    assert ("assign", len(prefix), len(prefix + escaped_secret)) in spans


@pytest.mark.parametrize(
    "equals", [f"%{'25' * 100_000}3D", f"&{'amp;' * 100_000}#61;"], ids="%&"
)
def test_deeply_nested_escape_avoids_quadratic_time(equals):
    text = f"token{equals}not-real"
    assert ("assign", 0, len(text)) in [finding[:3] for finding in scan_text(text)]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(text):
        yield DecodedText(
            "reversed",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "decode_text", decode_reversed)
    assert scan_text(SECRET[::-1]) == [("assign", 0, len(SECRET), ["reversed"])]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_spans_stay_in_bounds_for_malformed_encodings(fragments):
    text = "".join(fragments)
    assert all(
        0 <= finding.start < finding.end <= len(text) for finding in scan_text(text)
    )


def test_redaction_removes_nested_secrets_and_preserves_clean_text(spark):
    clean_text = (
        generate_prose(random.Random(1), 40)
        + " 50%25 off, "
        + apply_encodings("nothing to see", ["base64"])
    )
    text_with_secrets = (
        f"a token={'0f' * 15} b {apply_encodings(SECRET, ['base64', 'gzip'])} c"
    )
    rows = [(1, text_with_secrets, 0), (2, clean_text, -1), (3, None, None)]
    redacted = redact_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    )
    assert sorted(redacted.collect()) == [
        (1, "a [REDACTED] b [REDACTED] c", 27),
        *rows[1:],
    ]


def test_report_matches_plaintext_reference_and_includes_encoded_findings(
    spark, medium_tables, tmp_path
):
    texts = [
        *(
            text
            for text in read_document_texts(medium_tables).values()
            if re.search(r"\d", text)
        ),
        f"🏭 APIKEY':'{'ab' * 12}' {ACCESS_KEY} {ACCESS_KEY[:-1]} {'c' * 23}",
        "secret: token: not-real, paſſword=not-real, toKen=not-real, token=short",
        f"{SECRET} {apply_encodings(SECRET, ['base64'])}",
    ]
    rows = index_by_doc_id(secret_findings(spark, write_corpus(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text)
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(rows[doc_id].spans.split(","))
    assert rows[len(texts) - 1].spans == "assign:0:21,assign:22:50"
