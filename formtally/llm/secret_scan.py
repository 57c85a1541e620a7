"""Detect and redact credentials under any number of nested encoding layers.

A worklist is seeded with the original text. Each layer is scanned and anything decodable from it is
enqueued, until no new layers appear. Layers are deduplicated by content and source span, which
breaks cycles and merges converging decode paths. Findings are mapped back through their layers to
code point offsets in the original text.

Nesting depth and expansion are unbounded by default. A compressed stream is scanned in overlapping
*windows*, each with its own worklist, so memory scales with nesting depth rather than stream size.
A nested stream that extends past a window boundary is read on through all its enclosing layers.
The only streams not read to the end are xz or zstd streams that both declare and use more history
than ``compressed.HISTORY_BYTES``; these are reported as ``opaque``.
"""

import re
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from xxhash import xxh3_128, xxh3_128_digest

from formtally.llm.batches import map_values
from formtally.llm.compressed import (
    Chunks,
    CompressedStream,
    find_streams,
    skip_chars,
    windows,
)
from formtally.llm.corpus import apply_text_updates, text_or_empty
from formtally.llm.decoders import JOINED_LINES, DecodedText, decode_text
from formtally.llm.spans import Span, between, merge_spans

# Secret kinds in order of precedence, as (regex, capture group of the value, minimum value length).
# A match with a shorter value is dropped, but still consumes its characters.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*PATTERNS, "opaque")

PLACEHOLDER = "[REDACTED]"

# The overlap between a stream's windows is large enough to hold any secret's name and first
# characters, even under many layers of escaping.
WINDOW_CHARS = 1 << 20
OVERLAP_CHARS = 1 << 16

# Trailing characters of a window's layers that may decode incorrectly due to a truncated escape.
_EDGE_MARGIN_CHARS = 256
_CHUNK_CHARS = 1 << 14

# The total budget for a text's layers is ``spare_chars`` plus this multiple of the text's length.
EXPANSION = 32


class Finding(NamedTuple):
    """A secret at ``text[start:end]``, with its ``encodings`` listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


class _Layer:
    """The original text, or content decoded from a ``parent`` layer.

    For a layer truncated at a window boundary, ``read_full`` streams the complete content.
    """

    def __init__(
        self,
        decoded: DecodedText,
        parent: "_Layer | None" = None,
        read_full: Callable[[], Chunks] | None = None,
    ):
        self.encoding, self.text, self._in_parent, decode = decoded
        self.parent, self._length, self._in_full = parent, len(self.text), read_full
        start, end = self._in_parent(0, self._length)
        self.place = parent.locate(start, end) if parent else (start, end)
        if decode and parent._in_full and end > parent._length - _EDGE_MARGIN_CHARS:
            self._in_full = lambda: decode(parent.read_from(start))

    def read_from(self, start: int) -> Iterator[str]:
        """Yield chunks from ``start`` to the end of the layer, even past its window boundary."""
        safe_end = self._length - _EDGE_MARGIN_CHARS if self._in_full else self._length
        for offset in range(start, safe_end, _CHUNK_CHARS):
            yield self.text[offset : min(offset + _CHUNK_CHARS, safe_end)]
        if self._in_full:
            yield from skip_chars(self._in_full(), max(start, safe_end))

    def release(self) -> None:
        """Free the scanned text, unless a nested layer may still need to read from it."""
        if not self._in_full:
            self.text = ""

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer to its offsets in the original text."""
        layer, span = self, (start, end)
        while layer.parent:
            if span == (0, layer._length):
                return layer.place
            layer, span = layer.parent, layer._in_parent(*span)
        return span

    def locate_in(self, ancestor: "_Layer", span: Span) -> Span:
        """Map a span in this layer to its offsets in an ancestor layer."""
        layer = self
        while layer is not ancestor:
            layer, span = layer.parent, layer._in_parent(*span)
        return span

    def encodings(self) -> list[str]:
        layer, names = self, []
        while layer.parent:
            names.append(layer.encoding)
            layer = layer.parent
        return names[::-1]


class _SecretSearch:
    """Scans one text. ``found`` maps each finding to its shortest list of encodings."""

    def __init__(self, text: str, char_budget: float):
        self.found: dict[tuple[str, int, int], list[str]] = {}
        self._room = char_budget
        self._windows_seen = set()
        stack = [self._work_through(_Layer(DecodedText("", text, lambda *span: span)))]
        while stack:
            if window := next(stack[-1], None):
                stack.append(self._work_through(window))
            else:
                stack.pop()

    def _work_through(self, root: _Layer) -> Iterator[_Layer]:
        """Scan a layer and its descendants, yielding the windows of any compressed streams."""
        worklist, seen = deque([root]), set()
        hex_matches, stream_spans = [], []
        while worklist:
            layer = worklist.popleft()
            if len(layer.text) > self._room:
                self._note("opaque", layer.place, layer)
                continue
            self._room -= len(layer.text)
            for kind, span in (
                _find_pattern_matches(layer.text)
                if layer.encoding != JOINED_LINES
                else ()
            ):
                if kind == "hex" and layer is not root:
                    hex_matches.append((layer, span))
                else:
                    self._note(kind, layer.locate(*span), layer)
            # The original text has no raw bytes, so only decoded layers can be compressed.
            streams = (
                find_streams(layer.text, layer.read_from, self._room)
                if layer.parent
                else ()
            )
            for start, stream in streams:
                if stream.size:
                    stream_spans.append(
                        layer.locate_in(root, (start, start + stream.size))
                    )
                yield from self._windows(layer, start, stream)
            for child in (
                _Layer(decoded, layer) for decoded in decode_text(layer.text)
            ):
                dedup_key = child.place, xxh3_128_digest(
                    child.text.encode(errors="surrogatepass")
                )
                if dedup_key not in seen:
                    seen.add(dedup_key)
                    worklist.append(child)
            layer.release()
        # Skip hex matches in an intact stream's raw bytes; only its decompressed content matters.
        stream_spans = merge_spans([(0, 0), *stream_spans])
        for layer, span in hex_matches:
            start, end = layer.locate_in(root, span)
            if end > stream_spans[bisect_right(stream_spans, (start, inf)) - 1][1]:
                self._note("hex", layer.locate(*span), layer)

    def _windows(
        self, layer: _Layer, start: int, stream: CompressedStream
    ) -> Iterator[_Layer]:
        """Yield a stream's windows as layers. All their spans map back to the whole stream."""
        span = (start, start + stream.size if stream.size else len(layer.text))
        hasher = xxh3_128()

        def build_window(offset: int, text: str) -> _Layer:
            is_last = offset + len(text) == stream.length
            read_full = (
                None if is_last else lambda: skip_chars(stream.content(), offset)
            )
            return _Layer(
                DecodedText(stream.form, text, lambda *_: span), layer, read_full
            )

        for offset, text in windows(stream.content(), WINDOW_CHARS, OVERLAP_CHARS):
            hasher.update(text.encode("latin-1"))
            if (
                dedup_key := (layer.locate(*span), hasher.digest())
            ) not in self._windows_seen:
                self._windows_seen.add(dedup_key)
                yield build_window(offset, text)
        if stream.cut_short:
            self._note("opaque", layer.locate(*span), build_window(stream.length, ""))

    def _note(self, kind: str, span: Span, layer: _Layer) -> None:
        encodings = layer.encodings()
        self.found[kind, *span] = min(
            self.found.get((kind, *span), encodings), encodings, key=len
        )


def find_secrets(docs: DataFrame, spare_chars: float = inf) -> DataFrame:
    """Return ``doc_id, findings`` for every row; null and empty texts have no findings.

    Each finding has ``kind, start, end, encodings``. Findings are sorted by start, kind and end and
    may overlap. They are deduplicated, keeping the shortest encoding list (empty for plaintext).

    A decompression bomb costs time but not memory. For untrusted input, ``spare_chars`` sets a
    character budget across all layers of a text; anything over budget is reported as ``opaque``.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
    )
    findings = map_values(
        partial(scan_text, spare_chars=spare_chars), return_type, text_or_empty()
    )
    return docs.select("doc_id", findings.alias("findings"))


def redact_secrets(
    docs: DataFrame, placeholder: str = PLACEHOLDER, spare_chars: float = inf
) -> DataFrame:
    """Return all rows with each merged span of findings replaced by ``placeholder``.

    Texts without findings, including nulls, are unchanged. If present, ``n_chars`` is updated for
    rows whose text changed. See ``find_secrets`` for ``spare_chars``. Opaque spans are also redacted.
    """
    redacted = map_values(
        partial(_redact_text, placeholder, spare_chars), "string", text_or_empty()
    )
    return apply_text_updates(docs.select("text", struct("*").alias("row")), redacted)


def scan_text(text: str, spare_chars: float = inf) -> list[Finding]:
    """Scan one text for secrets and return the sorted findings."""
    found = _SecretSearch(text, spare_chars + EXPANSION * len(text)).found
    findings = (Finding(*finding, encodings) for finding, encodings in found.items())
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _find_pattern_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, value_group, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[value_group]) >= min_length:
                yield kind, match.span()


def _redact_text(placeholder: str, spare_chars: float, text: str) -> str | None:
    """Return the redacted text, or None if it contains no secrets."""
    spans = merge_spans(
        (finding.start, finding.end) for finding in scan_text(text, spare_chars)
    )
    return placeholder.join(between(text, spans)) if spans else None
