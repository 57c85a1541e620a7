"""Decode one layer of URL, Unicode or base64 encoding and map spans back to the encoded text.

Decoded bytes are represented as Latin-1 characters (U+0000 to U+00FF), so every layer is a string.
"""

import binascii
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from html import unescape
from itertools import groupby
from typing import NamedTuple

from formtally.llm.compressed import Chunks
from formtally.llm.spans import Span

# Pseudo-encoding for the step that joins line-wrapped base64 into a single run.
JOINED_LINES = "lines"

# A repeatedly escaped escape character is decoded in one step rather than one layer at a time.
_URL_ESCAPE = re.compile(r"%(?:25){16,}+|%[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}")
_FORM_ESCAPE = re.compile(rf"{_URL_ESCAPE.pattern}|\+")
_UNICODE_ESCAPE = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,6}\}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2}|[\\/\"'nrt])"
)
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_HTML_ENTITY = re.compile(
    r"&(?:amp;){16,}+|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|apos|colon|equals|quot);"
)

# Invisible characters, plus the fullwidth, mathematical and whitespace variants of ASCII.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
_OBFUSCATION_CHARS = (
    rf"{_INVISIBLE}\u00a0\u2000-\u200a\u202f\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"
)
_OBFUSCATION_PATTERN = re.compile(f"[{_OBFUSCATION_CHARS}]")

# Boundaries that no secret can cross, however it is escaped: a line break, a character from another
# script, a comma or bracket before unescaped text, and the space between two ordinary words.
_ORDINARY_WORD = rf"[^\x00- %\\&:=+{_OBFUSCATION_CHARS}]++"
_GAP = re.compile(
    rf"\n|[^\x00-\xff{_OBFUSCATION_CHARS}]|[,()<>](?=[^%\\&]{{16}})| {_ORDINARY_WORD} (?={_ORDINARY_WORD} )"
)
_UP_TO_LAST_GAP = re.compile(f"(?:.*(?:{_GAP.pattern}))?", re.DOTALL)
_MIN_SECRET_LENGTH = 12

# ASCII encoded as UTF-16 in either byte order, at least as long as the shortest secret.
_UTF16 = re.compile(r"\x00?(?:[\t-~]\x00){11,}[\t-~]?")
_ZERO_BYTE = re.compile(r"\x00")

# The shortest secret encodes to 16 characters, including padding, in standard or URL-safe base64.
_MIN_BASE64_LENGTH = 16
_BASE64 = re.compile(
    rf"(?a)[\w+/-]{{{_MIN_BASE64_LENGTH - 2}}}(?=[\w+/=-]{{2}})[\w+/-]*={{0,2}}"
)
_BASE64_CHARS = re.compile(r"[\w+/-]+={0,2}", re.ASCII)
_LINE_BREAK = re.compile(r"[ \t]*+\r?\n[ \t]*+")
_MULTILINE_BASE64 = re.compile(
    rf"(?<![\w+/-])[\w+/-]++(?:{_LINE_BREAK.pattern}[\w+/-]++)++={{0,2}}", re.ASCII
)
_END_OF_VALUE = re.compile(
    r"""(?<==)(?!\w)|["'`<)\]}]|[,;.]?[ \t\r]*+$""", re.MULTILINE
)

# Lines at least this long are treated as wrapped base64 even if their widths differ.
_LONG_LINE_THRESHOLD = 60
_URLSAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Upper bound on escape length, and so on the incomplete escape that a chunk may end with.
_MAX_ESCAPE_LENGTH = 16
_LEADING_BASE64_CHARS = re.compile(r"[\w+/-]*", re.ASCII)


class DecodedText(NamedTuple):
    """Decoded ``text``, with a ``locate`` function that maps its spans back to the encoded text.

    ``decode`` applies the same decoding to chunks that start at the same offset, for runs that
    extend past the end of a window.
    """

    encoding: str
    text: str
    locate: Callable[[int, int], Span]
    decode: Callable[[Chunks], Chunks] | None = None


def decode_text(text: str) -> Iterator[DecodedText]:
    """Decode every escaped, obfuscated or encoded span, applying one kind of decoding at a time."""
    for span in _find_matching_spans(_URL_ESCAPE, text):
        yield _substitute("url", text, span, _URL_ESCAPE, _decode_escape)
        if "+" in text[slice(*span)]:
            yield _substitute("url", text, span, _FORM_ESCAPE, _decode_escape)
    for span in _find_matching_spans(_UNICODE_ESCAPE, text):
        yield _substitute("unicode", text, span, _UNICODE_ESCAPE, _decode_escape)
    for span in _find_matching_spans(_HTML_ENTITY, text):
        yield _substitute("unicode", text, span, _HTML_ENTITY, _decode_html_entity)
    for span in (
        () if text.isascii() else _find_matching_spans(_OBFUSCATION_PATTERN, text)
    ):
        yield _substitute("unicode", text, span, _OBFUSCATION_PATTERN, _normalize_char)
    for match in _UTF16.finditer(text) if "\0" in text else ():
        yield _substitute("utf-16", text, match.span(), _ZERO_BYTE, lambda _: "")
    yield from _decode_base64(text)


def _find_matching_spans(pattern: re.Pattern, text: str) -> Iterator[Span]:
    """Yield the spans between ``_GAP`` boundaries that contain a match for ``pattern``.

    Decoding wider spans would copy a long line for every combination of its unrelated escapes.
    """
    end = 0
    while match := pattern.search(text, end):
        start = _UP_TO_LAST_GAP.match(text, end, match.start()).end()
        end = gap.end() if (gap := _GAP.search(text, match.end())) else len(text)
        if end - start >= _MIN_SECRET_LENGTH:
            yield start, end


def _substitute(
    encoding: str,
    text: str,
    span: Span,
    pattern: re.Pattern,
    resolve: Callable[[str], str],
) -> DecodedText:
    """Replace matches within ``span``, recording the decoded and encoded offsets after each."""
    parts = []
    decoded_offsets = [0]
    encoded_offsets = [span[0]]
    for match in pattern.finditer(text, *span):
        parts.append(text[encoded_offsets[-1] : match.start()] + resolve(match[0]))
        decoded_offsets.append(decoded_offsets[-1] + len(parts[-1]))
        encoded_offsets.append(match.end())
    parts.append(text[encoded_offsets[-1] : span[1]])

    def map_offset(offset: int) -> int:
        index = bisect_right(decoded_offsets, offset) - 1
        return encoded_offsets[index] + offset - decoded_offsets[index]

    decode = partial(_substitute_chunks, pattern, resolve)
    return DecodedText(
        encoding, "".join(parts), lambda *span: tuple(map(map_offset, span)), decode
    )


def _substitute_chunks(
    pattern: re.Pattern, resolve: Callable[[str], str], pieces: Chunks
) -> Chunks:
    remainder = ""
    for chunk in pieces:
        text, pos = remainder + chunk, 0
        for match in pattern.finditer(text):
            yield text[pos : match.start()] + resolve(match[0])
            pos = match.end()
        safe_end = max(pos, len(text) - _MAX_ESCAPE_LENGTH)
        yield text[pos:safe_end]
        remainder = text[safe_end:]
    yield remainder


def _decode_escape(escape: str) -> str:
    if escape == "+":
        return " "
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1])
    if escape.startswith("%25"):
        return "%"
    code_point = int(escape.strip("%\\uUx{}"), 16)
    return chr(code_point) if code_point <= 0x10FFFF else "\N{REPLACEMENT CHARACTER}"


def _decode_html_entity(reference: str) -> str:
    return "&" if reference.startswith("&amp;") else unescape(reference)


def _normalize_char(character: str) -> str:
    return "" if character in _INVISIBLE else unicodedata.normalize("NFKC", character)


def _decode_base64(text: str) -> Iterator[DecodedText]:
    """Join line-wrapped base64 blocks and decode each base64 run.

    A run may be prefixed with a path or name, so it is decoded at all four offsets.
    """
    for lines in _MULTILINE_BASE64.finditer(text) if "\n" in text else ():
        for block in (
            _blocks(text, lines.span()) if len(lines[0]) > _MIN_BASE64_LENGTH else ()
        ):
            yield _substitute(JOINED_LINES, text, block, _LINE_BREAK, lambda _: "")
    for match in _BASE64.finditer(text):
        encoded = match[0].rstrip("=")
        if encoded.isalpha() and encoded[1:].islower():
            continue
        for offset in range(4):
            decoded = _from_base64(encoded[offset:])
            locate = partial(
                _base64_source_span, match.start() + offset, match.end(), len(decoded)
            )
            yield DecodedText("base64", decoded, locate, _decode_base64_chunks)


def _from_base64(encoded: str) -> str:
    trimmed = encoded if len(encoded) % 4 != 1 else encoded[:-1]
    return binascii.a2b_base64(trimmed.translate(_URLSAFE_TO_STANDARD) + "==").decode(
        "latin-1"
    )


def _decode_base64_chunks(pieces: Chunks) -> Chunks:
    remainder = ""
    for chunk in pieces:
        prefix = _LEADING_BASE64_CHARS.match(chunk)[0]
        encoded = remainder + prefix
        aligned_length = len(encoded) - len(encoded) % 4
        yield _from_base64(encoded[:aligned_length])
        remainder = encoded[aligned_length:]
        if len(prefix) < len(chunk):
            break
    yield _from_base64(remainder)


def _blocks(text: str, span: Span) -> Iterator[Span]:
    """Yield wrapped base64 blocks: consecutive equal-width lines and an optional shorter last line.

    The first run may have a different width because it shares its line with a name, or it may not
    belong to the block, so the block is yielded both with and without it. Two runs of unequal width
    count only if they end a value.
    """
    runs = [match.span() for match in _BASE64_CHARS.finditer(text, *span)]
    widths = [min(end - start, _LONG_LINE_THRESHOLD) for start, end in runs]
    stop = 0
    for width, group in groupby(widths):
        first, stop = stop, stop + len(list(group))
        last = stop if stop < len(runs) and widths[stop] < width else stop - 1
        continues_first = first == 1 and (widths[0] < width or stop - first > 1)
        for start_line in (0, 1) if continues_first else (first,):
            start, end = runs[start_line][0], runs[last][1]
            if (
                last == start_line
                or sum(widths[start_line : last + 1]) < _MIN_BASE64_LENGTH
            ):
                continue
            if (
                last > start_line + 1
                or width == _LONG_LINE_THRESHOLD
                or _END_OF_VALUE.match(text, end)
            ):
                yield start, end


def _base64_source_span(first: int, last: int, size: int, start: int, end: int) -> Span:
    return first + start * 4 // 3, last if end == size else first + (end * 4 + 2) // 3
