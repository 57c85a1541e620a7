"""Detect compressed streams and decompress them in bounded memory.

A stream's content is never fully loaded into memory. It is read once to find the end of the stream,
then re-read in chunks on demand. Bytes are represented as Latin-1 characters (U+0000 to U+00FF).
"""

import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import inf

import zstandard

Chunks = Iterable[str]

# The xz and zstd decompressors size their history buffer from the stream header. A stream that
# requests more than this limit is read only while its output stays within the limit.
HISTORY_BYTES = 256 << 20

# Magic bytes of each compression format.
_HEADER = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS = {
    "deflate": lambda _: zlib.decompressobj(-zlib.MAX_WBITS),
    "gzip": lambda _: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": lambda _: zlib.decompressobj(),
    "bzip2": lambda _: bz2.BZ2Decompressor(),
    "xz": lambda max_history: lzma.LZMADecompressor(memlimit=max_history),
    "zstd": lambda max_history: zstandard.ZstdDecompressor(
        None, max_history or 1 << 31
    ).decompressobj(),
}
_DECOMPRESSION_ERRORS = (
    OSError,
    MemoryError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)

# zstd output cannot be capped, but an input chunk of this size expands to at most 2 MB.
_INPUT_CHUNK_SIZE = 64
_OUTPUT_CHUNK_SIZE = 1 << 18


class CompressedStream:
    """A stream compressed in the format named by ``form``.

    Each call to ``source`` returns the stream's bytes followed by any trailing data. ``size`` is
    the compressed size in bytes, or None if the end of the stream is corrupt or missing. ``length``
    is the size of the readable decompressed content. ``cut_short`` is set if reading the rest would
    use too much memory or exceed ``max_bytes``.
    """

    def __init__(self, form: str, source: Callable[[], Chunks], max_bytes: float = inf):
        self.form = form
        self.size = None
        self.length = 0
        self.cut_short = False
        self._source = source
        self._history = HISTORY_BYTES
        self._intact = inf
        self._fed = 0
        self._measure(max_bytes)

    def content(self) -> Iterator[str]:
        """Yield all readable decompressed content in chunks."""
        chunks, remaining = self._read(), self.length
        while remaining > 0:
            remaining -= len(chunk := next(chunks))
            yield chunk.decode("latin-1")

    def _measure(self, max_bytes: float) -> None:
        """Scan the stream to determine its compressed and decompressed sizes.

        A corrupt stream is re-read, byte by byte near the error, to recover the preceding content.
        Recovery is skipped for zlib and raw deflate, whose leading bytes are often false positives.
        """
        self.length = 0
        try:
            for chunk in self._read():
                self.length += len(chunk)
                if self.length > max_bytes:
                    self.cut_short = True
                    return
        except _DECOMPRESSION_ERRORS as error:
            if "memory" in repr(error).lower():
                self.cut_short, self._history = self._history is None, None
                if not self.cut_short:
                    self._measure(min(max_bytes, HISTORY_BYTES))
            elif self.form in ("zlib", "deflate"):
                self.length = 0
            elif self._fed < self._intact:
                self._intact = self._fed
                self._measure(max_bytes)

    def _read(self) -> Iterator[bytes]:
        decompressor = _DECOMPRESSORS[self.form](self._history)
        bytes_read = 0
        for chunk in self._source():
            pos = 0
            while pos < len(chunk):
                self._fed, step = bytes_read, (
                    _INPUT_CHUNK_SIZE if bytes_read < self._intact else 1
                )
                data = chunk[pos : pos + step].encode("latin-1", errors="replace")
                pos = pos + len(data)
                bytes_read = bytes_read + len(data)
                if self.form in ("bzip2", "xz"):
                    yield decompressor.decompress(data, _OUTPUT_CHUNK_SIZE)
                    while not (decompressor.eof or decompressor.needs_input):
                        yield decompressor.decompress(b"", _OUTPUT_CHUNK_SIZE)
                else:
                    yield decompressor.decompress(data)
                if decompressor.eof:
                    self.size = bytes_read - len(decompressor.unused_data)
                    return


def find_streams(
    text: str, read_from: Callable[[int], Chunks], max_bytes: float = inf
) -> list[tuple[int, CompressedStream]]:
    """Return ``(offset, stream)`` for every compressed stream that starts in ``text``.

    ``read_from`` may read past the end of the text. Raw deflate has no header, so it is detected
    only if it spans the entire text.
    """
    raw_deflate = CompressedStream("deflate", partial(read_from, 0), max_bytes)
    streams = (
        [(0, raw_deflate)]
        if raw_deflate.cut_short or (raw_deflate.size or 0) >= len(text)
        else []
    )
    for header in _HEADER.finditer(text):
        start = header.start()
        streams.append(
            (
                start,
                CompressedStream(
                    header.lastgroup, partial(read_from, start), max_bytes
                ),
            )
        )
    return streams


def skip_chars(chunks: Chunks, count: int) -> Iterator[str]:
    """Yield the chunks, skipping the first ``count`` characters of the input."""
    for chunk in chunks:
        if count < len(chunk):
            yield chunk[max(count, 0) :]
        count -= len(chunk)


def windows(chunks: Chunks, size: int, overlap: int) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, text)`` for overlapping windows of up to ``size`` characters."""
    start, text = 0, ""
    for chunk in chunks:
        text += chunk
        while len(text) > size:
            yield start, text[:size]
            start = start + size - overlap
            text = text[size - overlap :]
    if text:
        yield start, text
