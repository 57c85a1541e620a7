"""Use minimizers to select which suffixes to rank without missing any duplicate window.

A *window* is any substring of the threshold length. Its *anchor* is the minimizer (lowest-hash
position) of its leading part, so equal windows have anchors at the same offset. A *phrase* spans
from one anchor to a later one, which is content-defined in the same way. An anchor's *prefix* is
the longest sequence of phrases that fits inside every window that could have that anchor:

    window:  |  head  |  phrase  |  phrase  |  phrase  |     tail     |
                      ^ anchor                         ^ prefix end

Two windows are therefore equal if and only if their prefixes, heads and tails are equal.
"""

from dataclasses import dataclass

import numpy as np

from formtally.llm.hashing import run_starts, window_minima

# Hash long texts in chunks of this many bytes to bound memory usage.
_CHUNK_SIZE = 1 << 18

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Anchors:
    """Anchors for a batch of texts, as parallel arrays. Positions index the concatenated texts.

    ``stops[i, n]`` is the position ``n`` phrases after anchor ``i``, so ``stops[i, 0]`` is the
    anchor and ``stops[i, -1]`` is the end of its prefix of ``phrases[i]`` phrases. It anchors
    ``windows[i]`` windows starting at ``first_window[i]``, possibly zero near the end of a text.
    """

    text: np.ndarray
    stops: np.ndarray
    phrases: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray

    def doubling_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets to the paired anchor in each prefix-doubling pass, and per-anchor bounds.

        The paired anchor is 1, 2, 4, ... phrases ahead; the last step is clipped to fit the prefix.
        """
        step_sizes = 1 << np.arange(int(self.phrases.max(initial=1) - 1).bit_length())
        steps = np.clip(self.phrases[:, None] - step_sizes, 0, step_sizes)
        offsets = np.take_along_axis(self.stops, steps, axis=1) - self.stops[:, :1]
        return offsets[steps > 0], np.append(0, np.cumsum((steps > 0).sum(axis=1)))


def find_anchors(data: bytes, bounds: np.ndarray, window_size: int) -> Anchors:
    """Find anchors for ``window_size``-byte windows in texts ``data[bounds[i] : bounds[i + 1]]``.

    Every text must be at least one window long. Its anchors do not depend on adjacent texts.
    """
    ngram_size = min(8, max(1, window_size // 8))
    search_width = max(1, (window_size - ngram_size) // 3)
    min_phrase_size = max(1, window_size // 24)
    # Maximum offset from an anchor at which a minimizer search still fits in all of its windows.
    max_offset = window_size - 2 * search_width - ngram_size + 2

    minimizers = _find_minimizers(data, ngram_size, search_width)
    starts = np.union1d(run_starts(minimizers), bounds[:-1])
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    text_ends = bounds[text_indices + 1]
    window_counts = (
        np.minimum(np.append(starts[1:], len(minimizers)), text_ends - window_size + 1)
        - starts
    )

    max_search_start = np.minimum(
        minimizers[starts] + max_offset, text_ends - ngram_size - search_width + 1
    )
    stops = [minimizers[starts]]
    phrase_counts = np.zeros(len(starts), np.int64)
    while (active := stops[-1] + min_phrase_size <= max_search_start).any():
        next_stop = stops[-1].copy()
        next_stop[active] = minimizers[next_stop[active] + min_phrase_size]
        stops.append(next_stop)
        phrase_counts += active
    has_phrases = phrase_counts > 0
    columns = (
        text_indices,
        np.stack(stops, axis=1),
        phrase_counts,
        starts,
        np.maximum(window_counts, 0),
    )
    return Anchors(*(column[has_phrases] for column in columns))


def _find_minimizers(data: bytes, ngram_size: int, search_width: int) -> np.ndarray:
    """Return the position of the lowest hash in each sliding window of ``search_width`` n-grams."""
    minimizers = []
    for start in range(0, len(data) - ngram_size - search_width + 2, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + ngram_size + search_width - 2]
        ngrams = np.ndarray(
            len(chunk) - ngram_size + 1, "<u8", chunk + bytes(8), strides=(1,)
        )
        hashes = (ngrams & np.uint64(256**ngram_size - 1)) * _GOLDEN_RATIO
        minimizers.append(start + window_minima(hashes, search_width))
    return np.concatenate(minimizers)
