"""A byte-level BPE vocabulary: pre-tokenization, byte-pair merging and decoding.

Merges never cross *pieces* (pre-tokens), which are roughly words. Until a text is fully assembled,
its ids are *flagged*: the first token of each piece has the ``PIECE_START_FLAG`` bit set.
"""

import json
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from formtally.llm.hashing import run_starts

PIECE_START_FLAG = 1 << 30

# Letters and numbers assigned after Unicode 16. They are excluded below because tokenizer files are
# interpreted with Unicode 16 character classes.
_NEWER_UNICODE_CHARS = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2"
    r"\uA7F1\uAB6C\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DF1\U0001246F\U00012475-\U0001247F"
    r"\U00012550-\U00012686\U00016EA0-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F"
    r"\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U0003FC3F"
)
_LETTER = rf"[\p{{L}}--[{_NEWER_UNICODE_CHARS}]]"
_NUMBER = rf"[\p{{N}}--[{_NEWER_UNICODE_CHARS}]]"

# The pre-tokenization pattern for byte-level BPE.
_PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)


class Segment(NamedTuple):
    """Consecutive pieces. ``opens`` is false if the first continues the previous segment's last."""

    pieces: Sequence[str | bytes]
    opens: bool = True


class Vocabulary:
    """Tokens and merge rules parsed from the contents of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        self._added_texts = pa.array(list(added_tokens), pa.binary())
        self._added_ids = np.array(list(added_tokens.values()), np.int32)
        patterns_by_length = sorted(
            map(regex.escape, added_tokens), key=len, reverse=True
        )
        self._added_pattern = regex.compile(
            f"({'|'.join(patterns_by_length) or '(?!)'})"
        )
        self.longest_added = max(
            (len(text.encode()) for text in added_tokens), default=1
        )

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        self._spelling = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into pieces. An added token, such as end-of-text, is a single piece."""
        pieces = []
        for i, part in enumerate(self._added_pattern.split(text)):
            pieces += [part] if i % 2 else _PIECE.findall(part)
        return pieces

    def encode(self, segments: Sequence[Segment]) -> list[np.ndarray]:
        """Return the flagged token ids of each segment, encoding each distinct piece only once."""
        pieces = pa.array(
            list(chain.from_iterable(s.pieces for s in segments)), pa.binary()
        )
        dict_array = pieces.dictionary_encode()
        tokens = self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        ids = tokens.flatten().to_numpy().copy()
        piece_bounds = tokens.offsets.to_numpy()
        ids[piece_bounds[:-1]] |= PIECE_START_FLAG
        segment_bounds = piece_bounds[
            np.cumsum([0, *(len(segment.pieces) for segment in segments)])
        ]
        ids[
            segment_bounds[:-1][[not segment.opens for segment in segments]]
        ] &= ~PIECE_START_FLAG
        return [
            ids[start:end] for start, end in zip(segment_bounds, segment_bounds[1:])
        ]

    def segment_of(self, flagged_ids: np.ndarray) -> Segment:
        """Reconstruct a segment from flagged token ids."""
        bounds = np.union1d(
            np.flatnonzero(flagged_ids & PIECE_START_FLAG), [0, len(flagged_ids)]
        )
        pieces = self._spell(
            pa.ListArray.from_arrays(bounds, flagged_ids & ~PIECE_START_FLAG)
        )
        return Segment(pieces.to_pylist(), bool(flagged_ids[0] & PIECE_START_FLAG))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. Invalid UTF-8 becomes U+FFFD."""
        byte_strings = self._spell(ids).to_pylist()
        return pa.array(
            [data and data.decode(errors="replace") for data in byte_strings],
            pa.string(),
        )

    def _spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        bounds = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        token_bytes = self._spelling.take(ids.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, token_bytes, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[: lengths.sum()]
        ]
        piece_indices = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        added_indices = pc.index_in(pieces, self._added_texts).fill_null(-1).to_numpy()
        is_mergeable = (added_indices < 0)[piece_indices]
        encoded = [
            (
                np.flatnonzero(added_indices >= 0),
                self._added_ids[added_indices[added_indices >= 0]],
            ),
            *self._merge(piece_indices[is_mergeable], ids[is_mergeable]),
        ]
        piece_indices, ids = map(np.concatenate, zip(*encoded))
        bounds = np.append(
            0, np.cumsum(np.bincount(piece_indices, minlength=len(pieces)))
        )
        return pa.ListArray.from_arrays(
            bounds, ids[np.argsort(piece_indices, kind="stable")]
        )

    def _merge(self, piece_indices: np.ndarray, ids: np.ndarray):
        """Repeatedly apply each piece's lowest-rank merge, yielding pieces once none applies."""
        sentinel_rank = len(self._merged)
        while len(ids):
            starts = run_starts(piece_indices)
            ranks = self._pairs.get_indexer(
                ids.astype(np.int64) << 32 | np.roll(ids, -1)
            )
            ranks[ranks < 0] = sentinel_rank
            ranks[starts - 1] = sentinel_rank
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            active = min_ranks < sentinel_rank
            yield piece_indices[~active], ids[~active]
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            ids[pair_starts] = self._merged[ranks[pair_starts]]
            active[pair_starts + 1] = False
            piece_indices = piece_indices[active]
            ids = ids[active]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    indices = np.arange(len(pair_starts))
    run_offsets = run_starts(pair_starts - indices)
    return pair_starts[
        (
            indices
            - np.repeat(run_offsets, np.diff(run_offsets, append=len(pair_starts)))
        )
        % 2
        == 0
    ]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
