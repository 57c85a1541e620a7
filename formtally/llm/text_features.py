"""Features that measure how prose-like a text is, for any whitespace-delimited language."""

import math
import string
from operator import eq

import numpy as np
import zstandard

# Each byte class yields one feature: the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\<>",
    "symbols": b"#*$%&@^~=+_{}[]",
}
SHARES = (
    *BYTE_CLASSES,
    "distinct_words",
    "stuttered_words",
    "repeated_lines",
    "unfinished_lines",
    "compressed_size",
)
FEATURES = (
    *SHARES,
    *(f"root_of_{name}" for name in SHARES),
    "log_words",
    "log_word_length",
)

_CLASS_OF_BYTE = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()]
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»。")


def text_features(text: str) -> np.ndarray:
    """Compute the ``FEATURES`` vector for a whole text, or all zeros if it has no words.

    The square-root features amplify small ratios.
    """
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros(len(FEATURES))
    lines = [line for line in map(bytes.strip, data.split(b"\n")) if line]
    unterminated_bytes = sum(
        len(line) for line in lines if not line.endswith(_SENTENCE_ENDS)
    )
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    ratios = [
        *(_CLASS_OF_BYTE @ histogram / len(data)),
        len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        unterminated_bytes / len(data),
        min(len(zstandard.compress(data, 1)) / len(data), 1),
    ]
    log_sizes = math.log(len(words)), math.log(len(data) / len(words))
    return np.concatenate([ratios, np.sqrt(ratios), log_sizes])
