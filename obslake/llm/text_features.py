"""Extract document-level numeric features for training a text quality model."""

from __future__ import annotations

import string
from collections import Counter
from zlib import crc32

import numpy as np

N_STATISTICS = 24
N_WORD_BUCKETS = 128
N_FEATURES = N_STATISTICS + N_WORD_BUCKETS

# ASCII character classes. Two additional classes cover the remaining ASCII bytes and all non-ASCII bytes.
_ASCII_CLASSES = (
    *(string.ascii_lowercase, string.ascii_uppercase, string.digits),
    *(" \t", "\r\n", ".", ",;:", "!?", "\"'()-", "#*$%&", "|<>"),
)
_BYTE_CLASSES = np.array(
    [
        next(
            (i for i, chars in enumerate(_ASCII_CLASSES) if chr(byte) in chars),
            len(_ASCII_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ]
)


def extract_features(text: bytes) -> np.ndarray:
    """Return `N_STATISTICS` character, word and line statistics, followed by hashed bag-of-words frequencies.

    Proportions are square-root transformed to stabilize their variance. Text without words yields a zero vector.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(N_FEATURES)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = _run_lengths(np.sort(hashes))
    bigram_counts = _run_lengths(np.sort(hashes[1:] << np.uint64(32) | hashes[:-1]))
    line_counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))

    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_stats = [
        len(word_counts),
        word_counts.max() - 1,
        bigram_counts[bigram_counts > 1].sum(),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(lengths == 1),
        np.count_nonzero(lengths > 20),
    ]
    line_stats = [
        line_counts.total() - len(line_counts),
        sum(count for line, count in line_counts.items() if line[-1] in b'.!?"'),
    ]
    return np.concatenate(
        [
            np.sqrt(np.bincount(_BYTE_CLASSES, byte_freqs)),
            np.sqrt(np.array(word_stats) / len(words)),
            np.sqrt(np.array(line_stats) / line_counts.total()),
            # Log word count, log mean word length and byte entropy, scaled to roughly the range of the proportions.
            np.array(
                [
                    np.log(len(words)) / 4,
                    np.log(len(text) / len(words)),
                    -nonzero_freqs @ np.log(nonzero_freqs),
                ]
            )
            / 4,
            np.sqrt(
                np.bincount(
                    (hashes % N_WORD_BUCKETS).astype(np.int64), minlength=N_WORD_BUCKETS
                )
                / len(words)
            )
            / 4,
        ]
    )


def _run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    run_ends = np.concatenate(
        [
            [-1],
            np.flatnonzero(sorted_values[1:] != sorted_values[:-1]),
            [len(sorted_values) - 1],
        ]
    )
    return run_ends[1:] - run_ends[:-1]
