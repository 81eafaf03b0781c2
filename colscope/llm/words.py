"""Words of texts: column expressions, and hashed words for code that works on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but letters and digits parts alphanumeric words.
BETWEEN_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Byte translation that lower-cases A-Z and turns each such separator into a space.
ALNUM_BYTES = bytes(
    ord(" ") if not (chr(b).isalnum() or b > 127) else ord(chr(b).lower()) if b < 128 else b for b in range(256)
)
_PIECE = 1 << 20
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_SPACE_BYTES = _SPACES.tobytes()
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BITS = 14
_BLOCK = 1 << _BLOCK_BITS
#: Powers of the factor from 1 on, and of its inverse from 0 on.
_POWERS = np.cumprod(np.full(_BLOCK, _FACTOR))
_INVERSES = np.cumprod(np.append(np.uint64(1), np.full(_BLOCK - 1, np.uint64(pow(int(_FACTOR), -1, 1 << 64)))))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def alnum_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_ALNUM), "")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all of their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hashes_and_starts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the start of every word of ``data``, words parted by white space.

    A word's hash is a polynomial of its bytes, taken as the difference of two running sums.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    spaces = np.frombuffer(data.translate(_SPACE_BYTES), dtype=bool)
    edges = np.flatnonzero(np.diff(spaces, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not starts.size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    for at in range(0, len(codes), _BLOCK):  # each block fits the cache
        terms = _BYTE_CODES.take(codes[at : at + _BLOCK], mode="clip")
        terms *= _POWERS[: len(terms)]
        terms *= np.uint64(pow(int(_FACTOR), at, 1 << 64))
        terms[:1] += sums[at : at + 1]
        np.cumsum(terms, out=sums[at + 1 : at + 1 + len(terms)])
    far = np.array([pow(int(_FACTOR), -at, 1 << 64) for at in range(0, len(codes), _BLOCK)], dtype=np.uint64)
    shift = far[starts >> _BLOCK_BITS] * _INVERSES[starts & (_BLOCK - 1)]
    return mixed((sums[ends] - sums[starts]) * shift), starts


def word_hashes(texts: Iterable[bytes]) -> list[np.ndarray]:
    """64-bit hashes of the words of each text, in order; words are parted by white space.

    Texts are hashed together in pieces of about a megabyte that end between
    words, so memory stays small for many short texts and for very long ones.
    """
    out: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0

    def close() -> None:
        nonlocal size
        if group:
            ends = np.cumsum([len(t) + 1 for t in group])
            found, starts = hashes_and_starts(b" ".join(group))
            out.extend(np.split(found, np.searchsorted(starts, ends[:-1])))
            group.clear()
            size = 0

    for text in texts:
        if len(text) > _PIECE:
            close()
            parts, at = [], 0
            while at < len(text):
                end = at + _PIECE
                while end < len(text) and not _SPACES[text[end]]:
                    end += 1
                parts.append(hashes_and_starts(text[at:end])[0])
                at = end
            out.append(np.concatenate(parts))
            continue
        group.append(text)
        size += len(text)
        if size >= _PIECE:
            close()
    close()
    return out


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words; of the whole sequence when it is shorter, none when empty."""
    n = min(n, len(words)) or 1
    total = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for k in range(n):
        total = total * _FACTOR + words[k : k + len(total)]
    return mixed(total)
