"""Cut texts into lines or passages and describe each by its set of word shingles."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import hashes_and_starts, mixed, ngram_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts are cut and shingled together up to this many bytes.
_GROUP_BYTES = 1 << 21
#: Size of the bit table by which pieces are picked for a second look.
_BITS = 1 << 27
_BLOCKS = 1024


@dataclass
class Pieces:
    """The pieces of some texts that have shingles: where they are, and their distinct shingles."""

    text: np.ndarray  # number of the text
    number: np.ndarray  # number of the piece in its text; for lines, that of the line
    first_word: np.ndarray
    n_words: np.ndarray
    first: np.ndarray  # where the piece's shingles begin in ``shingles``
    size: np.ndarray
    shingles: np.ndarray
    key: np.ndarray  # equal for equal sets of shingles


def _cuts(words: np.ndarray, reach: int) -> np.ndarray:
    """Whether each word has the lowest hash within ``reach`` words on both sides."""
    padded = np.pad(words, reach, constant_values=np.iinfo(np.uint64).max)
    lowest = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1).min(axis=1)
    return words == lowest


def _order(owner: np.ndarray, runs: np.ndarray, ranks: np.ndarray | None) -> np.ndarray:
    """The order by owner, rank (a byte, if given) and hash.

    All three are packed into one number, which sorts much faster; where that leaves out bits
    of hashes that matter, they are sorted in full.
    """
    if not len(runs):
        return np.empty(0, np.int64)
    above = int(owner.max()).bit_length() + (0 if ranks is None else 8)
    packed = owner.astype(np.uint64)
    if ranks is not None:
        packed = packed << np.uint64(8) | ranks
    packed = packed << np.uint64(64 - above) | runs >> np.uint64(above) if above else runs
    order = np.argsort(packed)
    packed, sorted_runs = packed[order], runs[order]
    if ((packed[1:] == packed[:-1]) & (sorted_runs[1:] != sorted_runs[:-1])).any():
        return np.lexsort((runs, owner) if ranks is None else (runs, ranks, owner))
    return order


def _pieces(texts: list[bytes], passage_reach: int, rank=None, shingle_words: int = SHINGLE_WORDS) -> Pieces:
    joined = b"\n".join(texts)
    words, starts = hashes_and_starts(joined)
    ends = np.cumsum([len(t) + 1 for t in texts])
    breaks = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 10)
    text, line = np.searchsorted(ends, starts, "right"), np.searchsorted(breaks, starts)
    new = np.diff(line, prepend=-1) != 0
    if passage_reach:
        new |= _cuts(words, passage_reach)
    begin = np.flatnonzero(new)
    length = np.diff(begin, append=len(words))
    piece = np.cumsum(new) - 1
    runs = ngram_hashes(words, shingle_words) if len(words) >= shingle_words else np.empty(0, np.uint64)
    inside = piece[: len(runs)] == piece[len(words) - len(runs) :]
    owner, runs = piece[: len(runs)][inside], runs[inside]
    if not passage_reach:
        for n in range(1, shingle_words):  # a shorter line has one shingle, all of its words
            short = np.flatnonzero(length == n)
            whole = ngram_hashes(words[(begin[short][:, None] + np.arange(n)).reshape(-1)], n)[::n]
            owner, runs = np.append(owner, short), np.append(runs, whole)
    order = _order(owner, runs, None if rank is None else rank(runs))
    owner, runs = owner[order], runs[order]
    once = (np.diff(owner, prepend=-1) != 0) | (np.diff(runs.view(np.int64), prepend=0) != 0)
    owner, runs = owner[once], runs[once]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    held = owner[first]
    text_begin = np.searchsorted(text, np.arange(len(texts)))
    at = text[begin[held]] if len(held) else np.empty(0, int)
    lines_before = np.searchsorted(breaks, ends - [len(t) + 1 for t in texts])
    number = (held - piece[text_begin[at]]) if passage_reach else (line[begin[held]] - lines_before[at])
    return Pieces(
        at,
        number,
        begin[held] - text_begin[at],
        length[held],
        first,
        np.diff(first, append=len(runs)),
        runs,
        np.add.reduceat(mixed(runs), first) if len(first) else np.empty(0, np.uint64),
    )


def cut(texts: pa.Array, passage_reach: int = 0, rank=None, shingle_words: int = SHINGLE_WORDS):
    """Yield ``(number of the first text, Pieces)`` for groups of texts.

    Pieces are lines.  With ``passage_reach``, lines are also cut before each word whose
    hash is the lowest within so many words: copies of a passage are cut alike wherever
    they stand.  ``rank`` gives shingles an order within their piece.
    """
    group, size, start = [], 0, 0
    for number, text in enumerate(texts):
        data = (text.as_py() or "").encode("utf-8", "replace").lower()
        group.append(data)
        size += len(data)
        if size >= _GROUP_BYTES:
            yield start, _pieces(group, passage_reach, rank, shingle_words)
            group, size, start = [], 0, number + 1
    if group:
        yield start, _pieces(group, passage_reach, rank, shingle_words)


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for each of ``keys`` (``key``)."""
    per_block = _BITS // _BLOCKS

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(per_block, dtype=np.uint8)
        bits[rows["bit"].to_numpy() % per_block] = 1
        return pd.DataFrame({"block": [rows["bit"].iloc[0] // per_block], "bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    places = keys.select(F.pmod("key", F.lit(_BITS)).alias("bit")).distinct()
    blocks = places.groupBy(F.floor(F.col("bit") / per_block)).applyInPandas(fill, "block long, bits binary").toPandas()
    table = np.zeros((_BLOCKS, per_block // 8), dtype=np.uint8)
    for block, bits in zip(blocks["block"], blocks["bits"]):
        table[block] = np.frombuffer(zlib.decompress(bits), dtype=np.uint8)
    return table.reshape(-1)


def marked(keys: DataFrame):
    """The test of ``possibly_in`` as a function of NumPy arrays, for use within tasks."""
    wanted = keys.sparkSession.sparkContext.broadcast(_bit_table(keys))
    return lambda values: _marked(wanted.value, values)


def possibly_in(keys: DataFrame):
    """A filter for columns of longs that passes all of ``keys`` (``key``) and keeps nearly all others back.

    It is a bit table of fixed size, sent to all tasks; the more keys, the more others pass.
    """
    wanted = keys.sparkSession.sparkContext.broadcast(_bit_table(keys))

    @F.pandas_udf("boolean")
    def passes(values: pd.Series) -> pd.Series:
        return pd.Series(_marked(wanted.value, values.to_numpy()))

    return passes


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % _BITS
    return ((bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).astype(bool)


def shingle_sets(keys: DataFrame, docs: DataFrame, passage_reach: int, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, shingles)`` of the pieces named by ``keys`` (``key``), and of a few others.

    The sets are read from the texts again, so that those of all other pieces are never stored.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_bit_table(keys))

    def run(batches):
        for batch in batches:
            for _, found in cut(batch.column(0), passage_reach, shingle_words=shingle_words):
                pick = np.flatnonzero(_marked(wanted.value, found.key.view(np.int64)))
                sets = [found.shingles[found.first[i] : found.first[i] + found.size[i]].view(np.int64) for i in pick]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.key[pick].view(np.int64)), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"]
                )

    return docs.select("text").mapInArrow(run, "key long, shingles array<long>").dropDuplicates(["key"])


def similar(pairs: DataFrame, sets: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (``a, b``, keys of ``sets``) whose sets have a Jaccard similarity of ``least``."""
    named = lambda end: sets.select(F.col("key").alias(end), F.col("shingles").alias(f"set_{end}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(named("a"), "a")
        .join(named("b"), "b")
        .where(both >= F.lit(least) * (F.size("set_a") + F.size("set_b") - both))
        .select("a", "b")
    )


def may_match(a: str, b: str, least: float = SIMILARITY) -> Column:
    """Whether two sets can be similar if the first shingle that they share is this one.

    ``a`` and ``b`` are tables with the ``size`` of a set and the shingle's place ``pos`` in
    it, in an order common to all sets.  All that they share then comes from there on.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    left = F.least(size_a - F.col(f"{a}.pos"), size_b - F.col(f"{b}.pos"))
    return left * (1 + least) >= least * (size_a + size_b) - 1e-9
