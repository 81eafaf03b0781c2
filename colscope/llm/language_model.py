"""Score texts with an n-gram language model that is learned from a corpus."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import mixed, word_hashes

#: Every n-gram that occurs this often is kept, however large the corpus is.
MIN_COUNT = 2
#: Exact counts of tokens with this share of all are sent to every task; the others are joined.
MIN_SHARE = 2.0**-22
ORDER = 3
#: Share of a probability that comes from the longest known context.
LONGER = 0.6
#: Texts are worked on together up to this many bytes.
_GROUP_BYTES = 1 << 23
#: N-grams are counted, and their filters built, in blocks of about this many.
_BLOCK_GRAMS = 1 << 22
#: Filters are sent to the tasks, and held by them, in pieces of about this size.
_PIECE_BYTES = 1 << 25
_END = np.uint64(1)
_LOW = np.uint64(2**32 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: pa.Array):
    """Hashed tokens of all texts, a group of texts at a time: their words, A-Z in lower case, and one end each.

    Yields the tokens of a group in one array, and the place of each token in its text.
    """
    group, size = [], 0
    for number, text in enumerate(texts, 1):
        group.append((text.as_py() or "").encode("utf-8", "replace").lower())
        size += len(group[-1])
        if size >= _GROUP_BYTES or number == len(texts):
            found = [np.append(h, _END) for h in word_hashes(group)]
            sizes = np.array([len(f) for f in found])
            yield np.concatenate(found), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            group, size = [], 0


def _followed(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hashes of n-grams, each one word longer than its context."""
    return mixed(context * _FACTOR + token)


def _ngrams(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the runs of 1, 2, ... ``order`` tokens, also of those that reach into the next text."""
    runs = [tokens]
    for n in range(2, order + 1):
        runs.append(_followed(runs[-1][:-1], tokens[n - 1 :]))
    return runs


class LogCountFilter:
    """A Bloom filter that holds the logarithm of n-gram counts.

    An n-gram whose count is in the ``k``-th power of two from ``least`` on is entered
    ``k`` times, once with each number up to ``k``.  Asking for its number 1, 2, 3 ... until
    an entry is missing gives the count back, within a factor of two.  An n-gram that
    was never entered is taken for a rare one with a probability of about 1%.
    """

    PROBES, BITS = 5, 10

    def __init__(self, grams: np.ndarray, counts: np.ndarray, least: float):
        self.least = least
        levels = 1 + np.floor(np.log2(np.maximum(counts / least, 1))).astype(int)
        self.size = np.uint64(max(64, self.BITS * int(levels.sum())))
        self.bits = np.zeros(int(self.size) // 8 + 1, dtype=np.uint8)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self._places(grams[levels >= level], level):
                np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def _places(self, grams: np.ndarray, level: int):
        start = mixed(grams + np.uint64(level * int(_FACTOR) % 2**64))
        step = mixed(start) | np.uint64(1)
        for k in range(self.PROBES):
            yield (start + np.uint64(k) * step) % self.size

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The count of each n-gram, rounded to the middle of its power of two; 0 if it is not held."""
        found, level, left = np.zeros(len(grams)), 1, np.arange(len(grams))
        while left.size:
            held = np.ones(len(left), dtype=bool)
            for place in self._places(grams[left], level):
                held &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[held]
            found[left] = self.least * 2.0 ** (level - 0.5)
            level += 1
        return found


def _blocks_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    """Where each block of the sorted ``grams`` begins, and the end; the upper half of a hash gives its block."""
    number = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    return np.searchsorted(number, np.arange(blocks + 1, dtype=np.uint64))


class BlockedCounts:
    """Counts of any number of n-grams: a ``LogCountFilter`` for each block of them, sent in pieces.

    A task holds one piece at a time, so its memory does not depend on the size of the corpus.
    """

    def __init__(self, train: DataFrame, order: int, blocks: int):
        self.blocks = blocks
        self.pieces: list[Broadcast] = []
        piece: list[tuple[int, bytes]] = []
        for row in _filters(train, order, blocks).checkpoint().toLocalIterator():
            piece.append((row["block"], bytes(row["held"])))
            if sum(len(held) for _, held in piece) >= _PIECE_BYTES:
                self.pieces.append(train.sparkSession.sparkContext.broadcast(piece))
                piece = []
        if piece:
            self.pieces.append(train.sparkSession.sparkContext.broadcast(piece))

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The count of each n-gram as its filter gives it; 0 if it is not held."""
        grams, back = np.unique(grams, return_inverse=True)
        found, starts = np.zeros(len(grams)), _blocks_of(grams, self.blocks)
        for piece in self.pieces:
            # Broadcast.value would keep every piece in memory.
            for block, held in piece.load_from_path(piece._path) if piece._path else piece.value:
                own = slice(starts[block], starts[block + 1])
                found[own] = pickle.loads(held).counts(grams[own] & _LOW)
        return found[back]


def _filters(train: DataFrame, order: int, blocks: int) -> DataFrame:
    """``(block, held)``: a pickled filter of the n-grams of each block that occur at least ``MIN_COUNT`` times.

    Within a block, n-grams are told apart by the lower half of their hashes.
    """

    def count(batches):
        for batch in batches:
            for found, place in tokens(batch.column(0)):
                runs = [r[place[n:] >= n] for n, r in enumerate(_ngrams(found, order))]
                grams, counts = np.unique(np.concatenate(runs), return_counts=True)
                cuts = _blocks_of(grams, blocks)[1:-1]
                parts = [
                    [part.tobytes() for part in np.split(values.astype(np.uint32), cuts)] for values in (grams & _LOW, counts)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), *map(pa.array, parts)], ["block", "grams", "counts"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        grams, counts = (np.frombuffer(b"".join(rows[c]), dtype=np.uint32).astype(np.uint64) for c in ("grams", "counts"))
        both = np.sort(grams << np.uint64(32) | counts)
        grams = both >> np.uint64(32)
        first = np.flatnonzero(np.diff(grams.view(np.int64), prepend=-1))
        totals = np.add.reduceat(both & _LOW, first) if len(first) else both
        kept = totals >= MIN_COUNT
        held = LogCountFilter(grams[first][kept], totals[kept], MIN_COUNT)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "held": [pickle.dumps(held)]})

    parts = train.select("text").mapInArrow(count, "block int, grams binary, counts binary")
    return parts.groupBy("block").applyInPandas(build, "block int, held binary")


def _count(docs: DataFrame) -> DataFrame:
    """``(gram, n)`` of the tokens of all texts."""

    def run(batches):
        for batch in batches:
            found = [group for group, _ in tokens(batch.column(0))]
            values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _known(grams: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each of ``grams`` is in the sorted array ``among``."""
    if not among.size:
        return np.zeros(len(grams), dtype=bool)
    return among[np.minimum(np.searchsorted(among, grams), len(among) - 1)] == grams


def _frequent(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that occur at least ``least`` times, sorted, with their counts."""
    table = counts.where(F.col("n") >= least).toArrow()
    grams = table.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table.column("n").to_numpy()[order]


class LanguageModel:
    """What scoring needs of a corpus: exact counts of tokens, and filters of n-gram counts.

    ``counts`` is a table of all training tokens (``gram, n``), ``total`` their number and
    ``distinct`` the number of different ones.
    """

    def __init__(self, train: DataFrame, order: int = ORDER, min_share: float = MIN_SHARE):
        self.order = order
        self.counts = _count(train).checkpoint()
        sums = self.counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") < MIN_COUNT)).first()
        self.total, self.distinct = sums[0] or 0, sums[1]
        self.frequent = _frequent(self.counts, max(MIN_COUNT, self.total * min_share))
        self.ngrams = BlockedCounts(train, order, max(1, math.ceil(self.total * order / _BLOCK_GRAMS)))
        #: Count of the tokens that the filters do not hold.
        self.rare_count = float(MIN_COUNT - 1) if sums[2] else 0.0

    @property
    def scale(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def _log_probabilities(
    tokens: np.ndarray, place: np.ndarray, ngrams: BlockedCounts, order: int, rare: float, scale: float
) -> np.ndarray:
    """log10 probability of each token, mixed from its estimates after 0, 1, ... ``order - 1`` known tokens."""
    runs = _ngrams(tokens, order)
    context, *longer = np.split(ngrams.counts(np.concatenate(runs)), np.cumsum([len(r) for r in runs])[:-1])
    chance = (np.where(context > 0, context, rare) + 0.5) / scale
    for n, found in enumerate(longer, 2):
        before = context[:-1]
        known = np.flatnonzero((before > 0) & (place[n - 1 :] >= n - 1))
        context = np.zeros(len(found))
        context[known] = found[known]
        share = np.minimum(context[known] / before[known], 1)
        chance[known + n - 1] = LONGER * share + (1 - LONGER) * chance[known + n - 1]
    return np.log10(chance)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id, text``), one row per row.

    Returns ``doc_id, n_tokens, n_known, base_score, score``.  ``score`` is the text's log10
    probability by the n-gram model.  ``base_score`` is that of independent tokens with
    exactly counted, smoothed frequencies, and ``n_known`` says how many tokens occur in
    the training texts.  Frequent tokens are looked up in a table of bounded size; all
    others are joined with the token counts.

    Null and empty texts have one token, the end.
    """
    ngrams, order, rare, scale = model.ngrams, model.order, model.rare_count, model.scale
    shared = docs.sparkSession.sparkContext.broadcast(model.frequent)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        frequent, counts = shared.value
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("n_tokens", "n_frequent", "frequent_score", "score", "rare")}
            for found, place in tokens(batch.column(1)):
                first = np.flatnonzero(place == 0)
                known = _known(found, frequent)
                exact = np.zeros(len(found))
                exact[known] = np.log10((counts[np.searchsorted(frequent, found[known])] + 0.5) / scale)
                rows["n_tokens"].extend(np.diff(first, append=len(found)))
                rows["n_frequent"].extend(np.add.reduceat(known.astype(np.int64), first))
                rows["frequent_score"].extend(np.add.reduceat(exact, first))
                rows["score"].extend(np.add.reduceat(_log_probabilities(found, place, ngrams, order, rare, scale), first))
                others = np.cumsum(np.add.reduceat((~known).astype(np.int64), first))
                rows["rare"].extend(np.split(found[~known].view(np.int64), others[:-1]))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            columns = [pa.array(v, t) for v, t in zip(rows.values(), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *rows])

    schema = f"doc_id {kind}, n_tokens long, n_frequent long, frequent_score double, score double, rare array<long>"
    scored = docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    # One entry stands for the text itself; its made-up token only spreads these rows over the tasks.
    own = F.struct(F.xxhash64("row").alias("gram"), F.lit(True).alias("own"))
    rest = F.transform("rare", lambda g: F.struct(g.alias("gram"), F.lit(False).alias("own")))
    figures = ["doc_id", "n_tokens", "n_frequent", "frequent_score", "score"]
    entries = scored.select("row", *figures, F.inline(F.concat(F.array(own), rest)))
    entries = entries.select("row", "gram", "own", *(F.when(F.col("own"), F.col(c)).alias(c) for c in figures))
    counted = F.when(~F.col("own"), F.coalesce("n", F.lit(0)))
    return (
        entries.join(model.counts, "gram", "left")
        .groupBy("row")
        .agg(
            *(F.max(c).alias(c) for c in figures),
            F.coalesce(F.sum(F.log10((counted + 0.5) / model.scale)), F.lit(0.0)).alias("rare_score"),
            F.count_if(counted > 0).alias("n_rare"),
        )
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
            (F.col("frequent_score") + F.col("rare_score")).alias("base_score"),
            "score",
        )
    )
