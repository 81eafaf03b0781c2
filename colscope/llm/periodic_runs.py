"""Find stretches of text that repeat the same few words over and over, and collapse them.

A run is a stretch of words in which every word equals the one a fixed number of
words (the period) later.  Runs are found by seeds: two neighbouring places of the same
word sequence in a text lie on a diagonal, given by their distance, and a seed is
extended along it to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short texts are searched together, up to about this many words.
GROUP_WORDS = 200_000

_RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def _name_pairs(first: np.ndarray, second: np.ndarray, offset: int) -> np.ndarray:
    """Number the pairs of names ``(first[i], second[i + offset])``; -1 marks pairs that occur once."""
    names = np.full(len(first), -1, dtype=np.int64)
    size = max(0, len(first) - offset)
    usable = np.flatnonzero((first[:size] >= 0) & (second[offset:] >= 0))
    if usable.size:
        pairs = first[usable] * (second.max() + 1) + second[usable + offset]
        found = pd.factorize(pairs)[0]
        names[usable] = np.where(np.bincount(found)[found] > 1, found, -1)
    return names


def _match_end(codes: np.ndarray, at: int, lag: int) -> int:
    """The first position from ``at`` on whose word differs from the word ``lag`` later."""
    step, last = 64, len(codes) - lag
    while at < last:
        stop = min(at + step, last)
        differ = np.flatnonzero(codes[at:stop] != codes[at + lag : stop + lag])
        if differ.size:
            return at + int(differ[0])
        at, step = stop, step * 2
    return at


def find_runs(codes: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """All runs of ``codes`` as rows ``(start, length, period)``, by start, then period.

    ``codes`` numbers the words: equal numbers, equal words.  A run with the smallest
    period q has at least ``max(min_length, min_repeats * q)`` words and can't be longer.

    Periods are searched in ranges.  In each range all runs hold some sequence of
    ``seed`` words twice, one period apart, and ``seed`` is no less than the period.  So
    the sequence doesn't recur sooner, and looking at neighbouring places is enough.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")
    runs: list[tuple[int, int, int]] = []
    powers = [codes]  # powers[i] names the sequences of 2**i words that occur more than once
    searched = 0
    while True:
        periods = range(searched + 1, searched + 1 + min_length)
        seed = min(max(min_length, min_repeats * q) - q for q in periods)
        if seed > len(codes):
            break
        while 2 ** len(powers) <= seed:
            powers.append(_name_pairs(powers[-1], powers[-1], 2 ** (len(powers) - 1)))
        longest = powers[seed.bit_length() - 1]
        if not (longest >= 0).any():
            break
        names = _name_pairs(longest, longest, seed - 2 ** (seed.bit_length() - 1))
        places = np.flatnonzero(names >= 0)
        places = places[np.argsort(names[places], kind="stable")]
        lags = np.diff(places)
        paired = (names[places[1:]] == names[places[:-1]]) & (lags > searched) & (lags <= seed)
        seeds, lags = places[:-1][paired], lags[paired]
        order = np.lexsort((seeds, lags))
        covered: dict[int, int] = {}  # per lag, how far its diagonal has been extended
        for start, lag in zip(seeds[order].tolist(), lags[order].tolist()):
            if start < covered.get(lag, 0):
                continue
            covered[lag] = end = _match_end(codes, start + seed, lag)
            length = end + lag - start
            if length >= max(min_length, min_repeats * lag):
                runs.append((start, length, lag))
        searched = seed
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _search_group(texts: list[list[bytes]], min_length: int, min_repeats: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs and collapsed text of each of ``texts``, given as words."""
    ends = np.cumsum([len(words) for words in texts])
    flat = np.empty(int(ends[-1]), dtype=object)
    flat[:] = [word for words in texts for word in words]
    codes, known = pd.factorize(flat)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    runs = find_runs(codes + owner * len(known), min_length, min_repeats)
    change = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    parts = np.searchsorted(runs[:, 0], ends)
    first = run = 0
    for words, end, last_run in zip(texts, ends.tolist(), parts.tolist()):
        own = runs[run:last_run] - [first, 0, 0]
        yield own, b" ".join(flat[first:end][kept[first:end]] if len(own) else words)
        first, run = end, last_run


def _search_texts(texts: Iterable[bytes | None], min_length: int, min_repeats: int) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Number of words, runs and collapsed text of each text."""
    group: list[list[bytes]] = []
    size = 0

    def close():
        if group:
            for words, (runs, collapsed) in zip(group, _search_group(group, min_length, min_repeats)):
                yield len(words), runs, collapsed

    for text in texts:
        words = (text or b"").split()
        if size + len(words) > GROUP_WORDS:
            yield from close()
            group, size = [], 0
        group.append(words)
        size += len(words)
    yield from close()


def repeated_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed_text)`` for every row of ``docs`` (``doc_id, text``).

    Words are parted by ASCII white space and compared exactly.  ``runs`` lists every run
    (``start`` from word 0, ``length``, smallest ``period``) of at least ``min_length`` words
    and ``min_repeats`` periods, by start, then period.  ``collapsed_text`` keeps of each run its first
    period and all words outside of runs, joined by one space.

    Null and empty texts have no words, no runs and an empty collapsed text.  Repeated
    rows and rows without an id are treated like any other; other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            found = list(_search_texts(batch.column(1).cast(pa.binary()).to_pylist(), min_length, min_repeats))
            sizes, runs, texts = zip(*found) if found else ((), (), ())
            table = np.concatenate([np.empty((0, 3), np.int64), *runs])
            fields = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], fields=list(_RUNS.value_type))
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            columns = [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, fields), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "runs", "collapsed_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of runs, the one that repeats most, and digests of all runs and of the collapsed text.

    The run with the greatest length per period comes first, then the smallest start and
    period; without a run its columns are null.
    """
    runs = F.col("runs")

    def greater(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    best = F.reduce(runs, F.get(runs, F.lit(0)), greater)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repeated_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
