"""Remove lines that repeat an earlier line, exactly or nearly."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.llm.pieces import SIMILARITY, cut, marked, may_match, possibly_in, similar
from colscope.llm.words import ngram_hashes, word_hashes
from colscope.session import dropped_shuffles, run_folder

#: Words are counted in a table of this fixed size, one byte each.
_COUNTERS = 1 << 24
#: The table is added up in so many blocks; a place in one fits 16 bits.
_BLOCKS = 1024
#: Lines that share a word which is no more common than this are all compared with each other.
_FEW = 500


def _word_ranks(docs: DataFrame) -> np.ndarray:
    """How common words are in all texts, by hash: eight times the binary logarithm of their count.

    Words that share a counter count as equally common.  The order in which a line's words
    are taken depends on this table, but what the join finds doesn't.
    """

    size = _COUNTERS // _BLOCKS

    def count(batches):
        for batch in batches:
            texts = word_hashes((t.as_py() or "").encode("utf-8", "replace").lower() for t in batch.column(0))
            words = ngram_hashes(np.concatenate([np.empty(0, np.uint64), *texts]), 1)
            found, n = np.unique((words % np.uint64(_COUNTERS)).astype(np.int32), return_counts=True)
            blocks, first = np.unique(found // size, return_index=True)
            places = [p.tobytes() for p in np.split((found % size).astype(np.uint16), first[1:])]
            counts = [c.tobytes() for c in np.split(n.astype(np.uint32), first[1:])]
            columns = [pa.array(blocks, pa.int32()), pa.array(places[: len(blocks)], pa.binary()), pa.array(counts[: len(blocks)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "places", "counts"])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(size, dtype=np.int64)
        for places, counts in zip(rows["places"], rows["counts"]):
            total[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.uint32)
        ranks = np.minimum(8 * np.log2(np.maximum(total, 1)), 255).astype(np.uint8)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "ranks": [ranks.tobytes()]})

    counts = docs.select("text").mapInArrow(count, "block int, places binary, counts binary")
    blocks = counts.groupBy("block").applyInPandas(pack, "block int, ranks binary")
    table = np.zeros((_BLOCKS, _COUNTERS // _BLOCKS), dtype=np.uint8)
    for row in blocks.toLocalIterator():
        table[row["block"]] = np.frombuffer(row["ranks"], dtype=np.uint8)
    return table.reshape(-1)


def _sketches(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per set, a number with a bit flipped for each of its words: two sets differ in at least as many words as bits."""
    flipped = np.uint64(1) << (words & np.uint64(63))
    return np.bitwise_xor.reduceat(flipped, first).view(np.int64) if len(first) else np.empty(0, np.int64)


def _lines(docs: DataFrame, least: float) -> DataFrame:
    """``(doc_id, text_hash, line, key, size, sketch, prefix)`` of every line with words.

    ``key`` and ``size`` are those of the line's set of words.  ``prefix`` holds its rarest
    words, as many as it takes that two lines with the wanted similarity must share one of them.
    Words that occur once in all texts stand as 0, and those that occur often are odd numbers.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_word_ranks(docs))

    def run(batches):
        def rank(words: np.ndarray) -> np.ndarray:
            return ranks.value[words % np.uint64(_COUNTERS)]

        for batch in batches:
            for start, found in cut(batch.column(2), rank=rank, shingle_words=1):
                length = found.size - np.ceil(least * found.size - 1e-9).astype(int) + 1
                ends = np.cumsum(length)
                taken = np.repeat(found.first - ends + length, length) + np.arange(length.sum())
                words, common = found.shingles[taken] | np.uint64(1), rank(found.shingles[taken])
                words = np.where(common == 0, np.uint64(0), words ^ (common <= 8 * np.log2(_FEW)).astype(np.uint64))
                offsets = pa.array(np.append(0, ends), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(found.text + start)),
                        batch.column(1).take(pa.array(found.text + start)),
                        pa.array(found.number, pa.int32()),
                        pa.array(found.key.view(np.int64)),
                        pa.array(found.size, pa.int32()),
                        pa.array(_sketches(found.shingles, found.first)),
                        pa.ListArray.from_arrays(offsets, pa.array(words.view(np.int64))),
                    ],
                    ["doc_id", "text_hash", "line", "key", "size", "sketch", "prefix"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, line int, key long, size int, sketch long, prefix array<long>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)


def _stored(df: DataFrame) -> DataFrame:
    """``df``, computed once; Parquet files take less space than a checkpoint, and what was shuffled for them goes."""
    folder = run_folder(df.sparkSession, "line_dedup")
    with dropped_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _may_be_similar(least: float) -> Column:
    """Whether lines ``x`` and ``y`` that share a word of their prefixes pass the length, position and sketch filters."""
    differing = F.bit_count(F.col("x.sketch").bitwiseXOR(F.col("y.sketch")))
    sizes = F.col("x.size") + F.col("y.size")
    return may_match("x", "y", least) & (differing * (1 + least) <= sizes * (1 - least) + 1e-9)


def _word_sets(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``(key, shingles)``, the sets of words of the lines at ``places`` (``text_hash, line``), and of a few others.

    Texts are read again, so that the sets of all other lines are never stored; only the lines asked for are cut into words.
    """
    wanted = marked(places.select(F.col("text_hash").bitwiseXOR(F.col("line").cast("long")).alias("key")))

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            n_lines = pc.add(pc.count_substring(texts, "\n"), 1).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(texts)), n_lines)
            line = np.arange(len(text)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            place = batch.column(0).to_numpy()[text] ^ line
            pick = np.flatnonzero(wanted(place))
            pick = np.sort(pick[np.unique(place[pick], return_index=True)[1]])  # copies of a text have the same lines
            lines, last, parts = [], -1, []
            for t, k in zip(text[pick].tolist(), line[pick].tolist()):
                if t != last:
                    last, parts = t, texts[t].as_py().split("\n")
                lines.append(parts[k])
            for _, found in cut(pa.array(lines, pa.large_string()), shingle_words=1):
                offsets = pa.array(np.append(found.first, len(found.shingles)), pa.int32())
                sets = pa.ListArray.from_arrays(offsets, pa.array(found.shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found.key.view(np.int64)), sets], ["key", "shingles"])

    texts = docs.select(F.xxhash64("text"), "text")
    return texts.mapInArrow(run, "key long, shingles array<long>").dropDuplicates(["key"])


def _matching_earlier(distinct: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """``(key)`` of those ``distinct`` lines that match one with an earlier ``first`` place.

    Lines that share a rare word of their prefixes are compared with each other.  Those that
    share a common one are compared with the earliest of them first; only lines that match
    none so far are then compared with the rest, so that a large group of near-copies takes
    few comparisons.
    """
    met = distinct.select("first", "key", "size", "sketch", F.posexplode("prefix").alias("pos", "word"))
    rare, common = met.where("word <> 0 and word & 1 = 0").drop("first"), met.where("word & 1 = 1")
    firsts = distinct.select("key", "first")
    fits = (F.col("x.key") != F.col("y.key")) & _may_be_similar(least)

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))

    def matched(pairs: DataFrame) -> DataFrame:
        pairs = _stored(pairs.distinct())
        if pairs.isEmpty():
            return pairs.select(F.col("a").alias("key"))
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        places = _stored(firsts.join(keys, "key"))
        sets = _word_sets(places.select("first.text_hash", "first.line"), docs)  # not stored: both joins below use its one shuffle
        found = similar(pairs, sets, least).join(places.toDF("a", "first_a"), "a").join(places.toDF("b", "first_b"), "b")
        later = F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b"))
        return _stored(found.select(later.alias("key")).distinct())

    pairs = rare.alias("x").join(rare.alias("y"), (F.col("x.word") == F.col("y.word")) & (F.col("x.key") < F.col("y.key")) & fits)
    heads = common.groupBy("word").agg(F.min(F.struct("first", "key", "size", "sketch", "pos")).alias("y"))
    stars = common.select("word", F.struct("key", "size", "sketch", "pos").alias("x")).join(heads, "word").where(fits)
    settled = matched(ends(pairs).unionByName(ends(stars)))
    left = common.join(settled, "key", "left_anti").alias("x")
    earlier = F.col("x.first") > F.col("y.first")
    rest = left.join(common.alias("y"), (F.col("x.word") == F.col("y.word")) & earlier & fits)
    return settled.unionByName(matched(ends(rest))).distinct()


def _repeated(docs: DataFrame, least: float) -> DataFrame:
    """``(doc_id, text_hash, line)`` of every line that ``repeated_lines`` finds.

    Ids can be missing or given twice, so a row is known by its id and its text.
    """
    lines = _stored(_lines(docs, least))
    place = F.struct("doc_id", "text_hash", "line")
    same = [F.first(c).alias(c) for c in lines.columns if c not in ("doc_id", "text_hash", "line", "key")]
    distinct = _stored(lines.groupBy("key").agg(F.min(place).alias("first"), *same))
    gone = _matching_earlier(distinct, docs, least)
    kept = distinct.join(gone, "key", "left_anti").select("key", F.col("first").alias("kept"))
    found = lines.join(kept, "key", "left").where(F.col("kept").isNull() | (place != F.col("kept")))
    return found.select("doc_id", "text_hash", "line")


def repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(doc_id, line)`` of every line that matches an earlier one, lines counted from 0.

    Two lines match if their sets of words, A-Z in lower case, have a Jaccard similarity of
    at least ``least``.  Lines without words never match.  Lines are ordered by ``doc_id`` (null first), a hash of the text, and place.  Lines with equal
    sets are compared once.
    """
    return _repeated(docs, least).select("doc_id", "line")


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers; null where there are none."""

    def left(text, numbers):
        if numbers is None:
            return None
        dropped = set(numbers)
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in dropped)

    return pd.Series([left(t, n) for t, n in zip(texts, gone)], dtype="object")


def remove_repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; every row and column stays.

    Rows with the same ``doc_id`` and text are treated alike.  A text whose lines all go is empty.  ``n_chars``, if there is such a column, follows the text.
    """
    key = [F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")]
    gone = _repeated(docs, least).groupBy(*key).agg(F.collect_set("line").alias("gone"))
    # Packed, so that no column of the documents clashes with one of these.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("hash"))
    gone = _stored(gone)
    # Only texts that may lose lines are sent to where the line numbers are.
    concerned = possibly_in(gone.select(F.xxhash64("of", "hash").alias("key")))(F.xxhash64("row.doc_id", F.xxhash64("row.text")))
    changed = F.when(F.col("gone").isNotNull(), F.col("row.text"))
    cleaned = rows.where(concerned).join(gone, same, "left").select("row", _without_lines(changed, F.col("gone")).alias("left"))
    cleaned = cleaned.unionByName(rows.where(~concerned).withColumn("left", F.lit(None).cast("string")))
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns}
    if "n_chars" in columns:
        size = F.char_length("left").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(size, columns["n_chars"])
    columns["text"] = F.coalesce("left", columns["text"])
    return cleaned.select(*[column.alias(name) for name, column in columns.items()])
