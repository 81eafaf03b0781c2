"""Find passages that stand in several places of a corpus, exactly or nearly alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions.graph import connected_components
from colscope.llm.pieces import SIMILARITY, cut, may_match, possibly_in, shingle_sets, similar
from colscope.llm.words import mixed
from colscope.session import run_folder

#: Four bands of two hashes find 98% of the pairs with a similarity of 0.8, and more of those above.
BANDS, ROWS = 4, 2
#: A cut needs the lowest hash among this many words on both sides, so passages have about twice as many words.
REACH = 8
MIN_WORDS = 9


def _banded(docs: DataFrame) -> DataFrame:
    """``(doc_id, first_word, n_words, key, bands)`` for every passage of ``docs``."""

    def run(batches):
        seeds = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
        for batch in batches:
            for start, found in cut(batch.column(1), REACH):
                lowest = [np.minimum.reduceat(mixed(found.shingles ^ s), found.first) if len(found.first) else found.key for s in seeds]
                bands = []
                for b in range(BANDS):
                    band = seeds[b]
                    for row in lowest[b * ROWS : (b + 1) * ROWS]:
                        band = mixed(band ^ row)
                    bands.append(band)
                fit = found.n_words >= MIN_WORDS
                flat = np.stack(bands, axis=1)[fit].reshape(-1).view(np.int64)
                columns = [
                    batch.column(0).take(pa.array(found.text[fit] + start)),
                    pa.array(found.first_word[fit], pa.int64()),
                    pa.array(found.n_words[fit], pa.int32()),
                    pa.array(found.key[fit].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), pa.array(flat)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_word", "n_words", "key", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, first_word long, n_words int, key long, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _rarest(sets: DataFrame, least: float) -> DataFrame:
    """``(key, size, pos, token)``: the rarest shingles of each set, as many as it takes that similar sets share one."""
    tokens = sets.select("key", F.size("shingles").alias("size"), F.explode("shingles").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("n"))
    ranked = tokens.join(counts, "token").groupBy("key", "size").agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("all"))
    length = (F.col("size") - F.ceil(least * F.col("size") - 1e-9) + 1).cast("int")
    return ranked.select("key", "size", F.posexplode(F.slice("all.token", F.lit(1), length)).alias("pos", "token"))


def _links(passages: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Edges ``(src, dst)`` between similar passages that share a band, enough to connect all of them.

    Passages of a band are compared if they also share one of their rarest shingles, as
    similar ones must: among many copies with a change each, the changes are what is rare.
    All that share both are compared with one of them first.  Those that match it are
    connected through it; only the others are compared with the rest.
    """
    members = passages.select("key", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    crowded = crowded.select("band").checkpoint()
    likely = possibly_in(crowded.select(F.col("band").alias("key")))
    met = members.where(likely("band")).distinct().join(crowded, "band").checkpoint()
    sets = shingle_sets(met.select("key"), docs, REACH).checkpoint()
    near = met.join(_rarest(sets, least), "key").select(F.xxhash64("band", "token").alias("bucket"), "key", "size", "pos")
    near = near.checkpoint()
    lowest = near.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    near = near.join(lowest.select("bucket", "low"), "bucket").checkpoint()
    stars = near.where("key <> low").select(F.col("key").alias("a"), F.col("low").alias("b")).distinct()
    matched = similar(stars, sets, least).checkpoint()
    rest = near.where("key <> low").join(matched, (F.col("key") == F.col("a")) & (F.col("low") == F.col("b")), "left_anti")
    x, y = rest.alias("x"), near.where("key <> low").alias("y")
    pairs = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.key") != F.col("y.key")) & may_match("x", "y", least))
    pairs = pairs.select(F.greatest("x.key", "y.key").alias("a"), F.least("x.key", "y.key").alias("b")).distinct()
    return matched.unionByName(similar(pairs, sets, least)).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def repeated_passages(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Every place of every passage of ``docs`` (``doc_id, text``) that stands in more than one place.

    Returns ``doc_id, first_word, n_words, group, removed``: where the passage is (words
    parted by white space, from 0), a number that similar passages share, and whether it
    is to be removed, which is so for all places of a group but the first by ``doc_id``.

    Lines are cut into passages by their own words, so that copies are cut alike wherever
    they stand; passages under nine words are left alone.  Passages are similar if the
    Jaccard similarity of their five-word shingles is at least ``least``, or through others
    that are.  Texts that are null or empty have no passages; a null ``doc_id`` comes first.
    """
    folder = run_folder(docs.sparkSession, "passage_dedup")
    _banded(docs).write.parquet(folder)
    passages = docs.sparkSession.read.parquet(folder)
    groups = connected_components(_links(passages, docs, least)).withColumnRenamed("node", "key")
    keys = passages.groupBy("key").agg(F.count("*").alias("places")).join(groups, "key", "left")
    repeated = keys.where((F.col("places") > 1) | F.col("component").isNotNull())
    repeated = repeated.select("key", F.coalesce("component", "key").alias("group"))
    found = passages.drop("bands").join(repeated, "key")
    firsts = found.groupBy("group").agg(F.min(F.struct("doc_id", "first_word")).alias("first"))
    removed = F.struct("doc_id", "first_word") != F.col("first")
    return found.join(firsts, "group").select("doc_id", "first_word", "n_words", "group", removed.alias("removed"))
