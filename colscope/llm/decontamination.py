"""Find and remove documents that contain passages of benchmark items."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import alnum_words

WINDOW = 10
#: Benchmark windows that are broadcast at a time (about 200 bytes each).
BLOCK_ROWS = 200_000


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item_id, window)``: the runs of ``window`` words of each item, or all words of a shorter one."""
    items = benchmark.select("item_id", alnum_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = F.transform(starts, lambda at: F.slice("words", at, window))
    return items.where(F.size("words") > 0).select("item_id", F.explode(runs).alias("window")).distinct()


def _blocks(df: DataFrame, by: str) -> list[DataFrame]:
    """Parts of ``df`` of about ``BLOCK_ROWS`` rows, each small enough to broadcast."""
    n = max(1, math.ceil(df.count() / BLOCK_ROWS))
    return [df.where(F.pmod(F.xxhash64(by), F.lit(n)) == k) for k in range(n)]


def _rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's rarest word in ``docs`` (``word``) and its offset in the window (``ahead``)."""
    words = windows.select(F.explode("window").alias("word")).distinct().checkpoint()
    seen = docs.select(F.explode(alnum_words(F.col("text"))).alias("word"))
    counts = reduce(
        DataFrame.unionByName,
        [seen.join(F.broadcast(part), "word").groupBy("word").agg(F.count("*").alias("n")) for part in _blocks(words, "word")],
    )
    placed = windows.select("item_id", "window", F.posexplode("window").alias("ahead", "word"))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("word"), F.col("ahead"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("item_id", "window")
        .agg(F.min(rarity).alias("rarest"))
        .select("item_id", "window", "rarest.word", "rarest.ahead")
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, which of its words lie in passages of ``benchmark`` items.

    Returns ``doc_id, text_hash, n_words, n_hit, items`` for every row of ``docs``
    (``doc_id, text``): a word is hit if it is part of ``window`` consecutive words of
    an item, or of a whole item that is shorter; ``items`` lists the item ids found.

    A window can only occur where its rarest word does, so only that word is joined
    with the words of the documents; places where the window would not fit are
    dropped and the rest are compared word by word.  Texts are never shuffled, and the
    benchmark is broadcast in blocks of bounded size.

    Null and empty texts have no words.  Items without words find nothing;
    what items without id find is counted as hit, but not listed.
    Repeated rows give repeated results.
    """
    windows = _rarest_words(_item_windows(benchmark, window), docs).checkpoint()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), alnum_words(F.col("text")).alias("words"))
    # The empty word in front joins nothing: it stands for the document itself.
    placed = texts.select("*", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("pos", "word"))
    start = F.col("pos") - F.col("ahead")
    fits = (start >= 1) & (start + F.size("window") - 1 <= F.size("words"))
    found = fits & (F.slice("words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window"))
    hits = []
    for k, part in enumerate(_blocks(windows, "word")):
        marker = (F.col("pos") == 0) if k == 0 else F.lit(False)
        hits.append(
            placed.join(F.broadcast(part), "word", "left")
            .where(marker | found)
            .select(
                "doc_id",
                "text_hash",
                F.when(F.col("pos") == 0, F.size("words")).alias("n_words"),
                F.when(F.col("pos") > 0, F.struct(start.alias("start"), (start + F.size("window")).alias("end"))).alias("span"),
                F.when(F.col("pos") > 0, F.col("item_id")).alias("item_id"),
            )
        )
    grouped = reduce(DataFrame.unionByName, hits).groupBy("doc_id", "text_hash").agg(
        F.count("n_words").alias("copies"),
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.collect_set("item_id").alias("items"),
    )
    nothing = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "spans",
        nothing,
        lambda s, x: F.struct(
            (s["covered"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("covered"),
            F.greatest(s["end"], x["end"]).alias("end"),
        ),
    )["covered"]
    return grouped.select(
        "doc_id",
        "text_hash",
        "n_words",
        covered.cast("long").alias("n_hit"),
        "items",
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that contain a passage of a benchmark item (see ``benchmark_hits``)."""
    hit = benchmark_hits(docs, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text")
    ).distinct()
    same = docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_text"])
    return docs.join(hit, same, "left_anti")
