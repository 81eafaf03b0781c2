import glob
import random
import tempfile
import time

import numpy as np
from pyspark.sql import functions as F

from colscope.llm import line_dedup, pieces


def brute_force(rows, least):
    """Lines that match an earlier line, by comparing all pairs."""
    lines = []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        for number, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            if words:
                lines.append((doc_id, number, words))
    return {
        (d, n)
        for k, (d, n, s) in enumerate(lines)
        if any(len(s & t) >= least * len(s | t) and (e, m) != (d, n) for e, m, t in lines[:k])
    }


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 40))] for _ in range(30)]
    rows = []
    for doc_id in rng.sample(range(1000), 60):
        lines = []
        for _ in range(rng.randrange(0, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.choice([0, -1, rng.randrange(len(line))])] = f"w{rng.randrange(60)}"
            lines.append(" ".join(line))
        rows.append((doc_id, "\n".join(lines)))
    rows += [(2000, None), (2001, ""), (2002, "\n\n"), (None, "a b c d e f g"), (2003, "A b c d e f g\n\na b c d e f g\nshort line"), (2004, "x " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = brute_force(rows, 0.8)
    assert len(wanted) > 30 and {(2003, 0), (2003, 2)} <= wanted
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == wanted
    cleaned = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert len(cleaned) == len(rows) and cleaned[2003] == "\nshort line" and cleaned[None] == "a b c d e f g"
    assert cleaned[2000] is None and cleaned[2001] == "" and cleaned[2002] == "\n\n"
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_rows_without_or_with_equal_ids_lose_only_their_own_repeated_lines(spark):
    line = lambda name: " ".join(f"{name}{k}" for k in range(8))
    for doc_id in (None, 5):
        texts = [[line("a"), line("b")], [line("a"), line("c")], [line("d"), line("e")], [line("f"), line("b")]]
        docs = spark.createDataFrame([(doc_id, "\n".join(t)) for t in texts], "doc_id long, text string")
        left = [r.text.split("\n") for r in line_dedup.remove_repeated_lines(docs).collect()]
        assert len(left) == 4 and sorted(x for t in left for x in t if x) == [line(n) for n in "abcdef"]


def test_repeated_short_lines_go(spark):
    texts = ["Read more\none", "read  more\n\ntwo words", "Read\nmore\n\ntwo words here now", "two words\nread more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert cleaned == {0: texts[0], 1: "\ntwo words", 2: texts[2], 3: ""}


def test_very_many_equal_lines_and_columns_with_clashing_names(spark):
    rows = [(1, "same line\n" * 200_000 + "end", 2_000_003, 7, "a"), (2, "one", 3, 8, "b"), (3, None, None, 9, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, gone int, `row` string")
    cleaned = line_dedup.remove_repeated_lines(docs.withColumn("_gone", docs["gone"])).orderBy("doc_id").collect()
    assert [tuple(r) for r in cleaned] == [(1, "same line\nend", 13, 7, "a", 7), (2, "one", 3, 8, "b", 8), (3, None, None, 9, "c", 9)]


def test_a_line_with_one_changed_word_goes(spark):
    words = [f"w{k}" for k in range(30)]
    changed = words[:15] + ["other"] + words[16:]
    half = words[:15] + [f"v{k}" for k in range(15)]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate((words, changed, half))], "doc_id long, text string")
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(1, 0)]


def test_large_groups_of_near_copies_keep_their_first_line(spark):
    rows = [(k, " ".join([f"w{j}" for j in range(20)] + [f"own{k}"])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in line_dedup.repeated_lines(docs).collect()) == list(range(1, 3000))


def test_a_finished_step_leaves_no_shuffle_files(spark):
    def files():
        return set(glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/*/shuffle_*.data"))

    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = files()
    counts.collect()
    after = files()
    assert after - before
    line_dedup._stored(counts)
    for _ in range(100):  # files are deleted in the background
        if not files() - after:
            break
        time.sleep(0.1)
    assert not files() - after


def test_only_the_lines_asked_for_are_cut_into_words(spark):
    docs = spark.createDataFrame([(1, "a b\n\nc d e\nf"), (2, None), (3, "g h"), (4, "a b\n\nc d e\nf")], "doc_id long, text string")
    places = docs.where("doc_id = 1").select(F.xxhash64("text").alias("text_hash"), F.lit(2).alias("line"))
    assert [len(r.shingles) for r in line_dedup._word_sets(places, docs).collect()] == [3]


def test_words_are_ordered_by_line_rank_and_hash_even_if_their_first_bits_agree():
    rng = np.random.default_rng(1)
    owner, ranks = np.sort(rng.integers(0, 50, 3000)), rng.integers(0, 4, 3000).astype(np.uint8)
    for hashes in (rng.integers(0, 2**63, 3000, dtype=np.uint64), rng.integers(0, 40, 3000, dtype=np.uint64)):
        for given in (None, ranks):
            wanted = np.lexsort((hashes, owner) if given is None else (hashes, given, owner))
            found = pieces._order(owner, hashes, given)
            assert (hashes[found] == hashes[wanted]).all() and (owner[found] == owner[wanted]).all()
