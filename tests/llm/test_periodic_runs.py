import hashlib
import random

import numpy as np

from colscope.llm import periodic_runs


def brute_runs(words, min_length=6, min_repeats=4):
    """Every maximal stretch by trying each period from small to large."""
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(min_length, min_repeats * q):
                stretch = words[start : start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    found[start, q] = length
            start = end + 1
    return [(start, length, q) for (start, q), length in sorted(found.items())]


def random_words(rng):
    """Random words of a small alphabet with repeated and slightly broken stretches inside."""
    words = []
    while len(words) < rng.randrange(1, 160):
        piece = [rng.choice("abc") for _ in range(rng.randrange(1, 25))]
        words += (piece * rng.randrange(1, 8))[: rng.randrange(1, 120)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "x"
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for round_ in range(150):
        words = random_words(rng)
        codes = np.array([ord(w) for w in words])
        for limits in ((6, 4), (2, 2), (9, 3)):
            got = [tuple(r) for r in periodic_runs.find_runs(codes, *limits).tolist()]
            assert got == brute_runs(words, *limits), (round_, limits, words)


def test_long_periods_and_long_runs():
    piece = np.random.default_rng(1).integers(0, 1000, 5000)
    codes = np.concatenate([[1001], np.tile(piece, 5)[:22000], [1002], np.zeros(300000, np.int64)])
    assert periodic_runs.find_runs(codes).tolist() == [[1, 22000, 5000], [22002, 300000, 1]]


def test_texts_are_searched_apart_and_collapsed(spark):
    rows = [
        (1, "go go go", "x"),
        (2, "go go go", "x"),
        (3, "a\tb a b\n a b  a b a c", "x"),
        (None, "é é é é é é", None),
        (4, None, "x"),
        (5, " \n ", "x"),
        (3, "z " * 250_000, "x"),
        (6, "no\u00a0break no\u00a0break", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in periodic_runs.repeated_runs(docs).collect()]
    assert got == [
        (1, 3, [], "go go go"),
        (2, 3, [], "go go go"),
        (3, 10, [(0, 9, 2)], "a b c"),
        (None, 6, [(0, 6, 1)], "é"),
        (4, 0, [], ""),
        (5, 0, [], ""),
        (3, 250_000, [(0, 250_000, 1)], "z"),
        (6, 2, [], "no\u00a0break no\u00a0break"),
    ]
    assert periodic_runs.repeated_runs(docs.limit(0)).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_name_the_run_that_repeats_most(spark):
    text = "x x x x x x . a b a b a b a b a b a b . y y y y y y"
    rows = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert tuple(rows[0]) == (1, 3, 0, 6, 1, 6000, sha("0,6,1\n7,12,2\n20,6,1\n"), sha("x . a b . y"))
    assert tuple(rows[1]) == (2, 0, None, None, None, None, sha(""), sha(""))
