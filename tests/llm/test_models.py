import math
import random
from collections import Counter

import numpy as np

from colscope.llm import language_model, neighbours, toxicity


def test_base_scores_are_exact_and_the_model_prefers_known_order(spark):
    rng = random.Random(1)
    sentence = "the quick brown fox jumps over lazy dogs near town".split()
    rows = [(i, " ".join(sentence) + f" Only{i}") for i in range(60)]
    rows += [(100, None), (101, ""), (None, "the end"), (102, " ".join(rng.sample(sentence, 10))), (103, " ".join(sentence)), (104, "z " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = docs.where("doc_id < 60")
    counts = Counter(w for _, t in rows[:60] for w in [*t.lower().split(), "<end>"])
    scale = sum(counts.values()) + 0.5 * (len(counts) + 1)
    model = language_model.LanguageModel(train)
    found = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        words = [*(text or "").lower().split(), "<end>"]
        assert (found[doc_id].n_tokens, found[doc_id].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(found[doc_id].base_score, sum(math.log10((counts[w] + 0.5) / scale) for w in words), abs_tol=1e-6)
    assert found[103].score > found[102].score + 3 and found[103].score > found[103].base_score
    assert language_model.score_texts(docs.limit(0), model).count() == 0


def test_rare_word_runs_count_in_a_large_corpus_too(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_PIECE_BYTES", 1)
    rare = [(i, f"seldom seen phrase number{i // 2} stays known{i // 2}") for i in range(40)]
    filler = spark.range(1000, 1300).selectExpr("id AS doc_id", "repeat('x ', 30000) AS text")
    docs = spark.createDataFrame(rare, "doc_id long, text string")
    model = language_model.LanguageModel(docs.union(filler))
    assert model.total > 9_000_000 and len(model.ngrams.pieces) > 1
    found = language_model.score_texts(docs, model).collect()
    assert len(found) == 40 and all(r.score > r.base_score + 20 for r in found)


def test_filter_gives_counts_back_within_a_factor_of_two():
    grams = np.random.Generator(np.random.PCG64(1)).integers(0, 2**63, 20_000, dtype=np.uint64)
    counts = np.arange(2, 20_002)
    held = language_model.LogCountFilter(grams[:10_000], counts[:10_000], 2)
    ratio = held.counts(grams[:10_000]) / counts[:10_000]
    assert (ratio > 0.7).all() and (ratio < 1.5).mean() > 0.95
    assert (held.counts(grams[10_000:]) > 0).mean() < 0.03


def test_neighbours_are_found_and_odd_vectors_take_no_part(spark):
    rng = np.random.Generator(np.random.PCG64(2))
    data = rng.normal(size=(1500, 24))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24), (2004, []), (7, rows[7][1])]
    odd += [(i, [9.0] * 24) for i in range(3000, 3020)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table.where("vec_id % 100 = 0"), table).collect()
    hits = 0
    for query in range(0, 1500, 100):
        apart = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(math.isclose(s, apart[v]) for _, v, s in own if v < 1500)
        hits += len({v for _, v, _ in own} & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 0.9 * 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 3000] == list(range(3001, 3011))
    assert not {r.query_id for r in found} & {2000, 2001, 2002, 2003}
    few = neighbours.nearest(table.where("vec_id = 0"), table.where("vec_id < 4")).collect()
    assert {r.vec_id for r in few} == {1, 2, 3}


def test_toxic_texts_are_told_from_others_on_held_out_rows(spark):
    rng = random.Random(6)
    bad = ["vilewordone", "vilewordtwo", "nastything"]  # made up for the test
    texts, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(800)}" for _ in range(rng.randrange(5, 150))]
        if i % 6 == 0:
            words += rng.sample(bad, 2)
        texts.append(" ".join(words))
        labels.append(int(i % 6 == 0))
    model = toxicity.train(texts[:400], labels[:400])
    scores = model.scores(texts[400:])
    assert ((scores >= 0.7) == np.array(labels[400:], dtype=bool)).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (3, "W1 nastything vilewordone " * 9000)], "doc_id long, text string")
    found = [r.score for r in toxicity.with_scores(odd, model).collect()]
    assert all(s < 0.3 for s in found[:3]) and found[3] >= 0.7
    assert toxicity.train([], []).scores(["a"])[0] < 0.01 and toxicity.with_scores(odd.limit(0), model).count() == 0
