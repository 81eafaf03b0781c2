import random
import re

from colscope.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    found, hit, said = set(), set(), words(text)
    for item, item_text in items:
        w = words(item_text)
        for k in range(max(1, len(w) - 9)) if w else ():
            window = w[k : k + 10]
            for at in range(len(said) - len(window) + 1):
                if said[at : at + len(window)] == window:
                    found.add(item)
                    hit |= set(range(at, at + len(window)))
    return len(said), len(hit), found - {None}


def test_hits_equal_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["The", "a", "É", "x1", "dog", "ran;", "of"]) for _ in range(n))
    items = [(i, text(rng.randrange(8, 25))) for i in range(12)] + [(50, None), (51, ""), (52, "one two"), (None, "dog ran"), (3, "the end")]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(0, 20))]
        if i % 2:
            parts += [rng.choice(items[:13])[1] or "", text(5)]
        docs.append((i, ", ".join(parts)))
    docs += [(100, None), (101, ""), (None, "say ONE... two!"), (7, "one two"), (7, "one two"), (103, "word " * 20000 + "one two")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in decontamination.benchmark_hits(table, benchmark).collect()]
    want = [(i, n, h, tuple(sorted(f))) for i, t in docs for n, h, f in [brute_force(t, items)]]
    assert sorted(got, key=str) == sorted(want, key=str) and sum(bool(w[3]) for w in want) > 20
    clean = decontamination.remove_contaminated(table.withColumn("hit_id", table["doc_id"]), benchmark)
    assert sorted((r.doc_id for r in clean.collect()), key=str) == sorted((w[0] for w in want if not w[2]), key=str)
    assert decontamination.benchmark_hits(table, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(table.limit(0), benchmark).count() == 0
