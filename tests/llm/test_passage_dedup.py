import random

from colscope.llm import passage_dedup


def test_planted_passages_are_found_and_other_texts_left_alone(spark):
    rng = random.Random(4)
    words = lambda n: [f"t{rng.randrange(5000)}" for _ in range(n)]
    passages = [words(70) for _ in range(20)]
    rows, planted = [], set()
    for doc_id in range(300):
        text = words(rng.randrange(0, 200))
        if doc_id % 3 == 0:
            at = rng.randrange(len(text) + 1)
            text[at:at] = passages[doc_id // 3 % 20]
            planted.add(doc_id)
        for _ in range(rng.randrange(3)):
            if text:
                text[rng.randrange(len(text))] += "\n"
        rows.append((doc_id, " ".join(text)))
    rows += [(900, None), (901, ""), (902, "one two three"), (903, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    hit = {r.doc_id for r in found}
    assert hit <= planted and len(hit) >= 0.9 * len(planted)
    texts = dict(rows)
    by_group = {}
    for r in found:
        by_group.setdefault(r.group, []).append((r.removed, r.doc_id, texts[r.doc_id].split()[r.first_word : r.first_word + r.n_words]))
    for places in by_group.values():
        assert len(places) > 1 and sum(not removed for removed, _, _ in places) == 1
        assert min(places, key=lambda p: p[1])[0] is False
        assert len({w for _, _, p in places for w in p}) <= 1.5 * len(set(places[0][2]))
    assert passage_dedup.repeated_passages(docs.limit(0)).count() == 0
