import random

import xxhash
from pyspark.sql import functions as F

from colscope.llm import simhash


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if bin(prints[a] ^ prints[b]).count("1") <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_equal_a_bit_count_of_all_shingles(spark):
    texts = [None, "", " \n", "one", "One two", "a b c", "É à x É à x É", "The cat\tsat on\x0bthe mat, the cat sat on", "x y " * 40000]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == brute_fingerprint(text)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(rows).collect()} == {
        i: brute_fingerprint(t) for i, t in enumerate(texts)
    }
    # The shingle hash is the one that Spark computes.
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % 2**64 == xxhash.xxh64_intdigest("a b c", 42)


def test_links_join_everything_within_the_distance(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):  # chains that drift away from their start
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
    prints = dict(enumerate(sorted(values)))
    signed = {i: v - 2**64 if v >> 63 else v for i, v in prints.items()}
    table = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    for distance in range(4):
        edges = simhash.links(table, distance).collect()
        assert all(bin((e.src ^ e.dst) % 2**64).count("1") <= distance for e in edges)
        group = {i: i for i in prints}
        number = {v: i for i, v in signed.items()}
        for _ in prints:
            for e in edges:
                a, b = number[e.src], number[e.dst]
                group[a] = group[b] = min(group[a], group[b])
        assert group == brute_groups(prints, distance)


def test_only_prints_within_a_bit_on_a_half_are_looked_at_further(spark):
    prints = [(1 << 40) + 1, (5 << 50) + 2, (77 << 32) + 0xFFF0, (3 << 60 >> 1) + 0xFFF1]  # the first two differ in two lower bits
    table = spark.createDataFrame([(v,) for v in prints], "fingerprint long")
    assert {r.fingerprint for r in simhash._with_company(table, 0xFFFFFFFF).collect()} == set(prints[2:])


def test_copies_and_odd_rows_get_a_group(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (2, text.upper()), (9, text + " end"), (7, "other words stand here"), (None, text), (8, None), (6, ""), (7, "other words stand here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(5, 2), (2, 2), (None, 2), (8, 6), (6, 6), (7, 7)} <= found
    assert simhash.near_duplicates(docs).count() == len(rows)
    kept = simhash.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == ([2, 6, 7] if (9, 2) in found else [2, 6, 7, 9])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
