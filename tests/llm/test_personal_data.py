import random
import re
from itertools import product

import numpy as np

from colscope.llm import personal_data as pii


def plain_spans(text):
    """The patterns as plain regular expressions, with their checks."""

    def digits(found):
        return re.sub("[^0-9]", "", found)

    def luhn(number):
        total = 0
        for i, c in enumerate(reversed(number)):
            d = int(c) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(patterns) for m in re.finditer(p, text) if good(m[0]))


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    pieces = ["@", "a.b", "x_1@y.z", "1.2.3.4", "256.1", "4111 1111-1111 1111", "+1 (23) 4", "555-0100", ".", "-", " ", "0", "é", "_", "99", "+"]
    seen = set()
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 9)))
        found = [tuple(s) for s in pii.pattern_spans(text)]
        assert found == plain_spans(text), text
        seen |= {kind for _, kind, _ in found}
    assert seen == {0, 1, 2, 3}


def test_messages_are_exact_on_trees_and_close_on_loops():
    rng = np.random.default_rng(0)
    pairs = rng.normal(size=(3, 3, 3))
    trees = [(0, 1, 0), (1, 2, 1), (1, 3, 2), (4, 3, 0)]
    for edges, off in ((trees, 1e-9), (trees + [(0, 2, 1)], 0.15), ([], 1e-9)):
        own = rng.normal(size=(5, 3))
        exact = np.zeros((5, 3))
        for labels in product(range(3), repeat=5):
            weight = np.exp(sum(own[i, a] for i, a in enumerate(labels)) + sum(pairs[s, labels[i], labels[j]] for i, j, s in edges))
            exact[range(5), labels] += weight
        exact /= exact.sum(axis=1, keepdims=True)
        got = pii.marginals(own, np.array(edges, dtype=np.int64).reshape(-1, 3), pairs, 50)
        assert np.abs(got - exact).max() < off


def invented_docs():
    """Invented texts and made-up personal data; every third phone number is repeated without its plus sign."""
    rng = random.Random(9)
    rows = []
    for i in range(300):
        number = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        text = f"Order {rng.randrange(100)} of {rng.randrange(1990, 2030)}. Call +1 {number}, room {rng.randrange(9)}"
        rows.append((i, text + (f". Again: {number}!" if i % 3 == 0 else " or write to a.b@example.com.")))
    return rows


def test_repeated_numbers_are_found_in_other_forms(spark):
    rows = invented_docs() + [(900, None), (None, ""), (901, "in 2024, 12 of 345 came"), (5, "9" * 200_000 + " " + "x@" * 100_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    model = pii.learn(docs)
    found = pii.personal_data(docs, model).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    for (_, text), row in zip(rows[:300], found):
        added = [text[s["start"] : s["end"]] for s in row["spans"] if not s["by_pattern"]]
        assert added == re.findall(r"Again: (.*)!", text), text
        assert [(s["start"], pii.KINDS.index(s["kind"]), s["end"]) for s in row["spans"] if s["by_pattern"]] == plain_spans(text)
    assert [r["spans"] for r in found[300:]] == [[], [], [], []]
    assert pii.personal_data(docs.limit(0), model).count() == 0
    assert pii.learn(docs.limit(0)).forms == {}
