import random
import re
from itertools import permutations

import numpy as np

from colscope.llm import filter_audit


def fails(rows):
    """The failed filters of each row ``(doc_id, text, lang)``, one condition after another."""
    smallest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 100 else set()
        failed |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        failed |= {"D"} if re.search("[#$%&*|]", text) else set()
        failed |= {"E"} if doc_id is not None and smallest[text] < doc_id else set()
        out.append(failed)
    return out


def brute_audit(rows, labels):
    """Apply the filters of every order to the documents themselves."""
    failed = fails(rows)
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, toxic in labels if toxic == 1 and d is not None}
    out, shapley = {}, {}
    for part in {lang or "" for _, _, lang in rows}:
        for order in permutations("ABCDE"):
            left = [i for i, row in enumerate(rows) if (row[2] or "") == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in failed[i] for i in everyone) - len(gone),
                    sum(failed[i] == {f} for i in everyone),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone),
                ]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def sample_rows():
    rng = random.Random(3)
    rows = []
    for i in range(250):
        words = [rng.choice(["Big", "SMALL", "é", "x", "#", "word"]) + str(rng.randrange(rng.choice([30, 3000]))) for _ in range(rng.randrange(90, 130))]
        if rng.random() < 0.6:
            words = [w.lower().replace("#", "") for w in words]
        rows.append((i, " ".join(words), rng.choice(["en", "de", None, ""])))
    rows += [(300 + i, rows[i % 7][1], rng.choice(["en", "fr"])) for i in range(60)]
    return rows + [(400, None, "en"), (401, "", "en"), (None, rows[0][1], "en"), (None, None, None), rows[5], (5, "other", "en")]


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(4)
    rows = sample_rows()
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 410, 2)] + [(2, 1, 1), (999, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, failed boolean")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    audit = filter_audit.audit_filters(filter_audit.failure_counts(docs, marks)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit} == brute_audit(rows, labels)
    assert len(audit) == 600 * 4
    assert filter_audit.audit_filters(filter_audit.failure_counts(docs.limit(0), marks)).count() == 0


def test_subsets_keep_what_fails_none_of_them():
    rng = np.random.default_rng(2)
    failed, counts = np.arange(64), rng.integers(0, 9, (64, 3))
    states = filter_audit.survivors(failed, counts, 6)
    for subset in range(64):
        assert (states[subset] == counts[(failed & subset) == 0].sum(axis=0)).all()
