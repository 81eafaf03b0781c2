import random

from colscope.llm import licenses
from colscope.llm.license_texts import NOTICES, PHRASES


def brute_matches(words, texts):
    """For each word, the longest run ending there that any of ``texts`` contains."""
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    return [max((n for n in range(1, i + 2) if tuple(words[i + 1 - n : i + 1]) in runs), default=0) for i in range(len(words))]


def test_matching_statistics_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        texts = [[rng.choice("abc") for _ in range(rng.randrange(1, 9))] for _ in range(4)]
        names = {str(i): " ".join(t) for i, t in enumerate(texts)}
        automaton = licenses.TemplateAutomaton(names, {"p": "a b", "q": "b"})
        words = [rng.choice("abcd") for _ in range(40)]
        got, places = [0] * len(words), []
        for position, state, matched in automaton.read(w.encode() for w in words):
            got[position] = matched
            places += [(label, position - size + 1) for label, size in automaton.phrases[state] if size <= matched]
        assert got == brute_matches(words, [*texts, ["a", "b"], ["b"]])
        wanted = [("q", i) for i in range(40) if words[i] == "b"] + [("p", i) for i in range(39) if words[i : i + 2] == ["a", "b"]]
        assert sorted(places) == sorted(wanted)


def test_phrases_and_notices_are_found(spark):
    rows = [
        (1, "Under the MIT-License; see GNU General  Public license, or the mit license"),
        (2, "Foo bar. " + NOTICES["bsd"].replace("source", "SOURCE").replace("permitted", "allowed") + " baz"),
        (3, None),
        (4, ""),
        (None, "no licence in here at all, the license is missing"),
        (5, "x " * 50000 + "cc by"),
        (1, "apache license"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r)[:8] for r in licenses.scan_licenses(docs).collect()]
    assert got[0] == (1, 13, 3, 2, 11, ["gpl", "mit"], ["gpl", "mit"], 1.0)
    assert got[1][2:7] == (0, None, None, [], ["bsd"]) and 0.8 < got[1][7] < 1
    assert got[2] == (3, 0, 0, None, None, [], [], 0.0) and got[3][1:] == got[2][1:]
    assert got[4][5:7] == ([], []) and got[4][7] < 0.5
    assert got[5][1:7] == (50002, 1, 50000, 50000, ["cc-by"], ["cc-by"])
    assert got[6][5] == ["apache"] and set(PHRASES) == {"gpl", "apache", "cc-by", "mit"}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
