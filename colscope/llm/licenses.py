"""Scan texts for software and content licences."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from colscope.llm.license_texts import NOTICES, PHRASES
from colscope.llm.words import ALNUM_BYTES

SCHEMA = (
    "doc_id {}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "labels array<string>, score double, spans array<struct<label string, first_word long, last_word long, coverage double>>"
)


class TemplateAutomaton:
    """A suffix automaton over the words of all templates.

    It reads a text word by word and knows, at each word, the longest run ending
    there that occurs in any template (the matching statistic), where in which
    templates that run ends, and which phrases end there.
    """

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[str, int]] = [{}]
        self.sizes = {}
        for label, text in notices.items():
            words = text.encode().translate(ALNUM_BYTES).split()
            self.sizes[label] = len(words)
            self._add(words, label)
        phrase_words = {label: text.encode().translate(ALNUM_BYTES).split() for label, text in phrases.items()}
        for words in phrase_words.values():
            self._add(words, None)
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in reversed(by_length):  # a run also ends wherever a longer run that it closes does
            for label, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(label, end)
        self.phrases: list[tuple[tuple[str, int], ...]] = [()] * len(self.link)
        for label, words in phrase_words.items():
            state = 0
            for word in words:
                state = self.next[state][word]
            self.phrases[state] += ((label, len(words)),)
        for state in by_length:  # and a phrase ends wherever it closes a longer run
            self.phrases[state] += self.phrases[self.link[state]]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of the run ``before`` + ``word``, made its own if it shares one with longer runs."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        own = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = own
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def _add(self, words: list[bytes], label: str | None) -> None:
        last = 0
        for position, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, before = self._state(self.length[last] + 1, 0, {}), last
                while before >= 0 and word not in self.next[before]:
                    self.next[before][word] = new
                    before = self.link[before]
                if before >= 0:
                    self.link[new] = self._split(before, word)
                last = new
            if label is not None:
                self.ends[last].setdefault(label, position)

    def read(self, words: Iterable[bytes]):
        """Yield ``(position, state, matched words)`` for each word that ends a run of the templates."""
        state = matched = 0
        following, link, length, starts = self.next, self.link, self.length, self.next[0]
        for position, word in enumerate(words):
            if not matched and word not in starts:
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
                yield position, state, matched


def _chains(matches: list[tuple[int, int, int]], max_gap: int) -> list[tuple[int, int, int]]:
    """Join matches ``(first word, words, end in the template)`` that follow each other in text and template.

    Returns ``(first word, last word, template words covered)`` for each chain.
    """
    chains: list[list[int]] = []  # first word, last word, covered, end in the template
    for first, size, end in matches:
        last = first + size - 1
        if chains:
            _, before, covered, at = chains[-1]
            if first - before <= max_gap + 1 and at < end and end - size - at <= max_gap:
                new = min(size, end - at, last - before)
                chains[-1][1:] = [last, covered + new, end]
                continue
        chains.append([first, last, size, end])
    return [(first, last, covered) for first, last, covered, _ in chains]


def scan_text(text: str | None, automaton: TemplateAutomaton, min_match: int = 5, max_gap: int = 5, min_coverage: float = 0.5):
    """Phrases and template spans of one text; see ``scan_licenses``."""
    words = (text or "").encode("utf-8", "replace").translate(ALNUM_BYTES).split()
    places: list[tuple[str, int]] = []
    matches: dict[str, list[tuple[int, int, int]]] = {}
    for position, state, matched in automaton.read(words):
        for label, size in automaton.phrases[state]:
            if size <= matched:
                places.append((label, position - size + 1))
        if matched >= min_match:
            for label, end in automaton.ends[state].items():
                run = matches.setdefault(label, [])
                if run and run[-1][0] == position - matched + 1 and run[-1][2] == end - 1:
                    run.pop()  # the same match, one word longer
                run.append((position - matched + 1, matched, end))
    spans = [
        {"label": label, "first_word": first, "last_word": last, "coverage": min(1.0, covered / automaton.sizes[label])}
        for label, found in matches.items()
        for first, last, covered in _chains(found, max_gap)
        if covered >= min_coverage * automaton.sizes[label]
    ]
    base = sorted({label for label, _ in places})
    starts = [start for _, start in places]
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": base,
        "labels": sorted({*base, *(s["label"] for s in spans)}),
        "score": 1.0 if places else max((s["coverage"] for s in spans), default=0.0),
        "spans": sorted(spans, key=lambda s: (s["first_word"], s["label"])),
    }


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, str] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    min_match: int = 5,
    max_gap: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Licence phrases and notices in every text of ``docs`` (``doc_id, text``), one row per row.

    Each text streams through a suffix automaton of the templates.  ``n_base`` counts
    all places where the words of one of ``phrases`` stand together, with the first and
    last start (words from 0; null if there is none) and their labels.  Matches of at
    least ``min_match`` words with one of ``notices``, at most ``max_gap`` words apart, are
    chained to ``spans``; a chain that covers ``min_coverage`` of the notice adds its label.
    ``score`` is 1 if a phrase was found, else the best coverage, else 0.

    Null and empty texts have no words and score 0.
    """

    def run(batches):
        automaton = TemplateAutomaton(notices, phrases)
        for batch in batches:
            rows = [scan_text(t.as_py(), automaton, min_match, max_gap, min_coverage) for t in batch.column(1)]
            columns = {name: pa.array([r[name] for r in rows], kinds[name]) for name in kinds}
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], ["doc_id", *columns])

    span = pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "coverage": pa.float64()})
    kinds = {name: pa.int64() for name in ("n_words", "n_base", "first_word", "last_word")}
    kinds |= {"base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64(), "spans": pa.list_(span)}
    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA.format(docs.schema["doc_id"].dataType.simpleString()))
