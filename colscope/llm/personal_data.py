"""Find personal data in texts: patterns first, then a conditional random field for what they miss.

Patterns find e-mail and network addresses, card and phone numbers in their usual forms.
The same number often stands elsewhere in a document in a form that no pattern allows.
A skip-chain conditional random field labels those places: every word with a digit or @
is a variable, linked to the word beside it and to earlier words that repeat it or end in the
same digits.  What the patterns found is given; messages carry it along the links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Digits that a number needs to be reported without a pattern.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}
#: Neighbouring words form one number up to this many digits.
MOST_DIGITS = {"email": 0, "ip": 0, "card": 19, "phone": 15}
#: Links between words: side by side, repeated, ending in the same four digits.
BESIDE, REPEATED, SIMILAR = range(3)
ROUNDS = 20

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Starting inside a run of digits finds nothing that its start doesn't, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_CORE = re.compile(r"[+(]*[0-9A-Za-z](?:.*[0-9A-Za-z)])?", re.DOTALL)
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


class Word(NamedTuple):
    start: int
    end: int
    form: int
    label: int  # 0: none, else the kind's place in KINDS plus 1
    digits: str
    text: str


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and _luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def pattern_spans(text: str) -> list[Span]:
    """Places of all patterns in ``text``, by start, then kind; those of one kind don't overlap."""
    found = [Span(start, 0, end) for start, end in _emails(text)]
    found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [Span(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(_NOT_DIGIT.sub("", m[0]))]
    found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _form(text: str, digits: str) -> int:
    """A number for the look of a word: digits, separators, letters and whether a check holds (under 2**14)."""
    form = min(len(digits), 20)
    for sign in ".-(+@":
        form = 2 * form + (sign in text)
    form = 2 * form + any(c.isalpha() for c in text)
    checked = text.count(".") == 3 and not text.strip("0123456789.") and len(digits) >= 4 and ".." not in text and _is_ip(text)
    return 4 * form + (1 if _DOMAIN.search(text) else 2 if checked else 3 if _is_card(digits) else 0)


def marked_words(text: str, spans: list[Span]) -> list[Word]:
    """Words of ``text`` with a digit or @, without punctuation around them, labelled by the ``spans`` that touch them."""
    words, at = [], 0
    spans = sorted(spans, key=lambda s: s.end)
    for match in _MARKED_WORD.finditer(text):
        core = _CORE.search(match[0])
        if not core:
            continue
        start, end = match.start() + core.start(), match.start() + core.end()
        while at < len(spans) and spans[at].end <= start:
            at += 1
        touching = [s for s in spans[at : at + len(KINDS)] if s.start < end]
        digits = _NOT_DIGIT.sub("", core[0])
        label = min(touching).kind + 1 if touching else 0
        words.append(Word(start, end, _form(core[0], digits), label, digits, core[0]))
    return words


def links(text: str, words: list[Word]) -> list[tuple[int, int, int]]:
    """Links ``(earlier word, later word, sort)`` of one text.

    A repeated or similar word is linked to the first of its like, so two places of a
    number are never more than two links apart and their count grows with the words only.
    """
    found = [
        (i, i + 1, BESIDE)
        for i, (a, b) in enumerate(zip(words, words[1:]))
        if b.start - a.end <= 3 and not any(c.isalnum() for c in text[a.end : b.start])
    ]
    same: dict[str, int] = {}
    alike: dict[str, int] = {}
    for i, word in enumerate(words):
        key = word.text.lower() if "@" in word.text else word.digits
        first = same.setdefault(key, i) if len(key) > 2 else i
        if first != i:
            found.append((first, i, REPEATED))
        elif len(word.digits) > 3:
            first = alike.setdefault(word.digits[-4:], i)
            if first != i:
                found.append((first, i, SIMILAR))
    return found


@dataclass
class Potentials:
    """Log potentials: of labels by a word's form, and of label pairs by the sort of link."""

    forms: dict[int, np.ndarray]
    pairs: np.ndarray


def _count_batches(batches):
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            words = marked_words(text, pattern_spans(text))
            counts.update((-1, word.form, word.label) for word in words)
            counts.update((sort, words[a].label, words[b].label) for a, b, sort in links(text, words))
        keys = np.array(list(counts), dtype=np.int64).reshape(-1, 3)
        columns = [*(pa.array(keys[:, i]) for i in range(3)), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["sort", "a", "b", "n"])


def _with_marks(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").rlike("[0-9@]"))


def learn(docs: DataFrame) -> Potentials:
    """Potentials from all of ``docs`` (``text``), with the patterns' findings as labels.

    Each potential is fitted on its own, from the labels of its words or pairs.  Only counts per
    form and label reach Spark's driver; there are fewer than 2**14 forms.
    """
    counted = _with_marks(docs).select(F.col("text").cast("string")).mapInArrow(_count_batches, "sort long, a long, b long, n long")
    labels = len(KINDS) + 1
    forms: dict[int, np.ndarray] = {}
    # A pair that was never seen is taken to agree in nine of ten cases.
    pairs = np.tile(np.full((labels, labels), 0.1 / (labels - 1)) + np.eye(labels) * (0.9 - 0.1 / (labels - 1)), (3, 1, 1))
    for sort, a, b, n in counted.groupBy("sort", "a", "b").agg(F.sum("n")).collect():
        if sort < 0:
            forms.setdefault(a, np.full(labels, 0.05))[b] += n
        else:
            pairs[sort, a, b] += n
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    expected = pairs.sum(axis=2, keepdims=True) * pairs.sum(axis=1, keepdims=True)
    return Potentials({form: np.log(n / n.sum()) for form, n in forms.items()}, np.log(pairs / expected))


def _normal(logs: np.ndarray) -> np.ndarray:
    return logs - np.logaddexp.reduce(logs, axis=1, keepdims=True)


def marginals(own: np.ndarray, edges: np.ndarray, pairs: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities by loopy message passing; exact where the links form no loops.

    ``own`` holds a row of log potentials per variable and ``edges`` rows ``(variable, variable, sort)``.
    """
    count = len(edges)
    sources, targets = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
    tables = np.concatenate([pairs[edges[:, 2]], pairs[edges[:, 2]].transpose(0, 2, 1)])
    back = np.concatenate([np.arange(count, 2 * count), np.arange(count)])
    messages = np.zeros((2 * count, own.shape[1]))
    belief = own.copy()
    for _ in range(rounds if count else 0):
        sent = _normal(np.logaddexp.reduce((belief[sources] - messages[back])[:, :, None] + tables, axis=1))
        change = np.abs(sent - messages).max()
        messages = sent
        belief = own.copy()
        np.add.at(belief, targets, messages)
        if change < 1e-6:
            break
    return np.exp(_normal(belief))


def _missed(text: str, words: list[Word], chances: np.ndarray, least: float) -> list[tuple[Span, float]]:
    """Spans of neighbouring words that share a likely label and belong to no pattern."""
    found: list[tuple[Span, float]] = []
    open_end = -1
    for word, chance in zip(words, chances):
        kind = int(chance.argmax()) - 1
        if word.label or kind < 0 or chance[kind + 1] < least:
            open_end = -1
            continue
        start, score = word.start, float(chance[kind + 1])
        if open_end >= 0 and found[-1][0].kind == kind and not text[open_end:start].strip():
            before = found[-1][0].start
            if len(_NOT_DIGIT.sub("", text[before : word.end])) <= MOST_DIGITS[KINDS[kind]]:
                start, score = before, min(score, found.pop()[1])
        found.append((Span(start, kind, word.end), score))
        open_end = word.end
    return [(s, score) for s, score in found if len(_NOT_DIGIT.sub("", text[s.start : s.end])) >= LEAST_DIGITS[KINDS[s.kind]]]


def find_in_texts(texts: Iterable[str], model: Potentials, least: float = 0.5) -> list[list[dict]]:
    """Spans of every text, by start, then kind; see ``personal_data``."""
    labels = len(KINDS) + 1
    texts, patterns, words, edges, first = list(texts), [], [], [], [0]
    for text in texts:
        patterns.append(pattern_spans(text))
        words.append(marked_words(text, patterns[-1]))
        edges += [(a + first[-1], b + first[-1], sort) for a, b, sort in links(text, words[-1])]
        first.append(first[-1] + len(words[-1]))
    unseen = np.log(np.full(labels, 1 / labels))
    given = np.where(np.eye(labels) > 0, 0.0, -50.0)
    own = [given[w.label] if w.label else model.forms.get(w.form, unseen) for each in words for w in each]
    chances = marginals(np.array(own).reshape(-1, labels), np.array(edges, dtype=np.int64).reshape(-1, 3), model.pairs)
    out = []
    for i, text in enumerate(texts):
        found = [(span, 1.0, True) for span in patterns[i]]
        found += [(*missed, False) for missed in _missed(text, words[i], chances[first[i] : first[i + 1]], least)]
        out.append([
            {"kind": KINDS[s.kind], "start": s.start, "end": s.end, "by_pattern": by_pattern, "score": score}
            for s, score, by_pattern in sorted(found)
        ])
    return out


def personal_data(docs: DataFrame, model: Potentials, least: float = 0.5) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` lists personal data by start, then kind in the order of ``KINDS``: ``kind``, ``start`` and
    ``end`` in code points (end exclusive), ``by_pattern``, and ``score``, 1 for patterns.  The
    field adds spans of words no pattern covers whose label has a probability of at least
    ``least``; patterns' spans always stay.  Null and empty texts have none; repeated rows and rows
    without an id are treated like any other.
    """
    span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_pattern": pa.bool_(), "score": pa.float64()})

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            marked = [i for i, text in enumerate(texts) if text]
            spans: list[list[dict]] = [[] for _ in texts]
            for i, found in zip(marked, find_in_texts((texts[i] for i in marked), model, least)):
                spans[i] = found
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    # Texts without a digit or @ are not sent to Python.
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean, score: double>>"
    return docs.select("doc_id", text).mapInArrow(run, schema)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
