"""Toxicity scores learned from many weak voters."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import word_hashes

#: Labelled documents, at most, from which voters, label model and classifier are learned.
SAMPLE_ROWS = 8_000
VOTERS = 64
#: Words and word beginnings are counted in this many hashed features.
FEATURES = 1 << 18
#: Letters of a word's beginning that count as a feature of their own, so that inflected forms are known.
STEMS = (4, 5, 6)
#: A document's features also include these habits of angry writing.
PATTERNS = {"shouting": rb"\b[A-Z]{4,}\b[^a-z]{0,3}\b[A-Z]{4,}\b", "exclaiming": rb"!{2,}", "asking": rb"\?{2,}", "masked": rb"\w[*@#$]{2,}\w"}
_NOT_WORDS = bytes(ord(" ") if b < 128 and not chr(b).isalnum() else b for b in range(256))


def features(text: str | None) -> np.ndarray:
    """The distinct hashed features of a whole text: its words, their beginnings, and patterns of writing."""
    raw = (text or "").encode("utf-8", "replace")
    words = sorted(set(raw.lower().translate(_NOT_WORDS).split()))
    stems = {w[:n] + b"*" for n in STEMS for w in words if len(w) > n}
    found = word_hashes([b" ".join([*words, *sorted(stems)])])[0] % np.uint64(FEATURES)
    shown = [FEATURES + k for k, pattern in enumerate(PATTERNS.values()) if re.search(pattern, raw)]
    return np.unique(np.concatenate([found.astype(np.int32), np.array(shown, dtype=np.int32)]))


def telling_features(rows: list[np.ndarray], toxic: np.ndarray, most: int = 1000) -> np.ndarray:
    """The features that mark toxic texts, strongest first; ``toxic`` holds each text's probability.

    A feature is taken if it is more frequent among toxic texts than chance explains (a
    one-sided z-score above 4) and at least ten times as frequent there as elsewhere.
    """
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    found = np.concatenate(rows)
    size = FEATURES + len(PATTERNS)
    marked = np.bincount(found, toxic[owner], size)
    total = np.bincount(found, minlength=size)
    n_toxic, n_clean = max(1e-9, toxic.sum()), max(1e-9, (1 - toxic).sum())
    share, other = marked / n_toxic, (total - marked) / n_clean
    pooled = total / len(rows)
    spread = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / n_toxic + 1 / n_clean))
    strength = np.where(share > 10 * other, (share - other) / spread, 0)
    return np.argsort(-strength, kind="stable")[: min(most, int((strength > 4).sum()))]


def _incidence(rows: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A row per text and a column per chosen feature: whether the text has it."""
    column = np.full(FEATURES + len(PATTERNS), len(chosen))
    column[chosen] = np.arange(len(chosen))
    data = np.zeros((len(rows), len(chosen) + 1), dtype=np.float32)
    for line, row in zip(data, rows):
        line[column[row]] = 1
    return data[:, :-1]


def cast_votes(rows: list[np.ndarray], labels: np.ndarray, voters: int = VOTERS) -> np.ndarray:
    """The votes of up to ``voters`` telling features on each text.

    Features are taken one by one: next comes the one that occurs in most toxic texts,
    where a text counts half as much for every voter that it has already, and clean texts
    count against it.
    """
    found = _incidence(rows, telling_features(rows, labels))
    need = np.where(labels > 0, 1.0, -2.0)
    taken: list[int] = []
    while found.shape[1] and len(taken) < voters:
        gain = need @ found
        gain[taken] = 0
        best = int(gain.argmax())
        if gain[best] < 1:
            break
        taken.append(best)
        need = np.where((found[:, best] > 0) & (labels > 0), need / 2, need)
    return found[:, taken]


def fit_label_model(votes: np.ndarray, prior: float, rounds: int = 200) -> np.ndarray:
    """The probability that each text is toxic, estimated from the votes alone.

    ``votes`` is 1 where a voter finds its lexicon in a text; otherwise it abstains.  One
    more voter speaks for clean texts, where all others abstain.  Expectation-maximisation
    finds how often each voter fires in both classes.  Voters that fire together more often
    than these rates explain repeat each other, so a vote counts by one over the number of
    voters it is thus correlated with.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(float)
    posterior = np.where(votes[:, -1] == 1, prior / 10, 0.9)
    for _ in range(rounds):
        before = posterior
        hit = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        false = ((1 - posterior) @ votes + 0.5) / ((1 - posterior).sum() + 1)
        expected = posterior[:, None] * hit + (1 - posterior)[:, None] * false
        surplus = (votes - expected) / np.sqrt(np.maximum((expected * (1 - expected)).mean(axis=0), 1e-9))
        together = np.clip(surplus.T @ surplus / len(votes), 0, 1)
        weight = 1 / np.maximum(np.where(together > 0.5, together, 0).sum(axis=0), 1)
        share = np.clip(posterior.mean(), 0.001, 0.999)
        odds = np.log(share / (1 - share)) + votes @ (np.log(hit / false) * weight)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(posterior - before).max() < 1e-6:
            break
    return posterior


def fit_classifier(rows: list[np.ndarray], targets: np.ndarray, rounds: int = 25, penalty: float = 0.03) -> np.ndarray:
    """Logistic regression of probabilistic ``targets`` on the features that tell them; the bias comes last."""
    chosen = telling_features(rows, targets)
    data = np.column_stack([_incidence(rows, chosen), np.ones(len(rows), dtype=np.float32)])
    small, ridge = np.zeros(len(chosen) + 1), penalty * np.eye(len(chosen) + 1)
    for _ in range(rounds):  # Newton steps
        guess = 1 / (1 + np.exp(-np.clip(data @ small, -30, 30)))
        slope = data.T @ (guess - targets) + penalty * small
        step = np.linalg.solve((data * (guess * (1 - guess))[:, None]).T @ data + ridge, slope)
        small -= step
        if np.abs(step).max() < 1e-6:
            break
    weights = np.zeros(FEATURES + len(PATTERNS) + 1)
    weights[chosen], weights[-1] = small[:-1], small[-1]
    return weights


def _probability(odds: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] * odds + scale[1], -30, 30)))


class ToxicityModel:
    """Weights of a linear classifier and the line that turns its sums into probabilities."""

    def __init__(self, weights: np.ndarray, scale: tuple[float, float]):
        self.weights, self.scale = weights, scale

    def odds(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() + self.weights[-1] for r in rows])

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        return _probability(np.array([self.odds([features(t)])[0] for t in texts], dtype=float), self.scale)


def train(texts: list[str | None], labels: list[int], voters: int = VOTERS) -> ToxicityModel:
    """Learn voters from labelled texts, a label model from their votes, and a classifier from its posteriors.

    A last step fits the threshold: two numbers that turn the classifier's sums into
    probabilities of the given labels.  Without labels of both classes every text gets
    the share of toxic labels (0 if there are none).
    """
    truth = np.array(labels, dtype=float)
    rows = [features(t) for t in texts]
    if not len(truth) or truth.min() == truth.max():
        share = float(truth.mean()) if len(truth) else 0.0
        constant = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return ToxicityModel(np.zeros(FEATURES + len(PATTERNS) + 1), (1.0, float(constant)))
    posterior = fit_label_model(cast_votes(rows, truth, voters), truth.mean())
    weights = fit_classifier(rows, posterior)
    model = ToxicityModel(weights, (1.0, 0.0))
    odds = model.odds(rows)
    centre, spread = odds.mean(), max(odds.std(), 1e-9)
    line = np.zeros(2)
    data = np.stack([(odds - centre) / spread, np.ones(len(odds))], axis=1)
    for _ in range(50):  # Newton steps of a logistic regression on one variable
        guess = 1 / (1 + np.exp(-np.clip(data @ line, -30, 30)))
        slope = data.T @ (guess - truth) + 1e-2 * line
        line -= np.linalg.solve((data * (guess * (1 - guess))[:, None]).T @ data + 1e-2 * np.eye(2), slope)
    model.scale = (float(line[0] / spread), float(line[1] - line[0] * centre / spread))
    return model


def train_on(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents, those whose ids hash lowest.

    ``docs`` holds ``doc_id, text`` and ``labels`` ``doc_id, toxic``; rows without a label or
    an id are not used.  The sample is bounded, so one task fits the model; only its weights come to the driver.
    """
    draw = F.xxhash64("doc_id", F.lit("toxicity"))
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(draw, "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("doc_id")
        model = train(found["text"].where(found["text"].notna(), None).tolist(), found["toxic"].astype(int).tolist())
        return pd.DataFrame({"weights": [model.weights.tobytes()], "slope": [model.scale[0]], "shift": [model.scale[1]]})

    fitted = rows.groupBy().applyInPandas(fit, "weights binary, slope double, shift double").collect()
    if not fitted:
        return train([], [])
    return ToxicityModel(np.frombuffer(fitted[0]["weights"]), (fitted[0]["slope"], fitted[0]["shift"]))


def with_scores(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of every whole ``text`` as column ``name``, which replaces one of that name.

    Null and empty texts get the score of no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.scale))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ToxicityModel(*shared.value).scores(texts))

    return docs.withColumn(name, score("text"))
