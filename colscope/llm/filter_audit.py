"""Audit quality filters that are applied one after another: what each removes, alone and after others.

How much a filter removes depends on the filters before it.  Documents with the same
set of failed filters always share their fate, so they are counted per set once; what is
left under every subset of the filters then follows from these few counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.session import run_folder

#: Filters of texts by letter: too few words, too few distinct words, too many capitals, symbols, repeated text.
FILTERS = "ABCDE"
MEASURES = ("documents", "good", "toxic")

_AUDIT = "filter_order string, step int, " + ", ".join(
    f"{name} long" for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
)


def text_failures(text: Column) -> list[Column]:
    """Whether a text (null: empty) fails each of the first four filters."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals.cast("long") > 10 * F.char_length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]


def _bits(failures: list[Column]) -> Column:
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0)).cast("int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, documents, good, toxic)``: documents per language and set of failed filters.

    Bit i of ``failed`` stands for the filter ``FILTERS[i]``.  ``docs`` has ``doc_id, text, lang``; a null
    language counts as the empty one, a null text as empty.  The last filter fails a text that a
    smaller ``doc_id`` has too, anywhere in the table; rows without an id neither fail it nor
    make others fail, and rows that repeat the smallest id pass.  A document is good or toxic if any of
    its ``labels`` (``doc_id, quality, toxic``) says so.
    """
    folder = run_folder(docs.sparkSession, "filter_audit")
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        _bits(text_failures(F.col("text"))).alias("failed"),
    ).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    # Joined on text and id together, a text that very many documents share is no hot key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeats = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (
        rows.join(first, ["digest", "doc_id"], "left")
        .join(marks, "doc_id", "left")
        .groupBy("part", (F.col("failed") + F.when(repeats, 1 << 4).otherwise(0)).alias("failed"))
        .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``counts`` (one row per set ``failed``) under each subset of the filters.

    The subsets are walked in Gray-code order, which switches one filter at a time.  Each set of
    failed filters keeps the number of those that are on; its documents leave when that
    number rises from zero and come back when it falls to zero.
    """
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    running = counts.sum(axis=0)
    active = np.zeros(len(failed), dtype=np.int64)
    states[0] = running
    subset = 0
    for step in range(1, 1 << filters):
        switched = step & -step
        subset ^= switched
        hit = (failed & switched) != 0
        if subset & switched:
            running = running - counts[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + counts[hit & (active == 0)].sum(axis=0)
        states[subset] = running
    return states


def _audit(part: pd.DataFrame, filters: str) -> pd.DataFrame:
    """All orders of the filters over one part, a row per order and step."""
    states = survivors(part["failed"].to_numpy(), part[list(MEASURES)].to_numpy(), len(filters))
    every = len(states) - 1
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            lost = states[before] - states[after]
            failing = states[0][0] - states[1 << f][0]
            alone = states[every ^ 1 << f][0] - states[every][0]
            rows.append(("".join(filters[i] for i in order), step, states[after][0], lost[0], failing - lost[0], alone, *lost[1:]))
            before = after
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    audit = pd.DataFrame(rows, columns=names)
    last = [order[step - 1] for order, step in zip(audit["filter_order"], audit["step"])]
    return audit.assign(shapley=audit.groupby(last)["removed"].transform("sum"))


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every order of ``filters`` keeps and removes, per part.

    ``counts`` comes from ``failure_counts`` or has its columns.  A step applies the filter at its
    place in ``filter_order``.  ``redundant`` counts documents that fail it but are gone already,
    ``unique_fails`` those that fail nothing else, ``good_lost`` and ``toxic_lost`` the labelled ones
    among the removed, and ``shapley`` sums what the filter removes over all orders.  Without documents there are no rows.
    """

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        return _audit(part, filters).assign(part=part["part"].iloc[0])

    return counts.groupBy("part").applyInPandas(audit, f"part string, {_AUDIT}")
