"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.functions.graph import connected_components

#: Shingles whose bits are counted at a time, so that long texts need little memory.
_SHINGLES = 1 << 16
#: Two ways to halve a fingerprint: its lower bits, and every other bit.
_HALVES = (0xFFFFFFFF, 0x5555555555555555)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as lower case, words are parted by ASCII white space, and a text of
    fewer than ``shingle_words`` words is one shingle.  A bit is set if it is set in
    more than half of the shingles' XXH64 hashes; repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), _SHINGLES):
        part = slice(at, at + _SHINGLES)
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[part], ends[part])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(ends), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``; the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: int) -> list[int]:
    """Masks of every choice of ``bits`` bits out of 64."""
    return [_signed(sum(1 << b for b in chosen)) for chosen in combinations(range(64), bits)]


def _half_flips(bits: int) -> list[int]:
    """Masks of every choice of ``bits`` bits out of the same half of the fingerprint."""
    low = [sum(1 << b for b in chosen) for chosen in combinations(range(32), bits)]
    return [_signed(m << shift) for m in low for shift in (0, 32)]


def _variants(masks: list[int]) -> Column:
    return F.explode(F.transform(F.lit(masks), lambda m: F.col("fingerprint").bitwiseXOR(m.cast("long"))))


def _with_company(prints: DataFrame, half: int) -> DataFrame:
    """Fingerprints that agree with another one, but for one bit, on the bits of ``half`` or on the others; all others have no link.

    Up to three differing bits leave at most one of them in one of the halves.  Two halves that
    differ in one bit differ in parity, so only those with an odd number of set bits go to their neighbours.
    """

    def keys(mask: int) -> Column:
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        flips = F.lit([_signed(1 << b) for b in range(64) if mask >> b & 1])
        near = F.transform(flips, lambda m: F.struct(own.bitwiseXOR(m.cast("long")).alias("half"), F.lit(False).alias("own")))
        alone = F.array(F.struct(own.alias("half"), F.lit(True).alias("own")))
        return F.when(F.bit_count(own) % 2 == 1, F.concat(alone, near)).otherwise(alone)

    halves = prints.select("fingerprint", F.inline(F.concat(keys(half), keys(~half & ((1 << 64) - 1)))))
    shared = halves.groupBy("half").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.max("own").alias("met"))
    return halves.join(shared.where("a < b and met").select("half"), "half", "left_semi").select("fingerprint").distinct()


def links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Edges ``(src, dst)`` that connect all distinct fingerprints up to ``max_distance`` bits apart.

    Every fingerprint emits its variants within half the distance, and those that
    share a variant are linked to the smallest one that reached it.  An odd distance
    is met by one fingerprint going a bit further: the two differ in parity, so only
    those with an odd number of set bits do, and only with flips inside one half,
    which two of any three differing bits share.  A variant has no more fingerprints
    than fit around it, so groups stay small whatever the data, and pairs within a
    group are never listed: each edge joins two fingerprints within the distance, and
    whatever else would be linked is connected through them.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3: balls of variants grow too large beyond")
    reach, further = max_distance // 2, (max_distance + 1) // 2
    company = prints
    for half in _HALVES:  # chance neighbours on one half grow with the square of the prints, and few of them pass twice
        company = _with_company(company, half).checkpoint()
    near = company.select("fingerprint", _variants([m for r in range(reach + 1) for m in _flips(r)]).alias("variant"))
    lowest = near.groupBy("variant").agg(F.min("fingerprint").alias("lowest"))
    met = near
    if further > reach:
        odd = company.where(F.bit_count("fingerprint") % 2 == 1)
        met = near.unionByName(odd.select("fingerprint", _variants(_half_flips(further)).alias("variant")))
    pairs = met.join(lowest, "variant").where(F.col("fingerprint") != F.col("lowest"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("lowest")))
    return pairs.where(apart <= max_distance).select(F.col("fingerprint").alias("src"), F.col("lowest").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id, text``).

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, its own included.
    Texts without words all have fingerprint zero and are linked like any other.  A
    null ``doc_id`` joins its component but never names it, unless all are null.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    groups = connected_components(links(distinct.select("fingerprint"), max_distance))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = labelled.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Ids can be missing or given twice, so a row is known by its id and its text.  Rows without an id
    stay only where their group has no other, and of rows that are equal in both one stays.
    """
    name = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text"))
    # Packed, so that no column of the documents clashes with the name.
    rows = docs.select(name.alias("name"), F.struct("*").alias("row"))
    found = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle_words, max_distance).checkpoint()
    later = found.where("doc_id != component_id").select(F.col("doc_id").alias("name")).distinct()
    kept = rows.join(later, "name", "left_anti")
    equal = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("name")).count().where("count > 1").select("name").checkpoint()
    if not equal.isEmpty():
        once = kept.join(equal, "name", "left_semi").dropDuplicates(["name"])
        kept = kept.join(equal, "name", "left_anti").unionByName(once)
    return kept.select("row.*")
