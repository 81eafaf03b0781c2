"""Profiles of the real source tables against a brute-force pandas computation."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from colscope.operators import profile as P
from colscope.sources.tables import read_tables


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return "0.0" if v == 0 else repr(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v


def _half_up(n, d, places, scale=1):
    return None if d == 0 else ((n * scale * 10**places * 2 + d) // (2 * d)) / 10**places


@pytest.fixture(scope="module")
def cells(data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = {}
    for name in ("moves", "branches"):
        table = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
        cols = pq.read_schema(os.path.join(folder, f"{name}.parquet")).names
        for c in cols:
            out[(name, c)] = [_text(r[c]) for r in table]
    return out


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "sf0.001"))


def test_counts_and_top_values(tables, cells):
    stats = {(r["table_name"], r["column_name"]): r for r in P.column_stats(tables).collect()}
    top = {}
    for r in P.top_values(tables).collect():
        top.setdefault((r["table_name"], r["column_name"]), []).append((r["rank"], r["value"], r["frequency"]))
    for key, values in cells.items():
        counts = Counter(v for v in values if v is not None)
        s = stats[key]
        assert (s["row_count"], s["null_count"], s["distinct_count"]) == (len(values), values.count(None), len(counts)), key
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:50]
        assert sorted(top.get(key, [])) == [(i + 1, v, c) for i, (v, c) in enumerate(ranked)], key


def test_patterns(tables, cells):
    got = {(r["table_name"], r["column_name"]): r for r in P.value_patterns(tables).collect()}
    for key, values in cells.items():
        vals = [v for v in values if v not in (None, "")]
        r = got[key]
        if not vals:
            assert r["value_type"] == "mixed"
            continue
        n = len(vals)
        num = sum(1 for v in vals if (v.isascii() and v.isdigit()) or _is_float(v))
        assert r["has_numeric"] == (num * 10 > n * 8), key
        chars = sum(len(v) for v in vals)
        assert r["typical_length"] == _half_up(chars, n, 1), key
        iso = sum(1 for v in vals if re.match(r"\d{4}-\d{2}-\d{2}", v, re.ASCII))
        us = sum(1 for v in vals if re.match(r"\d{2}/\d{2}/\d{4}", v, re.ASCII))
        assert r["has_dates"] == (iso * 10 > n * 7 or us * 10 > n * 7), key


def _is_float(v):
    try:
        float(v)
    except ValueError:
        return False
    return True


def test_describe_table_is_consistent(spark, tables, cells):
    from colscope.plans.describe import describe_tables

    rows = {(r["table_name"], r["column_name"]): r for r in describe_tables(tables).collect()}
    assert set(rows) == set(cells)
    top = {}
    for r in P.top_values(tables).collect():
        top.setdefault((r["table_name"], r["column_name"]), []).append((r["rank"], r["value"], r["frequency"]))
    for key, r in rows.items():
        n = len(cells[key])
        assert r["status"] == "success"
        assert r["sample_rows"] == (n if n <= 100 else r["sample_rows"]) and r["sample_rows"] <= max(n, 100)
        assert r["distinct_count"] <= r["sample_rows"]
        ex = r["example_values"]
        assert ex == sorted(ex, key=lambda s: s.encode("utf-8")) and len(ex) <= 20
        assert [(t["value"], t["frequency"]) for t in r["top_values"]] == [(v, c) for _, v, c in sorted(top.get(key, []))]
        assert r["query_terms"] == sorted(set(r["query_terms"]), key=lambda s: s.encode("utf-8")) and len(r["query_terms"]) <= 20


def test_profile_table_written_by_table(spark, tables, tmp_path):
    from colscope.plans.profiling import write_profile

    path = str(tmp_path / "profile")
    written = write_profile(spark, tables, path)
    assert sorted(p.name for p in (tmp_path / "profile").iterdir() if p.is_dir()) == ["table_name=branches", "table_name=moves"]
    direct = P.profile(tables)
    assert written.columns == direct.columns
    key = ["table_name", "column_name"]
    a = {tuple(r[k] for k in key): r.asDict(recursive=True) for r in written.collect()}
    b = {tuple(r[k] for k in key): r.asDict(recursive=True) for r in direct.collect()}
    assert a == b
