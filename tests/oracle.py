"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "articles_raw", "tsv_lines", "doc_topics", "topic_keys", "word_lists",
    "directory_pages", "query_texts",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a is not None and b is not None:
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) or isinstance(x, bool) else f"{x:.6e}") for x in row)


def compare(spark_df, con, sql: str, rel: float = 1e-6, abs_: float = 1e-9, keys: list[str] | None = None):
    """Assert that the Spark rows equal the DuckDB rows (same columns, any order)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert sorted(names) == sorted(cols), f"columns differ: {names} vs {cols}"
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    if keys:
        kidx = [cols.index(k) for k in keys]
        gmap = {tuple(r[i] for i in kidx): r for r in got}
        wmap = {tuple(r[i] for i in kidx): r for r in want}
        assert set(gmap) == set(wmap), f"keys differ: {sorted(set(gmap) ^ set(wmap), key=str)[:5]}"
        pairs = [(gmap[k], wmap[k]) for k in wmap]
    else:
        pairs = list(zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)))
    bad = [(g, w) for g, w in pairs if not _close(g, w, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. spark {str(bad[0][0])[:400]} vs duckdb {str(bad[0][1])[:400]}"
