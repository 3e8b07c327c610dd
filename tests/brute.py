"""Plain-Python versions of the jobs' definitions, used as independent checks on small data."""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

import pyarrow.parquet as pq

INT_RE = re.compile(r"[+-]?[0-9]+")
DATE_RE = re.compile(r"[0-9]{8}")
SEP_RE = re.compile(r"[ \t\n\r\f]+")


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def valid_value(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def valid_date(text):
    if text is None or not DATE_RE.fullmatch(text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def observations(data_dir: str) -> list[dict]:
    out = []
    for r in rows(data_dir, "readings"):
        v, d = valid_value(r["value"]), valid_date(r["obs_date"])
        if v is not None and d is not None:
            out.append({**r, "value": v, "date": d, "year": int(r["obs_date"][:4])})
    return out


def station_sums(data_dir: str, keys=("station_id",)) -> dict:
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for r in observations(data_dir):
        if r["element"] in ("TMIN", "TMAX"):
            k = tuple(r[c] for c in keys)
            i = 0 if r["element"] == "TMIN" else 2
            acc[k][i] += r["value"]
            acc[k][i + 1] += 1
    return dict(acc)


def word_counts(data_dir: str) -> dict:
    counts = defaultdict(int)
    for r in rows(data_dir, "corpus_lines"):
        for tok in SEP_RE.split(r["text"] or ""):
            if tok:
                counts[tok] += 1
    return dict(counts)


def pagerank(adjacency: dict[str, list[str]], damping=0.85, steps=10, start="uniform", norm="vertices", dangling="all", first_dangling=None, drop_unreached=False):
    """Direct transcription of the recurrence on a dict graph (pages -> links)."""
    vertices = set(adjacency) | {t for links in adjacency.values() for t in links}
    pages = set(adjacency)
    v, p = len(vertices), len(pages)
    out = {u: adjacency.get(u, []) for u in vertices}
    if start == "uniform":
        ranks = {u: 1.0 / v for u in vertices}
    elif start == "pages":
        ranks = {u: (1.0 / p if u in pages else 0.0) for u in vertices}
    else:
        ranks = {u: 0.0 for u in vertices}
    for step in range(1, steps + 1):
        n = v if norm == "vertices" else p if norm == "pages" else (p if step == 1 else v)
        if dangling == "none":
            d_mass = 0.0
        elif step == 1 and first_dangling == "count_over_pages":
            d_mass = sum(1 for u in pages if not out[u]) / p
        else:
            d_mass = sum(r for u, r in ranks.items() if not out[u] and (dangling == "all" or u in pages))
        incoming = defaultdict(float)
        reached = set()
        for u, r in ranks.items():
            for t in out[u]:
                incoming[t] += r / len(out[u])
                reached.add(t)
        targets = reached if drop_unreached else vertices
        ranks = {t: (1 - damping) / n + damping * (d_mass / n + incoming[t]) for t in targets}
    return ranks
