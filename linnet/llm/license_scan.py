"""Finding license notices in documents by patience alignment.

Two-word runs of the templates locate the parts of a text worth aligning.  There, words that
occur once in both the part and the template are anchors; the longest rising sequence of them
is kept, and the gaps between anchors are aligned in the same way.  The share of the
template's words that align is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linnet.llm.common import WordHasher, gram_hashes, steps, text_bytes

#: Notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT (text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction",
    "ISC": "Released under the ISC License",
    "ISC (text)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD (name)": "Released under the BSD License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "CC0-1.0": "Licensed under CC0 1.0",
    "All rights reserved": "All rights reserved",
}

for _kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    TEMPLATES[f"CC-{_kind}-4.0"] = f"Licensed under CC {_kind} 4.0"
for _name, _title, _version in (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
):
    TEMPLATES[_name] = f"This work is licensed under the GNU {_title} Public License, version {_version}"
    TEMPLATES[f"{_name} (program)"] = (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        f"the GNU {_title} Public License as published by the Free Software Foundation, either version {_version} of the License"
    )

#: Words that tell licenses apart, besides the numbers of versions.
NAMES = frozenset(b"apache mit bsd isc gnu lesser library affero mozilla cc cc0 nc sa nd".split())

#: Case and ASCII punctuation play no part in a comparison.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def patience(a: list, b: list, a_start: int = 0, b_start: int = 0) -> list[tuple[int, int]]:
    """Places of the words of ``a`` and ``b`` that align, both rising."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    found = [(a_start + i, b_start + i) for i in range(head)]
    a, b, a_start, b_start = a[head:], b[head:], a_start + head, b_start + head
    tail = 0
    while tail < min(len(a), len(b)) and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    ends = [(a_start + len(a) - i, b_start + len(b) - i) for i in range(tail, 0, -1)]
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    in_a, in_b = Counter(a), Counter(b)
    place = {w: j for j, w in enumerate(b) if in_b[w] == 1}
    anchors = [(i, place[w]) for i, w in enumerate(a) if in_a[w] == 1 and w in place]
    # Longest rising sequence of anchors.
    tops: list[int] = []
    piles: list[int] = []
    below = []
    for n, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [j], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(anchors[n])
        n = below[n]
    if chain:
        i = j = 0
        for x, y in [*chain[::-1], (len(a), len(b))]:
            found += patience(a[i:x], b[j:y], a_start + i, b_start + j)
            if x < len(a):
                found.append((a_start + x, b_start + y))
            i, j = x + 1, y + 1
    return found + ends


def marks(words: list[bytes], versioned: bool) -> list[bytes]:
    """The words that say which license is meant."""
    return [w for w in words if w in NAMES or (versioned and w.isdigit())]


def notices(text: list[bytes], hits: list[int], template: list[bytes], coverage: float) -> list[tuple[int, int, float]]:
    """Start, end and coverage of each part of ``text`` that covers enough of ``template``
    and names the same license, variant and version.

    ``hits`` are places where two words in a row occur in the template.
    """
    found, n, free = [], len(template), 0
    versioned = any(w.isdigit() for w in template)
    wanted = marks(template, versioned)
    parts = np.split(hits, np.flatnonzero(np.diff(hits) > n) + 1)
    for part in parts:
        start, end = max(free, int(part[0]) - n), int(part[-1]) + n
        while start < min(end, len(text)):
            stop = min(end, len(text), start + 3 * n)
            pairs = patience(text[start:stop], template, start)
            if not pairs or len(pairs) < coverage * n or pairs[-1][0] - pairs[0][0] >= 2 * n or (
                marks(text[pairs[0][0] : pairs[-1][0] + 1], versioned) != wanted
            ):
                start += n
                continue
            free = start = pairs[-1][0] + 1
            found.append((pairs[0][0], free, len(pairs) / n))
    return found


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """License notices in whole texts.

    Returns one row per notice: ``doc_id``, ``license``, ``start`` and ``end`` (in words,
    where punctuation separates), ``coverage`` and ``notice`` (its words).  Of notices that
    overlap, the one with the most aligned words counts, then the first by name.  Null and
    empty texts have none; repeated rows give repeated notices.
    """
    known = {name: plain_words(t.encode()) for name, t in sorted((TEMPLATES if templates is None else templates).items())}
    known = {name: t for name, t in known.items() if len(t) > 1}

    def scan(batches):
        hasher = WordHasher()
        pairs = {name: np.unique(gram_hashes(hasher([b" ".join(t)])[1], 2)) for name, t in known.items()}
        every = np.unique(np.concatenate([np.zeros(1, np.uint64), *pairs.values()]))
        for part in steps(batches, "text"):
            texts = [t.translate(_PLAIN) for t in text_bytes(part.column("text"))]
            counts, hashes = hasher(texts)
            grams = gram_hashes(hashes, 2)
            places = np.flatnonzero(every[np.minimum(np.searchsorted(every, grams), len(every) - 1)] == grams)
            ends = np.cumsum(counts)
            owner = np.searchsorted(ends, places, side="right")
            inside = places + 1 < ends[owner] if len(places) else places.astype(bool)
            places, owner = places[inside], owner[inside]
            rows, out = [], [[] for _ in range(5)]
            for row in np.unique(owner):
                own = places[owner == row]
                text, found = texts[row].split(), []
                for name, template in known.items():
                    hits = own[np.isin(grams[own], pairs[name])] - (ends[row] - counts[row])
                    if len(hits):
                        found += [(-c * len(template), name, s, e, c) for s, e, c in notices(text, hits, template, min_coverage)]
                taken: list[tuple[int, int]] = []
                for _, name, start, end, coverage in sorted(found):
                    if all(end <= s or e <= start for s, e in taken):
                        taken.append((start, end))
                        rows.append(row)
                        words = b" ".join(text[start:end]).decode("utf-8", "replace")
                        for column, value in zip(out, (name, start, end, coverage, words)):
                            column.append(value)
            types = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(v, t) for v, t in zip(out, types))],
                names=["doc_id", "license", "start", "end", "coverage", "notice"],
            )

    rows = docs.select("doc_id", F.col("text").cast("string"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, license string, start long, end long, coverage double, notice string")
