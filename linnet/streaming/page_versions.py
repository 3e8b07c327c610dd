"""Link counts of pages whose later versions replace earlier ones, kept as a stream arrives."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame


def link_count_changes(adj: DataFrame) -> DataFrame:
    """What each new page version changes: ``page`` (a link target), ``in_links`` and
    ``linking_pages``, both possibly negative.

    ``adj`` is a stream of ``(line_id, page, links)``.  The state of a page is its version with
    the largest line_id, so lines may come in any order, and a repeated line changes nothing.
    """

    def replace(_key, batches, state):
        line_id, old = state.get if state.exists else (None, [])
        newest, links = line_id, old
        for rows in batches:
            for n, own in zip(rows["line_id"], rows["links"]):
                if newest is None or n > newest:
                    newest, links = int(n), list(own)
        if newest == line_id:
            return
        state.update((newest, links))
        now, before = Counter(links), Counter(old)
        targets = [t for t in now | before if now[t] != before[t]]
        yield pd.DataFrame(
            {
                "page": targets,
                "in_links": [now[t] - before[t] for t in targets],
                "linking_pages": [(now[t] > 0) - (before[t] > 0) for t in targets],
            }
        ).astype({"page": object, "in_links": "int64", "linking_pages": "int64"})

    return adj.groupBy("page").applyInPandasWithState(
        replace, "page string, in_links long, linking_pages long", "line_id long, links array<string>", "update", "NoTimeout"
    )
