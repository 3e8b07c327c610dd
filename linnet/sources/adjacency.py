"""Text layouts of adjacency lists and ranking states.

* ranked adjacency: ``Page->T1,T2,...->rank`` (``Page->->rank`` without links);
* link lists:       ``Page->T1~T2~...`` (``Page->`` without links);
* encoded graph:    ``ID<TAB>ID,ID,...`` adjacency lines mixed with ``Mapping<TAB>Name:ID`` lines.

Readers parse with built-in string functions, so they run in whole-stage code
generation; writers build the line with ``concat``/``array_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linnet.functions.values import strict_double

MAPPING_PREFIX = "Mapping\t"


# --- ranked adjacency ----------------------------------------------------------------


def parse_ranked_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``page``, ``links``, ``rank`` and ``valid`` to ranking-state lines.

    A line is valid when it splits at ``->`` into exactly three parts, the first
    non-empty and the third a number.  Links are the middle part split at commas
    with empty items removed.
    """
    parts = F.split(F.col(column), "->")
    rank = strict_double(F.get(parts, 2))
    valid = (F.size(parts) == 3) & (F.length(F.get(parts, 0)) > 0) & rank.isNotNull()
    return lines.select(
        "*",
        F.get(parts, 0).alias("page"),
        F.array_remove(F.split(F.get(parts, 1), ","), "").alias("links"),
        rank.alias("rank"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def read_ranked_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """Valid ranking-state lines as ``(page, links, rank)``."""
    return parse_ranked_adjacency(lines, column).where("valid").select("page", "links", "rank")


def invalid_ranked_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """Ranking-state lines that cannot be read (cut off by a stop)."""
    return parse_ranked_adjacency(lines, column).where(~F.col("valid")).select(column)


def ranked_adjacency_line(page: Column, links: Column, rank: Column) -> Column:
    """``page->links joined by ','->rank``; the rank is written as Java writes a double."""
    return F.concat(page, F.lit("->"), F.array_join(links, ","), F.lit("->"), rank.cast("string"))


def has_comma(page: Column, links: Column) -> Column:
    """Whether a name or any link holds a comma, which the comma layout cannot represent."""
    return (F.instr(page, ",") > 0) | F.exists(links, lambda x: F.instr(x, ",") > 0)


def fits_ranked_adjacency(page: Column, links: Column) -> Column:
    """Whether the layout can hold a page: no name has a comma, an arrow or a line break."""
    plain = lambda name: ~name.rlike(r",|->|[\n\r]")
    return plain(page) & F.forall(links, plain)


# --- link lists ----------------------------------------------------------------------


def read_link_lists(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(page, links)`` from ``Page->T1~T2`` lines; lines without ``->`` or with an
    empty page are skipped, links keep order and repeats."""
    pos = F.instr(F.col(column), "->")
    page = F.substring_index(F.col(column), "->", 1)
    rest = F.expr(f"substr({column}, instr({column}, '->') + 2)")
    return lines.where((pos > 0) & (F.length(page) > 0)).select(
        page.alias("page"), F.array_remove(F.split(rest, "~"), "").alias("links")
    )


def link_list_line(page: Column, links: Column) -> Column:
    """``page->links joined by '~'`` (``page->`` without links)."""
    return F.concat(page, F.lit("->"), F.array_join(links, "~"))


# --- encoded graph -------------------------------------------------------------------


def read_encoded_dictionary(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(id, name)`` from ``Mapping<TAB>Name:ID`` lines; the id follows the last colon."""
    rest = F.expr(f"substr({column}, {len(MAPPING_PREFIX) + 1})")
    id_text = F.substring_index(rest, ":", -1)
    name = F.regexp_extract(rest, r"(?s)^(.*):[^:]*$", 1)
    mapping = lines.where(F.col(column).startswith(MAPPING_PREFIX) & (F.instr(rest, ":") > 0))
    return mapping.select(id_text.try_cast("long").alias("id"), name.alias("name"))


def read_encoded_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(id, links)`` from ``ID<TAB>ID,ID,...`` lines (every line not starting with ``Mapping``)."""
    head = F.substring_index(F.col(column), "\t", 1)
    tail = F.when(F.instr(F.col(column), "\t") > 0, F.expr(f"substr({column}, instr({column}, '\t') + 1)")).otherwise(F.lit(""))
    ids = F.transform(F.array_remove(F.split(tail, ","), ""), lambda x: x.try_cast("long"))
    return lines.where(~F.col(column).startswith("Mapping")).select(head.try_cast("long").alias("id"), ids.alias("links"))


def encoded_adjacency_line(node_id: Column, links: Column) -> Column:
    """``id<TAB>ids joined by ','`` (nothing after the tab without links)."""
    return F.concat(node_id.cast("string"), F.lit("\t"), F.array_join(F.transform(links, lambda x: x.cast("string")), ","))


def mapping_line(name: Column, node_id: Column) -> Column:
    """``Mapping<TAB>name:id``."""
    return F.concat(F.lit(MAPPING_PREFIX), name, F.lit(":"), node_id.cast("string"))
