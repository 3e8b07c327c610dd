"""From a page dump to adjacency lists.

A dump line is ``Name:<html>``.  The JVM splits lines, checks names and later decodes
and filters hrefs; only the well-formedness check and href collection run in Python,
on pages whose name is already known to be usable (a filter cannot be pushed through
the Python stage, so it is applied before it).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linnet.functions import batches as arrow_batches
from linnet.functions import html_links
from linnet.functions.batches import steps
from linnet.functions.html_links import anchor_hrefs, content_anchors, lenient_content_hrefs, page_content

# Ship the page parser's code with each task instead of importing it on the executors,
# so the Python stage works whether or not the package is installed on the workers.
cloudpickle.register_pickle_by_value(html_links)
cloudpickle.register_pickle_by_value(arrow_batches)

#: Bytes of HTML that are parsed at once: parsed links take many times the room of their text.
PAGE_BYTES = 500_000

#: A linked page is group 1 of this pattern, matched against the whole decoded href.
LINK_PATTERN = r"^\..*/([^~]+)\.html\z"


def split_dump_lines(dump: DataFrame) -> DataFrame:
    """Add ``has_colon``, ``page`` (before the first colon) and ``html`` (after it)."""
    colon = F.instr(F.col("line"), ":")
    return dump.select(
        "line_id",
        "chunk",
        (colon > 0).alias("has_colon"),
        F.when(colon > 0, F.substring_index(F.col("line"), ":", 1)).alias("page"),
        F.when(colon > 0, F.expr("substr(line, instr(line, ':') + 1)")).alias("html"),
    )


def usable_name(page: Column) -> Column:
    """A page name is usable when non-empty and free of the tilde that marks talk pages."""
    return (F.length(page) > 0) & (F.instr(page, "~") == 0)


def read_page_dump(dump: DataFrame) -> DataFrame:
    """line_id, page and html of every line that has a colon (nothing trimmed)."""
    return split_dump_lines(dump).where("has_colon").select("line_id", "page", "html")


def valid_page_names(dump: DataFrame) -> DataFrame:
    """line_id and page of lines whose page name is usable."""
    return split_dump_lines(dump).where(F.col("has_colon") & usable_name(F.col("page"))).select("line_id", "page")


def _hrefs_schema(pages: DataFrame, strict: bool, with_text: bool) -> T.StructType:
    fields = [f for f in pages.schema.fields if f.name != "html"]
    if strict:
        fields.append(T.StructField("ok", T.BooleanType()))
    fields.append(T.StructField("hrefs", T.ArrayType(T.StringType())))
    if with_text:
        fields.append(T.StructField("text", T.StringType()))
    return T.StructType(fields)


def extract_hrefs(pages: DataFrame, container_id: str | None = "bodyContent", strict: bool = True, with_text: bool = False) -> DataFrame:
    """Replace ``html`` by the content-div ``hrefs`` of each page.

    Strict mode adds ``ok`` (well-formed XML) and leaves ``hrefs`` null for malformed
    pages; lenient mode uses a forgiving HTML tokenizer and always yields hrefs.  With
    ``with_text`` (strict mode only), the same pass also gives the div's ``text``.
    Other columns pass through unchanged.
    """
    schema = _hrefs_schema(pages, strict, with_text)
    keep = [name for name in pages.columns if name != "html"]
    href_type = pa.list_(pa.string())

    def parse(batches):
        for batch in steps(batches, "html", PAGE_BYTES):
            html = batch.column(batch.schema.get_field_index("html")).to_pylist()
            arrays = [batch.column(batch.schema.get_field_index(name)) for name in keep]
            if strict:
                parsed = [page_content(h, container_id, with_text) for h in html]
                arrays.append(pa.array([ok for ok, _, _ in parsed], type=pa.bool_()))
                arrays.append(pa.array([anchor_hrefs(anchors) for _, anchors, _ in parsed], type=href_type))
                names = keep + ["ok", "hrefs"]
                if with_text:
                    arrays.append(pa.array([text for _, _, text in parsed], type=pa.string()))
                    names.append("text")
            else:
                arrays.append(pa.array([lenient_content_hrefs(h, container_id) for h in html], type=href_type))
                names = keep + ["hrefs"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return pages.mapInArrow(parse, schema)


def link_attributes(dump: DataFrame, container_id: str | None = "bodyContent") -> DataFrame:
    """One row per ``a`` element in the content div of a kept page: line_id, page, its position
    ``pos`` among them and a map of all its ``attributes``, known or not."""
    pages = split_dump_lines(dump).where(F.col("has_colon") & usable_name(F.col("page")))
    anchors = pa.list_(pa.map_(pa.string(), pa.string()))

    def parse(batches):
        for batch in steps(batches, "html", PAGE_BYTES):
            found = [content_anchors(html, container_id)[1] or [] for html in batch.column("html").to_pylist()]
            found = pa.array([[list(a.items()) for a in own] for own in found], anchors)
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), batch.column("page"), found], ["line_id", "page", "anchors"])

    parsed = pages.select("line_id", "page", "html").mapInArrow(parse, "line_id long, page string, anchors array<map<string,string>>")
    return parsed.select("line_id", "page", F.posexplode("anchors").alias("pos", "attributes"))


def decoded_href(href: Column) -> Column:
    """UTF-8 form decoding (``+`` is a space); the raw href when decoding fails."""
    return F.coalesce(F.try_url_decode(href), href)


def href_target(href: Column) -> Column:
    """The linked page name of one href, or null for anything but a relative article link."""
    target = F.regexp_extract(decoded_href(href), LINK_PATTERN, 1)
    return F.when(target != "", target)


def hrefs_to_links(hrefs: Column) -> Column:
    """Map an href array to its link targets, in order, dropping non-article hrefs."""
    return F.filter(F.transform(hrefs, href_target), lambda t: t.isNotNull())


def body_hrefs(dump: DataFrame, container_id: str | None = "bodyContent") -> DataFrame:
    """Per usable page line: line_id, page, ok and the content-div hrefs."""
    pages = split_dump_lines(dump).where(F.col("has_colon") & usable_name(F.col("page")))
    return extract_hrefs(pages.select("line_id", "page", "html"), container_id)


def body_hrefs_lenient(dump: DataFrame, container_id: str | None = "bodyContent") -> DataFrame:
    """Per usable page line: line_id, page and hrefs read with the forgiving parser."""
    pages = split_dump_lines(dump).where(F.col("has_colon") & usable_name(F.col("page")))
    return extract_hrefs(pages.select("line_id", "page", "html"), container_id, strict=False)


def parse_dump(dump: DataFrame, container_id: str | None = "bodyContent", with_text: bool = False) -> DataFrame:
    """Every dump line with its verdict: line_id, chunk, page, ok, hrefs and ``reason``
    (null for a kept page, else ``no_colon``, ``bad_name`` or ``not_well_formed``); with
    ``with_text`` also the ``text`` of the content div."""
    split = split_dump_lines(dump)
    good_name = F.col("has_colon") & usable_name(F.col("page"))
    parsed = extract_hrefs(split.where(good_name).select("line_id", "chunk", "page", "html"), container_id, with_text=with_text)
    parsed = parsed.withColumn("reason", F.when(~F.col("ok"), F.lit("not_well_formed")))
    rejected = split.where(~good_name).select(
        "line_id",
        "chunk",
        "page",
        F.lit(False).alias("ok"),
        F.lit(None).cast("array<string>").alias("hrefs"),
        F.when(~F.col("has_colon"), F.lit("no_colon")).otherwise(F.lit("bad_name")).alias("reason"),
    )
    return parsed.unionByName(rejected, allowMissingColumns=True)


def normalize_links(hrefs: DataFrame) -> DataFrame:
    """One row per distinct href of well-formed pages, with its target page (or null)."""
    distinct = hrefs.where("ok").select(F.explode("hrefs").alias("href")).distinct()
    return distinct.select("href", href_target(F.col("href")).alias("target"))


def page_adjacency(parsed: DataFrame) -> DataFrame:
    """Kept pages with their links in href order (repeats and self-links kept)."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "page", hrefs_to_links(F.col("hrefs")).alias("links"))


def malformed_pages(parsed: DataFrame) -> DataFrame:
    """Dump lines that yield no page, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "chunk", "page", "reason")
