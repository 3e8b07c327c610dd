import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linnet.functions.html_links import content_hrefs, lenient_content_hrefs
from linnet.operators import links as L
from linnet.plans import graph as P


def test_hrefs_inside_the_content_div_only():
    html = (
        '<html><body><a href="../out.html">x</a><DIV id="BODYCONTENT"><p><a href="../a/A.html">a</a>'
        '<a HREF="../a/B.html">b</a><a name="n">c</a><div><a href="../a/C.html?x=1&amp;y=2">c</a></div></p></DIV>'
        '<a href="../after.html">z</a><div id="bodyContent"><a href="../second.html">s</a></div></body></html>'
    )
    assert content_hrefs(html) == (True, ["../a/A.html", "../a/C.html?x=1&y=2"])


def test_malformed_pages_give_no_hrefs():
    assert content_hrefs('<html><div id="bodyContent"><a href="x">a</div></html>') == (False, None)
    assert content_hrefs('<html><div id="bodyContent">fish & chips</div></html>') == (False, None)
    assert content_hrefs('<html><div id="bodyContent">&nbsp;</div></html>') == (False, None)
    assert content_hrefs("") == (False, None)
    assert content_hrefs('<html><body>no div</body></html>') == (True, [])


def test_lenient_parser_reads_malformed_pages():
    html = '<html><div id="bodyContent"><a href="../A.html">a & b<br><a href="../B.html">b</div></html>'
    assert lenient_content_hrefs(html) == ["../A.html", "../B.html"]


def test_href_targets(spark):
    cases = {
        "../../a/b/Paris.html": "Paris", "./S%C3%A3o.html": "São", "../A+B.html": "A B", "../100%.html": "100%",
        "../AC%2FDC.html": "DC", "../Talk%7EA.html": None, "../B.html#s": None, "http://x/B.html": None, "B.html": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "href string")
    got = dict(df.select("href", L.href_target(F.col("href")).alias("t")).collect())
    assert got == cases


def test_dump_split_and_reasons(spark):
    # made-up dump lines covering every outcome
    lines = [
        (1, "c", 'Good:<html><div id="bodyContent"><a href="../x/T1.html">t</a><a href="../x/T1.html">t</a></div></html>'),
        (2, "c", "no colon here"),
        (3, "c", ":<html/>"),
        (4, "c", "Talk~Page:<html/>"),
        (5, "c", "Broken:<html><p></html>"),
        (6, "c", "Empty:<html>a:b</html>"),
    ]
    dump = spark.createDataFrame(lines, "line_id long, chunk string, line string")
    parsed = L.parse_dump(dump)
    adj = {r.line_id: (r.page, r.links) for r in L.page_adjacency(parsed).collect()}
    assert adj == {1: ("Good", ["T1", "T1"]), 6: ("Empty", [])}
    reasons = {r.line_id: (r.page, r.reason) for r in L.malformed_pages(parsed).collect()}
    assert reasons == {2: (None, "no_colon"), 3: ("", "bad_name"), 4: ("Talk~Page", "bad_name"), 5: ("Broken", "not_well_formed")}
    assert {r.line_id: r.html for r in L.read_page_dump(dump).collect()}[6] == "<html>a:b</html>"


def test_dump_lines_are_covered_once(spark, small_dir):
    dump = spark.read.parquet(f"{small_dir}/dump_lines.parquet")
    kept = P.page_adjacency(spark, small_dir).count()
    dropped = P.malformed_pages(spark, small_dir).count()
    assert kept + dropped == dump.count()
    hrefs = P.body_hrefs(spark, small_dir)
    assert hrefs.where("ok and hrefs is null").count() == 0
    assert hrefs.where("not ok and hrefs is not null").count() == 0


def test_lenient_parser_follows_only_divs():
    # made-up pages with an unclosed paragraph, a stray end tag and an unclosed script
    page = '<html><div id="bodyContent"><p><a href="A">{}<div><a href="B"/></div></div><a href="footer"></html>'
    for extra in ("", "</b>", "<br>", "</p></p>", "<script>", "<title>"):
        assert lenient_content_hrefs(page.format(extra)) == ["A", "B"]
    assert lenient_content_hrefs('<div id="bodyContent"/><a href="x"></a>') == []


def test_lenient_parser_agrees_with_the_strict_one_on_well_formed_pages(spark, small_dir):
    lines = [r.line for r in spark.read.parquet(f"{small_dir}/dump_lines.parquet").select("line").collect() if ":" in r.line]
    pages = [line.split(":", 1)[1].replace("HREF=", "href=") for line in lines]
    parsed = [(content_hrefs(page), lenient_content_hrefs(page)) for page in pages]
    assert sum(ok for (ok, _), _ in parsed) > 50
    assert all(strict == lenient for (ok, strict), lenient in parsed if ok)


@pytest.mark.parametrize("kind", [{}, {"with_text": True}, {"strict": False}])
def test_pages_of_a_large_batch_are_parsed_in_parts(spark, monkeypatch, kind):
    caught = []
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", lambda self, parse, schema: caught.append(parse) or self)
    L.extract_hrefs(spark.createDataFrame([], "line_id long, html string"), **kind)
    page = '<html><div id="bodyContent">' + "".join(f'<a href="../a/P{i}.html" title="t{i}">x</a>' for i in range(100)) + "</div></html>"
    batch = pa.RecordBatch.from_pydict({"line_id": range(1000), "html": [page] * 999 + [None]})
    tracemalloc.start()
    rows = [(i, len(h or [])) for part in caught[0]([batch]) for i, h in zip(part.column("line_id").to_pylist(), part.column("hrefs").to_pylist())]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == [(i, 100) for i in range(999)] + [(999, 0)]
    assert most < 10_000_000  # the texts alone take 5 MB, and all their links several times as much
