"""The ranking jobs that write reports, compared with the recurrence in plain Python."""

import bz2
import os
from collections import Counter

import pytest

from linnet.operators import links as L
from linnet.operators import ranking as R
from linnet.plans import graph, saved_state
from tests import brute


@pytest.fixture(scope="module")
def pages(spark, small_dir):
    return {r.page: list(r.links) for r in graph.merged_duplicate_pages(spark, small_dir).collect()}


PROGRAMS = {
    "leaky_top100": (dict(start="pages", norm="pages_then_vertices", dangling="none"), "rank_page"),
    "linked_only_top100": (dict(drop_unreached=True), "tuple"),
    "low_damping_top100": (dict(damping=0.15, steps=9, start="zero", norm="pages", dangling="pages", first_dangling="count_over_pages"), "page_rank"),
}


def read_line(line, layout):
    """Page and rank of a line; pages may hold commas and parentheses."""
    if layout == "tuple":
        page, rank = line[1:-1].rsplit(",", 1)
    else:
        page, rank = line.split("\t") if layout == "page_rank" else line.split("\t")[::-1]
    return page, float(rank)


@pytest.mark.parametrize("name", PROGRAMS)
def test_all_positions_and_lines(spark, small_dir, pages, scratch, name):
    recurrence, layout = PROGRAMS[name]
    ranks = brute.pagerank(pages, **recurrence)
    got = sorted(getattr(graph, name)(spark, small_dir, out_dir=f"{scratch}/job").collect(), key=lambda r: r.position)
    want = sorted(ranks.values(), reverse=True)[:100]
    assert [r.position for r in got] == list(range(1, len(want) + 1)) and len({r.page for r in got}) == len(want)
    for row, rank in zip(got, want):
        assert row["rank"] == pytest.approx(rank, rel=1e-9) and ranks[row.page] == pytest.approx(rank, rel=1e-9)
    lines = [read_line(r.value, layout) for r in spark.read.text(f"{scratch}/job/ranking").collect()]
    assert [page for page, _ in lines] == [r.page for r in got]
    if name == "low_damping_top100":
        vectors = spark.read.parquet(*[f"{scratch}/job/vectors/step={i}" for i in range(1, 10)])
        assert vectors.count() == 9 * len(ranks)


def test_sizes_and_start(spark, small_dir, pages):
    vertices = set(pages) | {t for links in pages.values() for t in links}
    want = (len(pages), sum(not links for links in pages.values()), len(vertices) - len(pages), len(vertices), sum(map(len, pages.values())))
    assert tuple(graph.graph_stats(spark, small_dir).first()) == want
    start = {r[0]: r[1] for r in graph.initial_ranks(spark, small_dir).collect()}
    assert start.keys() == vertices and all(r == pytest.approx(1 / len(vertices)) for r in start.values())


def test_encoded_links_keep_order_and_repeats(spark, small_dir, pages):
    names = sorted(set(pages) | {t for links in pages.values() for t in links})
    ids = {name: i for i, name in enumerate(names)}
    got = {r.id: list(r.links) for r in graph.encoded_links(spark, small_dir).collect()}
    assert got == {ids[p]: [ids[t] for t in links] for p, links in pages.items()}


def test_link_lists_rank_like_the_recurrence(spark, small_dir):
    links = {}
    for r in sorted(saved_state.read_link_lists(spark, small_dir).collect(), key=str):
        links.setdefault(r.page, []).extend(r.links)
    ranks = brute.pagerank(links, **PROGRAMS["linked_only_top100"][0])
    standard = brute.pagerank(links)
    got = saved_state.rank_link_lists(spark, small_dir).collect()
    assert any(all(r["rank"] == pytest.approx(own.get(r.page, -1), rel=1e-9) for r in got) for own in (ranks, standard))


def test_attributes_of_links(spark, small_dir, scratch):
    # a made-up page
    line = 'A:<html><a href="out"/><div id="bodyContent"><a href="x&amp;y" HREF="" data-new="1&#10;2\t3">t</a><A/><p><a name="n"/></p></div></html>'
    dump = spark.createDataFrame([(7, "c", line), (8, "c", "B:<div id='bodyContent'><a href='x'></div>")], "line_id long, chunk string, line string")
    rows = sorted(map(tuple, L.link_attributes(dump).collect()), key=lambda r: r[2])
    assert rows == [(7, "A", 0, {"href": "x&y", "HREF": "", "data-new": "1\n2 3"}), (7, "A", 1, {}), (7, "A", 2, {"name": "n"})]
    stored = Counter(r.line_id for r in graph.link_attributes(spark, small_dir, out_dir=scratch).where("attributes['href'] is not null").collect())
    assert stored == {r.line_id: len(r.hrefs) for r in graph.body_hrefs(spark, small_dir).where("ok and size(hrefs) > 0").collect()}


def page_line(page, links, text=""):
    """A made-up dump line."""
    return f'{page}:<html><div id="bodyContent">{text}{"".join(f"""<a href="../x/{t}.html"/>""" for t in links)}</div></html>'


def test_programs_compared_on_dump_files(spark, scratch):
    graph_lines = {"A": "BBC", "B": "CG", "C": "ACD", "D": "", "E": "A"}
    for name, pages in (("01", "ABC"), ("2", "DE")):
        os.makedirs(f"{scratch}/dump/chunk={name}")
        with bz2.open(f"{scratch}/dump/chunk={name}/part.bz2", "wt", encoding="utf-8") as fh:
            fh.writelines(page_line(p, graph_lines[p]) + "\n" for p in pages)
            fh.write("no page\n")
    rows = {r.page: r for r in graph.compare_ranking_programs(spark, f"{scratch}/dump", f"{scratch}/out").collect()}
    assert {p for p, r in rows.items() if r.is_ghost} == {"G"} and len(rows) == 6
    recurrences = {name.removesuffix("_top100"): recurrence for name, (recurrence, _) in PROGRAMS.items()}
    for name, recurrence in {"standard": {}, **recurrences}.items():
        want = brute.pagerank({p: list(links) for p, links in graph_lines.items()}, **recurrence)
        assert {p: r[name] for p, r in rows.items() if r[name] is not None} == pytest.approx(want, rel=1e-9)
    a = rows["A"]
    assert [a.standard, a.leaky, a.linked_only, a.low_damping] == pytest.approx([0.198490497470, 0.077162555636, 0.116709614020, 0.212500098972])
    assert rows["E"].linked_only is None
    for name, (_, layout) in PROGRAMS.items():
        name = name.removesuffix("_top100")
        lines = [read_line(r.value, layout) for r in spark.read.text(f"{scratch}/out/{name}_ranking").collect()]
        ranked = {p: r[name] for p, r in rows.items() if r[name] is not None}
        assert dict(lines) == pytest.approx(ranked) and [r for _, r in lines] == sorted(ranked.values(), reverse=True)
    assert spark.read.parquet(f"{scratch}/out/set_aside").count() == 2


def test_search_index_of_made_up_pages(spark, scratch):
    os.makedirs(f"{scratch}/data")
    lines = [
        page_line("A", "B", "<p>one<b>two</b></p><p>one, R&amp;D</p>"),
        page_line("A", "", "on<!-- no break -->e <![CDATA[<x>]]>\tone"),
        page_line("B", "", '<i title="unseen">one</i>'),
        "C:<html>one</html>",
        page_line("D", "", "one <p>"),
    ]
    dump = spark.createDataFrame([(i, "c", line) for i, line in enumerate(lines)], "line_id long, chunk string, line string")
    dump.write.parquet(f"{scratch}/data/dump_lines.parquet")
    index = graph.page_search_index(spark, f"{scratch}/data", f"{scratch}/out")
    assert {(r.word, r.page): r["count"] for r in index.collect()} == {
        ("one", "A"): 3, ("two", "A"): 1, ("one,", "A"): 1, ("R&D", "A"): 1, ("<x>", "A"): 1, ("one", "B"): 1
    }
    assert [r.reason for r in spark.read.parquet(f"{scratch}/out/set_aside").collect()] == ["not_well_formed"]


def test_search_index_lists_best_pages_first(spark, small_dir, scratch):
    index = graph.page_search_index(spark, small_dir, scratch)
    ranks = {r.page: r["rank"] for r in graph.pagerank_standard(spark, small_dir).collect()}
    rows = index.select("*", "_metadata.file_name").collect()
    assert rows and len({(r.word, r.page) for r in rows}) == len(rows)
    assert all(r["rank"] == pytest.approx(ranks[r.page], rel=1e-9) for r in rows)
    rows.sort(key=lambda r: r.file_name)  # keeps the order within each file
    order = [(r.word.encode(), -r["rank"], r.page.encode()) for r in rows]
    assert order == sorted(order)


def test_refreshed_ranks_of_separate_groups_settle_in_few_steps(spark, scratch, monkeypatch):
    links = {"A": "B", "B": "A", "C": "D", "D": "E", "E": "C", "F": "A", "G": "A", "H": "I"}
    lines = [(i, "c", f'{a}:<html><div id="bodyContent"><a href="../x/{b}.html">x</a></div></html>') for i, (a, b) in enumerate(links.items())]
    steps, save = [], R.RunTables.save
    monkeypatch.setattr(R.RunTables, "save", lambda self, df, column, name, *a, **b: steps.append(name) or save(self, df, column, name, *a, **b))
    found = {r.page: r["rank"] for r in graph.refresh_ranking(spark.createDataFrame(lines, "line_id long, chunk string, line string"), scratch).collect()}
    ranks = dict.fromkeys("ABCDEFGHI", 1 / 9)
    for _ in range(300):
        ranks = {v: (0.15 + 0.85 * ranks["I"]) / 9 + 0.85 * sum(ranks[a] for a, b in links.items() if b == v) for v in ranks}
    assert found == pytest.approx(ranks, rel=1e-7)
    assert sum(name.startswith("step_") for name in steps) < 50  # plain steps need about 100
