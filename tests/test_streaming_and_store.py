import os
import shutil

import pyarrow.parquet as pq

from linnet.plans import climate, graph, station_store
from linnet.streaming import jobs


def _split(src_dir, name, dest_dir, parts):
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(dest_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{dest_dir}/{name}-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_station_means_stream_equals_batch(spark, small_dir, scratch):
    got = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in jobs.station_means_stream(spark, small_dir, out_dir=f"{scratch}/s").collect()}
    want = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in climate.station_means(spark, small_dir).collect()}
    assert got == want
    again = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in jobs.station_means_stream(spark, small_dir, out_dir=f"{scratch}/s").collect()}
    assert again == want


def test_store_merges_each_file_once(spark, small_dir, scratch):
    store = f"{scratch}/store"
    first = {r.station_id: r.asDict() for r in station_store.upsert_station_partials(spark, small_dir, store).collect()}
    versions = station_store.current_version(spark, store)
    again = {r.station_id: r.asDict() for r in station_store.upsert_station_partials(spark, small_dir, store).collect()}
    assert again == first and station_store.current_version(spark, store) == versions
    merged = {r.station_id: r for r in climate.merged_station_means(spark, small_dir).collect()}
    assert first.keys() == merged.keys()
    for k, row in first.items():
        assert (row["tmin_sum"], row["tmin_count"], row["tmax_sum"], row["tmax_count"]) == (
            merged[k].tmin_sum, merged[k].tmin_count, merged[k].tmax_sum, merged[k].tmax_count)
    files = spark.read.parquet(f"{small_dir}/readings.parquet").select("source_file").distinct().count()
    assert spark.read.parquet(f"{store}/log").count() == files


def _page(name, *links):
    """A made-up dump line."""
    anchors = "".join(f'<a href="../articles/{t}.html">x</a>' for t in links)
    return f'{name}:<html><body><div id="bodyContent">{anchors}</div></body></html>'


def _link_counts(rows):
    pages = {}
    for row in rows:
        for target in row.links:
            pages.setdefault(target, []).append(row.page)
    return {t: (len(p), len(set(p))) for t, p in pages.items()}


def test_link_counts_follow_revisions_in_any_order(spark, small_dir, scratch):
    want = _link_counts(graph.deduplicated_pages_last(spark, small_dir).collect())
    parts = _split(small_dir, "dump_lines", f"{scratch}/parts", 3)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for i in (2, 0, 1):  # the last lines arrive first
        shutil.copy(parts[i], f"{inbox}/dump_lines-{i}.parquet")
        got = jobs.inbound_links_stream(spark, inbox, out_dir=f"{scratch}/links")
    assert {r.page: (r.in_links, r.linking_pages) for r in got.collect()} == want
    again = jobs.inbound_links_stream(spark, inbox, out_dir=f"{scratch}/links")
    assert {r.page: (r.in_links, r.linking_pages) for r in again.collect()} == want


def test_stored_ranking_follows_revisions(spark, scratch):
    lines = [(1, "c", _page("A", "B")), (2, "c", _page("B", "A")), (3, "c", _page("A", "C")), (4, "c", "A:<html><p></html>")]
    schema = "line_id long, chunk string, line string"
    store = f"{scratch}/ranking"
    graph.refresh_ranking(spark.createDataFrame(lines[:2], schema), store)
    want = {"A": 0.341171046565, "B": 0.184416781927, "C": 0.474412171508}
    for _ in range(2):  # a repeated delivery changes nothing
        got = {r.page: r["rank"] for r in graph.refresh_ranking(spark.createDataFrame(lines[2:], schema), store).collect()}
        assert got.keys() == want.keys() and all(abs(got[p] / want[p] - 1) < 1e-6 for p in want)
    assert spark.read.parquet(f"{store}/updates").count() == 2


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.fillna(-1e9).collect())


def test_days_close_once_while_files_arrive(spark, small_dir, scratch):
    parts = _split(small_dir, "readings", f"{scratch}/parts", 3)  # rows are in file order; parts cut through files
    os.makedirs(f"{scratch}/inbox")
    out = f"{scratch}/days"
    for i, part in enumerate(parts):
        shutil.copy(part, f"{scratch}/inbox/readings-{i}.parquet")
        got = jobs.closed_daily_means_stream(spark, f"{scratch}/inbox", out_dir=out)
    whole = jobs.closed_daily_means_stream(spark, small_dir, out_dir=f"{scratch}/whole")
    assert _rows(got) == _rows(whole)
    closed, late = spark.read.parquet(f"{out}/closed"), spark.read.parquet(f"{out}/late")
    assert 0 < closed.count() == closed.select("obs_date").distinct().count() < whole.count()
    assert late.count() == spark.read.parquet(f"{scratch}/whole/late").count() > 0 and "source_file" in late.columns


def test_daily_range_follows_both_streams(spark, small_dir, scratch):
    parts = _split(small_dir, "readings", f"{scratch}/parts", 2)
    os.makedirs(f"{scratch}/inbox")
    for i in (1, 0):  # the later half arrives first
        shutil.copy(parts[i], f"{scratch}/inbox/readings-{i}.parquet")
        got = jobs.daily_range_stream(spark, f"{scratch}/inbox", out_dir=f"{scratch}/range")
    assert _rows(got) == _rows(jobs.daily_range_stream(spark, small_dir, out_dir=f"{scratch}/whole"))
