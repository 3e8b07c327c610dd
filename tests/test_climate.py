import math

from linnet.operators import climate as C
from linnet.plans import climate as P
from linnet.sources.tables import read_table
from tests import brute


def test_observations_and_quarantine_cover_the_input_once(spark, odd_dir):
    raw = read_table(spark, odd_dir, "readings")
    valid = P.read_observations(spark, odd_dir)
    bad = P.quarantined_readings(spark, odd_dir)
    assert valid.count() + bad.count() == raw.count()
    assert valid.count() == len(brute.observations(odd_dir))
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"value", "date"}
    assert [f.name for f in bad.schema.fields][-1] == "reason"


def test_quarantine_reason_prefers_value(spark):
    raw = spark.createDataFrame(
        [("S", "19910229", "TMAX", "x", None, None, None, None, "1991.csv"), ("S", "19910229", "TMAX", "5", None, None, None, None, "1991.csv")],
        ", ".join(f"{c} string" for c in C.RAW_COLUMNS),
    )
    assert sorted(r.reason for r in C.quarantined_readings(raw).collect()) == ["date", "value"]


def test_station_means_equal_brute_force(spark, odd_dir):
    want = brute.station_sums(odd_dir)
    got = {r.station_id: r for r in P.station_means(spark, odd_dir).collect()}
    assert set(got) == {k[0] for k in want}
    for (station,), (ts, tc, xs, xc) in want.items():
        row = got[station]
        assert (row.mean_tmin is None) == (tc == 0)
        assert (row.mean_tmax is None) == (xc == 0)
        if tc:
            assert math.isclose(row.mean_tmin, ts / tc, rel_tol=1e-12)
        if xc:
            assert math.isclose(row.mean_tmax, xs / xc, rel_tol=1e-12)


def test_element_match_is_exact(spark):
    raw = spark.createDataFrame(
        [("S", "19910101", e, "10", None, None, None, None, "1991.csv") for e in ["TMAX", "tmax", "TMAX ", "Tmin", "TMIN", "PRCP"]],
        ", ".join(f"{c} string" for c in C.RAW_COLUMNS),
    )
    rows = C.temperature_rows(C.read_observations(raw)).collect()
    assert sorted(r.element for r in rows) == ["TMAX", "TMIN"]


def test_partials_merge_to_the_direct_means_in_any_grouping(spark, small_dir):
    obs = P.read_observations(spark, small_dir)
    direct = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in C.station_means(obs).collect()}
    by_file = C.partial_sums(C.select_elements(obs), ["source_file", "station_id"])
    halves = [by_file.where("source_file < '1995.csv'").drop("source_file"), by_file.where("source_file >= '1995.csv'").drop("source_file")]
    merged = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in C.merge_partials(halves, ["station_id"]).collect()}
    assert merged.keys() == direct.keys()
    for k, (a, b) in direct.items():
        for x, y in zip((a, b), merged[k]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12)


def test_station_year_means_and_sorted_delivery(spark, odd_dir):
    want = brute.station_sums(odd_dir, keys=("station_id", "year"))
    rows = P.station_year_rows_sorted(spark, odd_dir).collect()
    assert len(rows) == len(want)
    # each station's rows contiguous and in year order within every partition of the output
    df = P.station_year_rows_sorted(spark, odd_dir)
    for part in df.rdd.glom().collect():
        seen, last = set(), None
        for r in part:
            if last is None or r.station_id != last.station_id:
                assert r.station_id not in seen
                seen.add(r.station_id)
                assert r.year_pos == 1
            else:
                assert r.year > last.year and r.year_pos == last.year_pos + 1
            last = r


def test_station_series_keeps_every_year_in_order(spark, odd_dir):
    yearly = brute.station_sums(odd_dir, keys=("station_id", "year"))
    series = {r.station_id: r.series for r in P.station_series(spark, odd_dir).collect()}
    for station, items in series.items():
        years = [x.year for x in items]
        assert years == sorted(years)
        assert years == sorted(y for (s, y) in yearly if s == station)


def test_reports_write_text_folders(spark, small_dir, scratch):
    result = P.station_means_report(spark, small_dir, out_dir=f"{scratch}/means")
    written = sorted(r.value for r in spark.read.text(f"{scratch}/means/lines").collect())
    assert written == sorted(r.line for r in result.collect())
    series = P.station_series_report(spark, small_dir, out_dir=f"{scratch}/series")
    line = series.first().line
    assert line.endswith(")}") and " {(" in line
    assert spark.read.parquet(f"{scratch}/series/quarantine").columns[-1] == "reason"


def test_tmax_report_sums(spark, odd_dir):
    want = {}
    for r in brute.observations(odd_dir):
        if r["element"] == "TMAX":
            t, n = want.get(r["station_id"], (0, 0))
            want[r["station_id"]] = (t + r["value"], n + 1)
    got = {r.station_id: (r.total, r.n) for r in P.station_tmax_report(spark, odd_dir).collect()}
    assert got == want
