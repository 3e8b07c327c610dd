"""Jobs over the days of each station, on small readings made up for the test."""

import datetime
from collections import defaultdict

from linnet.operators import station_days as D
from linnet.plans import station_days as P
from tests import brute

SCHEMA = "station_id string, obs_date date, element string, value int, year int, source_file string"


def day(text):
    return datetime.date.fromisoformat(text)


def observations(spark, *rows):
    return spark.createDataFrame([(s, day(d), e, v, int(d[:4]), "x.csv") for s, d, e, v in rows], SCHEMA)


def test_last_minimum_is_from_an_earlier_day(spark):
    obs = observations(
        spark, ("A", "1990-01-01", "TMAX", 5), ("A", "1990-01-01", "TMIN", -3), ("A", "1990-01-01", "TMIN", -4), ("A", "1990-03-01", "TMAX", 7),
        ("A", "1990-03-01", "TMAX", 7), ("A", "1990-03-01", "TMIN", 1), ("A", "1990-02-01", "TMAX", 6), ("B", "1990-03-01", "TMAX", 8),
    )
    first = day("1990-01-01")
    assert sorted(map(tuple, D.tmax_with_last_tmin(obs).collect()), key=str) == sorted(
        [("A", first, 5, None, None), ("A", day("1990-02-01"), 6, first, -4), *[("A", day("1990-03-01"), 7, first, -4)] * 2, ("B", day("1990-03-01"), 8, None, None)], key=str
    )


def test_moving_means_cross_month_ends(spark):
    obs = observations(spark, ("A", "1990-01-01", "TMAX", 10), ("A", "1990-01-30", "TMAX", 20), ("A", "1990-01-31", "TMAX", 40))
    assert sorted((r.obs_date.day, r.mean_tmax, r.mean_tmin) for r in D.moving_means(obs).collect()) == [(1, 10, None), (30, 15, None), (31, 30, None)]


def test_anomalies_weigh_every_reading(spark):
    obs = observations(spark, ("A", "1990-01-01", "TMAX", 10), ("A", "1990-01-02", "TMAX", 20), ("A", "1991-01-02", "TMAX", 60))
    assert sorted((r.year, r.tmax_anomaly, r.tmin_anomaly) for r in D.monthly_anomalies(obs).collect()) == [(1990, -15, None), (1991, 30, None)]


def test_cold_spells_end_at_gaps_and_mild_days(spark):
    cold = lambda s, *days: [(s, f"1990-01-{d:02}", "TMIN", -1) for d in days]
    obs = observations(spark, *cold("A", 1, 3, 10, 18), *cold("B", 5, 7), ("B", "1990-01-06", "TMIN", 0), *cold("C", 11, 17), *cold("D", 2, 28), *cold("E", 18))
    got = sorted((r.station_id, r.first_day.day, r.last_day.day, r.cold_days, r.other_stations) for r in D.with_other_stations(D.cold_spells(obs)).collect())
    assert got == [
        ("A", 1, 10, 3, 2), ("A", 18, 18, 1, 1), ("B", 5, 5, 1, 1), ("B", 7, 7, 1, 1), ("C", 11, 17, 2, 0), ("D", 2, 2, 1, 1), ("D", 28, 28, 1, 0), ("E", 18, 18, 1, 1),
    ]


def test_no_pairs_of_spells_are_formed(spark, small_dir, scratch):
    plan = P.widespread_cold_spells(spark, small_dir, out_dir=scratch)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_quantiles_stay_within_their_rank_error(spark, odd_dir, small_dir, scratch):
    for folder in (odd_dir, small_dir):
        values = defaultdict(list)
        for r in brute.observations(folder):
            if r["element"] in ("TMIN", "TMAX"):
                values[r["station_id"], r["element"], r["year"]].append(r["value"])
        rows = P.station_temperature_quantiles(spark, folder, out_dir=f"{scratch}/{folder[-3:]}").collect()
        assert {(r.station_id, r.element, r.year): r.n for r in rows} == {k: len(v) for k, v in values.items()}
        for r in rows:
            own = values[r.station_id, r.element, r.year]
            for q, x in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert sum(v < x for v in own) <= (q + 0.01) * r.n and sum(v <= x for v in own) >= (q - 0.01) * r.n


def test_merged_summaries_of_many_values(spark):
    rows = spark.range(200_000).selectExpr("'A' station_id", "'TMAX' element", "1990 year", "cast((id * 7919) % 200000 as int) value", "cast(id % 9 as string) source_file")
    keys = ["station_id", "element", "year"]
    got = D.merged_quantiles(D.quantile_sketches(rows, ["source_file", *keys]), keys, {"p10": 0.1, "p90": 0.9}).first()
    assert got.n == 200_000 and abs(got.p10 - 20_000) < 2_000 and abs(got.p90 - 180_000) < 2_000
