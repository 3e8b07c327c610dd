import bz2
import os

from linnet.operators import climate as C
from linnet.plans import climate
from linnet.sources.tables import read_corpus_text, read_dump_pages, read_dump_text, read_readings_text


def test_yearly_csv_files_read_as_raw_readings(spark, scratch):
    folder = f"{scratch}/years"
    os.makedirs(folder)
    with open(f"{folder}/1991.csv", "w") as fh:
        # made-up observation lines
        fh.write("S1,19910101,TMAX,+15,,,G,0700\nS1,19910102,TMIN,-3,,Q,,\nS2,19910229,TMAX,7,,,,\n")
    raw = read_readings_text(spark, folder)
    assert raw.columns == C.RAW_COLUMNS
    rows = sorted(raw.collect(), key=lambda r: r.obs_date)
    assert rows[0].s_flag == "G" and rows[0].m_flag is None and rows[0].source_file == "1991.csv"
    assert [r.value for r in C.read_observations(raw).orderBy("obs_date").collect()] == [15, -3]
    assert [r.reason for r in C.quarantined_readings(raw).collect()] == ["date"]


def test_bzip2_dump_and_corpus_files(spark, scratch):
    folder = f"{scratch}/dump"
    os.makedirs(folder)
    with bz2.open(f"{folder}/pages-0000.xml.bz2", "wt", encoding="utf-8") as fh:
        fh.write('A:<html><div id="bodyContent"><a href="../x/B.html">b</a></div></html>\nB:<html/>\n')
    dump = read_dump_text(spark, folder).orderBy("line_id").collect()
    assert [r.line.split(":", 1)[0] for r in dump] == ["A", "B"] and dump[0].chunk == "pages-0000.xml.bz2"
    assert dump[0].line_id < dump[1].line_id
    with open(f"{scratch}/book.txt", "w") as fh:
        fh.write("one two\n\nthree\n")
    corpus = read_corpus_text(spark, f"{scratch}/book.txt").orderBy("line_id").collect()
    assert [r.text for r in corpus] == ["one two", "", "three"] and corpus[0].file == "book.txt"


def test_line_ids_follow_file_and_line_order(spark, scratch):
    for name, n in (("a", 3), ("b", 4000), ("c", 50)):
        with open(f"{scratch}/{name}", "w") as fh:
            fh.writelines(f"{name} {i}\n" for i in range(n))
    rows = read_corpus_text(spark, scratch).orderBy("line_id").collect()
    assert [r.text for r in rows] == [f"{name} {i}" for name, n in (("a", 3), ("b", 4000), ("c", 50)) for i in range(n)]
    assert len({r.line_id for r in rows}) == len(rows)


def test_station_climate_from_yearly_files(spark, scratch):
    os.makedirs(f"{scratch}/years/file=1991.csv")
    with open(f"{scratch}/years/file=1991.csv/part-0", "w", newline="") as fh:
        # made-up lines, among them a late one, short ones and invalid ones
        fh.write('S1,19910101,TMAX,10\r\nS1,19900101,TMAX,40,,,G,0700,x\nS1,19910102,TMIN,"7,,,G\nS1,1991\n\nS2,19910103,TMIN,-5,,, ,\n')
    raw = climate.store_csv_readings(spark, f"{scratch}/years", f"{scratch}/raw")
    got = {tuple(r) for r in raw.collect()}
    assert got == {
        ("S1", "19910101", "TMAX", "10", None, None, None, None, "1991.csv"),
        ("S1", "19900101", "TMAX", "40", None, None, "G", "0700", "1991.csv"),
        ("S1", "19910102", "TMIN", '"7', None, None, "G", None, "1991.csv"),
        ("S2", "19910103", "TMIN", "-5", None, None, " ", None, "1991.csv"),
    }
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/raw/short_lines").collect()) == ["", "S1,1991"]
    rows = {r.station_id: r for r in climate.station_climate(spark, f"{scratch}/years", f"{scratch}/out").collect()}
    assert (rows["S1"].mean_tmin, rows["S1"].mean_tmax) == (None, 25.0) and rows["S2"].mean_tmin == -5.0
    assert [tuple(y) for y in rows["S1"].series] == [(1990, None, 40.0), (1991, None, 10.0)]
    assert spark.read.text(f"{scratch}/out/means").count() == spark.read.text(f"{scratch}/out/series").count() == 2


def test_dump_files_are_read_in_place(spark, scratch):
    long = "".join(f"P{i}:<p>{i * 7919 % 1000}</p>\n" for i in range(30_000))
    # made-up lines, with line breaks of all kinds and a name that looks like a number
    files = {"01": "A:x\r\nno colon\rB: y:z \n:\n", "1": "C:\n", "big": long}
    for name, content in files.items():
        os.makedirs(f"{scratch}/dump/chunk={name}")
        with bz2.open(f"{scratch}/dump/chunk={name}/part.bz2", "wt", newline="", encoding="utf-8") as fh:
            fh.write(content)
    pages = read_dump_pages(spark, f"{scratch}/dump")
    got = {tuple(r) for r in pages.where("chunk != 'big'").collect()}
    assert got == {("01", 1, "A", "x"), ("01", 3, "B", " y:z "), ("01", 4, "", ""), ("1", 1, "C", "")}
    assert [r.page for r in pages.where("chunk = 'big'").orderBy("line_no").collect()] == [f"P{i}" for i in range(30_000)]
    one = read_dump_pages(spark, f"{scratch}/dump", ["01"])
    assert {tuple(r) for r in one.collect()} == {r for r in got if r[0] == "01"}
    plan = one._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(chunk" in plan or "PartitionFilters: [(chunk" in plan


def test_lines_are_numbered_across_blocks(spark, scratch):
    with open(f"{scratch}/pages.txt", "w") as fh:
        fh.writelines(f"P{i}:{'x' * (i % 50)}\n" for i in range(20_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_dump_pages(spark, f"{scratch}/pages.txt").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.line_no: r.page for r in rows} == {i + 1: f"P{i}" for i in range(20_000)}
