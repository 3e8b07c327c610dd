"""Values, orderings and streamed folders that earlier versions got wrong."""

from pyspark.sql import functions as F

from linnet.functions.values import strict_date, strict_int
from linnet.operators.links import href_target
from linnet.operators.selection import top_k


def test_a_final_newline_is_part_of_the_value(spark):
    rows = spark.createDataFrame([("5\n", "19910228\n", "../a/A.html%0A"), ("5", "19910228", "../a/A.html")], "n string, d string, h string")
    got = rows.select(strict_int(F.col("n")), strict_date(F.col("d")).isNotNull(), href_target(F.col("h"))).collect()
    assert [tuple(r) for r in got] == [(None, False, None), (5, True, "A")]


def test_complete_ordering(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("rank")).repartition(5)
    got = [(r.id, r.position) for r in top_k(rows, None, "rank", "id").collect()]
    want = sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert got == [(i, n) for n, i in enumerate(want, 1)]
