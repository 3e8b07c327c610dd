"""Text formatting of numbers for the report layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths_text(total: Column, count: Column, missing: str) -> Column:
    """``total / count`` written with two decimals, rounded half away from zero.

    The rounding works on the exact integers, never on a double, so 0.125 gives
    ``0.13`` and 1.005 gives ``1.01``.  A negative mean keeps its minus sign even when
    it rounds to zero (``-0.00``).  ``missing`` is written when ``count`` is 0 or null.

    hundredths = floor((200 * |total| + count) / (2 * count)), computed in
    DECIMAL(38,0) so that sums over billions of readings cannot overflow.
    """
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(t) * F.lit(200) + n
    denominator = n * F.lit(2)
    # exact integer division: subtract the remainder first, so no rounding step is involved
    hundredths = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    whole = F.floor(hundredths / F.lit(100))
    frac = hundredths - whole * F.lit(100)
    text = F.concat(
        F.when(t < 0, F.lit("-")).otherwise(F.lit("")),
        whole.cast("string"),
        F.lit("."),
        F.lpad(frac.cast("string"), 2, "0"),
    )
    return F.when(count.isNull() | (count == 0), F.lit(missing)).otherwise(text)


def station_means_line(missing: str = "NULL") -> Column:
    """``station<TAB>TMIN, TMAX`` from the partial-sum columns of a station row."""
    return F.concat(
        F.col("station_id"),
        F.lit("\t"),
        hundredths_text(F.col("tmin_sum"), F.col("tmin_count"), missing),
        F.lit(", "),
        hundredths_text(F.col("tmax_sum"), F.col("tmax_count"), missing),
    )


def station_series_line(missing: str = "No Record") -> Column:
    """``station {(YEAR, TMIN, TMAX), ..., (YEAR, TMIN,TMAX)}`` from a ``series`` array of
    (year, tmin_sum, tmin_count, tmax_sum, tmax_count) structs in year order.

    The last tuple has no space after its second comma, as in the established layout.
    """
    last = F.size("series") - 1

    def tuple_text(x: Column, i: Column) -> Column:
        return F.concat(
            F.lit("("),
            x["year"].cast("string"),
            F.lit(", "),
            hundredths_text(x["tmin_sum"], x["tmin_count"], missing),
            F.when(i == last, F.lit(",")).otherwise(F.lit(", ")),
            hundredths_text(x["tmax_sum"], x["tmax_count"], missing),
            F.lit(")"),
        )

    return F.concat(
        F.col("station_id"), F.lit(" {"), F.array_join(F.transform("series", tuple_text), ", "), F.lit("}")
    )
