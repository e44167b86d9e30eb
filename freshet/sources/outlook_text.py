"""Parser of seasonal outlook bulletin text files (one file per variable and year).

A file holds several tables.  A first header line carries the release date (month in
columns 1-2, day 3-4, year 6-9) and names the variable; a second header line starting with
``YEAR`` is skipped; fixed-width data lines follow; a line starting with ``9999`` ends the
file.  Each data line belongs to the release of the nearest header above it, found with
``last(release, ignorenulls)`` over the file's line order.

Input is a line table ``(source, line_no, line)`` with ``source`` the file name
(``cpcllftd.<year>.dat`` temperature, ``cpcllfpd.<year>.dat`` precipitation).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Column names and fixed widths of the data lines.
BASE_COLUMNS = ("year", "mn", "lead", "cd", "r")
EXCEEDANCE_COLUMNS = ("p98", "p95", "p90", "p80", "p70", "p60", "p50", "p40", "p30", "p20",
                      "p10", "p5", "p2")
TEMP_COLUMNS = BASE_COLUMNS + EXCEEDANCE_COLUMNS + ("f_mean", "c_mean", "f_sd", "c_sd")
PRECIP_COLUMNS = TEMP_COLUMNS + ("power",)
TEMP_WIDTHS = (4, 4, 4, 4, 5) + (6,) * 13 + (6, 6, 7, 7)
PRECIP_WIDTHS = (4, 4, 4, 4, 5) + (6,) * 13 + (6, 6, 7, 7, 7)
# Precipitation files of these years use other widths.
PRECIP_ALT_WIDTHS = (4, 3, 3, 4, 5) + (6,) * 13 + (6, 6, 8, 8, 8)
PRECIP_ALT_YEARS = (2004, 2006)
HEADER_MARKERS = {"temp": "FORECAST TEMPERATURE PERCENTILES",
                  "precip": "FORECAST PRECIPITATION PERCENTILES"}
END_MARKER = "9999"
INT_COLUMNS = ("year", "mn", "lead", "cd")
OUTLOOK_COLUMNS = ("variable", "release_date") + PRECIP_COLUMNS


def _fields(widths, columns):
    starts = [0, *accumulate(widths)][:-1]
    return {c: (s + 1, w) for c, s, w in zip(columns, starts, widths)}


def _typed(layout) -> list:
    out = []
    for c in PRECIP_COLUMNS:
        if c not in layout:
            out.append(F.lit(None).cast("double").alias(c))
            continue
        start, length = layout[c]
        txt = F.trim(F.substring("line", start, length))
        out.append((txt.try_cast("int") if c in INT_COLUMNS else txt.try_cast("double")).alias(c))
    return out


def parse_outlook_lines(lines: DataFrame) -> DataFrame:
    variable = (F.when(F.col("source").contains("cpcllftd"), F.lit("temp"))
                .when(F.col("source").contains("cpcllfpd"), F.lit("precip")))
    file_year = F.regexp_extract("source", r"(\d{4})", 1).cast("int")
    is_header = (F.col("line").contains(HEADER_MARKERS["temp"])
                 | F.col("line").contains(HEADER_MARKERS["precip"]))
    release = F.make_date(F.trim(F.substring("line", 6, 4)).cast("int"),
                          F.trim(F.substring("line", 1, 2)).cast("int"),
                          F.trim(F.substring("line", 3, 2)).cast("int"))
    by_file = Window.partitionBy("source").orderBy("line_no")
    whole_file = Window.partitionBy("source")
    marked = (lines.withColumn("variable", variable).withColumn("file_year", file_year)
              .withColumn("_hdr", F.when(is_header, release))
              .withColumn("release_date", F.last("_hdr", ignorenulls=True).over(
                  by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_end", F.min(F.when(F.col("line").startswith(END_MARKER),
                                               F.col("line_no"))).over(whole_file)))
    data = marked.where(~is_header & ~F.col("line").startswith("YEAR")
                        & (F.trim("line") != "") & F.col("release_date").isNotNull()
                        & (F.col("_end").isNull() | (F.col("line_no") < F.col("_end"))))
    temp = data.where(F.col("variable") == "temp").select(
        "variable", "release_date", *_typed(_fields(TEMP_WIDTHS, TEMP_COLUMNS)))
    alt = F.col("file_year").isin(*PRECIP_ALT_YEARS)
    precip = data.where((F.col("variable") == "precip") & ~alt).select(
        "variable", "release_date", *_typed(_fields(PRECIP_WIDTHS, PRECIP_COLUMNS)))
    precip_alt = data.where((F.col("variable") == "precip") & alt).select(
        "variable", "release_date", *_typed(_fields(PRECIP_ALT_WIDTHS, PRECIP_COLUMNS)))
    return temp.unionByName(precip).unionByName(precip_alt).select(*OUTLOOK_COLUMNS)


def format_outlook_line(variable: str):
    """Column expression rendering one outlook row as a fixed-width data line (the inverse
    of the parser; used to publish tables in the bulletin layout)."""
    widths = TEMP_WIDTHS if variable == "temp" else PRECIP_WIDTHS
    cols = TEMP_COLUMNS if variable == "temp" else PRECIP_COLUMNS
    parts = []
    for c, w in zip(cols, widths):
        v = F.col(c)
        if c in INT_COLUMNS:
            txt = F.format_string(f"%{w}d", v)
        else:
            txt = F.when(v.isNull(), F.lit(" " * w)).otherwise(F.format_string(f"%{w}.2f", v))
        parts.append(txt)
    return F.concat(*parts)
