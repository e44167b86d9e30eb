"""Parsers for the raw climate-index bulletins and the climate-division dictionary.

Input is a line table ``(source, line_no, line)``: one row per text line of each published
file, so reading a folder of files is ``spark.read.text`` plus a line number.  Every format
is parsed with column expressions (fixed-width ``substring``, whitespace ``split``), and
header names are taken from the file's own header line as a scalar subquery.

Output of :func:`parse_index_values` is long: ``(source, component, date, value)`` with one
row per present value.  Dates are the first day of the value's month (the pentad day for
MJO; the middle month of a 3-month season for ONI).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.tables import Tables

# Three-month season labels of the ONI bulletin, in order; position = middle month.
ONI_SEASONS = ("DJF", "JFM", "FMA", "MAM", "AMJ", "MJJ", "JJA", "JAS", "ASO", "SON", "OND",
               "NDJ")
# Fixed-width layouts of the monthly bulletins: (year width, month field width).
MONTHLY_LAYOUTS = {"pdo": (5, 6), "pna": (4, 7), "soi": (4, 6)}
# Missing-value markers per monthly bulletin (blank fields are missing everywhere).
MONTHLY_MISSING = {"pdo": 99.99, "pna": None, "soi": -999.9}
SOI_SECTION_MARKER = "STANDARDIZED DATA"
MJO_MISSING = "*****"
# Division dictionary column positions (1-based start, length).
DIVISION_FIELDS = {
    "division": (1, 4), "latitude": (5, 7), "longitude": (12, 8), "area_mi2": (20, 10),
    "description": (31, 24), "division_name": (55, 22), "wmo_id": (77, 6),
}
INDEX_COLUMNS = ("source", "component", "date", "value")


def _tokens(line: Column) -> Column:
    return F.split(F.trim(line), r"\s+")


def _number(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def _monthly(lines: DataFrame, source: str) -> DataFrame:
    year_w, field_w = MONTHLY_LAYOUTS[source]
    rows = lines.where(F.col("source") == source)
    if source == "soi":
        # only the section after the marker line (and its header) counts
        marker = (lines.where((F.col("source") == "soi")
                              & (F.trim("line") == SOI_SECTION_MARKER))
                  .select(F.min("line_no")).scalar())
        rows = rows.where(F.col("line_no") > marker + 1)
    rows = rows.where(F.col("line").rlike(r"^\s*\d{4}"))
    months = F.array(*[F.struct(F.lit(m).alias("m"),
                                F.substring("line", year_w + (m - 1) * field_w + 1, field_w)
                                .alias("txt"))
                       for m in range(1, 13)])
    out = rows.select(F.substring("line", 1, year_w).cast("string").alias("y"),
                      F.explode(months).alias("f"))
    value = _number(F.col("f.txt"))
    marker_value = MONTHLY_MISSING[source]
    if marker_value is not None:
        value = F.when(F.abs(value - marker_value) < 1e-9, F.lit(None)).otherwise(value)
    return out.select(
        F.lit(source).alias("source"), F.lit(source).alias("component"),
        F.make_date(F.trim("y").cast("int"), F.col("f.m"), F.lit(1)).alias("date"),
        value.alias("value"))


def _header_names(lines: DataFrame, source: str, rename=None) -> Column:
    """The whitespace-separated names of the first line of ``source`` (scalar subquery),
    optionally rewritten by ``rename(names) -> Column`` inside the subquery."""
    names = _tokens(F.col("line"))
    return (lines.where((F.col("source") == source) & (F.col("line_no") == 1))
            .select(rename(names) if rename else names).scalar())


def _mjo(lines: DataFrame) -> DataFrame:
    names = _header_names(lines, "mjo")
    rows = lines.where((F.col("source") == "mjo") & (F.col("line_no") > 2)
                       & F.col("line").rlike(r"^\s*\d{8}"))
    tok = _tokens(F.col("line"))
    pairs = F.arrays_zip(F.slice(names, 2, F.size(names)).alias("n"),
                         F.slice(tok, 2, F.size(tok)).alias("t"))
    out = rows.select(F.to_date(tok[0], "yyyyMMdd").alias("date"), F.explode(pairs).alias("p"))
    value = F.when(F.col("p.t") == MJO_MISSING, F.lit(None)).otherwise(_number(F.col("p.t")))
    return out.select(F.lit("mjo").alias("source"), F.col("p.n").alias("component"),
                      "date", value.alias("value"))


def _nino(lines: DataFrame) -> DataFrame:
    # repeated ANOM headers belong to the region named just before them
    named = _header_names(lines, "nino_regions", lambda names: F.transform(
        names, lambda n, i: F.when(n == "ANOM", F.concat(F.get(names, i - 1), F.lit("_ANOM")))
        .otherwise(n)))
    rows = lines.where((F.col("source") == "nino_regions") & (F.col("line_no") > 1)
                       & F.col("line").rlike(r"^\s*\d{4}"))
    tok = _tokens(F.col("line"))
    pairs = F.arrays_zip(F.slice(named, 3, F.size(named)).alias("n"),
                         F.slice(tok, 3, F.size(tok)).alias("t"))
    out = rows.select(F.make_date(tok[0].cast("int"), tok[1].cast("int"), F.lit(1)).alias("date"),
                      F.explode(pairs).alias("p"))
    return out.select(F.lit("nino_regions").alias("source"), F.col("p.n").alias("component"),
                      "date", _number(F.col("p.t")).alias("value"))


def _oni(lines: DataFrame) -> DataFrame:
    season_month = F.create_map(*[x for i, s in enumerate(ONI_SEASONS, start=1)
                                  for x in (F.lit(s), F.lit(i))])
    rows = lines.where((F.col("source") == "oni") & (F.col("line_no") > 1)
                       & F.col("line").rlike(r"^\s*[A-Z]{3}\s+\d{4}"))
    tok = _tokens(F.col("line"))
    month = F.try_element_at(season_month, tok[0])
    base = rows.select(F.make_date(tok[1].cast("int"), month, F.lit(1)).alias("date"),
                       F.explode(F.array(
                           F.struct(F.lit("TOTAL").alias("n"), tok[2].alias("t")),
                           F.struct(F.lit("ANOM").alias("n"), tok[3].alias("t")))).alias("p"))
    return base.select(F.lit("oni").alias("source"), F.col("p.n").alias("component"), "date",
                       _number(F.col("p.t")).alias("value"))


def parse_index_values(lines: DataFrame) -> DataFrame:
    """Long table of every present index value of the six bulletins."""
    parts = [_monthly(lines, s) for s in MONTHLY_LAYOUTS] + [_mjo(lines), _nino(lines),
                                                             _oni(lines)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull() & F.col("date").isNotNull()) \
        .select(*INDEX_COLUMNS)


def parse_division_lines(lines: DataFrame) -> DataFrame:
    """Typed division dictionary rows; longitude negated to west-negative."""
    rows = lines.where((F.col("source") == "division_dictionary") & (F.col("line_no") > 2)
                       & (F.trim("line") != ""))

    def field(name):
        start, length = DIVISION_FIELDS[name]
        return F.substring("line", start, length)

    return rows.select(
        F.trim(field("division")).cast("int").alias("division"),
        _number(field("latitude")).alias("latitude"),
        (-_number(field("longitude"))).alias("longitude"),
        F.trim(field("area_mi2")).try_cast("int").alias("area_mi2"),
        F.trim(field("description")).alias("description"),
        F.trim(field("division_name")).alias("division_name"),
        F.trim(field("wmo_id")).try_cast("int").alias("wmo_id"))


def read_text_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Line table ``(source, line_no, line)`` from one text file per source.

    Each file is read whole (``wholetext``) and split, so line numbers follow the file's
    own order; bulletins are kilobytes, and this keeps numbering exact on any cluster."""
    parts = []
    for source, path in paths.items():
        whole = spark.read.text(path, wholetext=True)
        parts.append(whole.select(F.lit(source).alias("source"),
                                  F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""),
                                                       r"\r?\n")).alias("pos", "line"))
                     .select("source", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_index_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six climate-index bulletins as one long dated table."""
    return parse_index_values(Tables(spark, data_dir).bulletin_lines)


def parse_division_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed climate division dictionary with west-negative longitude."""
    return parse_division_lines(Tables(spark, data_dir).bulletin_lines)
