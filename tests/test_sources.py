"""Source cleaners and text parsers: laws, round trips and made-up edge rows."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from freshet.sources import bulletins, sensors, snow


def test_snow_daily_one_row_per_key_taken_from_input(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "snow_daily.parquet"))
    out = snow.clean_snow_daily(raw)
    n_keys = out.select("station_id", "date").distinct().count()
    assert out.count() == n_keys
    # every output row equals some input row (values unchanged, station from file name)
    cols = ["station_id", "date", *snow.READING_COLUMNS]
    back = raw.select(snow.station_from_file().alias("station_id"), "date",
                      *snow.READING_COLUMNS).toPandas().fillna(-1e300).drop_duplicates()
    got = out.select(*cols).toPandas().fillna(-1e300)
    assert len(got.merge(back, on=cols, how="inner")) == len(got)


def test_snow_files_round_trip(spark, sf_tiny, scratch):
    src = pd.read_parquet(os.path.join(sf_tiny, "snow_daily.parquet"))
    files = src.station_file.drop_duplicates().head(6)
    for i, f in enumerate(files):
        part = src[src.station_file == f].drop(columns="station_file")
        part.columns = ["date"] + [c.upper() for c in snow.READING_COLUMNS]
        if i == 0:  # one station file without the tavg column
            part = part.drop(columns="TAVG_DAILY")
        path = os.path.join(scratch, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        part.to_csv(path, index=False)
    got = snow.clean_snow_daily(snow.read_station_files(spark, scratch)).toPandas()
    want = snow.clean_snow_daily(
        spark.createDataFrame(src[src.station_file.isin(files)])).toPandas()
    first_station = files.iloc[0].split("/")[-1][:-4].replace("_", ":")
    first_fy = int(files.iloc[0].split("/")[0][2:])
    in_first = lambda df: (df.station_id == first_station) & (df.fy == first_fy)
    assert got[in_first(got)].tavg_daily.isna().all() and in_first(got).any()
    want.loc[in_first(want), "tavg_daily"] = None
    key = ["station_id", "date"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_sensor_revisions_and_ties(spark):
    ts = dt.datetime(2020, 1, 5, 8, 0, tzinfo=dt.timezone.utc)
    early, late = dt.datetime(2020, 1, 5, 9), dt.datetime(2020, 3, 1, 9)
    rows = [("A", 3, "SNOW WC", "D", ts, 1.0, None, early),
            ("A", 3, "SNOW WC", "D", ts, 1.0, None, early),       # exact repeat
            ("A", 3, "SNOW WC", "D", ts, 2.0, "r", late),         # later revision wins
            ("A", 2, "RAIN", "D", ts, -9999.0, None, early),      # missing marker
            ("A", 2, "RAIN", "D", ts, None, None, early),
            ("B", 30, "TEMP AV", "E", dt.datetime(2020, 8, 10), 5.0, None, early),
            ("B", 30, "TEMP AV", "E", dt.datetime(2020, 8, 10), 7.0, None, early)]
    raw = spark.createDataFrame(rows, "station_id string, sensor_num int, sensor_type string, "
                                "dur_code string, obs_time timestamp, value double, "
                                "data_flag string, loaded_at timestamp")
    out = {(r.station_id, r.sensor_num): r for r in sensors.clean_readings(raw).collect()}
    assert len(out) == 3
    assert out[("A", 3)].value == 2.0 and out[("A", 3)].fy == 2020 and out[("A", 3)].in_window
    assert out[("A", 2)].value is None
    assert out[("B", 30)].value == 7.0 and out[("B", 30)].fy == 2020
    assert not out[("B", 30)].in_window


def test_bulletin_text_files_round_trip(spark, sf_tiny, scratch):
    lines = pd.read_parquet(os.path.join(sf_tiny, "bulletin_lines.parquet"))
    paths = {}
    for source, part in lines.groupby("source"):
        path = os.path.join(scratch, f"{source}.txt")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(part.sort_values("line_no").line) + "\n")
        paths[source] = path
    read = bulletins.read_text_files(spark, paths)
    from_files = bulletins.parse_index_values(read).toPandas()
    from_table = bulletins.parse_index_values(spark.createDataFrame(lines)).toPandas()
    key = ["source", "component", "date"]
    pd.testing.assert_frame_equal(from_files.sort_values(key).reset_index(drop=True),
                                  from_table.sort_values(key).reset_index(drop=True))
    assert set(from_files.source) == {"pdo", "pna", "soi", "mjo", "nino_regions", "oni"}
    oni = from_files[from_files.source == "oni"]
    assert set(oni.component) == {"TOTAL", "ANOM"}
    nino = set(from_files[from_files.source == "nino_regions"].component)
    assert {"NINO3.4", "NINO3.4_ANOM", "NINO1+2_ANOM"} <= nino
