"""Table jobs: lenient casts, summaries, crosstab, CSV parsing of lines."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F
from meridian.operators.tables import approx_quantiles, crosstab_long, summary, top_k


def test_summary(spark):
    df = spark.createDataFrame([(1,), (3,), (None,)], "g int")
    row = summary(df, "g").first()
    assert (row.n, row.mean, round(row.stddev, 6), row.min, row.max) == (2, 2.0, 1.414214, 1, 3)
    one = summary(spark.createDataFrame([(5,)], "g int"), "g").first()
    assert one.stddev is None


def test_crosstab_long_fills_zeros(spark):
    df = spark.createDataFrame(
        [("Final", "Brazil"), ("Final", "Brazil"), ("Group A", None), ("Group A", "Spain")],
        "round string, home_team string",
    )
    got = {(r.round, r.home_team): r.n for r in crosstab_long(df, "round", "home_team").collect()}
    assert got == {
        ("Final", "Brazil"): 2, ("Final", "Spain"): 0, ("Final", "null"): 0,
        ("Group A", "Brazil"): 0, ("Group A", "Spain"): 1, ("Group A", "null"): 1,
    }


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, 1)], "id long, g int")
    got = [(r["rank"], r.id) for r in top_k(df, [F.desc("g"), F.asc("id")], 3).collect()]
    assert got == [(1, 2), (2, 3), (3, 1)]


def test_quantiles_are_data_values(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 101)], "g int")
    got = {r.p: r.value for r in approx_quantiles(df, "g", [0.25, 0.5, 0.9]).collect()}
    assert got == {0.25: 25, 0.5: 50, 0.9: 90}


HEADER = "Year,Country,Winner"
NAMES = ["year", "host", "winner"]
# Made-up export lines: a repeated header, short and long rows, quotes, empties.
LINES = [HEADER, "1930,Uruguay,Uruguay", "1934,Italy", HEADER, "1938,France,Italy,extra",
         '1950,"Brazil, Rio",Uruguay', "", "1954,,Germany", " 1958,Sweden,Brazil"]


def lines_df(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")


def _python_csv(line, width):
    fields = next(csv.reader([line]))
    fields = [f if f != "" else None for f in fields]
    return tuple((fields + [None] * width)[:width]), len(fields)


def _lenient_reference(text):
    """Plain-Python statement of the lenient rule."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def test_strict_load_keeps_the_earlier_table_when_a_value_is_bad(spark, tmp_path):
    from meridian.plans.tournaments import EXPORT_HEADER, tournament_strict_load

    good = ["1930,A,A,B,C,D, 70 ,13,18,1.0", "1934,A,A,B,C,D,NULL,16,+17,1.0", f"1938,A,A,B,C,D,-0,16,{10**30},1.0"]
    for name, lines in {"good": good, "bad": [*good, "1938,A,A,B,C,D,22.0,16", ""]}.items():
        rows = spark.createDataFrame(list(enumerate([EXPORT_HEADER, *lines])), "line_id long, line string")
        rows.write.parquet(f"{tmp_path}/{name}/tournament_lines.parquet")
    assert tournament_strict_load(spark, f"{tmp_path}/good", f"{tmp_path}/out").collect() == []
    stopped_by = {tuple(row) for row in tournament_strict_load(spark, f"{tmp_path}/bad", f"{tmp_path}/out").collect()}
    assert stopped_by == {
        (4, "goals_scored", "22.0"), (4, "matches_played", None), (5, "goals_scored", None), (5, "matches_played", None),
    }
    table = spark.read.parquet(f"{tmp_path}/out/table")
    assert {(row.goals_scored, row.matches_played) for row in table.collect()} == {(70, 18), (None, 17), (0, 10**30)}
