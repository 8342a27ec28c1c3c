"""Tournament jobs over ``tournaments`` and the raw export ``tournament_lines``.

Text comparisons are exact (case-sensitive, untrimmed). Numbers stored as
text go through the lenient integer rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.numbers import lenient_int
from meridian.functions.text import split_keep_empty, token
from meridian.operators.tables import top_k
from meridian.session import fresh_dir, table_path
from meridian.sources.csv import csv_from_lines, csv_from_lines_drop_malformed
from meridian.sources.lines import field_counts, lines_to_table, strip_header
from meridian.sources.sinks import read_table, write_table

# Header line of the raw tournament export.
EXPORT_HEADER = (
    "Year,Country,Winner,Runners-Up,Third,Fourth,GoalsScored,QualifiedTeams,MatchesPlayed,Attendance"
)
# Our names for the export's ten fields, in file order.
EXPORT_COLUMNS = (
    "year", "host", "winner", "runners_up", "third", "fourth",
    "goals_scored", "qualified_teams", "matches_played", "attendance",
)
# Wide enough for any count of the export.
COUNT_TYPE = "decimal(38,0)"
# The two year lists of the finalists reports.
FINALIST_YEARS = ("1930", "1950", "1966", "1974", "1978")
FINALIST_YEARS_SQL_FORM = ("1930", "1950", "1970", "1990", "2010")


def tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "tournaments"))


def tournament_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "tournament_lines"))


def top_scoring_hosts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(rank, tournament_id, host, goals_scored)``: the ``k`` highest-scoring editions.

    Rows without a usable goal count are skipped; ties go to the lower id.
    """
    t = tournaments(spark, tables_dir).select(
        "tournament_id", "host", lenient_int("goals_scored").alias("goals_scored")
    )
    t = t.where(F.col("goals_scored").isNotNull())
    return top_k(t, [F.desc("goals_scored"), F.asc("tournament_id")], k)


def tournaments_over_22_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(tournament_id, year, host, matches_played)`` where more than 22 matches were played."""
    t = tournaments(spark, tables_dir).select(
        "tournament_id", "year", "host", lenient_int("matches_played").alias("matches_played")
    )
    return t.where(F.col("matches_played") > 22)


def tournaments_of_2010(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tournament rows whose year text is ``2010``."""
    return tournaments(spark, tables_dir).where(F.col("year") == "2010")


def host_not_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(tournament_id, year, host, winner)`` where the host did not win; NULLs drop the row."""
    t = tournaments(spark, tables_dir)
    return t.where(F.col("host") != F.col("winner")).select("tournament_id", "year", "host", "winner")


def finalists_for_years(spark: SparkSession, tables_dir: str, years=FINALIST_YEARS) -> DataFrame:
    """``(tournament_id, year, winner, runners_up)`` for the given year texts."""
    t = tournaments(spark, tables_dir)
    return t.where(F.col("year").isin(*years)).select("tournament_id", "year", "winner", "runners_up")


def finalists_for_years_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finalists report in SQL form, over its own list of years."""
    years = ", ".join(f"'{y}'" for y in FINALIST_YEARS_SQL_FORM)
    return spark.sql(
        "SELECT tournament_id, year, winner, runners_up FROM {t} " f"WHERE year IN ({years})",
        t=tournaments(spark, tables_dir),
    )


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines other than the header line, wherever it repeats."""
    return strip_header(tournament_lines(spark, tables_dir), EXPORT_HEADER)


def tournament_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_fields, lines)``: distinct comma counts of the export, headers removed."""
    return field_counts(export_rows(spark, tables_dir))


def tournament_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(line_id, line, n_fields)``: non-header lines without exactly ten fields.

    Written to ``<out>/quarantine``.
    """
    out = out_dir or fresh_dir(spark, "tournament_line_rejects")
    _, rejects = lines_to_table(export_rows(spark, tables_dir), EXPORT_COLUMNS, keep=["line_id"])
    write_table(rejects, f"{out}/quarantine")
    return read_table(spark, f"{out}/quarantine")


def tournament_table_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, view: str | None = "tournament_export"
) -> DataFrame:
    """Typed tournament table from the raw export.

    Header lines are removed, lines without exactly ten comma-separated
    fields go to ``<out>/quarantine``, ``goals_scored`` becomes a lenient
    integer and the rest stays text. The table is written to ``<out>/table``
    and registered as the temporary view ``view`` for SQL queries.
    """
    out = out_dir or fresh_dir(spark, "tournament_table_load")
    rows, rejects = lines_to_table(export_rows(spark, tables_dir), EXPORT_COLUMNS, keep=["line_id"])
    write_table(rejects, f"{out}/quarantine")
    write_table(rows.withColumn("goals_scored", lenient_int("goals_scored")), f"{out}/table")
    table = read_table(spark, f"{out}/table")
    if view:
        table.createOrReplaceTempView(view)
    return table


def tournament_strict_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(line_id, field, value)``: the goal and match counts that are no integers and stop the load.

    Only if there are none is the export written to ``<out>/table``, with both counts as
    decimals without a fraction; otherwise an earlier table stays as it is. The text ``NULL``
    is a missing goal count. A number of more than 38 digits, which no column can hold,
    stops the load too.
    """
    out = out_dir or fresh_dir(spark, "tournament_strict_load")
    fields = split_keep_empty("line", ",")
    rows = export_rows(spark, tables_dir).select(
        "line_id", *(token(fields, i).alias(name) for i, name in enumerate(EXPORT_COLUMNS))
    )
    counts = ("goals_scored", "matches_played")

    def unless_good(name: str):
        value = F.col(name)
        good = value.rlike(r"^\s*[+-]?[0-9]+\s*$") & value.try_cast(COUNT_TYPE).isNotNull()
        if name == "goals_scored":
            good = good | (value == "NULL")
        return F.when(~F.coalesce(good, F.lit(False)), F.struct(F.lit(name).alias("field"), value.alias("value")))

    found = rows.select("line_id", F.explode(F.array(*map(unless_good, counts))).alias("bad"))
    write_table(found.where("bad is not null").select("line_id", "bad.*"), f"{out}/stopped_by")
    stopped_by = read_table(spark, f"{out}/stopped_by")
    if stopped_by.isEmpty():
        write_table(rows.withColumns({name: F.col(name).try_cast(COUNT_TYPE) for name in counts}), f"{out}/table")
    return stopped_by


def tournament_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated matches, goals and attendance of each tournament beside the totals of its match records.

    One row per tournament in either table: ``(tournament_id, stated_matches, found_matches,
    stated_goals, found_goals, stated_attendance, found_attendance)``. Stated values are
    NULL where the tournament is missing or the text is no number. Match rows with the same
    ``match_id`` are one match; its unreadable values add nothing.
    """

    def people(text: str) -> Column:
        return lenient_int(F.replace(F.col(text), F.lit("."), F.lit("")), "long")

    stated = tournaments(spark, tables_dir).select(
        "tournament_id",
        lenient_int("matches_played", "long").alias("stated_matches"),
        lenient_int("goals_scored", "long").alias("stated_goals"),
        people("attendance").alias("stated_attendance"),
    )
    records = spark.read.parquet(table_path(tables_dir, "matches")).select(
        "tournament_id",
        "match_id",
        *(F.coalesce(lenient_int(side, "long"), F.lit(0)).alias(side) for side in ("home_goals", "away_goals")),
        people("attendance").alias("attendance"),
    )
    found = records.dropDuplicates(["match_id"]).groupBy("tournament_id").agg(
        F.count("*").alias("found_matches"),
        F.sum(F.col("home_goals") + F.col("away_goals")).alias("found_goals"),
        F.sum("attendance").alias("found_attendance"),
    )
    columns = [f"{kind}_{what}" for what in ("matches", "goals", "attendance") for kind in ("stated", "found")]
    return stated.join(found, "tournament_id", "full").na.fill(0, columns[1::2]).select("tournament_id", *columns)


def _later_nonempty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after the first one (the header), empty lines skipped."""
    lines = tournament_lines(spark, tables_dir)
    return spark.sql(
        "SELECT line FROM {l} WHERE line <> '' AND line_id > (SELECT min(line_id) FROM {l})",
        l=lines,
    )


def tournament_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export read as CSV with a header: short rows padded, long rows cut."""
    return csv_from_lines(_later_nonempty_lines(spark, tables_dir), EXPORT_COLUMNS)


def tournament_csv_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export read as CSV with a header, rows without exactly ten fields dropped."""
    return csv_from_lines_drop_malformed(_later_nonempty_lines(spark, tables_dir), EXPORT_COLUMNS)


# DuckDB statements computing the same results; the tests compare with them.
TOURNAMENT_STRICT_LOAD_SQL = f"""
WITH r AS (SELECT line_id, string_split(line, ',') AS f FROM tournament_lines WHERE line <> '{EXPORT_HEADER}'),
v AS (SELECT line_id, 'goals_scored' AS field, f[7] AS value FROM r
      UNION ALL SELECT line_id, 'matches_played', f[9] FROM r)
SELECT * FROM v WHERE value IS NULL OR NOT (
  regexp_full_match(value, '\\s*[+-]?[0-9]+\\s*') OR (field = 'goals_scored' AND value = 'NULL'))
"""

_LI = (
    "CASE WHEN regexp_matches({c}, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$') "
    "THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?\\d+)', 1) AS INTEGER) END"
)

_LONG = _LI.replace("INTEGER", "BIGINT")

TOURNAMENT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT tournament_id, {_LONG.format(c='matches_played')} AS stated_matches, {_LONG.format(c='goals_scored')} AS stated_goals,
                  {_LONG.format(c="replace(attendance, '.', '')")} AS stated_attendance FROM tournaments),
m AS (SELECT DISTINCT match_id, tournament_id, home_goals, away_goals, attendance FROM matches),
f AS (SELECT tournament_id, count(*) AS n, sum(coalesce({_LONG.format(c='home_goals')}, 0) + coalesce({_LONG.format(c='away_goals')}, 0)) AS goals,
             sum({_LONG.format(c="replace(attendance, '.', '')")}) AS people FROM m GROUP BY tournament_id)
SELECT tournament_id, stated_matches, coalesce(n, 0) AS found_matches, stated_goals, CAST(coalesce(goals, 0) AS BIGINT) AS found_goals,
       stated_attendance, CAST(coalesce(people, 0) AS BIGINT) AS found_attendance
FROM s FULL JOIN f USING (tournament_id)
"""

TOP_SCORING_HOSTS_SQL = f"""
WITH t AS (SELECT tournament_id, host, {_LI.format(c='goals_scored')} AS goals_scored FROM tournaments)
SELECT CAST(row_number() OVER (ORDER BY goals_scored DESC, tournament_id) AS INTEGER) AS rank,
       tournament_id, host, goals_scored
FROM t WHERE goals_scored IS NOT NULL ORDER BY goals_scored DESC, tournament_id LIMIT 10
"""
TOURNAMENTS_OVER_22_MATCHES_SQL = f"""
SELECT tournament_id, year, host, m AS matches_played FROM (
  SELECT *, {_LI.format(c='matches_played')} AS m FROM tournaments) WHERE m > 22
"""
TOURNAMENTS_OF_2010_SQL = "SELECT * FROM tournaments WHERE year = '2010'"
HOST_NOT_WINNER_SQL = "SELECT tournament_id, year, host, winner FROM tournaments WHERE host <> winner"
FINALISTS_FOR_YEARS_SQL = (
    "SELECT tournament_id, year, winner, runners_up FROM tournaments "
    "WHERE year IN ('1930', '1950', '1966', '1974', '1978')"
)
FINALISTS_FOR_YEARS_SQL_SQL = (
    "SELECT tournament_id, year, winner, runners_up FROM tournaments "
    "WHERE year IN ('1930', '1950', '1970', '1990', '2010')"
)
_EXPORT_SQL = f"""
WITH x AS (SELECT line_id, line, string_split(line, ',') AS f FROM tournament_lines
           WHERE line <> '{EXPORT_HEADER}')
"""
TOURNAMENT_FIELD_COUNTS_SQL = _EXPORT_SQL + "SELECT CAST(len(f) AS INTEGER) AS n_fields, count(*) AS lines FROM x GROUP BY 1"
TOURNAMENT_LINE_REJECTS_SQL = _EXPORT_SQL + "SELECT line_id, line, CAST(len(f) AS INTEGER) AS n_fields FROM x WHERE len(f) <> 10"
TOURNAMENT_TABLE_LOAD_SQL = _EXPORT_SQL + f"""
SELECT line_id, f[1] AS year, f[2] AS host, f[3] AS winner, f[4] AS runners_up, f[5] AS third,
       f[6] AS fourth, {_LI.format(c='f[7]')} AS goals_scored, f[8] AS qualified_teams,
       f[9] AS matches_played, f[10] AS attendance
FROM x WHERE len(f) = 10
"""
