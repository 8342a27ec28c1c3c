"""Attack and defence values of teams, fitted to the goals of their matches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import stored


def team_strengths(matches: DataFrame, rounds: int = 100, tolerance: float = 1e-8) -> DataFrame:
    """``(team, attack, defence, home_factor)`` that make the goals of all matches most probable.

    ``matches`` has ``home_team``, ``away_team``, ``home_goals`` and ``away_goals``. A side's
    goals follow a Poisson distribution around its attack times the other side's defence value,
    and times one factor for all home sides. Each round sets the attack and the defence values to
    the best ones for the others. The home factor, to which both react, moves by secant steps.
    It ends when nothing moves by more than ``tolerance`` of itself, or after ``rounds``.

    Matches are combined for each pair of teams first, so a busy team costs one row per rival.
    """
    goals = F.col("goals")
    home = matches.selectExpr("home_team team", "away_team rival", "home_goals goals", "1 home", "0 away")
    away = matches.selectExpr("away_team team", "home_team rival", "away_goals goals", "0 home", "1 away")
    sums = {"goals": goals, "home_goals": goals * F.col("home"), "home": F.col("home"), "away": F.col("away")}
    pairs = home.union(away).groupBy("team", "rival").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    pairs = stored(pairs, "team-pairs")

    def fitted(side: str, other: str, values: DataFrame, factor: float) -> DataFrame:
        """Goals of each team on one ``side``, over those that a value of one would lead to."""
        met = pairs.join(values.select(F.col("team").alias(other), "value"), other)
        sums = met.groupBy(F.col(side).alias("team")).agg(
            F.sum("goals").cast("double").alias("goals"),
            F.sum(F.col("home") * F.col("value")).alias("home"),
            F.sum(F.col("away") * F.col("value")).alias("away"),
        )
        value = F.try_divide("goals", factor * F.col("home") + F.col("away"))
        return stored(sums.select("team", "home", F.coalesce(value, F.lit(0.0)).alias("value")), "team-values")

    home_goals = pairs.agg(F.sum("home_goals")).first()[0]
    defence, factor = pairs.select(F.col("rival").alias("team"), F.lit(1.0).alias("value")).distinct(), 1.0
    gap = step = 0.0
    for _ in range(rounds):
        attack = fitted("team", "rival", defence, factor)
        expected = attack.agg(F.sum(F.col("value") * F.col("home"))).first()[0]
        if expected and home_goals and factor:
            last, gap = gap, math.log(home_goals / (factor * expected))
            # How much further than the gap the factor must move, as the values give way to it.
            stretch = step / (last - gap) if step and last != gap else 1.0
            step = min(max(stretch, 1.0), 10.0) * gap
            factor *= math.exp(step)
        else:
            factor = 0.0
        before, defence = defence.select("team", F.col("value").alias("before")), fitted("rival", "team", attack, factor)
        moved = F.max(F.abs(F.col("value") - F.col("before")) - tolerance * F.col("before"))
        if (defence.join(before, "team").agg(moved).first()[0] or 0) <= 0 and abs(gap) <= tolerance:
            break
    values = attack.select("team", F.col("value").alias("attack")).join(defence.select("team", F.col("value").alias("defence")), "team")
    return values.withColumn("home_factor", F.lit(factor))


def expected_goals(matches: DataFrame, strengths: DataFrame) -> DataFrame:
    """``matches`` with ``expected_home`` and ``expected_away`` by the values of :func:`team_strengths`."""
    host = strengths.selectExpr("team home_team", "attack * home_factor host_attack", "defence host_defence")
    guest = strengths.selectExpr("team away_team", "attack guest_attack", "defence guest_defence")
    return matches.join(host, "home_team").join(guest, "away_team").select(
        *matches.columns,
        (F.col("host_attack") * F.col("guest_defence")).alias("expected_home"),
        (F.col("guest_attack") * F.col("host_defence")).alias("expected_away"),
    )
