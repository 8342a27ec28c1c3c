"""Edge lists stored as text lines ``SRC DST [ignored...]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import split_keep_empty


def parse_edge_lines(
    lines: DataFrame,
    line_col: str = "line",
    id_col: str | None = "line_id",
    sep: str = " ",
    on_error: str = "drop",
) -> tuple[DataFrame, DataFrame]:
    """Split edge lines into ``(edges, rejects)``.

    Each line is split on every single ``sep`` with empty tokens kept; token 0
    is ``src``, token 1 is ``dst`` and later tokens are ignored. Ids stay
    case-sensitive, untrimmed strings, so ``07`` and ``7`` differ. Lines with
    fewer than two tokens (empty lines, one id, tab-separated ids) are the
    rejects, returned with their raw text. With ``on_error="fail"`` such a
    line fails the job instead.
    """
    keep = [id_col] if id_col else []
    toks = lines.select(*keep, line_col, split_keep_empty(line_col, sep).alias("_t"))
    if on_error == "fail":
        short = F.concat(F.lit("edge line with fewer than two ids: "), F.col(line_col))
        toks = toks.withColumn("_t", F.when(F.size("_t") < 2, F.raise_error(short)).otherwise(F.col("_t")))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    edges = toks.where(F.size("_t") >= 2).select(
        *keep, F.get("_t", 0).alias("src"), F.get("_t", 1).alias("dst")
    )
    rejects = toks.where(F.size("_t") < 2).select(*keep, line_col)
    return edges, rejects
