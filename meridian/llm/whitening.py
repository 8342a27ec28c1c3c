"""Whitening of embeddings: uncorrelated components of variance one, from exact statistics.

Vectors are rounded to whole numbers, so that their scatter matrix is exact, whatever
order the rows are added in. Its characteristic polynomial is exact too (see
``polynomial``), and gives the principal components to full double precision, also where
eigenvalues lie close together. The tasks of a small job each take some of the primes,
and then some of the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import polynomial
from meridian.llm.vectors import as_matrix, usable
from meridian.session import fresh_dir, table_path

COMPONENTS = 32
SCALE = 64
SHIFT = 1_000_000
PRIMES_PER_TASK = 8


def _sums(rows: DataFrame, matrices: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of a small matrix for each, added up in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = matrices(batch)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([Decimal(int(x)) for x in total.flat] if whole else total.ravel(), pa.decimal128(38, 0) if whole else pa.float64())
            row, column = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), values], ["row", "column", "value"])

    whole = kind.startswith("decimal")
    found = rows.mapInArrow(run, f"row long, column long, value {kind}").groupBy("row", "column").agg(F.sum("value").alias("value"))
    entries = found.collect()
    shape = [max((entry[side] for entry in entries), default=-1) + 1 for side in ("row", "column")]
    out = np.zeros(shape, object if whole else np.float64)
    for entry in entries:
        out[entry["row"], entry["column"]] = int(entry["value"]) if whole else entry["value"]
    return out


def products(values: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of int64 rows, as Python integers."""
    largest = int(np.abs(values).max(initial=1))
    rows = 2**53 // max(largest, 1) ** 2
    if not rows:
        values = values.astype(object)
        return values.T @ values
    total = np.zeros((values.shape[1],) * 2, object)
    for start in range(0, len(values), rows):
        part = values[start : start + rows].astype(np.float64)  # Exact: no sum reaches 2**53.
        total = total + (part.T @ part).astype(np.int64).astype(object)
    return total


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients of det(x - matrix), from the constant on; each task takes some primes."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number in frame["id"]:
                yield pd.DataFrame({"prime": [primes[number]], "values": [polynomial.polynomial_modulo(matrix, primes[number])]})

    primes = polynomial.primes(polynomial.primes_needed(matrix))
    numbers = spark.range(0, len(primes), 1, -(-len(primes) // PRIMES_PER_TASK))
    found = numbers.mapInPandas(run, "prime long, values array<long>").collect()
    return polynomial.joined({row["prime"]: np.array(row["values"]) for row in found})


def principal_components(spark: SparkSession, scatter: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above 0, and their unit vectors as rows; each task takes some of them."""
    coefficients = characteristic_polynomial(spark, scatter)
    zeros = next(power for power, value in enumerate(coefficients) if value)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number in frame["id"]:
                root, above = polynomial.root(coefficients, int(number))
                (vector,) = islice(polynomial.null_vectors(scatter, root), int(number) - above - 1, int(number) - above)
                yield pd.DataFrame({"number": [number], "value": [root / 2**polynomial.FRACTION], "vector": [vector * np.sign(vector[np.abs(vector).argmax()])]})

    count = min(count, len(scatter) - zeros)
    numbers = spark.range(1, count + 1, 1, count)
    found = sorted(numbers.mapInPandas(run, "number long, value double, vector array<double>").collect())
    return np.array([row["value"] for row in found]), np.array([row["vector"] for row in found]).reshape(len(found), len(scatter))


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the principal components of all vectors, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read. Rows are left
    out if their vector is null or empty, or an entry is null, not finite, or too large for
    64 bits; so are vectors that don't have the most frequent (then smallest) number of
    dimensions. Entries are rounded down to multiples of 1/64. Repeated rows count and are
    returned each time. Directions without variance give no component, so a table of equal
    vectors, or an empty one, gives no rows.

    One row per vector and component, numbered from 1 by falling variance: vec_id, component,
    n (vectors), deviation (exact: n squared times the squared distance from the mean, in
    rounded units), whitened, explained (the component's share of the variance),
    identity_error (largest entry of the whitened vectors' covariance minus the identity).
    """
    work = fresh_dir(spark, "whitening")
    values = F.col("embedding").cast("array<double>")
    rows = vectors.where(usable(values, 2.0**53)).select("vec_id", F.transform(values, lambda x: F.floor(x * SCALE) + SHIFT).alias("x"))
    rows.write.parquet(f"{work}/whole")
    rows = spark.read.parquet(f"{work}/whole")
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (sizes["size"] if sizes else 0))
    n = sizes["count"] if sizes else 0
    # The rounded mean is taken off before multiplying; what it leaves of the mean is exact too.
    sums = _sums(rows.select("x"), lambda batch: as_matrix(batch.column(0)).astype(object).sum(axis=0)[None], "decimal(38,0)")
    centre = np.array([(2 * int(total) + n) // (2 * n) for total in sums.ravel()], np.int64)
    rest = np.array([int(total) - n * int(middle) for total, middle in zip(sums.ravel(), centre)], np.int64)
    scatter = _sums(rows.select("x"), lambda batch: products(as_matrix(batch.column(0)) - centre), "decimal(38,0)")
    scatter = n * scatter - np.outer(rest.astype(object), rest.astype(object))
    if not scatter.any():
        variances, directions = np.zeros(0), np.zeros((0, len(centre)))
    else:
        variances, directions = principal_components(spark, scatter, components)
    # The scatter is n squared times the covariance.
    scaled = directions.T * (n / np.sqrt(variances))
    rest_square = sum(int(x) ** 2 for x in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = as_matrix(batch.column(1)) - centre
                whitened = (near - rest / n) @ scaled
                squares, crossed = ((near.astype(object) * other).sum(axis=1) for other in (near, rest))
                deviations = [Decimal(int(n * n * a - 2 * n * b + rest_square)) for a, b in zip(squares, crossed)]
                lists = pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, max(whitened.shape[1], 1), dtype=np.int32), whitened.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviations, pa.decimal128(38, 0)), lists], ["vec_id", "deviation", "whitened"])

    if len(variances):
        rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema).write.parquet(f"{work}/whitened")
        whitened = spark.read.parquet(f"{work}/whitened")
        both = lambda batch: np.concatenate([as_matrix(batch.column(0)).sum(axis=0)[None], as_matrix(batch.column(0)).T @ as_matrix(batch.column(0))]) / n
        means = _sums(whitened.select("whitened"), both, "double")
        error = float(np.abs(means[1:] - np.outer(means[0], means[0]) - np.eye(len(variances))).max())
        shares = (variances / float(np.trace(scatter))).tolist()
    else:
        whitened, error, shares = spark.createDataFrame([], schema), 0.0, [0.0]
    long = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` on their first 32 whitened components; deviations beyond 64 bits are null."""
    found = whiten(spark, spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
