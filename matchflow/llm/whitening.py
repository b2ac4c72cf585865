"""Whitening embeddings: centred vectors turned onto their main axes and scaled to equal variance.

Rows lie in the blocks of a distributed matrix. Its product with its own transpose gives the scatter of all
dimensions, small enough for one machine to decompose; a second product projects every row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import stored
from matchflow.sources.tables import read_table

#: Entries are rounded down to this fraction of one.
STEPS = 256
COMPONENTS = 4
ROWS_PER_BLOCK = 1024
#: Axes with less than this share of the greatest variance have none but rounding errors.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What a fit leaves: the number of vectors, sums per dimension, variances and axes (as columns) in falling order."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray

    def scaled_axes(self, components: int) -> np.ndarray:
        """The matrix that whitens centred rows; an axis without variance gives zeros."""
        variances = self.variances[:components]
        real = variances > NO_VARIANCE * max(self.variances[0], np.finfo(float).tiny)
        return np.where(real, self.axes[:, :components] / np.sqrt(np.where(real, variances, 1.0)), 0.0)


def steps_of(vector: Column) -> Column:
    """Entries as whole numbers of steps; null for a vector that is missing or has missing or non-finite entries."""
    finite = lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS)))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """`rows` stored with `slot`, a number that stays with each row."""
    return stored(rows.withColumn("slot", F.monotonically_increasing_id()), name)


def row_blocks(rows: DataFrame, sums: list[int], n: int) -> tuple[BlockMatrix, DataFrame]:
    """Rows of steps `x` as a matrix of centred rows, and the rows with their matrix row `index`.

    A slot tells the partition that wrote a row and its place there. Blocks take turns over the partitions, so the
    matrix has few empty rows, and these are zero.
    """
    partition, place = F.shiftright("slot", 33), F.col("slot").bitwiseAND((1 << 33) - 1)
    partitions = (rows.agg(F.max(partition)).first()[0] or 0) + 1
    index = (F.expr(f"(slot & {(1 << 33) - 1}) div {ROWS_PER_BLOCK}") * partitions + partition) * ROWS_PER_BLOCK + place % ROWS_PER_BLOCK
    placed = rows.withColumn("index", index)
    means = F.array(*[F.lit(total / n) for total in sums])
    centred = placed.select("index", array_to_vector(F.zip_with("x", means, lambda x, mean: x - mean)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), numCols=len(sums))
    return matrix.toBlockMatrix(ROWS_PER_BLOCK, len(sums)), placed


def self_product(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose times the matrix. The sum over all rows is split over `splits` tasks, for which the
    Python class has no argument."""
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def keep(matrix: BlockMatrix) -> BlockMatrix:
    """`matrix` with its blocks kept on the executors' disks until `release`. A product reads its factors several
    times, and would put the blocks together from single rows each time."""
    return matrix.persist(StorageLevel.DISK_ONLY)


def release(matrix: BlockMatrix) -> None:
    """Drop the kept blocks, for which the Python class has no method."""
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)


def fit(distinct: DataFrame) -> tuple[Whitening, BlockMatrix] | None:
    """Whitening of the stored distinct step vectors `x`, and their matrix, which is kept; None if there are none."""
    totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(
        F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(19,0)")).alias("total")).orderBy("pos").collect()
    if not totals:
        return None
    n, sums = totals[0].n, [int(row.total) for row in totals]
    matrix = keep(row_blocks(distinct, sums, n)[0])
    variances, axes = np.linalg.eigh(self_product(matrix, _splits(distinct)) / n)
    return Whitening(n, sums, np.maximum(variances[::-1], 0.0), axes[:, ::-1]), matrix


def _splits(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _whole(matrix: np.ndarray, spark: SparkSession) -> BlockMatrix:
    rows, cols = matrix.shape
    block = ((0, 0), Matrices.dense(rows, cols, matrix.ravel(order="F").tolist()))
    return BlockMatrix(spark.sparkContext.parallelize([block], 1), rows, cols)


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on its first `components` main axes, scaled to variance 1.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those whose length isn't the
    most frequent one (of equally frequent lengths, the greatest). The fit takes each distinct vector of steps once, so copies
    don't weigh on the axes. Repeated rows and keys each keep their rows. Columns: the key, component (from 1), n (distinct
    vectors), deviation (squared distance from the mean, times n squared; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (greatest distance of the whitened vectors' covariance
    from the identity). Axes without variance give 0. A table without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    usable = vectors.select(F.col(key).alias("key"), steps_of(F.col(vector)).alias("x")).where(F.size("x") > 0)
    rows = numbered(usable, "vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length[0])
    fitted, matrix = fit(numbered(rows.groupBy("x").agg(F.lit(1).alias("one")), "distinct-vectors"))
    scaled = _whole(fitted.scaled_axes(components), spark)
    real = np.flatnonzero(np.abs(np.asarray(fitted.scaled_axes(components))).sum(axis=0) > 0)
    turned = keep(matrix.multiply(scaled))
    covariance = self_product(turned, _splits(rows))[np.ix_(real, real)] / fitted.n
    release(turned)
    release(matrix)
    error = float(np.abs(covariance - np.eye(len(real))).max(initial=0.0))
    every, placed = row_blocks(rows, fitted.sums, fitted.n)
    projected = every.multiply(scaled).toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    total = float(fitted.variances.sum())
    shares = F.array(*[F.lit(float(v) / total if total else 0.0) for v in fitted.variances[:components]])
    sums = F.array(*[F.lit(s if abs(s) < 1 << 63 else None).cast("bigint") for s in fitted.sums])
    offsets = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(fitted.n).cast("bigint"), x), s))
    deviation = F.aggregate(offsets, F.lit(0).cast("bigint"), lambda found, d: F.try_add(found, F.try_multiply(d, d)))
    found = spark.createDataFrame(projected, "index bigint, axes array<double>")
    return placed.select("key", "index", deviation.alias("deviation")).join(found, "index").select(
        F.col("key").alias(key), F.posexplode("axes").alias("at", "whitened"), "deviation").select(
        key, (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on the main axes of the distinct ones."""
    return whitened(read_table(spark, tables, "embeddings"))
