"""Whitening of embeddings along their strongest principal components.

Spark adds up an exact integer covariance.  Its largest eigenvalues are
found interval by interval: a contour integral of shifted solves around an
interval projects a random block onto the eigenvectors inside, Rayleigh-Ritz
extracts them, and the inertia of the shifted matrix says how many there
must be, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus

SCALE, OFFSET = 64, 1_000_000
LARGEST = 1 << 24  # entries beyond this are no embedding's and count as not finite


def _grid(vectors: pa.ListArray, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and integer entries of the usable vectors of ``dimension`` entries."""
    at = np.flatnonzero(pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False) == dimension)
    values = vectors.take(pa.array(at)).flatten().cast("float64").fill_null(np.nan)
    values = values.to_numpy(zero_copy_only=False).reshape(len(at), dimension)
    usable = (np.abs(values) < LARGEST).all(axis=1)  # false for NaN
    return at[usable], np.floor(SCALE * values[usable]).astype(np.int64) + OFFSET


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of usable vectors and their sum per dimension.

    Vectors of the most frequent length are usable; the longer wins a tie.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for dimension in pc.unique(pc.list_value_length(batch["vector"]).drop_null()).to_pylist():
                _, x = _grid(batch["vector"], dimension)
                if dimension and len(x):
                    total = held.setdefault(dimension, [0, 0])
                    total[0] += len(x)
                    total[1] = total[1] + x.sum(axis=0)
        yield pa.record_batch({"dimension": pa.array(held, pa.int64()),
                               "n": pa.array([n for n, _ in held.values()], pa.int64()),
                               "sums": pa.array([s for _, s in held.values()], pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(add, "dimension long, n long, sums array<long>")
    rows = (parts.select("dimension", "n", F.posexplode("sums").alias("place", "part")).groupBy("dimension", "place")
            .agg(F.sum("n").alias("n"), F.sum("part").alias("sum")))
    largest = rows.groupBy("dimension").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("dimension")).first()
    if largest is None:
        return 0, np.zeros(0, np.int64)
    found = rows.where(F.col("dimension") == largest["dimension"]).orderBy("place").collect()
    return largest["n"], np.array([row["sum"] for row in found], np.int64)


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance with divisor ``n``, rounded once from exact integers."""
    centre, size = np.round(sums / n).astype(np.int64), len(sums)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for batch in batches:
            z = _grid(batch["vector"], size)[1] - centre
            small = (np.abs(z) < 1 << 20).all(axis=1)
            plain, large = z[small].astype(np.float64), z[~small].astype(object)
            for start in range(0, len(plain), 8192):  # such sums stay below 2**53
                block = plain[start:start + 8192]
                total += (block.T @ block).astype(np.int64)
            if len(large):
                total += large.T @ large
        yield pa.record_batch({"products": pa.array([[Decimal(int(v)) for v in total[upper]]],
                                                    pa.list_(pa.decimal128(38, 0)))})

    found = (vectors.mapInArrow(multiply, "products array<decimal(38,0)>")
             .select(F.posexplode("products").alias("place", "part"))
             .groupBy("place").agg(F.sum("part").alias("sum")).collect())
    products = np.zeros((size, size), object)
    for place, total in found:
        i, j = upper[0][place], upper[1][place]
        products[i, j] = products[j, i] = int(total)
    rest = (sums - n * centre).astype(object)
    return ((n * products - np.outer(rest, rest)) / (n * n)).astype(np.float64)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix over ``shift``, from the signs of its pivots.

    A pivot is one diagonal entry, or a pair of rows where an entry beside
    the diagonal outweighs both; a pair has one eigenvalue of either sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        column = np.abs(rest[1:, 0])
        pivot = [0]
        if len(column) and abs(rest[0, 0]) < 0.64 * column.max():
            other = int(column.argmax()) + 1
            beside = np.delete(np.abs(rest[:, other]), other).max()
            if abs(rest[0, 0]) * beside < 0.64 * column.max() ** 2:
                pivot = [other] if abs(rest[other, other]) >= 0.64 * beside else [0, other]
        above += 1 if len(pivot) == 2 else int(rest[pivot[0], pivot[0]] > 0)
        kept = np.delete(np.arange(len(rest)), pivot)
        side, corner = rest[np.ix_(kept, pivot)], rest[np.ix_(pivot, pivot)]
        rest = rest[np.ix_(kept, kept)]
        if side.any():
            rest = rest - side @ np.linalg.solve(corner, side.T)
    return above


def _ritz(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``matrix`` within the space of the block's columns."""
    basis = np.linalg.qr(block)[0]
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ turns


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, expected: int,
                         points: int = 8, rounds: int = 12) -> np.ndarray:
    """The ``expected`` eigenvectors with eigenvalues from ``low`` to ``high``.

    The block starts with room for half as many again and doubles when the
    pairs found are too few or have not settled.
    """
    nodes, weights = np.polynomial.legendre.leggauss(points)
    middle, radius, size = (low + high) / 2, (high - low) / 2, len(matrix)
    turns = radius * np.exp(0.5j * np.pi * (nodes + 1))
    width, exact = expected + expected // 2 + 2, 1e-14 * size * np.abs(matrix).max()
    while True:
        width = min(width, size)
        block = np.random.default_rng(width).standard_normal((size, width))
        for _ in range(rounds):
            block = sum(0.5 * w * (t * np.linalg.solve((middle + t) * np.eye(size) - matrix, block)).real
                        for w, t in zip(weights, turns))
            values, block = _ritz(matrix, block)
            inside = (values > low) & (values <= high)
            errors = np.linalg.norm(matrix @ block - block * values, axis=0)[inside]
            if inside.sum() == expected and (errors <= exact).all():
                return block[:, inside]
        if width == size:  # the whole space: its pairs are those of the matrix
            return block[:, np.argsort(np.abs(values - middle))[:expected]]
        width *= 2


def principal_components(covariance: np.ndarray, count: int, together: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and their unit eigenvectors.

    Directions without variance (below 1e-12 of the largest) are left out.
    """
    top = float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    if not top:
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = covariance / top

    def cut(low: float, high: float) -> float | None:
        """A point between the two with no eigenvalue close to it."""
        margin = 0.01 * (high - low)
        for part in (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9):
            point = low + part * (high - low)
            if eigenvalues_above(matrix, point - margin) == eigenvalues_above(matrix, point + margin):
                return point
        return None

    waiting, found, missing = [(1e-12, 1.0 + 1e-9)], [], count
    while waiting and missing > 0:
        low, high = waiting.pop()
        inside = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
        middle = cut(low, high) if inside > together else None
        if middle is not None:
            waiting += [(low, middle), (middle, high)]
        elif inside:
            found.append(eigenvectors_between(matrix, low, high, inside))
            missing -= inside
    if not found:
        return np.zeros(0), np.zeros((len(covariance), 0))
    values, vectors = _ritz(matrix, np.concatenate(found, axis=1))
    order = np.argsort(-values)[:count]
    return values[order] * top, vectors[:, order]


def whiten(embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
           components: int = 32) -> DataFrame:
    """Coordinates of every vector on the strongest components, scaled to unit variance.

    Entries are put on a grid of 1/64 and shifted.  There is one row per
    input row and component, numbered from 1 by falling variance, with
    ``n`` vectors fitted, the row's exact squared ``deviation`` from the mean
    times n squared (NULL where it needs over 64 bits), the ``whitened``
    coordinate, the share of variance ``explained`` and one overall
    ``identity_error`` of the whitened covariance.

    Rows are left out whose vector is NULL, empty, of another length than
    most, or has NULL, non-finite or absurdly large entries.  Repeated rows
    count and are returned each; other input columns are ignored.  Without
    variance (no rows, or all equal) there are no components and no rows.
    """
    rows = embeddings.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector"))
    n, sums = _totals(rows.select("vector"))
    covariance = _covariance(rows.select("vector"), n, sums) if n else np.zeros((0, 0))
    values, vectors = principal_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0))
    explained = values / np.trace(covariance) if len(values) else values
    count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if count else ():
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                at, x = _grid(part["vector"], len(sums))
                centred = n * x - sums
                near = (centred.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
                yield pa.record_batch({
                    "vec_id": part["vec_id"].take(pa.array(np.repeat(at, count))),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(at)),
                    "n": np.full(len(at) * count, n),
                    "deviation": pa.array(np.repeat((centred ** 2).sum(axis=1), count), mask=np.repeat(~near, count)),
                    "whitened": ((centred / n) @ scaled).ravel(),
                    "explained": np.tile(explained, len(at)),
                    "identity_error": np.full(len(at) * count, error)})

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all ``embeddings``."""
    return whiten(read_corpus(spark, folder, "embeddings"))
