"""Whitening of embeddings by their principal components.

Entries become whole numbers first, so that sums over any number of executors
are exact. The leading eigenvectors of the covariance come from a subspace
iteration: a Chebyshev polynomial of the covariance damps the unwanted part of
the spectrum, then QR and a Rayleigh-Ritz step turn the block towards the
eigenvectors, until their residuals certify them. The covariance itself is
never built; every product with it is one pass over the stored vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conntrail.storage import materialize

SCALE, SHIFT = 64, 1_000_000  # an entry c counts as floor(SCALE * c) + SHIFT
LARGEST = 2.0**30  # entries beyond it count as not finite, so that sums stay exact
BLOCK_BYTES = 1 << 21
MERGED = 8  # tasks that add up the partial products of all others
FACTOR = 2e7  # most that one filter lets the largest eigenvalue outgrow the cut


@dataclass(frozen=True)
class Whitening:
    """A fitted basis: one column of ``basis`` per component, by falling ``values``."""

    count: int
    sums: np.ndarray
    basis: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def whole_numbers(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with a usable vector, with ``_x``, its entries as whole numbers.

    NULL vectors and those with NULL, non-finite or huge entries go, and so do
    vectors of another length than most have.
    """
    entries = F.col(column)
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    usable = vectors.filter(entries.isNotNull() & (F.size(entries) > 0) & ~bad)
    common = usable.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.filter(F.size(entries) == (common["length"] if common else 0)).withColumn(
        "_x", F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE) + F.lit(SHIFT)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), -1)


def _stored_blocks(rows: DataFrame) -> DataFrame:
    """Every distinct vector once, many to a row, so that later passes only read bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                step = max(1, BLOCK_BYTES // (8 * x.shape[1]))
                parts = [x[at : at + step] for at in range(0, len(x), step)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(p) for p in parts], pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], ["rows", "data"])

    return materialize(rows.select("_x").distinct().mapInArrow(pack, "rows long, data binary"), "distinct-vectors")


def _add_up(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum of ``part`` over all blocks; a few tasks add the partial sums before the driver does."""
    def send(total: np.ndarray | int) -> Iterator[pa.RecordBatch]:
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["data"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from send(sum(part(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width)) for b in batches for data in b.column(0)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from send(sum(np.frombuffer(data.as_buffer(), kind) for b in batches for data in b.column(0)))

    partial = blocks.select("data").mapInArrow(compute, "data binary").repartition(MERGED).mapInArrow(merge, "data binary")
    return sum(np.frombuffer(row["data"], kind) for row in partial.collect())


def _spectrum_bounds(times: Callable[[np.ndarray], np.ndarray], width: int, draw: np.random.Generator) -> tuple[float, float]:
    """Safe limits of all eigenvalues, from a few Lanczos steps and their residual."""
    steps = min(width, 12)
    vectors = [draw.standard_normal((width, 1))]
    vectors[0] /= np.linalg.norm(vectors[0])
    diagonal, beside = [], []
    for _ in range(steps):
        image = times(vectors[-1])
        diagonal.append(float((vectors[-1].T @ image).item()))
        known = np.hstack(vectors)
        for _ in range(2):  # the second turn removes what rounding left
            image = image - known @ (known.T @ image)
        beside.append(float(np.linalg.norm(image)))
        if beside[-1] <= 1e-12 * max(map(abs, diagonal)):
            break
        vectors.append(image / beside[-1])
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    return max(0.0, values[0] - beside[-1]), values[-1] + beside[-1]


def fit(rows: DataFrame, components: int = 16, spare: int = 16, tolerance: float = 1e-12, rounds: int = 200) -> Whitening | None:
    """The leading components of all distinct vectors of ``whole_numbers``.

    ``spare`` further directions are iterated to speed up the wanted ones.
    Components without variance are left out, so fewer may come back; vectors
    that are all alike have none. None for an empty table.
    """
    blocks = _stored_blocks(rows)
    first = blocks.select("rows", F.length("data").alias("size")).first()
    if first is None:
        return None
    width = first["size"] // 8 // first["rows"]
    count = blocks.agg(F.sum("rows")).first()[0]
    sums = _add_up(blocks, width, lambda x: x.sum(axis=0), np.int64)
    mean = sums / count
    trace = float(_add_up(blocks, width, lambda x: np.square(x - mean).sum(keepdims=True)).item()) / count

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance times a block, centred before multiplying."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _add_up(blocks, width, part).reshape(block.shape) / count

    draw = np.random.default_rng(7)
    size = min(width, components + spare)
    low, high = _spectrum_bounds(times, width, draw) if size < width else (0.0, trace)
    basis = np.linalg.qr(draw.standard_normal((width, size)))[0]
    for _ in range(rounds):
        image = times(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:components]
        if residual.max() <= tolerance * max(high, trace / width):
            break
        # Eigenvalues from low to cut stay within 1, larger ones grow fast. An
        # interval that reaches below the spectrum does no harm.
        cut = values[-1]
        half = max((cut - low) / 2, 1e-3 * high)
        centre = cut - half
        degree = int(np.clip(np.log(FACTOR) / np.arccosh(max((high - centre) / half, 1.0 + 1e-9)), 2, 24))
        before, now = basis, (image - centre * basis) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (times(now) - centre * now) / half - before
        basis = np.linalg.qr(now)[0]
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    kept = np.flatnonzero(values[:components] > 1e-12 * trace)
    basis, values = basis[:, kept], values[kept]
    scaled = basis / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = np.abs(_add_up(blocks, width, spread).reshape(len(kept), len(kept)) / count - np.eye(len(kept))).max() if len(kept) else 0.0
    return Whitening(count, sums, basis, values, trace, float(error))


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 16) -> DataFrame:
    """Every usable vector in up to ``components`` whitened components, one row each.

    Returns the key, component (from 1), n (distinct vectors fitted), deviation
    (the squared distance from the mean, times n twice, NULL beyond 64 bits),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the whitened covariance is from the identity).
    Repeated rows and keys each give their rows; other columns are left out.
    """
    rows = whole_numbers(vectors.select(F.col(key).alias("_key"), F.col(column).alias("_vector")), "_vector")
    found = fit(rows, components)
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"_key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("_key", key)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(found.values)
        for batch in batches:
            if not len(batch) or not size:
                continue
            distance = _matrix(batch.column(1)) * found.count - found.sums
            square = (distance * distance).sum(axis=1)  # exact wherever the sum fits
            fits = np.square(distance.astype(float)).sum(axis=1) < 2.0**63
            white = distance / found.count @ (found.basis / np.sqrt(found.values))
            repeat = lambda values: np.repeat(values, size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(repeat(np.arange(len(batch))))),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(batch) * size, found.count)),
                pa.array(repeat(square), mask=repeat(~fits)),
                pa.array(white.ravel()),
                pa.array(np.tile(found.values / found.trace, len(batch))),
                pa.array(np.full(len(batch) * size, found.identity_error)),
            ], ["_key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("_key", "_x").mapInArrow(project, schema).withColumnRenamed("_key", key)
