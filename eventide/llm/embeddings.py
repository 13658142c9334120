"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved
from eventide.llm.components import connected_components

#: Vectors that fit the principal dimensions and the block borders.
SAMPLE_ROWS = 20_000
#: Distinct vectors of a block; blocks grow beyond MAX_BLOCKS of them.
BLOCK_ROWS, MAX_BLOCKS = 4096, 1024
#: Principal dimensions whose ranges tell that two blocks are apart.
BOX_DIMS = 16
ROWS_AT_ONCE = 256
#: Most bytes of neighbouring blocks that a task takes from each side.
RUN_BYTES = 1 << 26


def _units(arrays: list, dims: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are padded with zeros."""
    out = np.zeros((len(arrays), dims))
    for row, a in zip(out, arrays, strict=True):
        row[:len(a)] = a
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Grid:
    """Principal axes, and the order of grid cells along them."""

    def __init__(self, sample: np.ndarray, reach: float, blocks: int):
        self.axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
        self.reach = reach
        self.bits = max(1, math.ceil(math.log2(2 / reach + 2)))
        self.borders = np.zeros(0, np.uint64)
        order = np.sort(self.keys(sample @ self.axes, np.arange(len(sample))))
        self.borders = order[np.arange(1, blocks) * len(order) // blocks]

    def keys(self, along: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Cells of the leading dimensions, most significant first; the last 16
        bits come from the id and split cells that hold very many vectors."""
        cells = np.clip(np.floor(along / self.reach) + (1 << self.bits - 1), 0, (1 << self.bits) - 1).astype(np.uint64)
        key = np.zeros(len(along), np.uint64)
        for d in range(min(cells.shape[1], 48 // self.bits)):
            key = key << np.uint64(self.bits) | cells[:, d]
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return key << np.uint64(16) | mixed >> np.uint64(48)

    def block(self, along: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, self.keys(along, ids), "right")


def near_intervals(low: np.ndarray, high: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Pairs (i <= j) of blocks that may hold vectors within ``reach``.  ``low`` and
    ``high`` are the blocks' ranges.  Joins the whole sequence with itself and
    halves intervals until they are single blocks; two intervals whose ranges are
    further apart than ``reach`` are skipped with all that they hold."""
    found = []

    def join(a: int, b: int, c: int, d: int) -> None:
        gap = np.maximum(low[c:d].min(0) - high[a:b].max(0), low[a:b].min(0) - high[c:d].max(0))
        if np.linalg.norm(np.maximum(gap, 0)) > reach:
            return
        if b - a == 1 and d - c == 1:
            found.append((a, c))
        elif (a, b) == (c, d):
            m = (a + b) // 2
            join(a, m, a, m), join(a, m, m, b), join(m, b, m, b)
        elif b - a >= d - c:
            m = (a + b) // 2
            join(a, m, c, d), join(m, b, c, d)
        else:
            m = (c + d) // 2
            join(a, b, c, m), join(a, b, m, d)

    if len(low):
        join(0, len(low), 0, len(low))
    return found


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``label`` holds each set's least member."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def join_blocks(left: np.ndarray, right: np.ndarray, copies: np.ndarray, least: float,
                same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of ``left`` and then ``right``: how many vectors they link to
    across the two blocks, and the least row that links connect them with.

    Single precision decides where it is sure; double precision decides the rest."""
    n, dims = left.shape
    band = 1e-5 * max(1.0, dims / 64)
    a, b = left.astype(np.float32), right.astype(np.float32).T
    links, label = np.zeros(n + len(right)), np.arange(n + len(right))
    for at in range(0, n, ROWS_AT_ONCE):
        cosine = a[at:at + ROWS_AT_ONCE] @ b
        near = cosine >= least + band
        i, j = np.nonzero(np.abs(cosine - least) < band)
        near[i, j] = np.einsum("ij,ij->i", left[at + i], right[j]) >= least
        if same:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        i, j = np.nonzero(near)
        links[at:at + len(near)] += near @ copies[n:]
        if not same:
            links[n:] += copies[at:at + len(near)] @ near
        _merge(label, at + i, j if same else n + j)
    return links, label


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors``.

    Two rows link if their cosine is ``min_cosine`` or more.  ``n_links`` counts the
    other rows linked directly, ``component_id`` is the least id reachable by
    links, and ``kept`` marks the row with that id.  Vectors that are null, zero, or
    hold null or non-finite components link with nothing.  Repeated rows are
    vectors of their own, linked with each other.

    Equal vectors are joined as one, with their number.  Distinct vectors are
    sorted along a grid of cells as wide as the greatest distance of a link, cut
    into blocks, and blocks are compared unless their ranges are provably apart.
    Links are counted, not listed: each pair of blocks returns one row per vector.  Tasks
    compare runs of neighbouring blocks, so a vector is sent once per run, not once per block."""
    reach = math.sqrt(2 - 2 * min_cosine) * (1 + 1e-9)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = finite & F.exists(vector_col, lambda x: x != 0)
    own = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(good, F.col(vector_col)).alias("v"))
    distinct = saved(own.where("v is not null").groupBy("v").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    rows, dims = distinct.agg(F.count("*"), F.max(F.size("v"))).first()
    if not rows:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    sample = _units([r["v"] for r in distinct.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("v").collect()], dims)
    grid = Grid(sample, reach, min(MAX_BLOCKS, -(-rows // BLOCK_ROWS)))
    boxed = min(BOX_DIMS, dims)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            unit = _units(b.column(0).to_numpy(zero_copy_only=False), dims) if b.num_rows else np.zeros((0, dims))
            along, ids = unit @ grid.axes, b.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(grid.block(along, ids), pa.int32()), b.column(1), b.column(2),
                 pa.array([u.tobytes() for u in unit], pa.binary()),
                 pa.array(list(along[:, :boxed]), pa.list_(pa.float64()))], ["block", "node", "copies", "unit", "along"])

    placed = saved(distinct.mapInArrow(
        place, "block int, node long, copies long, unit binary, along array<double>"), "placed-vectors")
    ranges = placed.groupBy("block").agg(*[f(F.col("along")[d]) for f in (F.min, F.max) for d in range(boxed)])
    boxes = np.array(sorted(map(tuple, ranges.collect())))
    pairs = near_intervals(boxes[:, 1:boxed + 1], boxes[:, boxed + 1:], reach)
    # A task compares two runs of neighbouring blocks, as long as every core still has work.
    run = min(math.isqrt(len(pairs) // (2 * vectors.sparkSession.sparkContext.defaultParallelism)), RUN_BYTES // (8 * dims * BLOCK_ROWS))
    run = max(run, 1)
    number = boxes[:, 0].astype(int).tolist()
    turns = pd.DataFrame([(number[x], task, side) for task, runs in enumerate(sorted({(i // run, j // run) for i, j in pairs}))
                          for side, r in enumerate(sorted(set(runs))) for x in range(r * run, min((r + 1) * run, len(number)))],
                         columns=["block", "task", "side"])

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        blocks = []
        for (side, _), rows in part.sort_values("node").groupby(["side", "block"]):
            unit = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), dims)
            along = unit @ grid.axes[:, :boxed]
            blocks.append((side, unit, rows["node"].to_numpy(), rows["copies"].to_numpy(np.float64), along.min(0), along.max(0)))
        found, within = [], blocks[-1][0] == 0
        for x, (side, left, ids, copies, low, high) in enumerate(blocks):
            for other, right, more_ids, more_copies, from_, to in blocks[x if within else x + 1:]:
                gap = np.maximum(np.maximum(from_ - high, low - to), 0)
                if (side == other and not within) or np.linalg.norm(gap) > reach:
                    continue
                same = right is left
                links, label = join_blocks(left, right, np.concatenate([copies, more_copies]), min_cosine, same)
                node = ids if same else np.concatenate([ids, more_ids])
                links, label = links[:len(node)], label[:len(node)]
                hit = links > 0
                found.append(pd.DataFrame({"node": node[hit], "links": links[hit].astype(np.int64), "to": node[label[hit]]}))
        return pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "to": []}, dtype=np.int64)

    found = saved(placed.drop("along").join(F.broadcast(vectors.sparkSession.createDataFrame(turns)), "block")
                  .groupBy("task").applyInPandas(compare, "node long, links long, to long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.join(counts, "node", "left")
               .join(connected_components(found, "node", "to"), "node", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (own.join(classes, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
