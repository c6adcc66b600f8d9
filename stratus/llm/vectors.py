"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine c lie ``sqrt(2 - 2c)`` apart.  They are projected on
their leading principal directions, which never makes distances larger, and
sorted by the grid cells of that width they fall in.  The sequence is cut into
blocks.  Two blocks are compared only if the boxes around their projections
come close enough, and comparing halves them again as long as that helps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.tables import discard, store

# Principal directions that make up a grid cell.
DIRECTIONS = 6
# Vectors of a block, and of the parts that are multiplied out at once.  Each
# block travels to every block near it, so large ones keep the shuffle small.
BLOCK = 16_384
LEAF = 1024


def _rows(vectors: pa.Array) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Leading directions of the second moments of all rows' ``vector``, as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            if batch.num_rows:
                x = _unit(_rows(batch.column(0)))
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    parts = vectors.select("vector").mapInArrow(moments, "place long, value double")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    _, directions = np.linalg.eigh(rows["value"].to_numpy().reshape(dimensions, dimensions))
    return directions[:, ::-1][:, :DIRECTIONS].copy()


def _connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of ``a[i]`` and ``b[i]`` for all i; afterwards ``parent`` names each root."""
    while len(a):
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(above := parent[parent], parent):
            parent[:] = above


def compare_blocks(x: np.ndarray, y: np.ndarray, nx: np.ndarray, ny: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the rows of ``x`` and ``y``, both in grid order.

    ``nx`` and ``ny`` say how many vectors each row stands for, ``px`` and ``py``
    are the projections.  Returns the links of each row of ``x``, of ``y``, and a
    forest over both (``x`` first) that connects what is linked.  Products in
    single precision rule out most rows; double precision decides on the others.
    """
    rough_x, rough_y = x.astype(np.float32), y.astype(np.float32)
    least = cosine - (x.shape[1] + 4) * float(np.finfo(np.float32).eps)
    reach = 2 - 2 * cosine + 1e-9
    links_x, links_y = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    parent = np.arange(len(x) + len(y))
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        if same and c >= b:
            continue
        gap = np.maximum(0, np.maximum(px[a:b].min(0) - py[c:d].max(0), py[c:d].min(0) - px[a:b].max(0)))
        if gap @ gap > reach:
            continue
        if b - a > LEAF or d - c > LEAF:
            if b - a >= d - c:
                middle = (a + b) // 2
                todo += [(a, middle, c, d), (middle, b, c, d)]
            else:
                middle = (c + d) // 2
                todo += [(a, b, c, middle), (a, b, middle, d)]
            continue
        rows = a + np.flatnonzero((rough_x[a:b] @ rough_y[c:d].T).max(axis=1) >= least)
        i, j = np.nonzero(x[rows] @ y[c:d].T >= cosine)
        i, j = rows[i], j + c
        if same:
            i, j = i[i > j], j[i > j]
        if not len(i):
            continue
        links_x += np.bincount(i, ny[j], len(x)).astype(np.int64)
        links_y += np.bincount(j, nx[i], len(y)).astype(np.int64)
        _connect(parent, i, j if same else j + len(x))
    if same:
        links_x, links_y = links_x + links_y, np.zeros_like(links_y)
    return links_x, links_y, parent


def _blocks(batches: Iterator[pa.RecordBatch], directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per block of up to ``BLOCK`` sorted rows, never across tasks."""
    from pyspark import TaskContext

    def block(rows: pa.Table) -> pa.RecordBatch:
        nonlocal number
        x = _rows(rows.column("vector").combine_chunks())
        projected = _unit(x) @ directions
        number += 1
        return pa.RecordBatch.from_pydict(
            {
                "block": [(task << 32) + number],
                "ids": [rows.column("id").to_pylist()],
                "copies": [rows.column("copies").to_pylist()],
                "matrix": [x.tobytes()],
                "low": [projected.min(0).tolist()],
                "high": [projected.max(0).tolist()],
            }
        )

    task, number = TaskContext.get().partitionId(), 0
    held = None
    for batch in batches:
        more = pa.Table.from_batches([batch])
        held = more if held is None else pa.concat_tables([held, more])
        while held.num_rows >= BLOCK:
            yield block(held.slice(0, BLOCK))
            held = held.slice(BLOCK)
    if held is not None and held.num_rows:
        yield block(held)


def _grid_links(vectors: DataFrame, dimensions: int, cosine: float) -> DataFrame:
    """Links among distinct vectors of one length: ``id``, ``n`` and ``near``, an id it is connected with."""
    spark = vectors.sparkSession
    directions = principal_directions(vectors, dimensions)
    width = float(np.sqrt(2 - 2 * cosine))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.floor(_unit(_rows(batch.column("vector"))) @ directions / width).astype(np.int32)
                cell = pa.FixedSizeListArray.from_arrays(pa.array(cell.ravel()), cell.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, cell], names=["id", "copies", "vector", "cell"])

    kind = vectors.schema["vector"].dataType.simpleString()
    precision = np.float32 if kind == "array<float>" else np.float64
    placed = vectors.select("id", "copies", "vector").mapInArrow(cells, f"id long, copies long, vector {kind}, cell array<int>")
    tasks = vectors.count() // (4 * BLOCK) + 1
    ordered = placed.repartitionByRange(tasks, "cell", "id").sortWithinPartitions("cell", "id")
    blocks = store(
        ordered.mapInArrow(
            lambda batches: _blocks(batches, directions),
            "block long, ids array<long>, copies array<long>, matrix binary, low array<double>, high array<double>",
        ),
        "blocks",
    )
    # Blocks meet through the slots of the first direction that they reach.
    edge = lambda c: F.floor(F.get(c, F.lit(0)) / width).cast("int")
    boxes = blocks.select("block", "low", "high")
    left = boxes.select(F.struct("block", "low", "high").alias("a"), F.explode(F.sequence(edge("low") - 1, edge("high") + 1)).alias("slot"))
    right = boxes.select(F.struct("block", "low", "high").alias("b"), F.explode(F.sequence(edge("low"), edge("high"))).alias("slot"))
    gap = F.zip_with(
        F.zip_with("a.low", "b.high", lambda x, y: x - y),
        F.zip_with("b.low", "a.high", lambda x, y: x - y),
        lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), F.lit(2)),
    )
    apart = F.aggregate(gap, F.lit(0.0), lambda s, x: s + x)
    pairs = left.join(right, "slot").where((F.col("a.block") <= F.col("b.block")) & (apart <= width * width + 1e-9))
    pairs = pairs.select(F.col("a.block").alias("a"), F.col("b.block").alias("b")).distinct()
    rows = blocks.select("block", F.struct("ids", "copies", "matrix").alias("rows"))
    pairs = pairs.join(rows.select(F.col("block").alias("a"), F.col("rows").alias("x")), "a").join(rows.select(F.col("block").alias("b"), F.col("rows").alias("y")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b, x, y = (batch.column(c)[k].as_py() for c in ("a", "b", "x", "y"))
                mx, my = (_unit(np.frombuffer(v["matrix"], precision).reshape(-1, dimensions)) for v in (x, y))
                nx, ny = (np.array(v["copies"]) for v in (x, y))
                links_x, links_y, parent = compare_blocks(mx, my, nx, ny, mx @ directions, my @ directions, cosine, a == b)
                links, ids = np.concatenate([links_x, links_y]), np.array(x["ids"] + y["ids"])
                hit = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"id": ids[hit], "n": links[hit], "near": ids[parent[hit]]})

    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    try:
        # A row holds two whole blocks.
        spark.conf.set(batch_rows, "1")
        found = store(pairs.select("a", "b", "x", "y").mapInArrow(compare, "id long, n long, near long"), "vector-links")
    finally:
        spark.conf.set(batch_rows, before)
    discard(blocks)
    return found


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Vectors linked by a cosine of at least ``cosine``, in double precision.

    Returns per row ``id``, ``n_links`` (other rows linked with it), ``component``
    (the smallest id that links lead to, itself included) and ``kept`` (whether
    that is its own).  A vector that is null, empty, zero or holds a null or
    non-finite component links with nothing, and neither do vectors of different
    lengths.  Equal vectors are compared once; repeated rows count as vectors of
    their own; null ids keep a null component; other columns are ignored.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    if source.schema["vector"].dataType.simpleString() != "array<float>":
        source = source.withColumn("vector", F.col("vector").cast("array<double>"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    good = F.coalesce(good, F.lit(False))
    source = source.select("id", F.when(good, F.col("vector")).alias("vector"))
    source = source.withColumns({"k0": F.xxhash64("vector"), "k1": F.xxhash64("vector", F.lit(1)), "good": F.col("vector").isNotNull()})
    distinct = source.where("good").groupBy("k0", "k1").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = store(distinct.where("id is not null"), "distinct-vectors")
    links = None
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        found = _grid_links(distinct.where(F.size("vector") == size), size, cosine)
        links = found if links is None else links.union(found)
    if links is None:
        links = distinct.select("id", F.col("copies").alias("n"), F.col("id").alias("near"))
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    totals = links.groupBy("id").agg(F.sum("n").alias("n"))
    named = distinct.select("k0", "k1", "id", "copies").join(totals, "id", "left").join(parts, "id", "left")
    named = store(named.select("k0", "k1", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")), "vector-groups")
    out = source.select("id", "good", "k0", "k1").join(named, ["k0", "k1"], "left")
    component = F.when(F.col("good") & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    n_links = F.when(F.col("good"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long")
    out = out.select("id", n_links.alias("n_links"), component.alias("component"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(False)))
