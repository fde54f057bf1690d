"""Hard negatives from embeddings: near vectors of another label, searched block by block.

Vectors are stored in Parquet along a Hilbert curve, in small blocks, so that
the vectors of a block lie close together. Beside a block stand its smallest
and largest value in every dimension. Interval arithmetic on these bounds the
scores that an anchor can reach in the block, so only the blocks that can hold
one of its results are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitlens.session import new_run_dir

#: Fixed-point steps per unit of a vector component.
STEPS = 256
#: The curve runs through so many of the widest dimensions, with so many bits each.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
BLOCK_ROWS = 256
#: Blocks that one task searches together, and blocks whose bounds one task compares.
BLOCKS_READ, BLOCKS_BOUNDED = 64, 4096
ANCHOR_ROWS = 1024
_ANY = np.iinfo(np.int64)
_BLOCKS = "block bigint, ids binary, labels binary, vectors binary, low binary, high binary"
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, other_id bigint, score bigint"


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows) with ``bits`` bits per dimension.

    Neighbours on the curve differ by one in one dimension. Bits are unfolded
    from the highest down, turning and mirroring the lower ones, then
    Gray-decoded and interleaved.
    """
    axes = cells.T.astype(np.int64)
    first, last = axes[0], axes[-1]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap = np.where(is_set, 0, (first ^ axis) & below)
            axis ^= swap
            first ^= np.where(is_set, below, swap)
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    flip = np.zeros_like(last)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((last >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flip
    places = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = (places << 1) | ((axis >> bit) & 1)
    return places


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, label, embedding``; ``anchor`` says which rows
    are anchors. Components become whole steps of 1/256 (rounded down), and a
    score is the integer inner product, which has to fit into 64 bits. Higher
    scores come first, equal ones by smaller id. An anchor's positives are its
    best ``positives`` other vectors of the same label. Each gets the best
    ``negatives`` vectors of other labels that score from ``low`` to ``high``
    percent of the positive's score.

    Rows take no part when the label, the vector or a component is null, or a
    component is not finite. Of rows with one id, one counts. Shorter vectors
    are filled up with zeros. Without fitting rows the result is empty.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("bigint").alias("label"), steps.alias("steps"), F.coalesce(anchor, F.lit(False)).alias("is_anchor")
    ).dropDuplicates(["vec_id"])
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    length = rows.agg(F.max(F.size("steps"))).first()[0]
    if not length:
        length = 1
    spread = rows.agg(F.array(*[
        F.struct(F.coalesce(F.avg(c), F.lit(0.0)), F.coalesce(F.stddev_pop(c), F.lit(0.0)))
        for c in (F.get("steps", F.lit(i)) for i in range(length))
    ])).first()[0]
    _curve_order(rows, spread).mapInArrow(_packed(length), _BLOCKS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    _curve_order(rows.where("is_anchor"), spread).mapInArrow(_chunked, "chunk bigint, vec_id bigint, label bigint, steps array<bigint>").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    alike = anchors.withColumn("windows", F.array(F.struct(
        F.lit(-1).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("score"),
        F.lit(int(_ANY.min)).alias("low"), F.lit(int(_ANY.max)).alias("high"),
    )))
    near = _best(alike, blocks, length, positives, same_label=True).select("anchor_id", F.col("other_id").alias("id"), "score")
    bound = F.col("score")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        # Rounded up below and down above; a division of whole numbers would round towards zero.
        "id", "score", (-F.floor(-bound * low / F.lit(100))).alias("low"), F.floor(bound * high / F.lit(100)).alias("high"),
    )).alias("windows")).checkpoint()
    return _best(anchors.join(windows, "vec_id"), blocks, length, negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _curve_order(rows: DataFrame, spread: list) -> DataFrame:
    """Rows by label and place on the curve, dealt evenly to tasks however many are equal."""
    widest = sorted(range(len(spread)), key=lambda i: -spread[i][1])[:CURVE_DIMENSIONS]
    mean, deviation = (np.array([spread[i][k] for i in widest]) for k in (0, 1))
    cells = 1 << CURVE_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column("steps"), len(spread))[:, widest]
            # Four deviations span the grid; what lies outside belongs to its edge.
            grid = np.clip((steps - mean) / np.maximum(deviation, 1e-9) * cells / 4 + cells / 2, 0, cells - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_places(grid.astype(np.int64), CURVE_BITS))], names=["vec_id", "label", "steps", "place"])

    order = ["label", "place", "vec_id"]
    placed = rows.select("vec_id", "label", "steps").mapInArrow(place, "vec_id bigint, label bigint, steps array<bigint>, place bigint")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def _matrix(steps: pa.Array, length: int) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix, shorter ones filled up with zeros."""
    sizes = np.diff(steps.offsets.to_numpy())
    matrix = np.zeros((len(steps), length), np.int64)
    matrix[np.arange(length) < sizes[:, None]] = steps.flatten().to_numpy()
    return matrix


def _numbered(start: int) -> int:
    """A number for the ``start``-th block of this task that no other task gives."""
    return (TaskContext.get().partitionId() << 32) + start


def _packed(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of consecutive rows, with the bounds of each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                matrix = _matrix(part.column("steps"), length)
                largest = max(-int(matrix.min()), int(matrix.max())) + 1
                small = next(t for t in (np.int16, np.int32, np.int64) if largest <= np.iinfo(t).max or t is np.int64)
                values = [_numbered(made), part.column("vec_id").to_numpy().tobytes(), part.column("label").to_numpy().tobytes(),
                          matrix.astype(small).tobytes(), matrix.min(axis=0).tobytes(), matrix.max(axis=0).tobytes()]
                made += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], pa.int64() if i == 0 else pa.binary()) for i, v in enumerate(values)],
                    names=["block", "ids", "labels", "vectors", "low", "high"],
                )

    return pack


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with the number of their chunk."""
    made = 0
    for batch in batches:
        for start in range(0, batch.num_rows, ANCHOR_ROWS):
            part = batch.slice(start, ANCHOR_ROWS)
            chunk = pa.array(np.full(part.num_rows, _numbered(made)))
            made += 1
            yield pa.RecordBatch.from_arrays([chunk, *(part.column(c) for c in ("vec_id", "label", "steps"))], names=["chunk", "vec_id", "label", "steps"])


def _best(anchors: DataFrame, blocks: DataFrame, length: int, most: int, same_label: bool) -> DataFrame:
    """The best ``most`` vectors in each window of each anchor, ranked from 1."""
    # One number per thousand anchors; every chunk looks at the bounds of all blocks.
    chunks = F.array(*[F.lit(r[0]) for r in anchors.select("chunk").distinct().collect()]).cast("array<bigint>")
    bounds = blocks.select(
        F.explode(chunks).alias("chunk"), F.floor(F.col("block") / BLOCKS_BOUNDED).alias("part"), "block", "labels", "low", "high"
    )
    parts = bounds.select("chunk", F.col("part").alias("part")).distinct()
    readable = (
        anchors.join(parts, "chunk").groupBy("chunk", "part").cogroup(bounds.groupBy("chunk", "part"))
        .applyInArrow(_choose(length, most, same_label), "chunk bigint, block bigint").checkpoint()
    )
    part = F.floor(F.col("block") / BLOCKS_READ).alias("part")
    read = blocks.select("block", "ids", "labels", "vectors").join(readable, "block").withColumn("part", part)
    parts = readable.select("chunk", part).distinct()
    found = (
        anchors.join(parts, "chunk").groupBy("chunk", "part").cogroup(read.groupBy("chunk", "part"))
        .applyInArrow(_search(length, most, same_label), _FOUND)
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _windows(anchors: pa.Table) -> Iterator[tuple[int, int, int, list[dict]]]:
    """Row, id, label and windows of every anchor."""
    columns = (anchors.column(c).to_pylist() for c in ("vec_id", "label", "windows"))
    return zip(range(anchors.num_rows), *columns)


def _choose(length: int, most: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The blocks that can hold a result of one of the anchors."""

    def choose(anchors: pa.Table, bounds: pa.Table) -> pa.Table:
        low, high = (np.frombuffer(b"".join(bounds.column(c).to_pylist()), np.int64).reshape(-1, length).astype(float) for c in ("low", "high"))
        labels = [np.frombuffer(block, np.int64) for block in bounds.column("labels").to_pylist()]
        first, last = np.array([b[0] for b in labels]), np.array([b[-1] for b in labels])  # sorted within a block
        rows = np.array([len(b) for b in labels])
        steps = _matrix(anchors.column("steps").combine_chunks(), length).astype(float)
        above, below = np.maximum(steps, 0), np.minimum(steps, 0)
        # The sums are exact up to 2**53 and off by a rounding beyond, which the margin covers.
        least, greatest = above @ low.T + below @ high.T, above @ high.T + below @ low.T
        margin = 1e-9 * (np.abs(steps) @ np.maximum(np.abs(low), np.abs(high)).T)
        least, greatest = least - margin, greatest + margin
        needed = np.zeros(len(rows), bool)
        for row, _, label, windows in _windows(anchors):
            own, within = (first == label) & (last == label), (first <= label) & (label <= last)
            fits, sure = (within, own) if same_label else (~own, ~within)
            for window in windows:
                inside = sure & (least[row] >= window["low"]) & (greatest[row] <= window["high"])
                # So many results are certain above this score that no lower one is wanted. One may be the anchor itself.
                order = np.argsort(-least[row][inside])
                enough = np.cumsum(rows[inside][order]) > most
                least_wanted = least[row][inside][order][np.argmax(enough)] if enough.any() else -np.inf
                needed |= fits & (greatest[row] >= max(window["low"], least_wanted)) & (least[row] <= window["high"])
        blocks = bounds.column("block").combine_chunks().filter(pa.array(needed))
        chunk = anchors.column("chunk")[0].as_py()
        return pa.table({"chunk": pa.array([chunk] * len(blocks), pa.int64()), "block": blocks})

    return choose


def _search(length: int, most: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best vectors of the blocks at hand in every window."""

    def search(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        ids, labels = (np.concatenate([np.frombuffer(b, np.int64) for b in blocks.column(c).to_pylist()]) for c in ("ids", "labels"))
        # A block's vectors have the narrowest type that holds them.
        vectors = np.concatenate([
            np.frombuffer(v, f"i{len(v) // (len(i) // 8 * length)}").reshape(-1, length).astype(np.int64)
            for i, v in zip(blocks.column("ids").to_pylist(), blocks.column("vectors").to_pylist())
        ])
        by_id = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[by_id], labels[by_id], vectors[by_id]
        steps = _matrix(anchors.column("steps").combine_chunks(), length)
        exact = float(np.abs(vectors).max()) * float(np.abs(steps).max()) * length < 2**53
        if exact:  # floating-point products are much faster, and free of rounding in this range
            vectors, steps = vectors.astype(float), steps.astype(float)
        found: list[list] = [[] for _ in range(5)]
        for row, anchor, label, windows in _windows(anchors):
            fits = np.flatnonzero((labels == label) & (ids != anchor) if same_label else labels != label)
            scores = (vectors @ steps[row]).astype(np.int64)[fits]
            reach = (scores >= min(w["low"] for w in windows)) & (scores <= max(w["high"] for w in windows))
            fits, scores = fits[reach], scores[reach]
            order = np.argsort(-scores, kind="stable")  # equal scores stay in the order of ids
            fits, falling = fits[order], -scores[order]
            for window in windows:
                start = np.searchsorted(falling, -window["high"])
                end = min(start + most, np.searchsorted(falling, -window["low"], "right"))
                for values, more in zip(found, (
                    [anchor] * (end - start), [window["id"]] * (end - start), [window["score"]] * (end - start),
                    ids[fits[start:end]].tolist(), (-falling[start:end]).tolist(),
                )):
                    values += more
        names = ["anchor_id", "positive_id", "positive_score", "other_id", "score"]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, found)})

    return search
