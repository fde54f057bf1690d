"""Why a forest predicted what it did: the part of every input in each prediction.

When an input is unknown, a split on it takes both branches, weighted by the
training rows that went each way. An input's effect is the change when it
becomes known, averaged over all orders in which the inputs can become known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import factorial, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.models import FittedModel
from profitlens.operators.scoring import INVALID
from profitlens.session import new_run_dir

#: All trees split a feature at the same few values, so few combinations differ; more than these are refused.
MOST_CELLS = 1 << 20


def explain_forest(model: FittedModel, parsed: DataFrame, key: str = "request_id") -> DataFrame:
    """``key, baseline, <feature>_effect ..., prediction, error`` for every parsed request.

    ``baseline`` is the output with no input known; it and the effects add up
    to the prediction. Requests that are not ``valid`` get an error and no numbers.
    """
    edges, baseline, effects = _effects(model, parsed.sparkSession)
    features = model.features
    names = [f"{f}_effect" for f in features]
    schema = pa.schema([(key, pa.int64()), *[(n, pa.float64()) for n in ["baseline", *names, "prediction"]], ("error", pa.string())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid = batch.column("valid").to_numpy(zero_copy_only=False).astype(bool)
            cells = tuple(np.searchsorted(e, np.nan_to_num(batch.column(f).to_numpy(zero_copy_only=False))) for f, e in zip(features, edges))
            parts = [np.full(len(valid), baseline), *[effect[cells] for effect in effects]]
            numbers = [pa.array(values, mask=~valid) for values in (*parts, sum(parts))]
            errors = pa.array(np.where(valid, "", INVALID), pa.string(), mask=valid)
            yield pa.RecordBatch.from_arrays([batch.column(key), *numbers, errors], schema=schema)

    ddl = ", ".join([f"{key} bigint", *[f"{n} double" for n in ["baseline", *names, "prediction"]], "error string"])
    return parsed.select(F.col(key).cast("bigint").alias(key), "valid", *features).mapInArrow(look_up, ddl)


def _effects(model: FittedModel, spark) -> tuple[list[np.ndarray], float, list[np.ndarray]]:
    """Split values per feature, the baseline, and per feature its effect in every cell between split values."""
    path = new_run_dir(spark, "forest_nodes")
    model.pipeline.stages[-1].write().save(path)
    trees: dict[int, dict[int, object]] = {}
    for row in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():  # the model, already held here
        trees.setdefault(row["treeID"], {})[row["id"]] = row
    count = len(model.features)
    edges = [np.unique([
        n["split"]["leftCategoriesOrThreshold"][0] for nodes in trees.values() for n in nodes.values()
        if n["leftChild"] >= 0 and n["split"]["featureIndex"] == f
    ]) for f in range(count)]
    shape = [len(e) + 1 for e in edges]
    if prod(shape) > MOST_CELLS:
        raise ValueError(f"the forest splits {count} features into {prod(shape)} cells; at most {MOST_CELLS} can be explained")
    known = [subset for size in range(count + 1) for subset in combinations(range(count), size)]
    # Unknown inputs do not matter for an output, so their axis has length one.
    outputs = {subset: np.zeros([shape[f] if f in subset else 1 for f in range(count)]) for subset in known}
    for nodes in trees.values():
        for value, box, shares in _leaves(nodes, edges, shape):
            for subset, output in outputs.items():
                weight = prod(shares[f] for f in range(count) if f not in subset)
                output[tuple(box[f] if f in subset else slice(None) for f in range(count))] += value * weight / len(trees)
    effects = []
    for f in range(count):
        effect = np.zeros(shape)
        for subset in known:
            if f not in subset:
                share = factorial(len(subset)) * factorial(count - len(subset) - 1) / factorial(count)
                effect += share * (outputs[tuple(sorted((*subset, f)))] - outputs[subset])
        effects.append(effect)
    return edges, float(outputs[()].item()), effects


def _leaves(nodes: dict, edges: list[np.ndarray], shape: list[int]) -> Iterator[tuple[float, list[slice], list[float]]]:
    """Every leaf's value, the cells it covers per feature, and the share of rows that its splits on each feature let pass."""
    open_nodes = [(0, [slice(0, size) for size in shape], [1.0] * len(shape))]
    while open_nodes:
        number, box, shares = open_nodes.pop()
        node = nodes[number]
        if node["leftChild"] < 0:
            yield node["prediction"], box, shares
            continue
        f = node["split"]["featureIndex"]
        cut = int(np.searchsorted(edges[f], node["split"]["leftCategoriesOrThreshold"][0])) + 1
        rows = [nodes[node[side]]["impurityStats"][0] for side in ("leftChild", "rightChild")]
        for side, cells, share in zip(("leftChild", "rightChild"), (slice(box[f].start, cut), slice(cut, box[f].stop)), rows):
            open_nodes.append((node[side], [*box[:f], cells, *box[f + 1 :]], [*shares[:f], shares[f] * share / sum(rows), *shares[f + 1 :]]))
