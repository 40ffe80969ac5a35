"""Choosing among candidates with boosted trees that take the candidate as one of their inputs.

Scoring every pair of a row and a candidate walks each tree once per pair,
though most splits don't look at the candidate.  Here a row's way through such
splits is found once for all candidates, for a whole batch of rows at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = re.compile(r"If \(feature (\d+) (<=|in) (.*)\)")


def _node(lines: Iterator[str]) -> tuple | float:
    """A leaf's value, or (input, threshold or table of the codes that go left, left node, right node)."""
    line = next(lines)
    if line.startswith("Predict: "):
        return float(line.removeprefix("Predict: "))
    position, kind, side = _SPLIT.fullmatch(line).groups()
    if kind == "<=":
        test = float(side)
    else:
        codes = [int(float(code)) for code in side.strip("{}").split(",")]
        test = np.zeros(max(codes) + 2, bool)  # The last entry stands for all higher codes.
        test[codes] = True
    left = _node(lines)
    next(lines)  # The line "Else" repeats the condition.
    return int(position), test, left, _node(lines)


def read_trees(model: GBTClassificationModel) -> list[tuple[float, tuple | float]]:
    """Weight and root node of each tree, from the model's description of itself."""
    lines = map(str.strip, model.toDebugString.splitlines())
    return [(weight, _node(lines)) for line in lines if line.startswith("Tree ") for weight in [float(line.split("weight ")[1].rstrip("):"))]]


def _leaves(node: tuple | float, inputs: np.ndarray, candidate: int, rows: np.ndarray, open_to: np.ndarray) -> Iterator[tuple]:
    """Each leaf as (rows that reach it, its value for the candidates that reach it and 0 for others)."""
    if isinstance(node, float):
        yield rows, node * open_to
        return
    position, test, left, right = node
    values = np.arange(len(open_to)) if position == candidate else inputs[position]
    goes_left = values <= test if isinstance(test, float) else np.take(test, values.astype(np.int64), mode="clip")
    for child, side in ((left, goes_left), (right, ~goes_left)):
        if position != candidate:
            yield from _leaves(child, inputs, candidate, rows & side, open_to)
        elif (open_to & side).any():
            yield from _leaves(child, inputs, candidate, rows, open_to & side)


def margins(trees: list, inputs: np.ndarray, candidate: int, candidates: int) -> np.ndarray:
    """The model's margin for each row and candidate; ``inputs`` has a row per model input, ``candidate`` is that of the candidate."""
    total = np.zeros((inputs.shape[1], candidates))
    for weight, root in trees:
        rows, values = zip(*_leaves(root, inputs, candidate, np.ones(inputs.shape[1], bool), np.ones(candidates, bool)))
        # A row and a candidate meet in one leaf, so the product adds nothing but zeros to its value.
        total += weight * (np.array(rows, float).T @ np.array(values))
    return total


def best_candidate(model: GBTClassificationModel, features: Column, candidate: int, candidates: int) -> Column:
    """The candidate (from 0) with the highest margin, the first on ties; ``features`` is the array of model inputs."""
    trees = read_trees(model)

    @F.arrow_udf("int")
    def best(rows: pa.Array) -> pa.Array:
        inputs = np.ascontiguousarray(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T)
        return pa.array(margins(trees, inputs, candidate, candidates).argmax(axis=1), pa.int32())

    return best(features)
