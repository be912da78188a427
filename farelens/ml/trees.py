"""Regression trees under squared error, grown level by level from sums per value range.

Every feature is cut into a few ranges once, and the rows are kept as small arrays of range
numbers. A pass over them adds up labels by node, feature and range; Spark sums these tables,
whose size does not depend on the number of rows, and the best split of every node follows
from them. A tree of depth ``d`` takes ``d`` passes, however many rows there are.
"""

from __future__ import annotations

import base64
import gc
import io
import json
import math
import sys
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions here run inside Python workers; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that are looked at to choose where numbers are cut; the trees are grown on all rows.
CUT_ROWS = 100_000
#: Rows of one array of range numbers.
CHUNK_ROWS = 1 << 17
#: Rows whose leaves are looked up at a time, so that what is known of them stays in the processor's cache.
BLOCK_ROWS = 1 << 15
#: Cells that one table of sums may have for several features together.
SUMMED_CELLS = 1 << 15
#: Levels of a tree that are walked at once: their leaves are the bits of one number.
LEVELS_AT_ONCE = 6


class WithCode:
    """Functions that are pickled with their code, although a broadcast pickles functions by name."""

    def __init__(self, functions: tuple):
        self.functions = functions

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.functions),)


def for_many_jobs(context: SparkContext, *functions) -> Broadcast:
    """``functions`` for the tasks of many short jobs.

    They are pickled once and loaded once by each Python worker. Functions that a task names
    itself are pickled again for every job, which takes as long as a pass over a million rows.
    """
    return context.broadcast(WithCode(functions))


def keep_libraries() -> None:
    """Leave what is loaded by now out of the search for garbage, which a Python worker makes after every task."""
    if not gc.get_freeze_count():
        gc.freeze()


def cut_points(values: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` points between neighbouring ``values``, with about equally many rows between them."""
    between = (values[:-1] + values[1:]) / 2
    if len(between) <= most:
        return between
    share = counts.sum() / (most + 1)
    below, found, target = np.cumsum(counts), [], share
    for i in range(1, len(values)):
        if abs(below[i - 1] - target) < abs(below[i] - target):
            found.append(between[i - 1])
            target += share
    return np.array(found)


@dataclass
class Ranges:
    """How each feature is cut: at points, or, for a category number, one range per category."""

    points: list[np.ndarray | None]
    sizes: list[int]

    @classmethod
    def of(cls, rows: DataFrame, features: str, count: int, max_bins: int) -> "Ranges":
        attributes = rows.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
        categories = {a["idx"]: len(a["vals"]) for a in attributes.get("nominal", []) if "vals" in a}
        categories |= {a["idx"]: 2 for a in attributes.get("binary", [])}
        seen = rows if count <= CUT_ROWS else rows.sample(CUT_ROWS / count, seed=42)
        slots = seen.select(F.posexplode(vector_to_array(features)).alias("slot", "value"))
        found: dict[int, list] = {}
        for r in slots.where(~F.col("slot").isin(list(categories))).groupBy("slot", "value").count().collect():
            found.setdefault(r["slot"], []).append((r["value"], r["count"]))
        points: list[np.ndarray | None] = []
        for slot in range(len(found) + len(categories)):
            if slot in categories:
                points.append(None)
            else:
                values, counts = map(np.array, zip(*sorted(found[slot])))
                points.append(cut_points(values, counts, max_bins - 1))
        return cls(points, [categories[i] if p is None else len(p) + 1 for i, p in enumerate(points)])

    @property
    def nominal(self) -> list[bool]:
        return [p is None for p in self.points]

    @property
    def dtype(self) -> type:
        """The smallest type that holds every range number, as rows are read again in every pass."""
        return np.uint8 if max(self.sizes) <= 256 else np.uint16

    def codes(self, x: np.ndarray) -> np.ndarray:
        """Range numbers of the rows ``x``, one line per feature; NaN counts as the last range."""
        out = np.empty((len(self.sizes), len(x)), self.dtype)
        for i, (points, size) in enumerate(zip(self.points, self.sizes)):
            column = x[:, i]
            out[i] = np.clip(np.nan_to_num(column, nan=size - 1), 0, size - 1) if points is None else np.searchsorted(points, column)
        return out

    def to_text(self) -> str:
        return json.dumps({"points": [None if p is None else p.tolist() for p in self.points], "sizes": self.sizes})

    @classmethod
    def from_text(cls, text: str) -> "Ranges":
        stored = json.loads(text)
        return cls([None if p is None else np.array(p, float) for p in stored["points"]], stored["sizes"])


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def coded_rows(rows: DataFrame, features: str, label, ranges: Ranges) -> RDD:
    """Pairs of range numbers and labels, each for up to about ``CHUNK_ROWS`` rows.

    They are dealt to as many partitions as there are cores: each partition of a pass costs a
    table of sums, and needs room for one chunk only.
    """
    def encode(batches):
        codes, labels, held = [], [], 0
        for batch in batches:
            codes.append(ranges.codes(_matrix(batch.column(0), len(ranges.sizes))))
            labels.append(batch.column(1).to_numpy(zero_copy_only=False))
            held += batch.num_rows
            if held >= CHUNK_ROWS:
                yield pack(codes, labels)
                codes, labels, held = [], [], 0
        if held:
            yield pack(codes, labels)

    def pack(codes, labels):
        return pa.RecordBatch.from_pydict({"codes": [np.concatenate(codes, axis=1).tobytes()], "labels": [np.concatenate(labels).tobytes()]})

    width, dtype = len(ranges.sizes), ranges.dtype
    packed = rows.select(vector_to_array(features).alias("x"), label.cast("double").alias("y")).mapInArrow(encode, "codes binary, labels binary")
    chunks = packed.rdd.map(lambda r: (np.frombuffer(r[0], dtype).reshape(width, -1), np.frombuffer(r[1])))
    return chunks.coalesce(chunks.context.defaultParallelism)


@dataclass
class Tree:
    """A full binary tree, its nodes level by level. A node that is not split sends all rows left."""

    feature: np.ndarray
    right: np.ndarray  # node x range: whether rows of that range go right
    gain: np.ndarray
    value: np.ndarray  # of the nodes below the last level

    @property
    def arrays(self) -> tuple[np.ndarray, ...]:
        """What makes up the tree, to be sent without the code of this class."""
        return self.feature, self.right, self.gain, self.value

    @classmethod
    def root(cls, sizes: list[int]) -> "Tree":
        return cls(np.zeros(0, np.intp), np.zeros((0, max(sizes)), bool), np.zeros(0), np.zeros(1))

    def grown(self, level: "Tree") -> "Tree":
        return Tree(np.concatenate([self.feature, level.feature]), np.concatenate([self.right, level.right]),
                    np.concatenate([self.gain, level.gain]), level.value)

    def leaves_left(self, top: int, levels: int) -> dict[int, np.ndarray]:
        """Which leaves of the ``levels`` below level ``top`` each range of a feature leaves open, as bits.

        One line per node of level ``top``. A node closes the leaves on the side that a range does not go to.
        """
        starts, width, leaves = np.arange(2**top), self.right.shape[1], 2**levels
        features = range(int(self.feature.max()) + 1)
        left = np.full((len(features), len(starts), width), 2**leaves - 1, np.uint64)
        used = set()
        for level in range(levels):
            half = leaves >> (level + 1)
            for k in range(2**level):
                nodes = 2 ** (top + level) - 1 + starts * 2**level + k
                side = ((1 << half) - 1) << (2 * half * k)
                closed = np.where(self.right[nodes], np.uint64(side), np.uint64(side << half))
                left[self.feature[nodes], starts] &= ~closed
                used.update(self.feature[nodes].tolist())
        return {f: left[f] for f in sorted(used)}

    @cached_property
    def strides(self) -> list[tuple[int, int, dict[int, np.ndarray]]]:
        """First level, number of levels and ``leaves_left`` of every stretch of levels that is walked at once."""
        depth = len(self.feature).bit_length()
        steps = [(top, min(LEVELS_AT_ONCE, depth - top)) for top in range(0, depth, LEVELS_AT_ONCE)]
        return [(top, levels, self.leaves_left(top, levels)) for top, levels in steps]

    def reached(self, codes: np.ndarray) -> np.ndarray:
        """Number of the node below the last level that every row comes to: the leaf that all features leave open."""
        count, width = codes.shape[1], self.right.shape[1]
        out = np.zeros(count, np.intp)
        for top, levels, tables in self.strides:
            for start in range(0, count, BLOCK_ROWS):
                at, left = out[start : start + BLOCK_ROWS], None
                line = at * width if top else 0
                for feature, table in tables.items():
                    code = codes[feature, start : start + BLOCK_ROWS]
                    found = table.take(line + code if top else code, mode="clip")
                    left = found if left is None else np.bitwise_and(left, found, out=left)
                at <<= levels
                at += (left.astype(float).view(np.int64) >> 52) - 1023  # the exponent tells which bit is set
        return out

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return self.value.take(self.reached(codes))

    def to_text(self) -> str:
        out = io.BytesIO()
        np.savez_compressed(out, feature=self.feature.astype(np.uint16), right=np.packbits(self.right, axis=1),
                            width=self.right.shape[1], gain=self.gain, value=self.value)
        return base64.b64encode(out.getvalue()).decode()

    @classmethod
    def from_text(cls, text: str) -> "Tree":
        stored = np.load(io.BytesIO(base64.b64decode(text)))
        right = np.unpackbits(stored["right"], axis=1, count=int(stored["width"])).astype(bool)
        return cls(stored["feature"].astype(np.intp), right, stored["gain"], stored["value"])


def side_by_side(sizes: list[int], most: int) -> list[list[int]]:
    """Features in groups whose ranges have at most ``most`` combinations, single features apart."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        fits = (g for g in groups if math.prod(sizes[f] for f in g) * sizes[feature] <= most)
        group = next(fits, None)
        if group is None:
            groups.append([feature])
        else:
            group.append(feature)
    return groups


def summed_chunks(tree: Tree, sizes: list[int], chunks) -> np.ndarray | None:
    """Rows and labels of all ``chunks`` summed by feature, node of the tree's next level and range.

    A chunk holds range numbers, labels and, if rows count differently, weights. Features are summed by
    the combinations of their ranges first, which reads the rows less often.
    """
    nodes = len(tree.value)
    groups = side_by_side(sizes, min(SUMMED_CELLS // nodes, 1 << 16))
    cells = [math.prod(sizes[f] for f in g) for g in groups]
    totals: list[np.ndarray] = []
    for codes, labels, *weights in chunks:
        at = tree.reached(codes)
        weighted = labels * weights[0] if weights else labels
        cell, found = np.empty_like(at), []
        for group, size in zip(groups, cells):
            code = codes[group[0]]
            for f in group[1:]:
                code = code * np.uint16(sizes[f]) + codes[f]
            np.multiply(at, size, out=cell)
            cell += code
            found += [np.bincount(cell, *weights, minlength=nodes * size), np.bincount(cell, weighted, nodes * size)]
        if totals:
            for total, more in zip(totals, found):
                total += more
        else:
            totals = found
    if not totals:
        return None
    out: list = [None] * len(sizes)
    for k, group in enumerate(groups):
        sums = np.stack(totals[2 * k : 2 * k + 2]).astype(float, copy=False).reshape(2, nodes, *(sizes[f] for f in group))
        for i, f in enumerate(group):
            out[f] = sums.sum(tuple(j + 2 for j in range(len(group)) if j != i)).reshape(2, -1)
    return np.concatenate(out, axis=1)


def range_sums(tree: Tree, sizes: list[int], codes: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """``summed_chunks`` of one chunk."""
    return summed_chunks(tree, sizes, [(codes, labels) if weights is None else (codes, labels, weights)])


def best_splits(sums: np.ndarray, ranges: Ranges, min_rows: int = 1) -> Tree:
    """The level of a tree that lowers the squared error most, from its ``range_sums``.

    Categories are ordered by their mean label, in which order the best set is a first part.
    Gains are compared in single precision, so that the order of summing does not choose.
    """
    nodes = sums.shape[1] // sum(ranges.sizes)
    every, start = np.arange(nodes), 0
    first = sums[:, : nodes * ranges.sizes[0]].reshape(2, nodes, -1).sum(2)
    rows, total = first[0][:, None], first[1][:, None]
    before = total**2 / np.maximum(rows, 1)
    value = np.repeat(total / np.maximum(rows, 1), 2, axis=1)
    feature, right = np.zeros(nodes, np.intp), np.zeros((nodes, max(ranges.sizes)), bool)
    least = (1e-12 * before[:, 0]).astype(np.float32)
    gain = least.copy()
    for f, (size, nominal) in enumerate(zip(ranges.sizes, ranges.nominal)):
        n, s = sums[:, start : start + nodes * size].reshape(2, nodes, size)
        start += nodes * size
        if size < 2:
            continue
        if nominal:
            order = np.where(n > 0, s / np.maximum(n, 1), np.inf).argsort(1, kind="stable")
            n, s = np.take_along_axis(n, order, 1), np.take_along_axis(s, order, 1)
        left_n, left_s = n.cumsum(1)[:, :-1], s.cumsum(1)[:, :-1]
        right_n, right_s = rows - left_n, total - left_s
        gains = left_s**2 / np.maximum(left_n, 1) + right_s**2 / np.maximum(right_n, 1) - before
        gains = np.where((left_n >= min_rows) & (right_n >= min_rows), gains, 0).astype(np.float32)
        cut = gains.argmax(1)
        better = np.flatnonzero(gains[every, cut] > gain)
        at = cut[better]
        side = np.arange(size) > at[:, None]
        if nominal:
            ordered, side = side, np.empty_like(side)
            np.put_along_axis(side, order[better], ordered, 1)
        feature[better], gain[better] = f, gains[better, at]
        right[better] = False
        right[better, :size] = side
        value[better, 0] = left_s[better, at] / left_n[better, at]
        value[better, 1] = right_s[better, at] / right_n[better, at]
    return Tree(feature, right, np.where(gain > least, gain, 0).astype(float), value.ravel())


class TreeSum(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """``start`` plus every tree times ``weight``."""

    start = Param(Params._dummy(), "start", "prediction before the first tree", typeConverter=TypeConverters.toFloat)
    weight = Param(Params._dummy(), "weight", "factor of every tree", typeConverter=TypeConverters.toFloat)
    ranges = Param(Params._dummy(), "ranges", "how features are cut into ranges", typeConverter=TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "every tree as text", typeConverter=TypeConverters.toListString)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")
        self._set(**params)

    def parts(self) -> tuple[Ranges, list[Tree]]:
        return Ranges.from_text(self.getOrDefault(self.ranges)), [Tree.from_text(t) for t in self.getOrDefault(self.trees)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ranges, trees = self.parts()
        start, weight = self.getOrDefault(self.start), self.getOrDefault(self.weight)

        def predict(features: pa.Array) -> pa.Array:
            codes = ranges.codes(_matrix(features, len(ranges.sizes)))
            total = np.zeros(codes.shape[1])
            for tree in trees:
                total += tree.predict(codes)
            return pa.array(start + weight * total)

        return dataset.withColumn(self.getPredictionCol(), F.arrow_udf(predict, "double")(vector_to_array(self.getFeaturesCol())))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what the splits gain; every tree counts the same."""
        ranges, trees = self.parts()
        shares = [np.bincount(t.feature, t.gain / t.gain.sum(), len(ranges.sizes)) for t in trees if t.gain.sum() > 0]
        found = np.sum(shares, axis=0) if shares else np.zeros(len(ranges.sizes))
        return Vectors.dense(found / (found.sum() or 1))

    @property
    def toDebugString(self) -> str:
        """The splits and values of every tree, for reading."""
        lines = [f"{type(self).__name__} with {len(self.getOrDefault(self.trees))} trees"]
        for k, tree in enumerate(self.parts()[1]):
            lines.append(f"  Tree {k}")
            for node in np.flatnonzero(tree.gain):
                lines.append(f"    node {node}: feature {tree.feature[node]} in {np.flatnonzero(tree.right[node]).tolist()} goes right")
            lines.append("    values " + " ".join(f"{v:.6g}" for v in tree.value))
        return "\n".join(lines)
