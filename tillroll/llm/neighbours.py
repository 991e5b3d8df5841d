"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again at the median along the line
between two random ones. A query walks all trees through one shared priority
queue, always opening next the branch with the least summed squared distance
to the planes that part it from the query, until the leaves opened hold enough
different vectors. Those candidates are then ranked by their exact inner product.

Trees are fitted on a bounded sample and every vector is indexed. Neighbouring
leaves form groups of bounded size; a task scores one group for a block of the
queries that reached it. Largest inner products are nearest vectors after one
coordinate is added that gives all indexed vectors the same length.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

TREES = 4
#: Vectors that the trees are fitted on, drawn by a hash of vec_id.
SAMPLE = 20_000
LEAF_SAMPLE = 64
#: Different vectors in the leaves that a query opens, over all trees, as a share
#: of the table. Vectors without cluster structure need a large share.
SEARCH_SHARE = 0.8
MIN_SEARCH = 2000
GROUP_ROWS = 16_384
QUERY_ROWS = 16_384


class Tree:
    """Planes and children of one tree; children below zero are leaves."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, rng: np.random.Generator):
        self.planes, self.offsets, self.children, self.leaves = [], [], [], 0
        self._grow(sample, leaf_rows, rng)
        self.planes = np.array(self.planes, np.float32).reshape(-1, sample.shape[1])
        self.offsets = np.array(self.offsets, np.float32)
        self.children = np.array(self.children, np.int64).reshape(-1, 2)

    def _grow(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            a, b = rng.choice(len(rows), 2, replace=False)
            plane = rows[a] - rows[b]
            length = np.linalg.norm(plane)
            if length > 0:
                along = rows @ (plane / length)
                middle = np.median(along)
                right = along > middle
                if right.any():
                    number = len(self.planes)
                    self.planes.append(plane / length)
                    self.offsets.append(middle)
                    self.children.append((0, 0))
                    self.children[number] = (self._grow(rows[~right], leaf_rows, rng), self._grow(rows[right], leaf_rows, rng))
                    return number
        self.leaves += 1
        return -self.leaves

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.planes.T - self.offsets

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        at = np.full(len(rows), 0 if len(self.planes) else -1)
        margins = self.margins(rows)
        while (inner := np.flatnonzero(at >= 0)).size:
            at[inner] = self.children[at[inner], (margins[inner, at[inner]] > 0).astype(int)]
        return -at - 1

    def members(self, rows: np.ndarray) -> list[np.ndarray]:
        """The numbers of the rows in each leaf."""
        leaf = self.leaf_of(rows)
        return np.split(np.argsort(leaf, kind="stable"), np.cumsum(np.bincount(leaf, minlength=self.leaves))[:-1])


def open_leaves(trees: list[Tree], margins: list[np.ndarray], members: list[list[np.ndarray]], share: float) -> list[tuple[int, int]]:
    """(tree, leaf) in the order of one priority queue over all trees, until the leaves hold enough vectors.

    ``members`` lists the rows of the fitted sample in each tree's leaves. The
    search ends once the opened leaves hold ``share`` of these rows, each counted once.
    """
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(trees)]
    found, held = [], 0
    seen = np.zeros(sum(map(len, members[0])), bool)
    while queue and held < share * len(seen):
        far, t, node = heapq.heappop(queue)
        if node < 0:
            found.append((t, -node - 1))
            own = members[t][-node - 1]
            held += len(own) - np.count_nonzero(seen[own])
            seen[own] = True
            continue
        margin = float(margins[t][node])
        left, right = trees[t].children[node].tolist()
        heapq.heappush(queue, (far + max(margin, 0.0) ** 2, t, left))
        heapq.heappush(queue, (far + min(margin, 0.0) ** 2, t, right))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Indexed vectors with one coordinate more, so that all have the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - np.square(rows).sum(axis=1), 0))
    return np.column_stack([rows, rest]).astype(np.float32)


def _leaf_rows(forest, longest: float):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                rows = _lifted(_matrix(batch.column("vector")), longest)
                leaves = np.stack([tree.leaf_of(rows) for tree in forest.value], axis=1)
                yield batch.append_column("leaves", pa.FixedSizeListArray.from_arrays(leaves.ravel(), leaves.shape[1]).cast(pa.list_(pa.int64())))

    return run


def _query_rows(forest, plan, share: float):
    """Arrow map: one row for each group that a query reaches, with its leaves there."""

    def run(batches):
        trees = forest.value
        members, groups, parts = plan.value
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vector"))
            lifted = np.column_stack([rows, np.zeros(len(rows))]).astype(np.float32)
            margins = [tree.margins(lifted) for tree in trees]
            owner, reached, opened = [], [], []
            for i in range(len(rows)):
                by_group: dict[int, list[int]] = {}
                for t, leaf in open_leaves(trees, [m[i] for m in margins], members, share):
                    for part in range(parts[t][leaf]):
                        by_group.setdefault(int(groups[t][leaf]) + part, []).append(leaf)
                owner += [i] * len(by_group)
                reached += by_group
                opened += by_group.values()
            taken = batch.take(pa.array(owner, pa.int64()))
            yield pa.record_batch(
                {
                    "group": pa.array(reached, pa.int64()),
                    "query_id": taken.column("vec_id"),
                    "query": taken.column("vector"),
                    "opened": pa.array(opened, pa.list_(pa.int64())),
                }
            )

    return run


def _rank(k: int):
    """Cogrouped Arrow map: each query's best candidates in one group of leaves."""

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        owner, ids, scores = [], [], []
        if rows.num_rows and queries.num_rows:
            leaf = rows.column("leaf").to_numpy()
            order = np.argsort(leaf, kind="stable")
            leaf, known = leaf[order], rows.column("vec_id").to_numpy()[order]
            vectors = _matrix(rows.column("vector"))[order]
            asked, names = _matrix(queries.column("query")), queries.column("query_id").to_numpy()
            for i, opened in enumerate(queries.column("opened")):
                candidates = np.flatnonzero(np.isin(leaf, opened.values.to_numpy()) & (known != names[i]))
                rough = vectors[candidates] @ asked[i]
                if len(rough) > k:
                    least = np.partition(rough, -k)[-k]
                    candidates = candidates[rough >= least - 1e-9 * max(1.0, abs(least))]
                exact = (vectors[candidates] * asked[i]).sum(axis=1)
                best = np.lexsort((known[candidates], -exact))[:k]
                owner += [names[i]] * len(best)
                ids.append(known[candidates[best]])
                scores.append(exact[best])
        none = [np.empty(0)]
        return pa.table(
            {
                "query_id": pa.array(owner, pa.int64()),
                "vec_id": np.concatenate(ids or none).astype(np.int64),
                "score": np.concatenate(scores or none),
            }
        )

    return run


def _leaf_groups(sizes: list[np.ndarray], group_rows: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """First group and number of groups of each leaf; neighbouring small leaves share one."""
    groups, parts, number = [], [], -1
    for tree in sizes:
        first, split, room = np.zeros(len(tree), np.int64), np.ones(len(tree), np.int64), 0
        for leaf, size in enumerate(tree.tolist()):
            if size > room:
                number += 1
                split[leaf] = max(1, math.ceil(size / group_rows))
                first[leaf], room = number, group_rows - size
                number += int(split[leaf]) - 1
            else:
                first[leaf], room = number, room - size
        groups.append(first)
        parts.append(split)
    return groups, parts


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    search_share: float = SEARCH_SHARE,
    min_search: int = MIN_SEARCH,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query.

    ``vectors`` holds vec_id (long) and embedding (array of numbers). Score is
    the inner product in double precision; the largest is nearest, and ties go
    to the smaller vec_id. Rows that are null, all zero, hold a null or
    non-finite component, or differ in length from most rows take no part, nor
    do rows without a vec_id. A repeated vec_id counts once, with its smallest
    vector. A query with fewer than k other vectors gets all that were found.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vector = F.transform("embedding", lambda x: x.cast("double")).alias("vector")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long").alias("vec_id"), vector).where(usable)
    rows = staged(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"))
    usual = lengths.orderBy(F.desc("n"), "length").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not usual:
        return spark.createDataFrame([], schema)
    total, longest = usual[0]["n"], usual[0]["longest"]
    rows = rows.where(F.size("vector") == usual[0]["length"])

    # Of equal vectors, only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    share = min(1.0, SAMPLE / total)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * share)).limit(2 * SAMPLE)
    sample = drawn.orderBy("vec_id").toArrow()
    sample = _lifted(_matrix(sample.column("vector")), longest) if sample.num_rows else np.zeros((1, usual[0]["length"] + 1), np.float32)
    rng = np.random.default_rng(7)
    trees = [Tree(sample, LEAF_SAMPLE, rng) for _ in range(TREES)]
    forest = spark.sparkContext.broadcast(trees)

    placed = staged(indexed.mapInArrow(_leaf_rows(forest, longest), "vec_id long, vector array<double>, leaves array<long>"), "leaves")
    per_leaf = placed.select(F.posexplode("leaves").alias("tree", "leaf"))
    sizes = [np.zeros(tree.leaves, np.int64) for tree in trees]
    for r in per_leaf.groupBy("tree", "leaf").count().collect():
        sizes[r["tree"]][r["leaf"]] = r["count"]
    groups, parts = _leaf_groups(sizes, group_rows)
    plan = [(t, leaf, int(g), int(p)) for t in range(TREES) for leaf, (g, p) in enumerate(zip(groups[t], parts[t], strict=True))]
    plan = F.broadcast(spark.createDataFrame(plan, "tree int, leaf long, first long, parts long"))

    queries = rows.where(is_query)
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    searched = min(1.0, max(search_share, min_search / total))
    shared = spark.sparkContext.broadcast(([tree.members(sample) for tree in trees], groups, parts))
    asked = queries.repartition(F.col("vec_id")).mapInArrow(_query_rows(forest, shared, searched), "group long, query_id long, query array<double>, opened array<long>")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    held = placed.select("vec_id", "vector", F.posexplode("leaves").alias("tree", "leaf")).join(plan, ["tree", "leaf"])
    held = held.select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        "vec_id",
        "vector",
        "leaf",
    )
    found = held.groupBy("group", "block").cogroup(asked.groupBy("group", "block")).applyInArrow(_rank(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
