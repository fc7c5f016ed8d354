"""Approximate nearest neighbours by inner product.

A hierarchical k-means tree is fitted on a bounded sample; every vector is then assigned to
a leaf. A query walks the tree best-bin-first: a priority queue always opens the most
promising node next, until enough leaves are visited. How many are enough is calibrated on
the distinct vectors of the sample: visits widen until the wanted recall against brute force
is reached. A query whose leaves hold too few vectors for a full answer goes on to further
leaves, as long as there are any.

Neighbouring leaves are searched together, in bundles of bounded size; a leaf that holds a large
share of all vectors is spread over several. A bundle hands on no more than a query's best."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.common import staged

SAMPLE = 20_000
LEAF = 250
BRANCHES = 8
#: Vectors of a bundle, and queries that search it at a time.
BLOCK = 65_536
ASKED_AT_ONCE = 16_384
#: Bundles even of small tables, so that several tasks share the work.
MIN_BUNDLES = 8
NEIGHBOURS = 20
RECALL = 0.95
SCORED_AT_ONCE = 4_000_000


class KMeansTree:
    """Nodes in lists: centre, children (empty for a leaf) and leaf number.

    Vectors get one more component that lifts them to equal length, and queries a zero
    there. The nearest vector is then the one with the largest inner product."""

    def __init__(self, sample: np.ndarray, longest: float, leaf: int = LEAF, branches: int = BRANCHES, seed: int = 7):
        self.longest, self.centres, self.children, self.leaf = longest, [], [], []
        self.leaves = 0
        self._grow(self.lifted(sample), leaf, branches, np.random.default_rng(seed))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack((vectors, np.sqrt(rest)))

    def _grow(self, points: np.ndarray, leaf: int, branches: int, random) -> int:
        at = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        if len(points) > leaf:
            centres = points[random.choice(len(points), branches, replace=False)]
            for _ in range(10):
                nearest = self._nearest(points, centres)
                used = np.unique(nearest)
                centres = np.array([points[nearest == k].mean(axis=0) for k in used])
            nearest = self._nearest(points, centres)
            parts = [points[nearest == k] for k in np.unique(nearest)]
            if len(parts) > 1:
                self.children[at] = [self._grow(part, leaf, branches, random) for part in parts]
        if not self.children[at]:
            self.leaf[at] = self.leaves
            self.leaves += 1
        return at

    @staticmethod
    def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector: down the nearest centre at each level."""
        points, out = self.lifted(vectors), np.zeros(len(vectors), dtype=np.int32)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            children = self.children[node]
            if not children:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = self._nearest(points[rows], np.array([self.centres[c] for c in children]))
                todo += [(child, rows[nearest == k]) for k, child in enumerate(children)]
        return out

    def visit(self, query: np.ndarray, leaves: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order, and more until they hold
        ``least`` vectors by their ``sizes``. Leaves without vectors are passed over."""
        point = np.append(query / max(np.linalg.norm(query), 1e-300) * self.longest, 0)
        apart = ((np.array(self.centres) - point) ** 2).sum(axis=1).tolist()
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < least):
            _, node = heappop(queue)
            if not self.children[node] and (sizes is None or sizes[self.leaf[node]]):
                found.append(self.leaf[node])
                held += 0 if sizes is None else int(sizes[self.leaf[node]])
            for child in self.children[node]:
                heappush(queue, (apart[child], child))
        return found


def calibrated_visits(tree: KMeansTree, sample: np.ndarray, wanted: int, recall: float, queries: int = 200) -> int:
    """Fewest leaf visits that find ``recall`` of the true neighbours within the sample.
    Copies count once: they share a leaf and would make the first visits look sufficient."""
    sample = np.unique(sample, axis=0)
    sample = sample[np.random.default_rng(7).permutation(len(sample))]
    leaves = tree.assign(sample)
    found = np.zeros(tree.leaves)
    picked = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
    total = 0
    for at in picked:
        scores = sample @ sample[at]
        scores[at] = -np.inf
        best = np.argsort(-scores)[: min(wanted, len(sample) - 1)]
        turn = {leaf: n for n, leaf in enumerate(tree.visit(sample[at], tree.leaves))}
        np.add.at(found, [turn[leaf] for leaf in leaves[best]], 1)
        total += len(best)
    return int(np.searchsorted(np.cumsum(found), min(recall * total, total)) + 1)


def search_bundle(query_ids, queries, visits, ids, vectors, leaves, wanted):
    """(query_id, vec_id, score) of the ``wanted`` best vectors in a bundle for each query, from
    the leaves that it visits. Equal vectors are scored once; of their ids the smallest count."""
    order = np.argsort(ids, kind="stable")
    distinct, first, which = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
    by_vector = order[np.argsort(which.ravel(), kind="stable")]
    copies = np.bincount(which.ravel())
    starts = np.cumsum(copies) - copies
    copies = np.minimum(copies, wanted + 1)
    leaf_of = leaves[order][first]
    # One more than wanted, for the query itself, and some for sums that differ in their last bits.
    held = min(wanted + 12, len(distinct))
    scores, places = np.full((len(queries), held), -np.inf), np.zeros((len(queries), held), dtype=np.int64)
    asking, asked = np.repeat(np.arange(len(queries)), list(map(len, visits))), np.concatenate([*visits, []])
    for leaf in np.unique(leaf_of):
        here, rows = np.flatnonzero(leaf_of == leaf), asking[asked == leaf]
        for at in range(0, len(rows), max(1, SCORED_AT_ONCE // len(here))):
            some = rows[at : at + max(1, SCORED_AT_ONCE // len(here))]
            both = np.hstack((scores[some], queries[some] @ distinct[here].T))
            where = np.hstack((places[some], np.broadcast_to(here, (len(some), len(here)))))
            top = np.argpartition(-both, held - 1, axis=1)[:, :held]
            scores[some], places[some] = np.take_along_axis(both, top, 1), np.take_along_axis(where, top, 1)
    row, column = np.nonzero(scores > -np.inf)
    place = places[row, column]
    # Summed the same way for every vector, so equal vectors tie exactly.
    exact = np.concatenate([(queries[row[a : a + 50_000]] * distinct[place[a : a + 50_000]]).sum(axis=1) for a in range(0, len(row), 50_000)] or [[]])
    times = copies[place]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    row, exact, found = np.repeat(row, times), np.repeat(exact, times), ids[by_vector[np.repeat(starts[place], times) + nth]]
    others = found != query_ids[row]
    row, exact, found = row[others], exact[others], found[others]
    order = np.lexsort((found, -exact, row))
    row, exact, found = row[order], exact[order], found[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < wanted
    return pd.DataFrame({"query_id": query_ids[row[best]], "vec_id": found[best], "score": exact[best]})


def bundled(sizes: np.ndarray, block: int) -> tuple[list[int], list[int]]:
    """For every leaf its first bundle and the number of bundles that share it. Leaves next to
    each other in the tree go together as long as they hold ``block`` vectors at most."""
    first, shared, bundle, held = [], [], 0, 0
    for size in sizes.tolist():
        parts = max(1, -(-size // block))
        if held and held + size > block:
            bundle, held = bundle + 1, 0
        first.append(bundle)
        shared.append(parts)
        held += size
        if parts > 1:
            bundle, held = bundle + parts, 0
    return first, shared


def nearest_neighbours(
    vectors: DataFrame, query_rule: str, wanted: int = NEIGHBOURS, recall: float = RECALL, sample_rows: int = SAMPLE
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``wanted`` vectors with the largest inner product
    for every vec_id that ``query_rule`` selects, itself excluded.

    Vectors take no part when they are null, all zero, hold a null or non-finite component,
    or have another length than most. Repeated vec_ids count once, with their smallest vector."""
    spark = vectors.sparkSession
    sound = (
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(sound)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == usual["size"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    points = np.array(sample["embedding"].tolist())
    tree = KMeansTree(points, usual["longest"])
    visits = calibrated_visits(tree, points, wanted, recall)
    shared = spark.sparkContext.broadcast(tree)

    @pandas_udf("int")
    def leaf_of(embeddings: pd.Series) -> pd.Series:
        return pd.Series(shared.value.assign(np.array(embeddings.tolist())))

    placed = staged(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("leaf", leaf_of("embedding")), "vectors")
    # One number for each leaf reaches the driver; the tree bounds how many there are.
    sizes = np.zeros(tree.leaves, dtype=np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        sizes[leaf] = n
    first, shared_by = bundled(sizes, min(BLOCK, max(1, -(-int(sizes.sum()) // MIN_BUNDLES))))
    of_leaf = lambda values: F.element_at(F.lit(values), F.col("leaf") + 1)

    @pandas_udf("array<struct<bundle: int, leaves: array<int>>>")
    def bundles_of(embeddings: pd.Series) -> pd.Series:
        found = []
        for query in embeddings:
            leaves: dict[int, list[int]] = {}
            # One more than wanted, for the query itself.
            for leaf in shared.value.visit(query, visits, sizes, wanted + 1):
                for bundle in range(first[leaf], first[leaf] + shared_by[leaf]):
                    leaves.setdefault(bundle, []).append(leaf)
            found.append([{"bundle": bundle, "leaves": there} for bundle, there in leaves.items()])
        return pd.Series(found)

    queries = placed.where(query_rule)
    asked = staged(queries.select("vec_id", "embedding", F.inline(bundles_of("embedding"))), "queries")
    # A bundle that very many queries ask is searched by several tasks. The driver has one
    # number for each bundle.
    groups = {bundle: -(-n // ASKED_AT_ONCE) for bundle, n in asked.groupBy("bundle").count().collect()}
    groups = F.lit([groups.get(n, 0) for n in range(first[-1] + shared_by[-1])])
    of_bundle = F.element_at(groups, F.col("bundle") + 1)
    here = (
        placed.withColumn("bundle", (of_leaf(first) + F.pmod(F.xxhash64("vec_id"), of_leaf(shared_by))).cast("int"))
        .where(of_bundle > 0).withColumn("part", F.explode(F.sequence(F.lit(0), of_bundle - 1)))
    )
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), of_bundle).cast("int"))

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_bundle(
            asking["vec_id"].to_numpy(), np.array(asking["embedding"].tolist()), asking["leaves"].tolist(),
            there["vec_id"].to_numpy(), np.array(there["embedding"].tolist()), there["leaf"].to_numpy(), wanted,
        )

    keys = ["bundle", "part"]
    found = asked.groupBy(*keys).cogroup(here.groupBy(*keys)).applyInPandas(search, result)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
