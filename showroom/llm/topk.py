"""Exact top-k search by inner product with two cover trees.

Queries and candidates are indexed in a tree each: a node covers its points by a
centre and a radius.  Node pairs are searched together, best bound first, and a
pair is dropped when even its bound stays below the worst k-th score found so far
among the queries of its group.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.llm.scratch import stage

CANDIDATES_PER_CELL = 8192
QUERIES_PER_CELL = 2048
LEAF = 64
_LONG = 2**63 - 1


class Node:
    """Points ``lo:hi`` of the tree's order, within ``radius`` of ``centre``."""

    __slots__ = ("lo", "hi", "centre", "radius", "norm", "children")

    def __init__(self, lo: int, hi: int, centre: np.ndarray, radius: float):
        self.lo, self.hi, self.centre, self.radius = lo, hi, centre, radius
        self.norm, self.children = float(np.linalg.norm(centre)), []


def cover_tree(points: np.ndarray, leaf: int = LEAF, shrink: float = 0.8) -> tuple[np.ndarray, Node]:
    """Order of the points and the root node.

    A node's children cover its points with a radius ``shrink`` times its own;
    their centres are farther apart than that radius, and the first is the node's
    own centre.  Points left over in small covers share a last child."""
    order: list[int] = []

    def build(members: np.ndarray) -> Node:
        centre = points[members[0]]
        distance = np.linalg.norm(points[members] - centre, axis=1)
        node = Node(len(order), 0, centre, float(distance.max()))
        if len(members) <= leaf or node.radius == 0:
            order.extend(members.tolist())
        else:
            reach, rest, few = shrink * node.radius, members, []
            while len(rest):
                near = distance <= reach
                if near.sum() > leaf // 4:
                    node.children.append(build(rest[near]))
                else:
                    few.append(rest[near])
                rest = rest[~near]
                if len(rest):
                    distance = np.linalg.norm(points[rest] - points[rest[0]], axis=1)
            if few:
                few = np.concatenate(few)
                lo = len(order)
                order.extend(few.tolist())
                node.children.append(Node(lo, len(order), centre, float(
                    np.linalg.norm(points[few] - centre, axis=1).max())))
        node.hi = len(order)
        return node

    root = build(np.arange(len(points)))
    return np.array(order), root


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, point_ids: np.ndarray, k: int):
    """The k best points of each query: arrays of query id, point id and score.

    Vectors are whole numbers; equal scores go to the smaller id, and a query's own
    id is left out.  A score that needs more than 64 bits counts as the nearest number
    that fits."""
    largest = lambda x: max(1, int(x.max(initial=0)), -int(x.min(initial=0)))
    most = largest(queries) * largest(points) * max(1, queries.shape[1])
    # Doubles hold small sums exactly, 64-bit integers larger ones, Python's numbers all.
    kind = np.float64 if most < 2**52 else np.int64 if most <= _LONG else object
    q_order, q_root = cover_tree(queries.astype(np.float64))
    p_order, p_root = cover_tree(points.astype(np.float64))
    queries, query_ids = queries[q_order].astype(kind), query_ids[q_order]
    points, point_ids = points[p_order].astype(kind), point_ids[p_order]
    worst = np.full(len(queries), -np.inf)  # k-th score so far
    scores: list[np.ndarray] = [np.zeros(0, np.int64 if kind is object else kind)] * len(queries)
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    turn = count()

    def bound(q: Node, p: Node) -> float:
        rough = float(q.centre @ p.centre) + q.radius * p.norm + p.radius * q.norm + q.radius * p.radius
        longest = (q.norm + q.radius) * (p.norm + p.radius)
        return min(rough, longest) + 1e-9 * longest + 1e-3  # room for rounding

    pairs = [(-bound(q_root, p_root), next(turn), q_root, p_root)]
    while pairs:
        best, _, q, p = heapq.heappop(pairs)
        if -best < worst[q.lo:q.hi].min():
            continue
        if q.children or p.children:
            split_query = q.children and (not p.children or q.radius > p.radius)
            for pair in ([(c, p) for c in q.children] if split_query else [(q, c) for c in p.children]):
                if (b := bound(*pair)) >= worst[pair[0].lo:pair[0].hi].min():
                    heapq.heappush(pairs, (-b, next(turn), *pair))
            continue
        products = queries[q.lo:q.hi] @ points[p.lo:p.hi].T
        if kind is object:
            products = np.clip(products, -_LONG - 1, _LONG).astype(np.int64)
        ids = point_ids[p.lo:p.hi]
        products_ok = (products >= worst[q.lo:q.hi, None]) & (ids != query_ids[q.lo:q.hi, None])
        for i in np.flatnonzero(products_ok.any(axis=1)):
            at = products_ok[i]
            s = np.concatenate([scores[q.lo + i], products[i][at]])
            n = np.concatenate([found[q.lo + i], ids[at]])
            top = np.lexsort((-n, s))[::-1][:k]
            scores[q.lo + i], found[q.lo + i] = s[top], n[top]
            if len(top) == k:
                worst[q.lo + i] = s[top[-1]] if kind is np.float64 else np.nextafter(float(s[top[-1]]), -np.inf)
    sizes = [len(s) for s in scores]
    return np.repeat(query_ids, sizes), np.concatenate(found), np.concatenate(scores).astype(np.int64)


def _scaled(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       candidates: int = CANDIDATES_PER_CELL, queries: int = QUERIES_PER_CELL) -> DataFrame:
    """The k highest inner products of each query row of ``vectors`` (vec_id,
    embedding) with all other rows: query_id, rank, vec_id and score.

    Components count as ``floor(scale * x)``, and those and scores that need more than 64
    bits as the nearest number that fits.  Vectors that are null or hold null or non-finite
    components take no part, nor do rows without an id.  Of rows that share an id the
    largest vector counts.  Vectors are compared with those of their length.

    Queries and candidates are dealt into blocks of bounded size; each pair of
    blocks is a task's group, and the best of its results are ranked at the end."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", wrong)
    table = stage(vectors.filter(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"), _scaled(F.col("embedding"), scale).alias("v"))
        .groupBy("vec_id").agg(F.max("v").alias("v"), F.max("is_query").alias("is_query")), "vectors")
    total, asked = table.agg(F.count("*"), F.count_if("is_query")).first()
    p_blocks, q_blocks = -(-total // candidates) or 1, -(-asked // queries) or 1
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = table.select("vec_id", "v", F.lit(False).alias("asks"), block(p_blocks, 1).alias("p"), every(q_blocks).alias("q")) \
        .union(table.filter("is_query").select("vec_id", "v", F.lit(True), every(p_blocks), block(q_blocks, 2)))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def cell(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids = group["vec_id"].to_numpy()
        if not asks.any() or asks.all():
            return schema.empty_table()
        vectors = group["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = search(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        return pa.Table.from_arrays([pa.array(c) for c in found], schema=schema)

    best = rows.groupBy("p", "q", F.size("v").alias("length")).applyInArrow(cell, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best partners, among all rows, of every vector whose id is divisible by 50."""
    return top_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
