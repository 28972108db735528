"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids fitted on a bounded sample split the vectors into lists. A vector near a boundary is in
several lists, and a search reads every list whose centroid is not much farther away than the few
nearest ones, however many these are. These centroids are found by walking a graph that links each to
its neighbours, held in memory. Lists are read in pages of limited size, and the queries of a list
stream past each of its pages. Each query searches its few nearest lists first; the others then return
only vectors that can still be among the best.

Inner products become distances by one more dimension that gives all vectors the length of the
longest; queries have 0 there (Bachrach et al. 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aislewise.llm.staging import written

SAMPLE_NUMBERS = 8_000_000  # components of all sampled vectors together: 64 MB
SAMPLED_PER_LIST = 5        # at least, so the sample also bounds how many lists there are
LIST_SIZE = 500
PAGE = 4_000
QUERIES_PER_PAGE = 50_000   # more of a list are dealt over several tasks
QUERY_BLOCK = 1_000
ASSIGNED_ROWS = 10_000
LINKS = 24
BOUNDARY = 0.1
REACH = 1.25
FIRST_LISTS = 4
SEED = 3


class Centroids(NamedTuple):
    """List centres in the lengthened space, and the longest length. ``links`` has each centre's nearest
    others, and ``entries`` centres spread over all of them, where a walk begins."""
    points: np.ndarray
    longest: float
    links: np.ndarray
    entries: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null or zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=-1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=-1), 0)


def _balanced_means(vectors: np.ndarray, lists: int, rounds: int) -> np.ndarray:
    """K-means that charges crowded lists a little extra distance, which keeps them balanced."""
    draw = np.random.default_rng(SEED)
    points = vectors[draw.choice(len(vectors), lists, replace=False)].copy()
    sizes = np.full(lists, len(vectors) / lists)
    for _ in range(rounds):
        own = np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), 4096):
            far = _squares(vectors[at:at + 4096], points)
            own[at:at + 4096] = (far + 0.2 * far.min(axis=1).mean() * (sizes * lists / len(vectors) - 1)).argmin(axis=1)
        sizes = np.bincount(own, minlength=lists)
        totals = np.zeros_like(points)
        np.add.at(totals, own, vectors)
        points = np.where(sizes[:, None] > 0, totals / np.maximum(sizes, 1)[:, None], points)
    return points


def fit_centroids(vectors: np.ndarray, lists: int, longest: float, rounds: int = 10) -> Centroids:
    """Centres in two levels: the vectors are parted into groups, and every group into its share of the
    lists, so the work grows with the root of their number."""
    lists = min(lists, len(vectors))
    groups = _balanced_means(vectors, round(lists ** 0.5), rounds)
    own = np.concatenate([_squares(vectors[at:at + 4096], groups).argmin(axis=1) for at in range(0, len(vectors), 4096)])
    share = np.diff(np.round(np.cumsum(np.bincount(own, minlength=len(groups))) * lists / len(vectors)), prepend=0)
    points = np.concatenate([_balanced_means(vectors[own == g], int(n), rounds) for g, n in enumerate(share) if n])
    return linked(points, longest)


def linked(points: np.ndarray, longest: float) -> Centroids:
    """Link centres to their nearest others, and pick entries one by one, each farthest from the others."""
    most = min(LINKS + 1, len(points))
    links = np.concatenate([np.argpartition(_squares(points[at:at + 1024], points), most - 1, axis=1)[:, :most]
                            for at in range(0, len(points), 1024)])
    entries, far = [0], _squares(points, points[:1])[:, 0]
    while len(entries) < len(points) ** 0.5:
        entries.append(int(far.argmax()))
        far = np.minimum(far, _squares(points, points[entries[-1:]])[:, 0])
    return Centroids(points, longest, links, np.array(entries))


def near_lists(vectors: np.ndarray, centroids: Centroids, ratio: float, first: int = 1) -> np.ndarray:
    """Distances from vectors to the lists within reach, infinite for all others: those whose centroid
    is at most ``ratio`` times as far as the ``first``-nearest one.

    The walk follows the links of every centroid within reach, starting from the entries. It ends only
    when none of those seen is left to follow, so their number has no limit.
    """
    far = np.full((len(vectors), len(centroids.points)), np.inf)
    far[:, centroids.entries] = np.sqrt(_squares(vectors, centroids.points[centroids.entries]))
    followed = np.zeros(far.shape, bool)
    first = min(first, far.shape[1])
    while True:
        reach = ratio * np.partition(far, first - 1, axis=1)[:, first - 1:first] + 1e-12
        row, at = np.nonzero((far <= reach) & ~followed)
        if not len(row):
            return np.where(far <= reach, far, np.inf)
        followed[row, at] = True
        seen = np.zeros(far.shape, bool)
        seen[row[:, None], centroids.links[at]] = True
        row, at = np.nonzero(seen & np.isinf(far))
        for cut in range(0, len(row), 65_536):
            r, c = row[cut:cut + 65_536], at[cut:cut + 65_536]
            far[r, c] = np.linalg.norm(vectors[r] - centroids.points[c], axis=1)


def boundary_lists(far: np.ndarray, centroids: Centroids) -> np.ndarray:
    """Which of the lists within reach take a copy of each vector: the nearest, and all whose boundary
    with it the vector lies close to, at most ``BOUNDARY`` of the way from there to its centroid."""
    own = far.argmin(axis=1)
    row, at = np.nonzero(np.isfinite(far))
    gap = ((centroids.points[at] - centroids.points[own[row]]) ** 2).sum(axis=1)
    taken = np.zeros(far.shape, bool)
    taken[row, at] = far[row, at] ** 2 - far[row, own[row]] ** 2 <= BOUNDARY * gap
    return taken


def _assign(centroids: Centroids, ratio: float, first: int, index: bool):
    """The vectors with each of their lists and its ``place`` from 0 by distance. For the ``index``,
    vectors are lengthened and go to ``boundary_lists`` only."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                x = np.array(part.column("vector").to_pylist(), np.float64)
                rest = np.sqrt(np.maximum(centroids.longest ** 2 - (x * x).sum(axis=1), 0)) if index else 0 * x[:, 0]
                far = near_lists(np.column_stack([x, rest]), centroids, ratio, first)
                row, lists = np.nonzero(boundary_lists(far, centroids) if index else np.isfinite(far))
                order = np.lexsort((far[row, lists], row))
                row, lists = row[order], lists[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                for cut in range(0, len(row), ASSIGNED_ROWS):
                    at = slice(cut, cut + ASSIGNED_ROWS)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(row[at])), part.column("vector").take(pa.array(row[at])),
                         pa.array(lists[at].astype(np.int32)), pa.array(place[at].astype(np.int32))],
                        ["id", "vector", "list", "place"])
    return assign


def _best_of_page(queries: np.ndarray, floors: np.ndarray, page: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of queries and of their ``k`` best vectors in a page, with the scores, leaving out
    those below the query's floor. Scores are summed in the order of the components, so that they do
    not depend on the page."""
    rough = queries @ page.T
    least = np.partition(rough, -min(k, len(page)), axis=1)[:, [-min(k, len(page))]]
    least = np.maximum(least, floors[:, None])
    row, at = np.nonzero(rough >= least - 1e-9 * np.maximum(1, np.abs(least)))
    return row, at, np.cumsum(queries[row] * page[at], axis=1)[:, -1]


def _search_pages(k: int):
    """Search every page for its queries. Rows arrive sorted by page, its vectors before its queries:
    the page is held in memory and any number of queries streams past it."""
    def matrix(part: pa.RecordBatch) -> np.ndarray:
        return np.array(part.column("vector").to_pylist(), np.float64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, page = None, np.zeros(0, np.int64), np.zeros((0, 0))
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                              for c in ("list", "page", "part", "asks")], axis=1)
            edges = np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *edges.tolist(), len(kinds)]):
                here, asks = tuple(kinds[start, :3]), kinds[start, 3]
                if not asks:
                    part = batch.slice(start, end - start)
                    new = part.column("id").to_numpy(), matrix(part)
                    ids, page = (np.concatenate([ids, new[0]]), np.concatenate([page, new[1]])) if here == held else new
                    held = here
                    continue
                for first in range(start, end, QUERY_BLOCK):
                    part = batch.slice(first, min(QUERY_BLOCK, end - first))
                    row, at, scores = _best_of_page(matrix(part), part.column("floor").to_numpy(), page, k)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(row)), pa.array(ids[at]), pa.array(scores)],
                        ["query", "id", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", reach: float = REACH) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row, itself left out.

    ``is_query`` picks the queries among the rows; all rows are searched. Returns ``query_id``,
    ``rank`` from 1, the found id and ``score``, the inner product in double precision; ties go to
    the smaller id. ``reach`` widens the search. Equal vectors are indexed once with their ``k + 1``
    smallest ids, as no others can be among the nearest, so any number of copies is cheap. Rows with
    unusable vectors (null, zero, or with null or non-finite components), null ids or another
    number of components than most take no part; a repeated id with one vector counts once.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0)).distinct()
    # Copies: the smallest ids of each vector, and one row that stands for them.
    ranked = rows.withColumn("copy", F.row_number().over(W.partitionBy("vector").orderBy("id")))
    copies = written(ranked.where(F.col("copy") <= k + 1), "vectors")
    lead = copies.where("copy = 1").select("id", "vector")
    members = copies.alias("c").join(lead.alias("l"), "vector").select(
        F.col("l.id").alias("lead"), F.col("c.id").alias("id"))
    asking = rows.where("asks").join(lead.withColumnRenamed("id", "lead"), "vector").select("id", "lead", "vector")
    asking = written(asking, "queries")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    found = lead.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    if not found["n"]:
        return asking.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col),
                             F.lit(0.0).alias("score")).limit(0)
    picked = lead.orderBy(F.xxhash64("id"), "id").limit(max(1, SAMPLE_NUMBERS // sizes["size"])).select("vector")
    sample = picked.toArrow().column(0).combine_chunks().flatten().to_numpy().reshape(-1, sizes["size"])
    rest = np.sqrt(np.maximum(found["longest"] ** 2 - (sample * sample).sum(axis=1), 0))
    centroids = fit_centroids(np.column_stack([sample, rest]),
                              min(-(-len(sample) // SAMPLED_PER_LIST), -(-found["n"] // LIST_SIZE)), found["longest"])

    schema = "id long, vector array<double>, list int, place int"
    postings = written(lead.mapInArrow(_assign(centroids, reach, 1, True), schema).drop("place"),
                       "postings")
    # A query can lie right at a centroid, so its nearest one alone is no measure for the others.
    asked = written(asking.select(F.col("lead").alias("id"), "vector").dropDuplicates(["id"])
                    .mapInArrow(_assign(centroids, reach, FIRST_LISTS, False), schema), "asked-lists")

    # One row per list, and the sample bounds their number.
    parts = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES_PER_PAGE).cast("int").alias("parts"))
    pages = F.broadcast(postings.groupBy("list").agg(F.ceil(F.count("*") / PAGE).cast("int").alias("pages"))
                        .join(parts, "list"))
    no_floor = F.lit(float("-inf"))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    def one(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), of).cast("int")

    def best(of: str, most: int) -> Column:
        return F.row_number().over(W.partitionBy(of).orderBy(F.desc("score"), "id")) <= most

    def search(asked: DataFrame) -> DataFrame:
        """Each part of a list's queries meets each page of its vectors in a task."""
        rows = (postings.join(pages, "list").withColumn("page", one("pages")).withColumn("part", every("parts"))
                .withColumns({"asks": F.lit(False), "floor": no_floor})
                .unionByName(asked.join(pages, "list").withColumn("page", every("pages"))
                             .withColumns({"part": one("parts"), "asks": F.lit(True)})))
        return (rows.drop("pages", "parts").repartition("list", "page", "part")
                .sortWithinPartitions("list", "page", "part", "asks")
                .mapInArrow(_search_pages(k + 1), "query long, id long, score double"))

    # The worst of k + 1 vectors found in the nearest lists is a floor for what other lists can add.
    first = search(asked.where(F.col("place") < FIRST_LISTS).drop("place").withColumn("floor", no_floor))
    first = written(first.groupBy("query", "id").agg(F.max("score").alias("score"))
                    .withColumn("good", best("query", k + 1)).where("good").drop("good"), "first-hits")
    floors = first.groupBy(F.col("query").alias("id")).agg(
        F.when(F.count("*") > k, F.min("score")).otherwise(no_floor).alias("floor"))
    others = search(asked.where(F.col("place") >= FIRST_LISTS).drop("place").join(floors, "id", "left")
                    .fillna(float("-inf"), "floor"))
    hits = first.union(others).groupBy("query", "id").agg(F.max("score").alias("score"))

    # Every vector stands for at least one row, so no more vectors than rows asked for can matter.
    hits = hits.withColumn("good", best("query", k + 1)).where("good")
    hits = (hits.join(members, hits.id == members.lead).select("query", members.id, "score")
            .withColumn("good", best("query", k + 1)).where("good"))
    answers = (asking.select(F.col("id").alias("query_id"), "lead").distinct()
               .join(hits, F.col("lead") == F.col("query")).where("query_id <> id"))
    return (answers.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id")))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
