"""Approximate nearest neighbours by Euclidean distance: NN-descent, then greedy graph search.

NN-descent (Dong, Charikar and Li, 2011) starts from a random graph and iteratively compares each
point's neighbours pairwise, since a neighbour's neighbour is likely a neighbour. A search traverses
that graph towards the query. Both run as iterative joins over the materialised graph, with points
hash-partitioned into blocks so that a vector is shuffled once per block, not once per comparison.
"""

from __future__ import annotations

import logging
import math
import statistics
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from clickcast.llm import neighbour_blocks as blocks
from clickcast.llm.lookups import join_salted, row_count
from clickcast.llm.storage import stored

logger = logging.getLogger(__name__)

DEGREE = 32
# Initial beam width and target recall. The search doubles the beam until it reaches the target.
BEAM_WIDTH = 256
MIN_RECALL = 0.9
# Number of queries sampled to estimate recall, and the required safety margin in standard errors.
RECALL_SAMPLE_SIZE = 256
STANDARD_ERRORS = 3
# NN-descent stops once an iteration replaces less than this fraction of the edges.
MIN_CHANGE = 0.5
# The first search pass converges once its top CONVERGENCE_FACTOR * k candidates are all expanded.
CONVERGENCE_FACTOR = 3
# Edges per point retained from the initial random graph to connect distant clusters during search.
LONG_RANGE_LINKS = 4
ENTRY_POINTS = 32
# Target number of vector components a task holds in memory during the local join.
BLOCK_VALUES = 16_000_000


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour graph index over deduplicated vectors.

    ``points`` holds ``id`` and ``vector``, ``links`` holds each point's adjacency list in
    ``targets``, and ``members`` maps each ``vec_id`` to the ``id`` of its point.
    """

    points: DataFrame
    links: DataFrame
    members: DataFrame
    dimensions: int
    n_points: int
    n_blocks: int


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for finite, non-zero embeddings, deduplicated by id."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    valid_rows = vectors.filter(F.col("vec_id").isNotNull() & is_valid)
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_rows.groupBy(vec_id).agg(F.min("embedding").alias("vector"))


def _block_id(key_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_col), n_blocks).alias("block")


def _group_by_block(df: DataFrame, key_col: str, n_blocks: int) -> GroupedData:
    return df.select("*", _block_id(key_col, n_blocks)).groupBy("block")


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark limits before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _init_random_neighbourhoods(
    points: DataFrame, n_points: int, degree: int
) -> DataFrame:
    """Assign each point to two random neighbourhoods, so that their overlap connects the graph."""
    n_buckets = max(1, n_points // degree)
    hubs = [
        2 * F.pmod(F.xxhash64("id", F.lit(seed)), n_buckets) + seed for seed in range(2)
    ]
    assignments = points.select(F.explode(F.array(*hubs)).alias("hub"), "id")
    neighbourhoods = assignments.groupBy("hub").agg(
        F.sort_array(F.collect_list("id")).alias("members")
    )
    return neighbourhoods.withColumn(
        "is_new", F.array_repeat(F.lit(True), F.size("members"))
    )


def _build_neighbourhoods(
    graph: DataFrame, max_incoming: int, order_by: Column
) -> DataFrame:
    """Return each ``hub`` with its neighbours and up to ``max_incoming`` reverse neighbours."""
    edges = graph.select(
        "id", F.inline(F.arrays_zip("neighbours", "distances", "is_new"))
    )
    incoming = (
        _top_n_per_group(
            edges.withColumnRenamed("neighbours", "hub"),
            max_incoming,
            "hub",
            order_by,
            "id",
        )
        .groupBy("hub")
        .agg(
            F.expr("collect_list(id) AS ids"),
            F.expr("collect_list(IF(is_new, id, NULL)) AS new"),
        )
    )
    outgoing = graph.selectExpr(
        "*", "id AS hub", "filter(neighbours, (_, n) -> is_new[n]) AS own_new"
    )
    members_new_first = "array_union(new, concat(neighbours, coalesce(ids, array())))"
    return (
        outgoing.join(incoming, "hub", "left")
        .withColumn("new", F.expr("array_union(own_new, coalesce(new, array()))"))
        .withColumn("members", F.expr(members_new_first))
        .selectExpr(
            "hub", "members", "transform(members, (_, n) -> n < size(new)) AS is_new"
        )
    )


def _refine_graph(
    graph: DataFrame | None,
    neighbourhoods: DataFrame,
    points: DataFrame,
    degree: int,
    n_blocks: int,
) -> DataFrame:
    """Run one NN-descent iteration: compare within neighbourhoods and keep each point's nearest."""
    neighbourhoods = stored(neighbourhoods.filter(F.array_contains("is_new", True)))
    radius = F.lit(math.inf)
    if graph is not None:
        points = points.join(
            graph.select("id", F.get("distances", degree - 1).alias("last")), "id"
        )
        radius = F.coalesce("last", radius)
    block_point_ids = neighbourhoods.select(
        _block_id("hub", n_blocks), F.explode("members").alias("id")
    ).distinct()
    members = block_point_ids.join(
        points.select("id", "vector", radius.alias("radius")), "id"
    )
    candidates = (
        _group_by_block(neighbourhoods, "hub", n_blocks)
        .cogroup(members.groupBy("block"))
        .applyInArrow(
            lambda left, right: blocks.local_join(left, right, degree),
            blocks.CANDIDATE_SCHEMA,
        )
    )
    if graph is not None:
        candidates = candidates.union(
            graph.select("id", "neighbours", "distances", F.lit(True))
        )
    grouped = _group_by_block(candidates, "id", n_blocks)
    return stored(
        grouped.applyInArrow(
            lambda table: blocks.merge_neighbour_candidates(table, degree),
            blocks.GRAPH_SCHEMA,
        )
    )


def build_index(
    vectors: DataFrame, degree: int = DEGREE, min_change: float = MIN_CHANGE
) -> NeighbourIndex:
    """Index rows of ``vec_id`` and ``embedding``, linking each to ``degree`` near neighbours.

    Identical vectors are deduplicated into one point. A row is dropped if its id is null, or if its
    vector is null, is all zeros, contains a null or non-finite value, or does not have the most
    common length. For duplicate ids, the smallest vector in sort order is kept. Other columns are
    ignored, and empty input produces an empty index.
    """
    valid_vectors = stored(_select_valid_vectors(vectors))
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, _ = length_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    distinct_vectors = stored(
        valid_vectors.groupBy("vector").agg(F.min("vec_id").alias("id"), row_count())
    )
    points = distinct_vectors.drop("n_rows")
    members = join_salted(valid_vectors, distinct_vectors, ["vector"]).select(
        "id", "vec_id"
    )

    n_points = points.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        2 * parallelism, math.ceil(n_points * 2 * degree * dimensions / BLOCK_VALUES)
    )
    initial_graph = _refine_graph(
        None,
        _init_random_neighbourhoods(points, n_points, degree),
        points,
        degree,
        n_blocks,
    )
    graph = initial_graph
    n_new_edges = n_points * degree
    iteration = 0
    while n_new_edges > min_change * n_points * degree:
        neighbourhoods = _build_neighbourhoods(
            graph, degree, F.xxhash64("id", "hub", F.lit(iteration))
        )
        graph = _refine_graph(graph, neighbourhoods, points, degree, n_blocks)
        iteration = iteration + 1
        n_new_edges = (
            graph.select(F.explode("is_new").alias("is_new")).filter("is_new").count()
        )

    long_range_links = initial_graph.select(
        "id", F.slice(F.reverse("neighbours"), 1, LONG_RANGE_LINKS).alias("far")
    )
    local_links = _build_neighbourhoods(
        graph, 4 * degree, F.col("distances")
    ).withColumnRenamed("hub", "id")
    links = local_links.join(long_range_links, "id").select(
        "id", F.array_union("members", "far").alias("targets")
    )
    return NeighbourIndex(
        points, stored(links), members, dimensions, n_points, n_blocks
    )


def _compute_distances(
    index: NeighbourIndex, queries: DataFrame, frontier: DataFrame, beam: int
) -> DataFrame:
    """Compute distances from each query to its ``targets``, keeping those within its ``radius``."""
    requests = (
        frontier.select("query_id", "radius", F.explode("targets").alias("target"))
        .groupBy("query_id", "radius", _block_id("target", index.n_blocks))
        .agg(F.collect_set("target").alias("candidates"))
        .join(queries, "query_id")
        .withColumnRenamed("query_id", "id")
    )
    return (
        requests.groupBy("block")
        .cogroup(_group_by_block(index.points, "id", index.n_blocks))
        .applyInArrow(
            lambda left, right: blocks.search_candidates(left, right, beam),
            blocks.QUERY_DISTANCE_SCHEMA,
        )
        .withColumn("is_open", F.lit(True))
    )


def _beam_search(
    index: NeighbourIndex, queries: DataFrame, beam: int, n_stable: int
) -> DataFrame:
    """Expand each query's ``beam`` nearest candidates until the top ``n_stable`` stop changing."""
    entry_points = (
        index.points.select("id").orderBy(F.xxhash64("id")).take(ENTRY_POINTS)
    )
    entry_ids = F.lit([row["id"] for row in entry_points]).cast("array<long>")
    self_matches = index.members.withColumnRenamed("vec_id", "query_id").join(
        queries, "query_id", "semi"
    )
    self_targets = self_matches.join(index.links, "id", "left").select(
        "query_id",
        F.array_prepend(F.coalesce("targets", F.array()), F.col("id")).alias("targets"),
    )
    initial_frontier = self_targets.union(queries.select("query_id", entry_ids))
    candidates = _compute_distances(
        index, queries, initial_frontier.withColumn("radius", F.lit(math.inf)), beam
    )

    query_window = Window.partitionBy("query_id")
    beam_radius = F.max(F.when(F.col("rank") == beam, F.col("distance"))).over(
        query_window
    )
    is_active = F.some(F.col("is_open") & (F.col("rank") <= n_stable)).over(
        query_window
    )
    state_columns = {
        "radius": F.coalesce(beam_radius, F.lit(math.inf)),
        "is_open": F.col("is_open") & is_active,
    }
    dedup_aggs = F.min("distance").alias("distance"), F.every("is_open").alias(
        "is_open"
    )
    while True:
        deduplicated = (
            candidates.repartition("query_id")
            .groupBy("query_id", "id")
            .agg(*dedup_aggs)
        )
        top_candidates = _top_n_per_group(
            deduplicated, beam, "query_id", "distance", "id"
        )
        top_candidates = stored(top_candidates.withColumns(state_columns).drop("rank"))
        if top_candidates.filter("is_open").isEmpty():
            return top_candidates
        frontier = (
            top_candidates.filter("is_open")
            .join(index.links, "id")
            .repartition("query_id")
        )
        visited = top_candidates.select(
            "query_id", "id", "distance", F.lit(False).alias("is_open")
        )
        candidates = visited.union(_compute_distances(index, queries, frontier, beam))


def _scan(index: NeighbourIndex, queries: DataFrame, n: int) -> DataFrame:
    """Find each query's ``n`` nearest points in every block by brute force."""
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index.n_blocks - 1)))
    requests = queries.withColumnRenamed("query_id", "id").withColumn(
        "radius", F.lit(math.inf)
    )
    return (
        requests.withColumn("block", block_ids)
        .groupBy("block")
        .cogroup(_group_by_block(index.points, "id", index.n_blocks))
        .applyInArrow(
            lambda left, right: blocks.search_block(left, right, n),
            blocks.QUERY_DISTANCE_SCHEMA,
        )
    )


def _get_nearest_rows(
    index: NeighbourIndex, candidates: DataFrame, k: int
) -> DataFrame:
    """Map candidate points back to rows and keep the top ``k`` per query, excluding self-matches."""
    nearest = _top_n_per_group(candidates, k + 1, "query_id", "distance", "id").drop(
        "rank"
    )
    members = _top_n_per_group(index.members, k + 1, "id", "vec_id").drop("rank")
    matches = nearest.join(members, "id").filter("vec_id != query_id")
    ranked = _top_n_per_group(matches, k, "query_id", "distance", "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "distance")


def _estimate_recall(
    results: DataFrame, ground_truth: list[Row], n_queries: int
) -> tuple[float, float]:
    """Estimate mean recall over all queries, and its standard error, from a ground-truth sample.

    A result that ties with the farthest true neighbour counts as a hit.
    """
    true_distances = defaultdict(list)
    hits = Counter()
    for row in ground_truth:
        true_distances[row.query_id].append(row.distance)
    if not true_distances:
        return 1.0, 0.0
    for row in results.filter(F.col("query_id").isin(*true_distances)).collect():
        hits[row.query_id] += row.distance <= max(true_distances[row.query_id])
    recalls = [
        hits[query_id] / len(distances)
        for query_id, distances in true_distances.items()
    ]
    variance = statistics.pvariance(recalls) * (1 / len(recalls) - 1 / n_queries)
    return statistics.mean(recalls), math.sqrt(variance)


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for each query (``vec_id``, ``embedding``).

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact Euclidean ``distance``
    in double precision; ties are broken by the smaller id. The indexed row with the query's own id
    is excluded, but serves as an entry point alongside a few fixed ones. Queries that would be
    invalid for indexing return no rows.

    Recall is measured against brute force on up to ``RECALL_SAMPLE_SIZE`` queries, and logged.
    Until its lower confidence bound exceeds ``min_recall``, all queries are retried with twice the
    ``beam`` and twice as many candidates required to converge. If the doubled beam would cover the
    whole index, the search falls back to brute force.
    """
    valid_queries = _select_valid_vectors(queries).filter(
        F.size("vector") == index.dimensions
    )
    valid_queries = stored(valid_queries.withColumnRenamed("vec_id", "query_id"))
    n_stable = CONVERGENCE_FACTOR * k
    sample_queries = valid_queries.orderBy(
        F.xxhash64("query_id", F.lit("probe")), "query_id"
    ).limit(RECALL_SAMPLE_SIZE)
    ground_truth = _get_nearest_rows(
        index, _scan(index, sample_queries, k + 1), k
    ).collect()
    beam = max(beam, n_stable)
    n_queries = valid_queries.count()
    while True:
        results = stored(
            _get_nearest_rows(
                index, _beam_search(index, valid_queries, beam, n_stable), k
            )
        )
        recall, std_error = _estimate_recall(results, ground_truth, n_queries)
        logger.info(
            "Recall with a beam of %d: %.3f, standard error %.3f",
            beam,
            recall,
            std_error,
        )
        if recall - STANDARD_ERRORS * std_error > min_recall:
            return results
        beam, n_stable = 2 * beam, 2 * n_stable
        if beam >= index.n_points:
            return _get_nearest_rows(index, _scan(index, valid_queries, k + 1), k)
