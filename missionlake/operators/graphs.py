"""Connected components and shortest distances.

Every iteration is materialized to scratch storage, so lineage stays short and a lost executor costs one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import (
    materialize_with_count,
    materialized,
    materialize_with_metrics,
)


def components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` in the undirected edges ``a``, ``b``.

    Two nodes share a component if and only if a path connects them. The component id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    node with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor
    with each new hash, so a chain of any length takes a logarithmic number of ever cheaper iterations.
    Each seed is used twice: hubs formed in the first iteration have the lowest hashes, so their leaves
    merge into them in the second.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    merges = []
    while edge_count or not merges:
        mapping, node_count = materialize_with_count(
            _choose_merge_targets(edges, seed=len(merges) // 2)
        )
        merges.append((mapping, node_count))
        for endpoint, other_endpoint in ("ab", "ba"):
            joined = SaltedRows(edges, [endpoint], [other_endpoint], edge_count).join(
                mapping.toDF(endpoint, "target")
            )
            edges = joined.selectExpr(f"target AS {endpoint}", other_endpoint)
        edges, edge_count = materialize_with_count(_normalize_edges(edges))
    return _resolve_merges(merges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node_sql = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node_sql} AS target"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(target, xxhash64({seed}, target))").alias("target")
    )


def _resolve_merges(merges: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve each node's component by composing the merge mappings from the last (smallest) to the first."""
    last_mapping, _ = merges[-1]
    assignments = last_mapping.toDF("node", "component")
    for mapping, node_count in reversed(merges[:-1]):
        target_components = assignments.toDF("target", "component")
        joined = SaltedRows(mapping, ["target"], ["node"], node_count).join(
            target_components, "left"
        )
        assignments = joined.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return assignments


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its nearest ``source`` (the lowest on ties) and the distance in ``hops``.

    ``links`` has ``link`` and ``node`` columns, and all nodes of a link are one hop apart; a link with many
    nodes is never expanded into pairs. ``sources`` has a unique ``node`` and its ``source``.

    Links and nodes form a bipartite graph in which each arc is half a hop. Non-branching paths are first contracted
    into single weighted arcs, in a number of iterations logarithmic in their length. Distances are then propagated
    across the remaining junctions, and each interior vertex takes the nearer result from its path's two endpoints.
    """
    node_sql = "named_struct('node', node, 'link', IF(false, link, NULL))"
    link_sql = "named_struct('node', IF(false, node, NULL), 'link', link)"
    arcs, arc_count = materialize_with_count(
        _prune_redundant_links(links).selectExpr(
            f"stack(2, {node_sql}, {link_sql}, {link_sql}, {node_sql}) AS (tail, head)"
        )
    )
    sources = sources.withColumn(
        "link", F.lit(None).cast(links.schema["link"].dataType)
    )
    source_vertices = materialized(
        sources.selectExpr(
            f"{node_sql} AS vertex", "struct(0L AS length, source) AS nearest"
        )
    )
    walks = _walk_to_junctions(arcs, source_vertices, arc_count)
    junctions = _propagate_nearest(
        walks.filter("NOT is_inner"), source_vertices, arc_count
    )
    interior_vertices = _extend_along_walks(
        SaltedRows(walks.filter("is_inner"), ["vertex"], ["tail", "head"], arc_count),
        junctions,
    )
    reachable_nodes = junctions.unionByName(interior_vertices).filter(
        "vertex.node IS NOT NULL"
    )
    return reachable_nodes.selectExpr(
        "vertex.node", "int(nearest.length DIV 2) AS hops", "nearest.source"
    )


def _prune_redundant_links(links: DataFrame) -> DataFrame:
    """Drop single-node links and deduplicate two-node links that connect the same pair.

    These links do not affect distances, but would turn each of their nodes into a junction.
    """
    links, row_count = materialize_with_count(links.distinct())
    link_stats = links.groupBy("link").agg(
        F.count("*").alias("nodes"), F.array(F.min("node"), F.max("node")).alias("pair")
    )
    unique_pairs = (
        link_stats.filter("nodes = 2").groupBy("pair").agg(F.min("link").alias("link"))
    )
    required_links = (
        link_stats.filter("nodes > 2").select("link").union(unique_pairs.select("link"))
    )
    return SaltedRows(links, ["link"], ["node"], row_count).join(required_links)


def _walk_to_junctions(
    arcs: DataFrame, source_vertices: DataFrame, arc_count: int
) -> DataFrame:
    """For each arc, return the first junction in its direction as ``vertex``, and the ``length`` of the walk to it.

    A vertex is interior if it has degree two and is not a source. Uses pointer doubling (Wyllie, 1979): an unfinished
    walk stores its next arc in ``onward``, and each iteration appends that arc's walk.
    """
    interior_vertices = (
        arcs.groupBy("tail")
        .agg(
            F.count("*").alias("arcs"),
            F.min("head").alias("one"),
            F.max("head").alias("other"),
        )
        .filter("arcs = 2")
        .join(source_vertices.selectExpr("vertex AS tail"), "tail", "left_anti")
    )
    successors = interior_vertices.selectExpr(
        "tail AS head", "stack(2, one, other, other, one) AS (tail, onward)"
    )
    outgoing_arcs = successors.selectExpr(
        "head AS tail", "tail AS head", "true AS is_inner"
    )
    walks = arcs.join(successors, ["tail", "head"], "left").join(
        outgoing_arcs, ["tail", "head"], "left"
    )
    walks = walks.selectExpr(
        "tail",
        "head",
        "is_inner IS TRUE AS is_inner",
        "head AS vertex",
        "onward",
        "1L AS length",
    )
    prev_unfinished_count = None
    while True:
        walks, metrics = materialize_with_metrics(walks, unfinished=F.count("onward"))
        # If an iteration finishes no walks, the remaining ones are on cycles that no source can reach.
        if metrics["unfinished"] in (0, prev_unfinished_count):
            return walks.filter("onward IS NULL")
        prev_unfinished_count = metrics["unfinished"]
        suffix_sql = "struct(vertex, onward, length) AS rest"
        suffixes = walks.filter("is_inner").selectExpr(
            suffix_sql, "tail AS vertex", "head AS onward"
        )
        extended = walks.filter("onward IS NOT NULL").join(
            suffixes, ["vertex", "onward"]
        )
        walks = walks.filter("onward IS NULL").union(
            extended.selectExpr(
                "tail",
                "head",
                "is_inner",
                "rest.vertex",
                "rest.onward",
                "length + rest.length",
            )
        )


def _propagate_nearest(
    walks: DataFrame, source_vertices: DataFrame, arc_count: int
) -> DataFrame:
    """Find each junction's ``nearest`` source by relaxing arcs until nothing improves.

    One DataFrame holds the best result per junction and flags those updated in the last iteration.
    """
    arcs = SaltedRows(walks, ["vertex"], ["tail", "head"], arc_count)
    best = source_vertices.withColumn("is_new", F.lit(True))
    improved = True
    while improved:
        neighbours = _extend_along_walks(arcs, best.filter("is_new"))
        candidates = neighbours.union(_extend_along_walks(arcs, neighbours)).withColumn(
            "is_new", F.lit(True)
        )
        prev_best = best.withColumn("is_new", F.lit(False))
        merged = (
            prev_best.union(candidates)
            .groupBy("vertex")
            .agg(F.min(F.struct("nearest", "is_new")).alias("best"))
        )
        best, metrics = materialize_with_metrics(
            merged.select("vertex", "best.*"), improved=F.count_if("is_new")
        )
        improved = metrics["improved"]
    return best.drop("is_new")


def _extend_along_walks(walks: SaltedRows, distances: DataFrame) -> DataFrame:
    """Return the ``nearest`` source for each vertex that has a walk to a vertex in ``distances``."""
    candidate = F.struct(
        (F.col("nearest.length") + F.col("length")).alias("length"), "nearest.source"
    )
    return (
        walks.join(distances)
        .groupBy(F.col("tail").alias("vertex"))
        .agg(F.min(candidate).alias("nearest"))
    )
