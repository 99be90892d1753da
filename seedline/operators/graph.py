"""Resolve chains and connected components of linked names in a logarithmic number of iterations.

``links`` is an edge list with ``node`` and ``target`` columns. Edges only connect nodes that have
the same values in the ``scope`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from seedline.operators.joins import lookup
from seedline.sources.scratch import ScratchRun, owns_scratch, save_step


@owns_scratch
def follow_chains(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow each node's single outgoing edge to a terminal node, using pointer jumping.

    Returns the terminal node as ``target``, the number of ``hops``, and an ``ended`` flag that is
    false if the chain runs into a cycle. Each iteration doubles the distance covered from every
    node. An unresolved acyclic chain always resolves at least one node in the next iteration, so
    an iteration without progress means that all remaining chains run into cycles.
    """
    pending = save_step(
        links.withColumns({"hops": lit(1).cast("long"), "ended": lit(False)})
    )
    resolved = pending.limit(0)
    n_pending = pending.count()
    while n_pending:
        successors = resolved.unionByName(pending).select(
            *scope,
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("next"),
        )
        advanced = save_step(
            lookup(pending, successors, [*scope, "target"]).select(
                *scope,
                "node",
                coalesce("next.target", "target").alias("target"),
                (col("hops") + zeroifnull("next.hops")).alias("hops"),
                coalesce("next.ended", lit(True)).alias("ended"),
            )
        )
        resolved = resolved.unionByName(advanced.filter("ended"))
        pending = advanced.filter(~col("ended"))
        prev_n_pending = n_pending
        n_pending = pending.count()
        if n_pending == prev_n_pending:
            break
    return resolved.unionByName(pending)


def connected_components(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` in the edge list with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into its
    lowest-hash neighbour, which shrinks a graph of any shape by a constant factor on average.
    This repeats on the contracted graph until no edges remain. The first iteration orders nodes by
    value instead of hash, which resolves a star centred on its smallest node in a single step.
    """
    with ScratchRun() as scratch:
        levels = [save_step(_choose_representatives(links, scope, level=0))]
        while not (
            links := save_step(_contract_edges(links, levels[-1], scope))
        ).isEmpty():
            scratch.keep_only(links, *levels)
            levels.append(
                save_step(_choose_representatives(links, scope, level=len(levels)))
            )
        return scratch.hand_over(_resolve_components(levels, scope))


def _resolve_components(levels: Sequence[DataFrame], scope: Sequence[str]) -> DataFrame:
    components = levels[-1]
    for representatives in reversed(levels[:-1]):
        merged = components.select(
            *scope,
            col("node").alias("component"),
            col("component").alias("merged_into"),
        )
        components = lookup(representatives, merged, [*scope, "component"]).select(
            *scope, "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def _choose_representatives(
    links: DataFrame, scope: Sequence[str], level: int
) -> DataFrame:
    endpoints = ("node", "target")
    priorities = [
        xxhash64(lit(level), endpoint) if level else lit(0) for endpoint in endpoints
    ]
    candidates = [
        struct(priority, col(endpoint).alias("name"))
        for priority, endpoint in zip(priorities, endpoints)
    ]
    return (
        links.select(
            *scope,
            explode(array(*endpoints)).alias("end"),
            least(*candidates).alias("bid"),
        )
        .groupBy(*scope, col("end").alias("node"))
        .agg(F.min("bid")["name"].alias("component"))
    )


def _contract_edges(
    links: DataFrame, representatives: DataFrame, scope: Sequence[str]
) -> DataFrame:
    for endpoint in ("node", "target"):
        renames = {"node": endpoint, "component": f"{endpoint}_leader"}
        links = lookup(
            links, representatives.withColumnsRenamed(renames), [*scope, endpoint]
        )
    endpoints = (col("node_leader"), col("target_leader"))
    return (
        links.filter(endpoints[0] != endpoints[1])
        .select(
            *scope,
            least(*endpoints).alias("node"),
            greatest(*endpoints).alias("target"),
        )
        .distinct()
    )
