"""Merkle trees over indexed leaves, evaluated by time-forward processing (Chiang et al., 1995).

A node's sort key is (tier, tree, block, level, index), so children sort before their parents. The
upward sweep visits nodes in key order. Each node pops its messages from a priority queue and sends
its own digest to its parent. The downward sweep visits nodes in reverse order and sends each child
the suffix of its Merkle proof.

The priority queue uses external memory. A tier is a range of levels, and a block is one subtree
within a tier. Messages for later tiers are stored in a table in shared storage, those for later
blocks in Spark's external sort, and only those for the current block in a task's in-memory heap.
Blocks within a tier are independent, so a single tree of any size is processed in parallel.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    call_function,
    col,
    desc,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seedline.operators.joins import lookup
from seedline.sources.scratch import save_step

# One step per level: the concatenated sibling digests to the left and to the right of the path.
PROOF_TYPE = "array<struct<before: string, after: string>>"
_NODE = (
    "tree string, block long, level int, index long, width long, digest string, "
    "children array<string>"
)
_RUN = f"tree string, run long, children array<string>, root string, proof {PROOF_TYPE}"
_ROWS_PER_BATCH = 512


class MerkleForest:
    """Merkle trees built from leaves with a ``tree``, a zero-based ``index`` and a hex ``digest``.

    A leaf's ``width`` is the number of leaves in its tree. Each group of ``fanout`` consecutive
    nodes (the last may be smaller) gets the SHA-256 of their concatenated digests as its parent,
    until one node remains. A heap never holds more than ``fanout ** tier_levels`` messages.
    """

    def __init__(self, leaves: DataFrame, fanout: int, tier_levels: int):
        if fanout < 2 or tier_levels < 1:
            raise ValueError("a node needs room for two children, and a tier one level")
        self._fanout = fanout
        self._tier_levels = tier_levels
        # _fronts[i] is the frontier of nodes whose digests are the input to tier i.
        self._fronts = [leaves.withColumn("level", lit(0))]
        self._tiers = []
        while not (senders := self._fronts[-1].where("width > 1")).isEmpty():
            top = (len(self._tiers) + 1) * tier_levels
            messages = senders.select(
                "tree", self._block(top), "level", "index", "width", "digest"
            )
            sweep = partial(_propagate_digests_up, fanout=fanout, top=top)
            self._tiers.append(
                save_step(_sweep_blocks(messages, ["index"], sweep, _NODE))
            )
            block_roots = self._tiers[-1].where(f"level = {top} OR width = 1")
            self._fronts.append(block_roots.drop("block", "children"))

    def roots(self) -> DataFrame:
        """Return the root ``level`` and ``digest`` per ``tree``. A single leaf is its own root."""
        root_dfs = (frontier.where("width = 1") for frontier in self._fronts)
        return reduce(
            DataFrame.union, (df.select("tree", "level", "digest") for df in root_dfs)
        )

    def proven_leaves(self, root_proofs: DataFrame) -> DataFrame:
        """Return the leaves with their tree's ``root`` and their Merkle ``proof``.

        ``root_proofs`` is :meth:`roots` plus a ``proof`` to append to each leaf proof in the tree.
        Proof suffixes are shuffled once per run of siblings; full leaf proofs are never shuffled.
        """
        root_proofs = root_proofs.withColumnRenamed("digest", "root").withColumn(
            "index", lit(0)
        )
        propagated = root_proofs.limit(0)
        runs = root_proofs.sparkSession.createDataFrame([], _RUN).limit(0)
        for tier_index, tier in reversed(list(enumerate(self._tiers))):
            bottom = tier_index * self._tier_levels + 1
            top = (tier_index + 1) * self._tier_levels
            messages = root_proofs.where(col("level").between(bottom, top)).union(
                propagated
            )
            nodes = tier.select("tree", "block", "level", "index", "children")
            sweep_input = nodes.unionByName(
                messages.select("*", self._block(top)), allowMissingColumns=True
            )
            sort_cols = [desc("level"), desc("index"), isnull("root")]
            sweep = partial(
                _propagate_suffixes_down, fanout=self._fanout, bottom=bottom
            )
            runs = _sweep_blocks(sweep_input, sort_cols, sweep, _RUN)
            if tier_index:
                senders = self._fronts[tier_index].where("width > 1")
                propagated = self._with_proofs(senders, runs).select(
                    *root_proofs.columns
                )
        single_leaf_runs = (
            root_proofs.where("level = 0")
            .drop("level")
            .withColumnRenamed("index", "run")
        )
        runs = runs.unionByName(single_leaf_runs, allowMissingColumns=True)
        return self._with_proofs(self._fronts[0], runs).drop("level")

    def _block(self, top: int) -> Column:
        """Return a node's block id: the index of its ancestor at the tier's top level."""
        subtree_widths = lit(
            [self._fanout**height for height in range(self._tier_levels + 1)]
        )
        subtree_width = get(subtree_widths, top - col("level"))
        return call_function("div", col("index"), subtree_width).alias("block")

    def _with_proofs(self, nodes: DataFrame, runs: DataFrame) -> DataFrame:
        """Build each node's proof by prepending its sibling digests to its run's proof suffix."""
        position = (col("index") % self._fanout).cast("int")
        step = struct(
            array_join(F.slice("children", 1, position), "").alias("before"),
            array_join(F.slice("children", position + 2, self._fanout), "").alias(
                "after"
            ),
        )
        proof = when(col("width") > 1, array_prepend("proof", step)).otherwise(
            col("proof")
        )
        nodes_with_run = nodes.withColumn("run", expr(f"index div {self._fanout}"))
        return lookup(nodes_with_run, runs.hint("merge"), ["tree", "run"]).select(
            *nodes.columns, "root", proof.alias("proof")
        )


def _sweep_blocks(
    rows: DataFrame, sort_cols: list, sweep: Callable, schema: str
) -> DataFrame:
    """Sort each block by ``sort_cols`` and apply ``sweep``, which yields rows of ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = (row for batch in batches for row in batch.to_pylist())
        blocks = groupby(row_iter, itemgetter("tree", "block"))
        results = (result for _, block in blocks for result in sweep(block))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_rows = rows.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", *sort_cols
    )
    return sorted_rows.mapInArrow(sweep_partition, spark_schema)


def _propagate_digests_up(
    senders: Iterable[dict], fanout: int, top: int
) -> Iterator[dict]:
    """Yield a block's nodes bottom-up. Queue entries are (parent key, child index, child node)."""
    queue = []

    def send_to_parent(node: dict) -> None:
        parent_key = node["level"] + 1, node["index"] // fanout
        heappush(queue, (parent_key, node["index"], node))

    for sender in senders:
        send_to_parent(sender)
    while queue:
        (level, index), _, first_child = queue[0]
        children = []
        while queue and queue[0][0] == (level, index):
            children.append(heappop(queue)[-1]["digest"])
        node = first_child | {
            "level": level,
            "index": index,
            "width": (first_child["width"] + fanout - 1) // fanout,
            "digest": sha256("".join(children).encode()).hexdigest(),
            "children": children,
        }
        yield node
        if level < top and node["width"] > 1:
            send_to_parent(node)


def _propagate_suffixes_down(
    rows: Iterator[dict], fanout: int, bottom: int
) -> Iterator[dict]:
    """Yield a block's bottom-level nodes with their proof suffixes.

    The first row must be the message addressed to the block's root.
    """
    root_message = next(rows)
    queue = [(-root_message["level"], -root_message["index"], root_message["proof"])]
    for node in rows:
        *_, suffix = heappop(queue)
        children = node["children"]
        if node["level"] == bottom:
            yield root_message | {
                "run": node["index"],
                "children": children,
                "proof": suffix,
            }
            continue
        for position in range(len(children)):
            step = {
                "before": "".join(children[:position]),
                "after": "".join(children[position + 1 :]),
            }
            heappush(
                queue,
                (
                    1 - node["level"],
                    -node["index"] * fanout - position,
                    [step, *suffix],
                ),
            )
