"""Find a DataFrame's inputs by inspecting its logical plan, without executing it."""

from pyspark.sql import DataFrame


def folders_read(rows: DataFrame) -> set[str]:
    """Return the fully qualified paths of the tables and checkpoints that a DataFrame reads."""
    table_paths = {
        path.toString()
        for relation in _get_file_relations(rows)
        for path in _seq_to_list(relation.location().rootPaths())
    }
    checkpoints = (
        leaf.rdd().getCheckpointFile() for leaf in _get_plan_leaves(rows, "LogicalRDD")
    )
    return table_paths | {
        location.get() for location in checkpoints if location.isDefined()
    }


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether a DataFrame reads exactly one file-based table and that table is bucketed."""
    relations = _get_file_relations(rows)
    return len(relations) == 1 and relations[0].bucketSpec().isDefined()


def _get_file_relations(rows: DataFrame) -> list:
    relations = (leaf.relation() for leaf in _get_plan_leaves(rows, "LogicalRelation"))
    return [
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    ]


def _get_plan_leaves(rows: DataFrame, node_name: str) -> list:
    root_plan = rows._jdf.queryExecution().analyzed()
    plans = [root_plan, *_seq_to_list(root_plan.subqueriesAll())]
    leaves = (leaf for plan in plans for leaf in _seq_to_list(plan.collectLeaves()))
    return [leaf for leaf in leaves if leaf.nodeName() == node_name]


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
