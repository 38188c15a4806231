"""Partition candidate groups into tiles of bounded weight, each processed by a single task.

Each member has a ``group``, a ``node``, a ``weight`` and a component ``label`` shared by nodes known to be connected.
A group's ID is the ID of one of its nodes, the representative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows

# Target weight of each block within a group. A tile consists of one or two blocks.
BLOCK_WEIGHT = 1 << 20


def with_block_count(members_df: DataFrame, count: int) -> DataFrame:
    """Add a ``blocks`` column with the number of blocks needed for each member's group."""
    blocks_df = members_df.groupBy("group").agg(
        F.expr(_block_count_sql("sum(weight)", "count(*)")).alias("blocks")
    )
    return SaltedRows(members_df, ["group"], ["node"], count).join(blocks_df)


def tile_within_blocks(members_df: DataFrame) -> DataFrame:
    """Assign one ``tile`` per block, which keeps the cost linear. A group's representative is in all its blocks."""
    blocks_sql = "IF(node = group, sequence(0L, blocks - 1), array(pmod(xxhash64(group, node), blocks)))"
    assigned_df = members_df.selectExpr("*", f"explode({blocks_sql}) AS block")
    return assigned_df.selectExpr("xxhash64(group, block) AS tile", "node", "label")


def find_unresolved_groups(members_df: DataFrame, count: int) -> DataFrame:
    """Return the members of groups with multiple labels, adding the columns that ``tile_across_blocks`` needs.

    Also adds ``outsiders``, the number of members outside the group's main (highest-weight) label.
    """
    labels_df = members_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    groups_df = labels_df.groupBy("group").agg(
        F.max(F.struct("weight", "size", "label")).alias("main"),
        F.sum("weight").alias("weight"),
        F.sum("size").alias("size"),
    )
    unresolved_df = groups_df.filter("size > main.size").selectExpr(
        "group",
        "main.label AS main_label",
        "size - main.size AS outsiders",
        f"{_block_count_sql('main.weight', 'main.size')} AS inner_blocks",
        f"{_block_count_sql('weight - main.weight', 'size - main.size')} AS outer_blocks",
    )
    return SaltedRows(members_df, ["group"], ["node"], count).join(unresolved_df)


def tile_across_blocks(members_df: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside the main label with every other member of its group.

    Main-label blocks are never paired with each other, so a large, already connected component has linear cost.
    """
    hash_sql = "xxhash64(group, node)"
    paired_df = members_df.selectExpr(
        "*",
        f"IF(label = main_label, outer_blocks + pmod({hash_sql}, inner_blocks), pmod({hash_sql}, outer_blocks)) AS own",
        "explode(sequence(0L, outer_blocks + IF(label = main_label, 0, inner_blocks) - 1)) AS other",
    )
    return paired_df.selectExpr(
        "xxhash64(group, least(own, other), greatest(own, other)) AS tile",
        "node",
        "label",
    )


def _block_count_sql(weight: str, size: str) -> str:
    return f"least(ceil(({weight}) / {BLOCK_WEIGHT}), {size})"
