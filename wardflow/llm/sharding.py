"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` comes from a hash of the document id and the
child's name, and the highest score wins. A child is therefore selected in proportion to its weight, and its score
is independent of its siblings (Weil, Brandt, Miller and Maltzahn, 2006). When one shard's weight changes, documents
move only into, or only out of, the subtrees containing it, never between two subtrees with unchanged weights.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    from_json,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from wardflow.llm.frames import unique_column_name
from wardflow.operators.sizes import shuffle_partitions

_BLOCKS_PER_PARTITION = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Rack and region weights are the sums of their shard weights; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, numbered from 0, filling racks and regions sequentially.

    If the last region is full, adding a shard creates a new region, so documents move only to the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(f"region-{n // shards_per_region}", f"rack-{n // shards_per_rack}", n)
        for n in range(num_shards)
    ]


def placement(tree: Sequence[Shard]) -> Column:
    """Return a struct of ``region``, ``rack`` and ``shard`` for each ``doc_id``, computed per row without a shuffle."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must differ.")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    leaf_weights = {
        (shard.region, shard.rack, shard.number): shard.weight
        for shard in tree
        if shard.weight
    }

    nodes, selected_index = [()], lit(0)
    for depth in (1, 2, 3):
        weights = Counter()
        for path, weight in sorted(leaf_weights.items()):
            weights[path[:depth]] += weight
        children = {parent: [] for parent in nodes}
        for index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"index": index, "name": json.dumps(path), "weight": weight}
            )
        level = _json_literal(
            list(children.values()),
            "array<array<struct<index: int, name: string, weight: double>>>",
        )
        nodes, selected_index = (
            list(weights),
            array_max(transform(level[selected_index], _rendezvous_score))["index"],
        )
    placements = [dict(zip(("region", "rack", "shard"), path)) for path in nodes]
    return _json_literal(
        placements, "array<struct<region: string, rack: string, shard: int>>"
    )[selected_index]


def _json_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _rendezvous_score(child: Column) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(col("doc_id").cast("bigint"), child["name"]), 12)
        + 0.5
    ) / 2**52
    return struct(
        (ln(uniform) / child["weight"]).alias("draw"), child["index"].alias("index")
    )


def assign_shards(documents: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add each document's ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index in the shard.

    Slots are ordered by a hash of the id, which randomizes the order within a shard. To avoid processing a whole
    shard in one task, the leading hash bits split it into blocks that are numbered independently, then offset by
    the sizes of the preceding blocks. Computing those sizes reads only the ids, and the number of blocks does not
    affect the result.

    Rows with the same id, or a null id, share a shard and get distinct slots, ordered by a hash of their text.
    Existing columns with any of the four output names are replaced.
    """
    placement_col, sort_col, block_col, offset_col = (
        unique_column_name(documents, name)
        for name in ("place", "sort_key", "block", "start")
    )
    block_bits = (
        _BLOCKS_PER_PARTITION * shuffle_partitions(documents) // max(len(tree), 1) + 1
    ).bit_length()
    slot_hash = xxhash64(col("doc_id").cast("bigint"), lit("slot"))
    with_placement = documents.withColumns(
        {
            placement_col: placement(tree),
            block_col: shiftright(slot_hash, 64 - block_bits),
            sort_col: struct(slot_hash, "doc_id", xxhash64("text")),
        }
    ).withColumns(
        {level: col(placement_col)[level] for level in ("region", "rack", "shard")}
    )

    # One row per shard and block, so the broadcast size is bounded by the tree size and partition count alone.
    shard_window = Window.partitionBy("shard").orderBy(block_col)
    block_offsets = (
        with_placement.groupBy("shard", block_col)
        .count()
        .withColumn(offset_col, F.sum("count").over(shard_window) - col("count"))
    )
    block_row_number = row_number().over(
        Window.partitionBy("shard", block_col).orderBy(sort_col)
    )
    block_offsets = block_offsets.select(
        struct("shard", block_col, offset_col).alias(offset_col)
    )
    join_condition = (col("shard") == col(offset_col)["shard"]) & (
        col(block_col) == col(offset_col)[block_col]
    )
    return (
        with_placement.withColumn("slot", block_row_number)
        .join(broadcast(block_offsets), join_condition, "left")
        .withColumn("slot", col(offset_col)[offset_col] + col("slot") - 1)
        .drop(placement_col, sort_col, block_col, offset_col)
    )


def count_shard_moves(
    documents: DataFrame, old_tree: Sequence[Shard], new_tree: Sequence[Shard]
) -> DataFrame:
    """Count the ``documents`` and text ``bytes`` moved by a tree change, per ``from_shard`` and ``to_shard``."""
    return (
        documents.groupBy(
            placement(old_tree)["shard"].alias("from_shard"),
            placement(new_tree)["shard"].alias("to_shard"),
        )
        .agg(
            expr("count(*) AS documents"),
            expr("coalesce(sum(octet_length(text)), 0) AS bytes"),
        )
        .filter("from_shard != to_shard")
    )


def write_shards(sharded_documents: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by region, rack and shard."""
    partition_cols = ["region", "rack", "shard"]
    sharded_documents.sortWithinPartitions(*partition_cols, "slot").write.partitionBy(
        *partition_cols
    ).parquet(path)
