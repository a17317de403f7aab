"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, the row key is hashed with each child's name to get an exponential variate, which is divided by
the child's weight. The child with the lowest score is selected (Weil et al., CRUSH, 2006), so children receive
rows in proportion to their weights. Scores do not depend on siblings, so rows never move between two subtrees
whose weights are unchanged. Uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    expr,
    lit,
    ln,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from touchline.functions.text import literal, quoted
from touchline.operators.ranking import with_global_row_number


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the hierarchy. The weight of a rack or region is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region increases the
    region's weight, so rows also move to its other shards; `with_new_shard` avoids that.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(f"region-{n // shards_per_region}", f"rack-{n // shards_per_rack}", n)
        for n in range(n_shards)
    ]


def with_new_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the layout plus a shard in a new region. Other weights are unchanged, so rows move only to that shard."""

    def find_unused_name(level: str) -> str:
        used_names = {getattr(shard, level) for shard in layout}
        return next(name for n in count() if (name := f"{level}-{n}") not in used_names)

    number = max((shard.number for shard in layout), default=-1) + 1
    return [
        *layout,
        Shard(find_unused_name("region"), find_unused_name("rack"), number, weight),
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Null is a valid key, and zero-weight shards receive no rows."""
    if len({shard.number for shard in layout}) < len(layout) or any(
        shard.weight < 0 for shard in layout
    ):
        raise ValueError("Shard numbers must differ, and weights cannot be negative")
    shards = sorted(shard for shard in layout if shard.weight > 0)
    if not shards:
        raise ValueError("At least one shard needs a positive weight")

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(child["name"], key), 12) + 0.5) / float(
            1 << 52
        )
        return struct(-ln(uniform) / child["weight"], child["place"].alias("place"))

    parent_indices, selected_idx = {(): 0}, lit(0)
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in shards:
            weights[
                (shard.region, shard.rack, str(shard.number))[:depth]
            ] += shard.weight
        children = [[] for _ in parent_indices]
        for idx, (path, weight) in enumerate(weights.items()):
            node_expr = f"({literal('/'.join(path))} AS name, {float(weight)!r}D AS weight, {idx} AS place)"
            children[parent_indices[path[:-1]]].append(node_expr)
        level = array(*(expr(f"array({', '.join(siblings)})") for siblings in children))
        selected_idx = array_min(transform(level[selected_idx], score_child))["place"]
        parent_indices = {path: idx for idx, path in enumerate(weights)}
    return expr(f"array({', '.join(str(shard.number) for shard in shards)})")[
        selected_idx
    ]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard in pseudorandom order.

    Rows with equal keys, including null keys and duplicate rows, share a shard but get distinct slots. Slots are
    computed by a range sort with offsets, so neither a shard nor a hot key has to go through a single task.
    """
    df = df.drop("shard", "slot")
    hashable_cols = [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    sharded = df.select(
        shard_for_key(col(key), layout).alias("shard"),
        xxhash64(*hashable_cols).alias("order"),
        spark_partition_id().alias("origin"),
        struct("*").alias("row"),
    )
    numbered = with_global_row_number(sharded, ["shard", "order", "origin"])
    # Safe to broadcast: at most one row per shard.
    shard_offsets = broadcast(
        numbered.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return numbered.join(shard_offsets, "shard").selectExpr(
        "row.*", "shard", "position - first AS slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet dataset partitioned by shard, one slot range per file."""
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
