"""Assign documents to shards using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a document maps to the next node clockwise
from the hash of its text. No shard exceeds its capacity: overflow moves clockwise to the next shard
with spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). Adding a shard adds only its own
virtual nodes, so most documents keep their assignment.

Documents are assigned in parallel rounds. Each round routes them to the next shard with spare
capacity, which accepts them in a deterministic pseudo-random order; only the overflow is retried.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.llm.corpus import doc_key, text_or_empty
from armgauge.llm.ranking import with_rank
from armgauge.llm.texts import splitmix64
from armgauge.sources.scratch import materialize, release

MAX_RING_POINTS = 2**24


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring with `shards` shards and `virtual_nodes` virtual nodes per shard.

    `slack` is the fraction by which a shard may exceed the mean size. With zero slack, shard sizes
    differ by at most one; with more, fewer documents overflow, so fewer move when the ring changes.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of 0 or more"
            )
        if self.shards * self.virtual_nodes > MAX_RING_POINTS:
            raise ValueError(f"a ring has at most {MAX_RING_POINTS} points")

    def capacities(self, num_docs: int) -> np.ndarray:
        """Return the capacity of each shard for a corpus of `num_docs` documents."""
        total_capacity = math.ceil(num_docs * (1 + self.slack))
        return total_capacity // self.shards + (
            np.arange(self.shards) < total_capacity % self.shards
        )

    def points(self, shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of the given shards' virtual nodes and the owner of each."""
        owners = np.repeat(shard_ids, self.virtual_nodes)
        nodes = np.tile(np.arange(1, self.virtual_nodes + 1), len(shard_ids))
        positions = splitmix64((owners << 32 | nodes).astype(np.uint64)).view(np.int64)
        order = np.argsort(positions)
        return positions[order], owners[order].astype(np.int32)


def assign_shards(
    docs: DataFrame, ring: HashRing, *extra_cols: Column | str
) -> DataFrame:
    """Return each row's `doc_id`, `extra_cols`, `shard` and `slot` (a dense 0-based shard index).

    Identical texts (null counts as empty) share a shard unless it reaches capacity, in which case
    the smaller ids stay. Texts with more duplicates than any shard can hold are salted by id. Slots
    are ordered by a hash of id and text, so a shard is read in pseudo-random order. Duplicate rows
    each get their own slot. The result is independent of input order and partitioning.
    """
    hashed = materialize(
        docs.select(
            F.struct("doc_id", *extra_cols).alias("row"),
            F.xxhash64(text_or_empty()).alias("position"),
        )
    )
    num_pending = hashed.count()
    spare_capacity = ring.capacities(num_pending)
    pending = _salt_hot_keys(hashed, int(spare_capacity.max()))
    assigned_dfs = []
    while num_pending or not assigned_dfs:
        available_shards = (
            np.flatnonzero(spare_capacity) if num_pending else np.arange(ring.shards)
        )
        candidates = pending.withColumn(
            "shard", _next_shard_on_ring(ring, available_shards)
        )
        ranked = with_rank(candidates, "shard", [F.xxhash64("position"), "row.doc_id"])
        within_capacity = F.col("rank") < F.lit(spare_capacity)[F.col("shard")]
        assigned_dfs.append(ranked.filter(within_capacity).drop("rank"))
        pending = ranked.filter(~within_capacity).select("row", "position")
        for shard, count in assigned_dfs[-1].groupBy("shard").count().collect():
            spare_capacity[shard] -= count
            num_pending -= count
    release(hashed)
    assignments = reduce(DataFrame.union, assigned_dfs)
    with_slots = with_rank(assignments, "shard", [F.xxhash64("row.doc_id", "position")])
    return with_slots.select("row.*", "shard", F.col("rank").alias("slot"))


def write_shards(docs: DataFrame, ring: HashRing, output_path: str) -> None:
    """Write `doc_id`, `text` and `slot` to a new Parquet dataset partitioned by `shard`.

    Each file holds a contiguous range of slots.
    """
    assignments = assign_shards(docs, ring, doc_key()).select("doc", "shard", "slot")
    texts = docs.select(doc_key(), "text").dropDuplicates(["doc"])
    sharded = assignments.join(texts, "doc").select(
        "doc.doc_id", "text", "shard", "slot"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_path)


def _salt_hot_keys(hashed: DataFrame, capacity: int) -> DataFrame:
    """Salt hot ring positions with `doc_id`; otherwise each would fill only one shard per round."""
    # Safe to collect: each hot key exceeds shard capacity, so there are fewer hot keys than shards.
    hot_keys = (
        hashed.groupBy("position").count().filter(F.col("count") > capacity).collect()
    )
    is_hot_key = F.col("position").isin([position for position, _ in hot_keys])
    salted_position = F.xxhash64("position", "row.doc_id")
    return hashed.withColumn(
        "position", F.when(is_hot_key, salted_position).otherwise(F.col("position"))
    )


def _next_shard_on_ring(ring: HashRing, shard_ids: np.ndarray) -> Column:
    """Return the shard in `shard_ids` that owns the next virtual node clockwise from `position`."""
    node_positions, owners = ring.points(shard_ids)

    @F.arrow_udf("int")
    def lookup_shard(positions: pa.Array) -> pa.Array:
        return pa.array(
            owners[
                np.searchsorted(node_positions, positions.to_numpy())
                % len(node_positions)
            ]
        )

    return lookup_shard("position")
