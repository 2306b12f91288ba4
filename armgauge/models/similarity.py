"""Item-to-item similarity between activities, based on the members they have in common."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.content import filter_listed_activity_events
from armgauge.operators.joins import top_n_per_group
from armgauge.operators.learners import members

# Activities per matrix tile. Bounds task memory regardless of how many activities the app has.
TILE_WIDTH = 1024


def count_shared_users(baskets: DataFrame, tile_width: int = TILE_WIDTH) -> DataFrame:
    """Count the members `shared` by each activity pair, given each member's distinct `activities`.

    To avoid exploding a member's activities into pairs, each batch is encoded as a binary
    member-by-activity matrix X, and `X.T @ X` gives its co-occurrence counts. The count for an
    activity paired with itself is its total number of users.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["activities"].flatten().dictionary_encode()
            activity_ids = encoded.dictionary
            col_idx = encoded.indices.to_numpy()
            row_idx = np.repeat(
                np.arange(len(batch)), batch["activities"].value_lengths().to_numpy()
            )
            for left_offset, right_offset in product(
                range(0, len(activity_ids), tile_width), repeat=2
            ):
                counts = build_tile(row_idx, col_idx, left_offset).T @ build_tile(
                    row_idx, col_idx, right_offset
                )
                left_idx, right_idx = counts.nonzero()
                yield pa.record_batch(
                    {
                        "activity_id": activity_ids.take(left_idx + left_offset),
                        "neighbour_id": activity_ids.take(right_idx + right_offset),
                        "shared": counts[left_idx, right_idx].astype(np.int64),
                    }
                )

    def build_tile(row_idx: np.ndarray, col_idx: np.ndarray, offset: int) -> np.ndarray:
        in_tile = (col_idx >= offset) & (col_idx < offset + tile_width)
        matrix = np.zeros(
            (row_idx.max() + 1, col_idx[in_tile].max() - offset + 1), np.float32
        )
        matrix[row_idx[in_tile], col_idx[in_tile] - offset] = 1
        return matrix

    return (
        baskets.select("activities")
        .mapInArrow(
            count_cooccurrences,
            "activity_id string, neighbour_id string, shared bigint",
        )
        .groupBy("activity_id", "neighbour_id")
        .agg(F.sum("shared").alias("shared"))
    )


def compute_activity_similarity(
    learners: DataFrame, logs: DataFrame, app_structure: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each listed activity's top `limit` neighbours by exact Jaccard similarity of users."""
    baskets = (
        filter_listed_activity_events(logs, app_structure)
        .groupBy("learner_id")
        .agg(F.collect_set("activity_id").alias("activities"))
        .join(members(learners), "learner_id")
    )
    shared_users = F.col("shared")
    activity_users, neighbour_users = (
        F.max(shared_users).over(Window.partitionBy(key))
        for key in ("activity_id", "neighbour_id")
    )
    neighbours = (
        count_shared_users(baskets)
        .withColumn("neighbour_users", neighbour_users)
        .withColumn(
            "similarity",
            shared_users / (activity_users + F.col("neighbour_users") - shared_users),
        )
        .filter(F.col("activity_id") != F.col("neighbour_id"))
    )
    top_neighbours = top_n_per_group(
        neighbours, ["activity_id"], [F.desc("similarity"), "neighbour_id"], limit
    )
    return top_neighbours.select(
        "activity_id", "place", "neighbour_id", "shared", "similarity"
    )
