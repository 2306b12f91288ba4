"""Hierarchical bin packing of document pieces into as few fixed-length sequences as possible.

Pieces are hash-partitioned into bounded-size cells, and each cell is packed best-fit decreasing.
Nearly full bins are final. The underfull bins of `fan_in` cells become the items of one cell at the
next level, which is packed the same way, until one cell remains. Only lengths are passed between
levels, not the pieces' contents.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.llm.corpus import get_unique_column_name
from armgauge.llm.tasks import ship_package
from armgauge.sources.scratch import materialize, release

_LEVEL_SCHEMA = "item bigint, bin bigint, offset bigint, cell bigint, load bigint, passed_up boolean"


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    A sequence holds `capacity` tokens and is nearly full once its fill ratio reaches `full_from`.
    A cell holds about `cell_items` items at every level. Its emptiest `cell_items / fan_in`
    underfull bins are repacked at the next level; fuller ones would gain least and are left as is.
    """

    capacity: int = 2048
    full_from: float = 0.99
    cell_items: int = 32_768
    fan_in: int = 32

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.cell_items:
            raise ValueError("fan_in must be between 2 and cell_items")


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces(doc_id, piece, length, ...)`.

    Pieces in a sequence are contiguous from offset 0. Every row is placed exactly once, including
    duplicates and null ids, and keeps its other columns; an existing `sequence_id` or `offset` is
    overwritten. Ties in length are broken by a hash of the id, so the result is independent of
    partitioning. A length that is null or outside 1 to `capacity` raises an error.
    """
    item_col = get_unique_column_name(pieces, "item")
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = materialize(
        pieces.withColumn(item_col, F.monotonically_increasing_id())
    )
    n_cells = max(math.ceil(indexed_pieces.count() / settings.cell_items), 1)
    tiebreaker = F.xxhash64("doc_id", "piece", "length")
    items = indexed_pieces.select(
        F.col(item_col).alias("item"),
        F.col("length").cast("bigint").alias("size"),
        tiebreaker.alias("tie"),
        F.pmod(tiebreaker, F.lit(n_cells)).alias("cell"),
    )
    layout = _place(items, n_cells, settings).toDF(item_col, "sequence_id", "offset")
    return indexed_pieces.join(layout, item_col).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, `doc_ids` and piece `lengths`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _place(
    items: DataFrame, n_cells: int, settings: PackingSettings, cell_offset: int = 0
) -> DataFrame:
    """Return each `item`'s final `bin` and `offset`. Cell numbering continues across levels."""
    ship_package(items.sparkSession)
    level = materialize(
        items.groupBy("cell").applyInArrow(
            lambda cell: _pack_cell(cell, cell_offset, settings), _LEVEL_SCHEMA
        )
    )
    if n_cells == 1:
        return level.select("item", "bin", "offset")
    underfull_bins = level.filter(F.col("passed_up") & (F.col("offset") == 0)).select(
        F.col("bin").alias("item"),
        F.col("load").alias("size"),
        F.col("bin").alias("tie"),
        F.floor(F.col("cell") / settings.fan_in).alias("cell"),
    )
    parent_layout = _place(
        underfull_bins,
        math.ceil(n_cells / settings.fan_in),
        settings,
        cell_offset + n_cells,
    )
    layout = materialize(
        level.join(
            parent_layout.toDF("bin", "merged_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("merged_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    )
    release(level)
    return layout


def _pack_cell(cell: pa.Table, cell_offset: int, settings: PackingSettings) -> pa.Table:
    cell = cell.sort_by(
        [("size", "descending"), ("tie", "ascending"), ("item", "ascending")]
    )
    sizes = cell["size"].fill_null(0).to_pylist()
    if sizes[0] > settings.capacity or min(sizes) < 1:
        raise ValueError(f"piece lengths must be from 1 to {settings.capacity}")
    bins, offsets, loads = map(np.array, pack_best_fit(sizes, settings.capacity))
    emptiest_bins = np.argsort(loads, kind="stable")[
        : settings.cell_items // settings.fan_in
    ]
    bins_to_repack = emptiest_bins[
        loads[emptiest_bins] < settings.full_from * settings.capacity
    ]
    return pa.table(
        {
            "item": cell["item"],
            "bin": (cell_offset + cell["cell"][0].as_py() << 32) + bins,
            "offset": offsets,
            "cell": cell["cell"],
            "load": loads[bins],
            "passed_up": np.isin(bins, bins_to_repack),
        }
    )


def pack_best_fit(
    sizes: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Put each item in the fullest bin it fits; return item bins, item offsets and bin loads."""
    bins, offsets, loads = [], [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index == len(free_spaces):
            bin_id = len(loads)
            loads.append(0)
        else:
            bin_id = bins_by_free_space[free_spaces[best_fit_index]].pop()
            if not bins_by_free_space[free_spaces[best_fit_index]]:
                del free_spaces[best_fit_index]
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        free_space = capacity - loads[bin_id]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(bin_id)
    return bins, offsets, loads
