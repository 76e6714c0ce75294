"""Distributed block matrix inversion, using square tiles that each fit in one task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.sources.scratch import materialize

# Target number of rows and columns per tile, which gives tiles of about 2 MB.
TILE_SIZE = 512

_TILE_SCHEMA = "row_block INT, column_block INT, cells ARRAY<DOUBLE>"


def compute_expected_visits(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the expected ``visits`` to ``target`` from ``source``, counting the initial state.

    ``transitions`` holds the probability (``chance``) of moving from ``source`` to ``target`` among
    the distinct ``state`` values in ``states``. The Markov chain must be absorbing. Returns the
    nonzero entries of the fundamental matrix, the inverse of I - Q, computed exactly by block
    Gauss-Jordan elimination with one pass over the tiles per block of states.
    """
    num_blocks = max(math.ceil(states.count() / TILE_SIZE), 1)
    block_offset = F.row_number().over(Window.partitionBy("block").orderBy("state")) - 1
    state_index = states.select(
        "state", F.pmod(F.hash("state"), F.lit(num_blocks)).alias("block")
    )
    state_index = materialize(state_index.withColumn("place", block_offset))
    tile_size = (state_index.agg(F.max("place")).first()[0] or 0) + 1
    row_index = state_index.toDF("source", "row_block", "row")
    column_index = state_index.toDF("target", "column_block", "column")

    flat_index = F.col("row") * tile_size + F.col("column")
    negated_q = transitions.join(row_index, "source").join(column_index, "target")
    negated_q = negated_q.select(
        "row_block", "column_block", flat_index, -F.col("chance")
    )
    block_id = F.floor(F.col("id") / tile_size).cast("int")
    identity = states.sparkSession.range(num_blocks * tile_size).select(
        block_id.alias("row_block"),
        block_id.alias("column_block"),
        (F.col("id") % tile_size * (tile_size + 1)).alias("cell"),
        F.lit(1.0).alias("value"),
    )
    tiles = _build_tiles(identity.union(negated_q), tile_size)
    for pivot in range(num_blocks):
        tiles = materialize(_eliminate_pivot_block(tiles, pivot, num_blocks, tile_size))
    return (
        tiles.select(
            "row_block", "column_block", F.posexplode("cells").alias("cell", "visits")
        )
        .filter(F.col("visits") != 0)
        .withColumns(
            {
                "row": F.floor(F.col("cell") / tile_size),
                "column": F.col("cell") % tile_size,
            }
        )
        .join(row_index, ["row_block", "row"])
        .join(column_index, ["column_block", "column"])
        .select("source", "target", "visits")
    )


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    def build_dense_tile(cells: pa.Table) -> pa.Table:
        tile = np.bincount(
            cells["cell"].to_numpy(), cells["value"].to_numpy(), tile_size * tile_size
        )
        return cells.select([0, 1])[:1].append_column("cells", pa.array([tile]))

    return entries.groupBy("row_block", "column_block").applyInArrow(
        build_dense_tile, _TILE_SCHEMA
    )


def _eliminate_pivot_block(
    tiles: DataFrame, pivot: int, num_blocks: int, tile_size: int
) -> DataFrame:
    """Run one step of in-place Gauss-Jordan inversion.

    Each tile depends on itself and up to three tiles from the pivot row and column.
    """

    def update_tile(input_tiles: pa.Table) -> pa.Table:
        row = input_tiles["to_row"][0].as_py()
        column = input_tiles["to_column"][0].as_py()
        coords = zip(
            input_tiles["row_block"].to_pylist(),
            input_tiles["column_block"].to_pylist(),
        )
        cells = (
            input_tiles["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, tile_size, tile_size)
        )
        tiles_by_coord = dict(zip(coords, cells, strict=True))
        result = np.linalg.inv(tiles_by_coord[pivot, pivot])
        if column != pivot:
            result = result @ tiles_by_coord[pivot, column]
        if row != pivot:
            result = -tiles_by_coord[row, pivot] @ result
        if pivot not in (row, column):
            result += tiles_by_coord[row, column]
        output_coords = input_tiles.select(["to_row", "to_column"]).rename_columns(
            ["row_block", "column_block"]
        )
        return output_coords[:1].append_column("cells", pa.array([result.ravel()]))

    def explode_target_blocks(block_col: str) -> Column:
        all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
        return F.explode(
            F.when(F.col(block_col) == pivot, all_blocks).otherwise(F.array(block_col))
        )

    return (
        tiles.withColumn("to_row", explode_target_blocks("row_block"))
        .withColumn("to_column", explode_target_blocks("column_block"))
        .groupBy("to_row", "to_column")
        .applyInArrow(update_tile, _TILE_SCHEMA)
    )
