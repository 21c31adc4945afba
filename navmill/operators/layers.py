"""Pareto layers of return versus volatility within each peer group (non-dominated sorting).

A single sweep in descending return order finds the layers, but it is sequential, and a peer group
can be too large for one task. Large groups are therefore partitioned into a grid of tiles, by return
(rows) and volatility (columns). A tile does not need every point that dominates its funds, only the
boundary of each layer, propagated from the tiles above and to its left. Tiles on the same diagonal
run in parallel as one wave (wavefront parallelism). Empty tiles and waves are skipped, and a group
that fits in one tile finishes in the first wave.
"""

import math
import sys
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    expr,
    lead,
    lit,
    sqrt,
    struct,
    to_json,
)

from navmill.operators.joins import join_lookup
from navmill.operators.ordering import build_group_key, with_ranks
from navmill.operators.schemes import PEER_KEYS
from navmill.runtime import materialize, create_work_dir

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINT_COLUMNS = ("cagr_3y", "annualized_volatility")
_TILE_KEYS = ("peer_group", "row", "column")
_TILE_SCHEMA = (
    "peer_group string, row bigint, column bigint, "
    "cagr_3y double, annualized_volatility double, layer bigint, wave int"
)
# Sentinel wave values: a point with its final layer, and the maximum layer of a processed tile.
_SETTLED, _DEPTH = -1, -2


def _sweep_tile(points: pa.Table) -> pa.Table:
    """Assign layers to a tile's points (layer 0) and emit boundaries for the next non-empty tiles.

    A boundary is a point with a known layer and an infinite coordinate, so it dominates exactly
    the points that its layer would dominate in the receiving tile.
    """
    points = points.sort_by(
        [("cagr_3y", "descending"), ("annualized_volatility", "ascending")]
    )
    min_volatilities: list[float] = []
    layers = points["layer"].to_numpy().tolist()
    for index, volatility in enumerate(
        points["annualized_volatility"].to_numpy().tolist()
    ):
        dominating_layer = bisect_right(min_volatilities, volatility)
        layers[index] = layer = max(
            layers[index] or dominating_layer + 1, dominating_layer
        )
        min_volatilities[dominating_layer:layer] = [volatility] * (
            layer - dominating_layer
        )
    first_indices = np.searchsorted(
        np.maximum.accumulate(layers), np.arange(len(min_volatilities)) + 1
    )
    max_returns = points["cagr_3y"].to_numpy()[first_indices].tolist()

    is_tile_point = pc.equal(points["layer"], 0)
    tile_points = points.filter(is_tile_point)
    tile = tile_points.slice(0, 1).to_pylist()[0]
    row, column, below, right = (
        tile[name] for name in ("row", "column", "below", "right")
    )
    boundaries = [(row, column, math.inf, -math.inf, len(min_volatilities), _DEPTH)]
    if below is not None:
        volatility_bounds = _get_max_layer_by_boundary(min_volatilities).items()
        boundaries += [
            (below, column, math.inf, bound, n, below + column)
            for bound, n in volatility_bounds
        ]
    if right is not None:
        return_bounds = _get_max_layer_by_boundary(max_returns).items()
        boundaries += [
            (row, right, bound, -math.inf, n, row + right) for bound, n in return_bounds
        ]
    assigned_points = (
        tile_points.select([*_TILE_KEYS, *_POINT_COLUMNS])
        .append_column("layer", pa.chunked_array([layers]).filter(is_tile_point))
        .append_column("wave", [np.full(len(tile_points), _SETTLED, np.int32)])
    )
    boundary_cols = [[tile["peer_group"]] * len(boundaries), *zip(*boundaries)]
    return pa.concat_tables(
        [assigned_points, pa.table(boundary_cols, assigned_points.schema)]
    )


def _get_max_layer_by_boundary(boundaries: list[float]) -> dict[float, int]:
    return {boundary: layer for layer, boundary in enumerate(boundaries, 1)}


def _assign_grid_tiles(
    points: DataFrame, grids: DataFrame, tile_size: int
) -> DataFrame:
    """Assign points to tiles by rank, refining a group's grid until no tile exceeds ``tile_size``.

    Tiles overflow when return and volatility are correlated, as points cluster along a diagonal.
    """
    axes = {"row": -col("cagr_3y"), "column": col("annualized_volatility")}
    tile_indices = {axis: expr(f"(`{axis}` - 1) * side div points") for axis in axes}
    ranked_points = materialize(with_ranks(points, "point", ["peer_group"], axes))
    while True:
        tiled_points = join_lookup(ranked_points, grids, ["peer_group"]).withColumns(
            tile_indices
        )
        grid_status = materialize(
            tiled_points.groupBy(*_TILE_KEYS, "points", "side")
            .count()
            .groupBy(*grids.columns)
            .agg((F.max("count") > tile_size).alias("too_full"))
        )
        if grid_status.filter("too_full").isEmpty():
            return materialize(tiled_points)
        grids = grid_status.withColumn(
            "side", expr("if(too_full, 2 * side, side)")
        ).drop("too_full")


def build_tiled_points(funds: DataFrame, tile_size: int) -> DataFrame:
    """Assign the distinct points of each ``peer_group`` to tiles, and each tile to a ``wave``."""
    points = funds.groupBy("peer_group", *_POINT_COLUMNS).agg(
        F.min("scheme_code").alias("point")
    )
    group_sizes = points.groupBy("peer_group").agg(count("*").alias("points"))
    if group_sizes.filter(col("points") > tile_size).isEmpty():
        tiled_points = points.withColumns({"row": expr("0L"), "column": expr("0L")})
    else:
        tiles_per_side = ceil(sqrt(2 * col("points") / tile_size))
        tiled_points = _assign_grid_tiles(
            points, group_sizes.withColumn("side", tiles_per_side), tile_size
        )
    return tiled_points.selectExpr(
        *_TILE_KEYS, *_POINT_COLUMNS, "0L AS layer", "int(row + column) AS wave"
    )


def _get_non_empty_tiles(points: DataFrame) -> DataFrame:
    """Return non-empty tiles, with the row of the next one ``below`` and column of the next ``right``."""
    tiles = points.select(*_TILE_KEYS, "wave").distinct()
    below = lead("row").over(Window.partitionBy("peer_group", "column").orderBy("row"))
    right = lead("column").over(
        Window.partitionBy("peer_group", "row").orderBy("column")
    )
    return tiles.withColumns({"below": below, "right": right})


def _compute_layer_lower_bounds(tiles: DataFrame, max_layers: DataFrame) -> DataFrame:
    """Return one boundary per tile with the maximum layer of all tiles that strictly dominate it."""
    processed_tiles = max_layers.select(
        "peer_group", struct("row", "column", "layer").alias("earlier")
    )
    return (
        tiles.join(processed_tiles, "peer_group")
        .filter("earlier.row < row AND earlier.column < column")
        .groupBy(*_TILE_KEYS)
        .agg(F.max("earlier.layer").alias("layer"))
        .withColumns(dict(zip(_POINT_COLUMNS, map(lit, (math.inf, -math.inf)))))
    )


def compute_pareto_layers(analytics: DataFrame, tile_size: int = 500_000) -> DataFrame:
    """Compute each fund's Pareto layer: 1 if no peer dominates it on return and volatility.

    Otherwise it is one more than the maximum layer of its dominating peers. Tied funds share a
    layer. Each task holds at most ``tile_size`` funds at a time, plus the layer boundaries.
    """
    spark = analytics.sparkSession
    columns = ["scheme_code", *PEER_KEYS, *_POINT_COLUMNS]
    peer_group = to_json(build_group_key(PEER_KEYS)).alias("peer_group")
    funds = materialize(
        analytics.dropna(subset=list(_POINT_COLUMNS)).select(*columns, peer_group)
    )
    work_dir = create_work_dir(spark, "layers")

    def append_and_reload(df: DataFrame) -> DataFrame:
        df.write.mode("append").partitionBy("wave").parquet(work_dir)
        return spark.read.schema(_TILE_SCHEMA).parquet(work_dir)

    state = append_and_reload(build_tiled_points(funds, tile_size))
    tiles = materialize(_get_non_empty_tiles(state))
    for wave in sorted(tiles.agg(collect_set("wave")).first()[0]):
        wave_tiles, wave_points = (
            df.filter(col("wave") == wave).drop("wave") for df in (tiles, state)
        )
        lower_bounds = _compute_layer_lower_bounds(
            wave_tiles, state.filter(col("wave") == _DEPTH)
        )
        tile_groups = (
            wave_points.unionByName(lower_bounds)
            .join(wave_tiles, list(_TILE_KEYS))
            .groupBy(*_TILE_KEYS)
        )
        state = append_and_reload(tile_groups.applyInArrow(_sweep_tile, _TILE_SCHEMA))
    assigned_points = state.filter(col("wave") == _SETTLED)
    return funds.join(assigned_points, ["peer_group", *_POINT_COLUMNS]).select(
        *columns, "layer"
    )
