"""Exact k-nearest-neighbour search over fund risk profiles, without a cross join.

Profile density is highly skewed: cash funds nearly coincide while a few funds are distant outliers,
so no single grid resolution works. The search uses a hierarchical grid whose cells double in size
at each level, and picks a level per profile:

1. Find the smallest enclosing cell that contains enough funds.
2. Use the funds in that cell to derive a radius guaranteed to contain the nearest neighbours.
3. Search the cells at that level that overlap the radius.

A cell is only searched from cells whose child cells were too sparse, which bounds the comparisons
against each fund per level. A distant outlier still has to scan an entire dense cluster, so cell
keys are salted and each task emits only its local nearest neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    conv,
    explode,
    floor,
    greatest,
    lag,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
)

from navmill.operators.joins import join_lookup
from navmill.operators.ordering import with_range_bucket
from navmill.operators.z_scores import PROFILE_COLUMNS
from navmill.runtime import materialize

# Profiles are quantized to a lattice with this many bits per axis, close to their rounding error.
# Funds on the same lattice point (a site) are treated as equal and share one search.
_LATTICE_BITS = 44
_BITS_PER_KEY = 15
_SITE_COLUMNS = tuple(f"site_{name}" for name in PROFILE_COLUMNS)
_CELL_COLUMNS = tuple(f"cell_{name}" for name in PROFILE_COLUMNS)


def with_lattice_coordinates(profiles: DataFrame) -> DataFrame:
    """Quantize each profile to integer lattice coordinates, added as ``site_*`` columns."""
    min_value, max_value = profiles.agg(
        F.min(least(*PROFILE_COLUMNS)), F.max(greatest(*PROFILE_COLUMNS))
    ).first()
    scale = (
        (2**_LATTICE_BITS - 1) / (max_value - min_value)
        if max_value != min_value
        else 0.0
    )
    return profiles.withColumns(
        {
            site: floor((col(z) - min_value) * scale)
            for site, z in zip(_SITE_COLUMNS, PROFILE_COLUMNS)
        }
    )


def _to_cell_coordinate(coordinate: Column) -> Column:
    return call_function("shiftright", coordinate, col("level"))


def _with_cell_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {
            cell: _to_cell_coordinate(col(site))
            for cell, site in zip(_CELL_COLUMNS, _SITE_COLUMNS)
        }
    )


def _explode_cells_within_radius(sites: DataFrame) -> DataFrame:
    radius = ceil("radius")
    for cell, site in zip(_CELL_COLUMNS, _SITE_COLUMNS):
        cell_range = sequence(
            _to_cell_coordinate(col(site) - radius),
            _to_cell_coordinate(col(site) + radius),
        )
        sites = sites.withColumn(cell, explode(cell_range))
    return sites


def _explode_levels(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    return _with_cell_coordinates(
        points.withColumn("level", explode(lit(list(levels))))
    )


def _euclidean_distance(columns: Sequence[str]) -> Column:
    deltas = [(col(name) - col("other")[name]).cast("double") for name in columns]
    return sqrt(sum(delta * delta for delta in deltas))


def _get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the limit per task before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def _z_order() -> list[Column]:
    """Build Z-order keys by interleaving coordinate bits, so each cell's sites sort contiguously.

    Parsing binary digits as octal spaces them three bits apart.
    """

    def spread_bits(site: str, bit_offset: int) -> Column:
        bits = shiftright(site, bit_offset).bitwiseAND((1 << _BITS_PER_KEY) - 1)
        return conv(F.bin(bits), 8, 10).cast("bigint")

    bit_offsets = reversed(range(0, _LATTICE_BITS, _BITS_PER_KEY))
    return [
        sum(
            spread_bits(site, offset) * 2**axis
            for axis, site in enumerate(_SITE_COLUMNS)
        )
        for offset in bit_offsets
    ]


def _find_search_levels(funds: DataFrame, k: int) -> DataFrame:
    """Find a low level at which each site's cell contains ``k`` funds, defaulting to the top level.

    A cell qualifies if it contains both ends of a run of ``k`` funds in Z-order. Runs do not cross
    range buckets, so a site near a bucket boundary may search a larger cell than necessary.
    """
    sort_keys = {f"z_order_{n}": key for n, key in enumerate(_z_order())}
    bucket_window = Window.partitionBy("band").orderBy(*sort_keys)

    def common_ancestor_level(offset: int) -> Column:
        first, last = (
            lag(struct(*_SITE_COLUMNS), n).over(bucket_window)
            for n in (offset, offset - k + 1)
        )
        differing_bits = greatest(
            *(first[site].bitwiseXOR(last[site]) for site in _SITE_COLUMNS)
        )
        return length(F.bin(differing_bits)) - (differing_bits == 0).cast("int")

    level = least(*map(common_ancestor_level, range(k)), lit(_LATTICE_BITS))
    bucketed = with_range_bucket(
        funds.select(*_SITE_COLUMNS).withColumns(sort_keys), *sort_keys
    )
    return (
        bucketed.withColumn("level", level)
        .groupBy(*_SITE_COLUMNS)
        .agg(F.min("level").alias("level"))
    )


def build_cell_index(funds: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Index each fund, as the struct ``other``, by level, cell and salt (``part``).

    There is one salt value per shuffle partition, so even a cell with every fund is not a hot key.
    """
    num_partitions = int(funds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(F.hash("scheme_code"), lit(num_partitions)).alias("part")
    candidate = struct(*funds.columns).alias("other")
    return _explode_levels(funds, levels).select(
        "level", *_CELL_COLUMNS, salt, candidate
    )


def _find_nearest_neighbours(funds: DataFrame, k: int) -> DataFrame:
    """Find each site's ``k`` nearest funds as ``other``, including funds on the site itself."""
    sites = materialize(_find_search_levels(funds, k))
    index = build_cell_index(
        funds, sites.agg(collect_set("level")).first()[0] or [_LATTICE_BITS]
    )
    cell_keys = ["level", *_CELL_COLUMNS]
    cell_salts = materialize(index.select(*cell_keys, "part").distinct())

    def join_candidates(cells: DataFrame) -> DataFrame:
        # Force sort-merge joins: Spark's size estimate ignores ``explode``, so a broadcast is unsafe.
        pairs = cells.join(cell_salts.hint("merge"), cell_keys).join(
            index.hint("merge"), [*cell_keys, "part"]
        )
        return pairs.withColumn("apart", _euclidean_distance(_SITE_COLUMNS))

    radii = (
        _get_top_n_per_key(
            join_candidates(_with_cell_coordinates(sites)), _SITE_COLUMNS, ["apart"], k
        )
        .groupBy(*_SITE_COLUMNS, "level")
        .agg(F.max("apart").alias("radius"))
    )
    candidates = join_candidates(_explode_cells_within_radius(radii)).filter(
        col("apart") <= col("radius")
    )
    return _get_top_n_per_key(
        candidates, _SITE_COLUMNS, ["apart", "other.scheme_code"], k
    ).select(*_SITE_COLUMNS, "other")


def find_similar_funds(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest other schemes for each scheme, breaking ties by lowest scheme code."""
    funds = with_lattice_coordinates(profiles)
    # Among funds on the same site, only the k + 1 lowest codes can be nearest neighbours.
    eligible = materialize(
        _get_top_n_per_key(funds, _SITE_COLUMNS, ["scheme_code"], k + 1).drop(
            "position"
        )
    )
    pairs = (
        join_lookup(funds, _find_nearest_neighbours(eligible, k + 1), _SITE_COLUMNS)
        .select(
            "scheme_code",
            col("other.scheme_code").alias("similar_scheme_code"),
            _euclidean_distance(PROFILE_COLUMNS).alias("distance"),
        )
        .filter(col("scheme_code") != col("similar_scheme_code"))
    )
    return _get_top_n_per_key(
        pairs, ["scheme_code"], ["distance", "similar_scheme_code"], k
    ).select(
        "scheme_code", col("position").cast("bigint"), "similar_scheme_code", "distance"
    )
