"""Connected components of schemes that are linked directly or transitively.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). A chain of n schemes takes about log n iterations. Each step is a
min aggregation and a join, so the edges of a high-degree node are never collected in one task.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, when

from navmill.operators.joins import join_lookup
from navmill.runtime import ScratchTable


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    new_low = least("low", "lowest").alias("low")
    return join_lookup(edges, min_neighbours, ["low"], "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, _get_min_neighbours(edges), ["high"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "scheme_code")
    is_unresolved = (count_if(col("end") == "high") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("scheme_code")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to the smallest node in its component (``low``).

    ``edges`` holds node pairs in the same two columns, with ``high`` greater than ``low``.
    """
    scratch_tables = cycle(
        [ScratchTable(edges.sparkSession), ScratchTable(edges.sparkSession)]
    )
    edges = next(scratch_tables).hold(edges.select("high", "low"))
    while not _has_converged(edges):
        edges = next(scratch_tables).hold(_small_star(_large_star(edges)))
    return edges


def with_component_id(
    schemes: DataFrame, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest scheme code in each scheme's connected component."""
    roots = find_component_roots(edges).select(col("high").alias("scheme_code"), "low")
    return schemes.join(roots, "scheme_code", "left").select(
        *schemes.columns, coalesce("low", "scheme_code").alias(output_col)
    )
