"""Equal-width binning.

Values are assigned to bins by comparing them with the exact edges that are reported. Dividing by
the bin width instead would put values that lie on an edge into the wrong bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.functions.expressions import pick

# One column's bin edges in ascending order, or None if the column has no values.
Edges = list[float] | None


def _equal_width_edges(low: float, high: float, bins: int) -> list[float]:
    width = (high - low) / bins
    return [low + i * width for i in range(bins)] + [high]


def left_closed_edges(low: float | None, high: float | None, bins: int) -> Edges:
    """Return histogram edges from ``low`` to ``high``, padded by 0.5 per side if they are equal."""
    if low is None:
        return None
    margin = 0.5 if low == high else 0.0
    return _equal_width_edges(low - margin, high + margin, bins)


def right_closed_edges(low: float | None, high: float | None, bins: int) -> Edges:
    """Return right-closed bin edges, with the first edge lowered to include the minimum.

    For a constant column, the range is centered on the value and padded by 0.1% of its magnitude
    on each side.
    """
    if low is None:
        return None
    if low != high:
        return [low - 0.001 * (high - low), *_equal_width_edges(low, high, bins)[1:]]
    margin = 0.001 * abs(low) or 0.001
    edges = _equal_width_edges(low - margin, high + margin, bins)
    if bins % 2 == 0:
        edges[bins // 2] = max(edges[bins // 2], low)
    return edges


def bin_index(
    value: Column, edges: Sequence[Edges], right_closed: bool = False
) -> Column:
    """Return the 0-based bin index of ``value``, using the edges for the row's ``column_no``."""
    bins = max((len(col_edges) - 1 for col_edges in edges if col_edges), default=1)
    index = F.when(value.isNull(), None)
    for i in range(1, bins):
        edge = pick([col_edges and col_edges[i] for col_edges in edges], "double")
        index = index.when(value <= edge if right_closed else value < edge, i - 1)
    return index.otherwise(bins - 1)


def bin_edge(edges: Sequence[Edges], index: Column) -> Column:
    """Return the bin edge at ``index``, using the edges for the row's ``column_no``."""
    return F.get(pick(edges, "array<double>"), index)
