"""Planar lat/long polygons, represented as arrays of edges from point ``a`` to point ``b``.

A polygon may be concave, have holes or consist of multiple parts. Points on the boundary count as inside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    exists,
    flatten,
    get,
    greatest,
    hypot,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from fleetwake.functions.geo import place

# Points within this distance of an edge (about 0.1 micrometres) count as on it, to absorb rounding error.
BOUNDARY_TOLERANCE_DEGREES = 1e-12


def polygon_edges(rings: Column) -> Column:
    """Return the edges of an array of rings, each an array of points. A ring need not repeat its first vertex."""

    def ring_edges(ring: Column) -> Column:
        return transform(
            ring,
            lambda vertex, i: struct(
                vertex.alias("a"), get(ring, (i + 1) % size(ring)).alias("b")
            ),
        )

    return F.filter(
        flatten(transform(rings, ring_edges)), lambda edge: edge.a != edge.b
    )


def covers(edges: Column, point: Column) -> Column:
    """Check whether a point is on the boundary or inside the polygon, using northward ray casting (even-odd rule)."""

    def crosses_ray(edge: Column) -> Column:
        is_eastward = edge.b["long"] > edge.a["long"]
        ends_east = edge.b["long"] > point["long"]
        return ((edge.a["long"] > point["long"]) != ends_east) & (
            (_cross_product(edge.a, edge.b, point) > 0) == is_eastward
        )

    def is_on_edge(edge: Column) -> Column:
        in_bounds = [
            _is_between(point[axis], edge.a[axis], edge.b[axis])
            for axis in ("lat", "long")
        ]
        return (
            in_bounds[0]
            & in_bounds[1]
            & (
                F.abs(_signed_distance(edge.a, edge.b, point))
                <= BOUNDARY_TOLERANCE_DEGREES
            )
        )

    return (size(F.filter(edges, crosses_ray)) % 2 == 1) | exists(edges, is_on_edge)


def fraction_before_exit(edges: Column, inside: Column, outside: Column) -> Column:
    """Return the fraction of the segment from ``inside`` to ``outside`` at which it first exits the polygon.

    A boundary intersection is not always an exit: the segment may touch a vertex or run along an edge. The
    sub-segment after each intersection is therefore tested at its midpoint.
    """

    def intersection_fraction(edge: Column) -> Column:
        intersects_line = _is_between(
            lit(0.0),
            _signed_distance(inside, outside, edge.a),
            _signed_distance(inside, outside, edge.b),
        )
        start_cross = _cross_product(edge.a, edge.b, inside)
        end_cross = _cross_product(edge.a, edge.b, outside)
        return when(intersects_line, try_divide(start_cross, start_cross - end_cross))

    def find_first_exit(fractions: Column) -> Column:
        def is_exit(fraction: Column, i: Column) -> Column:
            midpoint = (fraction + coalesce(get(fractions, i + 1), lit(1.0))) / 2
            return ~covers(
                edges,
                place(
                    *(
                        inside[axis] + midpoint * (outside[axis] - inside[axis])
                        for axis in ("lat", "long")
                    )
                ),
            )

        return coalesce(get(F.filter(fractions, is_exit), 0), lit(1.0))

    intersections = F.filter(
        transform(edges, intersection_fraction),
        lambda fraction: (fraction > 0) & (fraction < 1),
    )
    # Bind the sorted intersections to a lambda argument so they are evaluated once, however often they are referenced.
    return transform(
        array(sort_array(array_append(intersections, 0.0))), find_first_exit
    )[0]


def _cross_product(a: Column, b: Column, c: Column) -> Column:
    """Return twice the signed area of triangle abc. The sign indicates which side of the line from a to b point c is on."""
    return (b["lat"] - a["lat"]) * (c["long"] - a["long"]) - (b["long"] - a["long"]) * (
        c["lat"] - a["lat"]
    )


def _signed_distance(a: Column, b: Column, c: Column) -> Column:
    """Return the signed distance, in degrees, from c to the line through a and b."""
    return try_divide(
        _cross_product(a, b, c), hypot(b["lat"] - a["lat"], b["long"] - a["long"])
    )


def _is_between(value: Column, bound_a: Column, bound_b: Column) -> Column:
    return value.between(
        least(bound_a, bound_b) - BOUNDARY_TOLERANCE_DEGREES,
        greatest(bound_a, bound_b) + BOUNDARY_TOLERANCE_DEGREES,
    )
