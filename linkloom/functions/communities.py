"""Expressions over the community state of a vertex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string

from linkloom.functions.numbers import LONG_MAX

# Text output formats for vertex states and edges.
_STATE_FORMAT = "{community:%s, communitySigmaTot:%s, internalWeight:%s, nodeWeight:%s}"
_EDGE_FORMAT = "Edge(%s,%s,%s)"


def exact_square(weight: str) -> Column:
    """Return the square of a 64-bit SQL expression as a 38-digit decimal."""
    decimal_sql = f"CAST({weight} AS DECIMAL(19,0))"
    return expr(f"{decimal_sql} * {decimal_sql}")


def modularity_gain(
    total_weight: int,
    resolution: int = 1,
    weight: str = "weight",
    degree: str = "degree",
    is_current: str = "is_current",
) -> Column:
    """Return the modularity gain of assigning a vertex to a community.

    The gain is scaled to an integer so that ties compare exactly. It uses the ``weight`` from the
    vertex to the community's other members, the vertex's ``degree``, whether the community
    ``is_current``, and its total degree ``sigma_tot``. The arithmetic is 64-bit when the graph's
    total weight rules out overflow, and decimal otherwise.
    """
    sql_type = "BIGINT" if resolution * total_weight**2 <= LONG_MAX else "DECIMAL(19,0)"
    other_members_degree = f"(sigma_tot - IF({is_current}, {degree}, 0))"
    return expr(
        f"CAST({weight} AS {sql_type}) * {total_weight}"
        f" - CAST({degree} AS {sql_type}) * {other_members_degree} * {resolution}"
    )


def format_vertex_state() -> Column:
    """Format ``community``, ``sigma_tot``, ``internal_weight`` and ``node_weight`` as text."""
    return format_string(
        _STATE_FORMAT, "community", "sigma_tot", "internal_weight", "node_weight"
    )


def format_edge() -> Column:
    """Format ``src``, ``dst`` and ``weight`` as text."""
    return format_string(_EDGE_FORMAT, "src", "dst", "weight")
