"""DuckDB reference SQL for the fixed-iteration queries in :mod:`linkloom.plans.communities`."""

from linkloom.plans.inputs_sql import GRAPH_CTES

INITIAL_STATES = f"""
WITH {GRAPH_CTES}
SELECT vertex_id, vertex_id AS community, degree AS sigma_tot, internal_weight,
       degree - internal_weight AS node_weight,
       printf('{{community:%d, communitySigmaTot:%d, internalWeight:%d, nodeWeight:%d}}',
              vertex_id, degree, internal_weight, node_weight) AS state_text
FROM (SELECT vertex_id, degree, coalesce(sum(weight), 0)::BIGINT AS internal_weight
      FROM vertices LEFT JOIN (FROM arcs WHERE src = dst) ON src = vertex_id GROUP BY ALL)"""


def _build_cycle_sql(labels_table: str, comparison_op: str) -> str:
    return f"""(
    WITH totals AS (SELECT community, sum(degree) AS total FROM {labels_table} GROUP BY community),
    ties AS (
        SELECT src, community, sum(weight) AS weight
        FROM arcs JOIN {labels_table} ON vertex_id = dst WHERE src <> dst GROUP BY ALL),
    picks AS (
        SELECT DISTINCT ON (src) src, ties.community AS pick,
               weight * (SELECT sum(degree) FROM vertices)
               - degree * (total - if(ties.community = own.community, degree, 0)) AS gain
        FROM ties JOIN totals USING (community) JOIN {labels_table} own ON own.vertex_id = src
        ORDER BY src, gain DESC, pick DESC)
    SELECT vertex_id, if(gain > 0 AND pick {comparison_op} community, pick, community) AS community,
           degree
    FROM {labels_table} LEFT JOIN picks ON src = vertex_id)"""


COMMUNITIES_AFTER_ONE_PASS = f"""
WITH {GRAPH_CTES},
once AS MATERIALIZED {_build_cycle_sql("vertices", "<")},
twice AS MATERIALIZED {_build_cycle_sql("once", ">")}
SELECT vertex_id, once.community AS after_first, twice.community AS after_second
FROM once JOIN twice USING (vertex_id)"""

_LABEL_PROPAGATION_CTES = "".join(f""",
labels_{iteration + 1} AS MATERIALIZED (
    SELECT vertex_id, coalesce(winner, community) AS community
    FROM labels_{iteration}
    LEFT JOIN (SELECT DISTINCT ON (src) src, community AS winner
               FROM arcs JOIN labels_{iteration} ON vertex_id = dst WHERE src <> dst
               GROUP BY src, community ORDER BY src, sum(weight) DESC, community DESC)
        ON src = vertex_id)""" for iteration in range(10))

PROPAGATED_LABELS = f"""
WITH {GRAPH_CTES},
labels_0 AS (SELECT vertex_id, vertex_id AS community FROM vertices){_LABEL_PROPAGATION_CTES}
FROM labels_10"""
