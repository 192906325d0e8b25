"""DuckDB reference SQL for the queries in :mod:`linkloom.plans.graph`."""

from linkloom.plans.inputs_sql import GRAPH_CTES, TOKENIZE_TEMPLATE

LISTED_EDGES = f"""
SELECT try_cast(tokens[1] AS BIGINT) AS src, try_cast(tokens[2] AS BIGINT) AS dst,
       try_cast(coalesce(tokens[3], '1') AS BIGINT) AS weight
FROM (SELECT {TOKENIZE_TEMPLATE.format("line")} AS tokens FROM edge_lines)
WHERE len(tokens) IN (2, 3) AND list_bool_and([regexp_full_match(t, '[+-]?[0-9]+') FOR t IN tokens])
  AND src IS NOT NULL AND dst IS NOT NULL AND weight > 0"""

WEIGHTED_DEGREES = f"""
WITH {GRAPH_CTES}
SELECT vertex_id, coalesce(sum(weight), 0)::BIGINT AS in_weight, degree - in_weight AS out_weight
FROM vertices LEFT JOIN edges ON dst = vertex_id GROUP BY vertex_id, degree"""

MERGED_EDGES = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, sum(weight)::BIGINT AS weight,
       count(*) AS merged_rows
FROM graph_edges WHERE weight > 0 GROUP BY 1, 2"""

DIRECTED_EDGE_SIGHTINGS = """
SELECT src, dst, sum(weight)::BIGINT AS weight, min(seen_at) AS first_seen,
       max(seen_at) AS last_seen
FROM graph_edges WHERE weight > 0 GROUP BY src, dst"""

GRAPH_TOTALS = f"""
WITH {GRAPH_CTES}
SELECT count(*) AS vertices, count(*) FILTER (degree = 0) AS isolated,
       (SELECT count(DISTINCT (src, dst)) FROM arcs WHERE src < dst) AS pairs,
       (SELECT count(DISTINCT src) FROM edges WHERE src = dst) AS looped,
       coalesce(sum(degree), 0)::BIGINT AS total_weight,
       (SELECT count(*) FROM graph_edges WHERE weight IS NULL OR weight <= 0) AS rejected_rows
FROM vertices"""

EDGE_TRIPLETS = f"""
WITH {GRAPH_CTES}
SELECT src, dst, weight, src_community, dst_community, a.age AS src_age, b.age AS dst_age
FROM labelled LEFT JOIN people a ON a.person_id = src LEFT JOIN people b ON b.person_id = dst"""

NEIGHBOUR_AGES = f"""
WITH {GRAPH_CTES}
SELECT src AS vertex_id, sum(weight)::BIGINT AS weight, max(age) AS oldest,
       sum(age::HUGEINT * weight) / sum(weight) AS mean_age
FROM arcs JOIN people ON person_id = dst
WHERE src <> dst AND age BETWEEN 1 AND 120 GROUP BY src"""

TRIANGLE_COUNTS = f"""
WITH {GRAPH_CTES},
pairs AS MATERIALIZED (SELECT DISTINCT src, dst FROM arcs WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS vertex_id
    FROM pairs a JOIN pairs b ON b.src = a.dst JOIN pairs c ON c.src = a.src AND c.dst = b.dst)
SELECT vertex_id, neighbours, count(corners.vertex_id) AS triangles,
       if(neighbours = 1, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering
FROM (SELECT src AS vertex_id, count(DISTINCT dst) AS neighbours
      FROM arcs WHERE src <> dst GROUP BY src)
LEFT JOIN corners USING (vertex_id) GROUP BY vertex_id, neighbours"""
