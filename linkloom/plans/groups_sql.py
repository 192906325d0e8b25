"""DuckDB reference SQL for the queries in :mod:`linkloom.plans.groups`."""

from linkloom.plans.inputs_sql import GRAPH_CTES

COMMUNITY_TIES = f"""
WITH {GRAPH_CTES}
SELECT src AS vertex_id, community, sum(weight)::BIGINT AS weight
FROM arcs JOIN vertices ON vertices.vertex_id = dst WHERE src <> dst GROUP BY src, community"""

PARTICIPATION = f"""
SELECT vertex_id, count(*) AS communities, 1 - sum(share * share) AS participation
FROM (SELECT vertex_id, weight / sum(weight) OVER (PARTITION BY vertex_id) AS share
      FROM ({COMMUNITY_TIES}))
GROUP BY vertex_id"""

COMMUNITY_TOTALS = f"""
WITH {GRAPH_CTES}
SELECT vertex_id, community, degree, count(*) OVER own AS members,
       (sum(degree) OVER own)::BIGINT AS sigma_tot
FROM vertices WINDOW own AS (PARTITION BY community)"""

MODULARITY_GAINS = f"""
WITH {GRAPH_CTES},
totals AS (SELECT community, sum(degree) AS sigma_tot FROM vertices GROUP BY community)
SELECT t.vertex_id, t.community,
       (weight * (SELECT sum(degree) FROM vertices)
        - degree * (sigma_tot - if(t.community = v.community, degree, 0)))::DECIMAL(38, 0) AS gain,
       t.community = v.community AS is_current
FROM ({COMMUNITY_TIES}) t
JOIN vertices v ON v.vertex_id = t.vertex_id JOIN totals ON totals.community = t.community"""

_COMMUNITY_CTES = f"""{GRAPH_CTES},
communities AS (
    SELECT community, members, volume, coalesce(inner_weight, 0)::BIGINT AS inner_weight,
           sum(volume) OVER () AS total
    FROM (SELECT community, count(*) AS members, sum(degree) AS volume FROM vertices GROUP BY ALL)
    LEFT JOIN (SELECT src_community AS community, sum(weight) AS inner_weight
               FROM labelled WHERE src_community = dst_community GROUP BY ALL) USING (community))"""

MODULARITY = f"""
WITH {_COMMUNITY_CTES}
SELECT count(*) AS communities, coalesce(sum(volume), 0)::BIGINT AS total_weight,
       coalesce(fsum(2 * inner_weight / total - (volume / total) ** 2) FILTER (total > 0), 0)
           AS modularity
FROM communities"""

COMPRESSED_EDGES = f"""
WITH {_COMMUNITY_CTES}
SELECT least(src_community, dst_community) AS src, greatest(src_community, dst_community) AS dst,
       sum(weight)::BIGINT AS weight
FROM labelled WHERE src_community <> dst_community GROUP BY 1, 2
UNION ALL SELECT community, community, inner_weight FROM communities"""

COMMUNITY_PROFILES = f"""
WITH {_COMMUNITY_CTES}
SELECT community, members, inner_weight, (volume - 2 * inner_weight)::BIGINT AS cut_weight,
       cut_weight / nullif(least(volume, total - volume), 0) AS conductance, mean_age
FROM communities
LEFT JOIN (SELECT community, (sum(age) // count(*))::BIGINT AS mean_age
           FROM vertices JOIN people ON person_id = vertex_id
           WHERE age BETWEEN 1 AND 120 GROUP BY community) USING (community)"""

_UPDATED_GROUP_CTES = """
latest AS (
    SELECT DISTINCT ON (vertex_id) vertex_id, group_id
    FROM vertex_updates ORDER BY vertex_id, changed_at DESC, update_id DESC),
updated AS (
    SELECT coalesce(v.vertex_id, u.vertex_id) AS vertex_id, v.vertex_id IS NOT NULL AS known,
           v.group_id AS old_group_id, if(u.vertex_id IS NULL, v.group_id, u.group_id) AS group_id
    FROM graph_vertices v FULL JOIN latest u ON v.vertex_id = u.vertex_id)"""

UPDATED_GROUPS = f"""
WITH {_UPDATED_GROUP_CTES}
SELECT vertex_id, group_id,
       CASE WHEN NOT known THEN 'inserted' WHEN group_id IS DISTINCT FROM old_group_id
            THEN 'changed' ELSE 'kept' END AS outcome
FROM updated"""

UPDATED_GROUP_SIZES = f"""
WITH {_UPDATED_GROUP_CTES}
SELECT group_id, count(*) AS members FROM updated WHERE group_id IS NOT NULL GROUP BY group_id"""

GROUPING_AGREEMENT = f"""
WITH {_UPDATED_GROUP_CTES},
shares AS (
    SELECT a, b, count(*) OVER (PARTITION BY a) / count(*) OVER () AS of_a,
           count(*) OVER (PARTITION BY b) / count(*) OVER () AS of_b,
           count(*) OVER (PARTITION BY a, b) / count(*) OVER () AS of_both
    FROM (SELECT coalesce(old_group_id, vertex_id) AS a, coalesce(group_id, vertex_id) AS b
          FROM updated WHERE known))
SELECT count(*) AS vertices, count(*) FILTER (a <> b) AS moved,
       coalesce(2 * fsum(ln(of_both / of_a / of_b)) / nullif(-fsum(ln(of_a * of_b)), 0), 1) AS nmi
FROM shares"""

DAILY_MODULARITY = f"""
WITH {GRAPH_CTES},
dated AS (SELECT *, seen_at::DATE AS day FROM labelled WHERE seen_at IS NOT NULL),
days AS (
    SELECT day, sum(weight)::BIGINT AS weight,
           sum(if(src_community = dst_community, weight, 0))::BIGINT AS inner_weight
    FROM dated GROUP BY day),
volumes AS (
    SELECT day, sum(weight) AS volume
    FROM (SELECT day, weight, unnest([src_community, dst_community]) AS community FROM dated)
    GROUP BY day, community)
SELECT day, weight, inner_weight,
       inner_weight / weight - fsum((volume / (2 * weight)) ** 2) AS modularity
FROM days JOIN volumes USING (day) GROUP BY day, weight, inner_weight"""
