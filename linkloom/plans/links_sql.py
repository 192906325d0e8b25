"""DuckDB reference SQL for the queries in :mod:`linkloom.plans.links`."""

from linkloom.plans.inputs_sql import (
    LINK_VERTICES_SUBQUERY,
    LINK_CTES,
    build_rank_iterations_sql,
)

LINK_COUNTS = (
    f"WITH {LINK_CTES} SELECT src, dst, count(*) AS links FROM links GROUP BY ALL"
)

NEWEST_CRAWLS = f"""
WITH {LINK_CTES}
SELECT page, line_id, targets, count(*) OVER (PARTITION BY page) AS crawls
FROM lists
QUALIFY row_number() OVER (PARTITION BY page ORDER BY crawled_at DESC NULLS LAST, line_id DESC) = 1
"""

BACKLINK_LINES = f"""
WITH {LINK_CTES}
SELECT dst AS page, piece, dst || ':' || string_agg(src, ',' ORDER BY src) AS line
FROM (SELECT *, ((row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000)::INT AS piece
      FROM (SELECT DISTINCT src, dst FROM links))
GROUP BY dst, piece"""

LINK_AUDIT = f"""
WITH {LINK_CTES},
incoming AS (
    SELECT dst AS page, count(*) AS n, count(DISTINCT src) FILTER (src <> dst) AS referrers
    FROM links GROUP BY dst),
outgoing AS (SELECT page, sum(len(targets))::BIGINT AS n FROM lists GROUP BY page)
SELECT page, coalesce(incoming.n, 0) AS in_links, coalesce(outgoing.n, 0) AS out_links,
       coalesce(referrers, 0) AS referrers, outgoing.n IS NOT NULL AS crawled
FROM incoming FULL JOIN outgoing USING (page)"""

PAGE_RANKS = f"WITH {LINK_CTES}, {build_rank_iterations_sql()} SELECT id AS page, rank FROM ranks_10"

RANKS_OF_ALL_PAGES = f"""
WITH {LINK_CTES}, {build_rank_iterations_sql(LINK_VERTICES_SUBQUERY)} SELECT id AS page, rank FROM ranks_10"""

RANKS_FROM_HOME_PAGES = f"""
WITH {LINK_CTES}, {build_rank_iterations_sql(LINK_VERTICES_SUBQUERY, trust="ends_with(id, '/')")}
SELECT id AS page, rank FROM ranks_10"""

RANK_TOTALS_BY_ITERATION = f"WITH {LINK_CTES}, {build_rank_iterations_sql()}\n" + "\nUNION ALL ".join(
    f"SELECT {iteration} AS round_no, count(*) AS pages, coalesce(sum(rank), 0) AS total_rank,"
    f" coalesce(max(rank), 0) AS max_rank FROM ranks_{iteration}"
    for iteration in range(1, 11)
)

SITE_RANKS = f"""
WITH site_pairs AS MATERIALIZED (
    WITH {LINK_CTES}
    SELECT split_part(src, '/', 1) AS src, split_part(dst, '/', 1) AS dst, weight FROM links),
links AS (FROM site_pairs WHERE src <> dst),
{build_rank_iterations_sql("(SELECT src AS id FROM site_pairs UNION SELECT dst FROM site_pairs)")}
SELECT id AS site, rank FROM ranks_10"""

NUMBERED_LINKS = f"""
WITH {LINK_CTES},
ids AS MATERIALIZED (
    SELECT name, row_number() OVER (ORDER BY min(coalesce(day, '-infinity')), name) AS id
    FROM (SELECT unnest(list_append(targets, page)) AS name, crawled_at::DATE AS day
          FROM lists WHERE len(targets) > 0)
    GROUP BY name)
SELECT a.id AS src, b.id AS dst, count(*) AS weight, a.name AS src_page, b.name AS dst_page
FROM links JOIN ids a ON a.name = links.src JOIN ids b ON b.name = links.dst
GROUP BY a.id, b.id, a.name, b.name"""

_HITS_ROUND_TEMPLATE = """
authorities_{n} AS MATERIALIZED (
    SELECT dst AS id, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM pairs JOIN hubs_{before} ON id = src GROUP BY dst),
hubs_{n} AS MATERIALIZED (
    SELECT src AS id, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM pairs JOIN authorities_{n} ON id = dst GROUP BY src)"""

HUBS_AND_AUTHORITIES = f"""
WITH {LINK_CTES},
pairs AS MATERIALIZED (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
hubs_0 AS (SELECT src AS id, 1::DOUBLE AS hub FROM pairs UNION SELECT dst, 1 FROM pairs),
{",".join(_HITS_ROUND_TEMPLATE.format(n=n + 1, before=n) for n in range(10))}
SELECT id AS page, coalesce(hubs_10.hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM hubs_10 FULL JOIN authorities_10 USING (id)"""
