"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

# Tokenize a column on ASCII whitespace.
TOKENIZE_TEMPLATE = r"regexp_extract_all({}, '[^ \t-\r]+')"

LINK_CTES = """
lists AS (
    SELECT line_id, crawled_at, split_part(line, ':', 1) AS page,
           list_filter(string_split(split_part(line, ':', 2), ','), lambda t: t <> '') AS targets
    FROM link_lines
    WHERE regexp_full_match(line, '[^:]+:[^:]*')),
links AS MATERIALIZED (SELECT page AS src, unnest(targets) AS dst, 1 AS weight FROM lists)"""

GRAPH_CTES = """
edges AS (SELECT src, dst, weight, seen_at FROM graph_edges WHERE weight > 0),
arcs AS (SELECT src, dst, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges),
vertices AS MATERIALIZED (
    SELECT vertex_id, coalesce(group_id, vertex_id) AS community, coalesce(degree, 0) AS degree
    FROM graph_vertices
    FULL JOIN (SELECT src AS vertex_id, sum(weight)::BIGINT AS degree FROM arcs GROUP BY src)
        USING (vertex_id)),
labelled AS (
    SELECT edges.*, a.community AS src_community, b.community AS dst_community
    FROM edges JOIN vertices a ON a.vertex_id = src JOIN vertices b ON b.vertex_id = dst)"""

LINK_VERTICES_SUBQUERY = "(SELECT src AS id FROM links UNION SELECT dst FROM links)"


def build_rank_iterations_sql(vertices: str | None = None, trust: str = "1") -> str:
    """Build the CTEs ``ranks_0`` to ``ranks_10`` for ten PageRank iterations over ``links``.

    If a ``vertices`` table or subquery is given, every vertex in it keeps a rank. Otherwise,
    vertices that receive no contributions are dropped.
    """
    ctes = [
        "shares AS MATERIALIZED (SELECT src, dst,"
        " weight / sum(weight) OVER (PARTITION BY src) AS share FROM links)",
        f"ranks_0 AS (SELECT id, ({trust})::DOUBLE AS rank"
        f" FROM {vertices or '(SELECT DISTINCT src AS id FROM links)'})",
    ]
    for iteration in range(1, 11):
        contributions = (
            "(SELECT dst AS id, sum(rank * share) AS received"
            f" FROM shares JOIN ranks_{iteration - 1} ON id = src GROUP BY dst)"
        )
        from_clause = (
            f"{vertices} LEFT JOIN {contributions} USING (id)"
            if vertices
            else contributions
        )
        ctes.append(
            f"ranks_{iteration} AS MATERIALIZED (SELECT id,"
            f" 0.15 * ({trust})::DOUBLE + 0.85 * coalesce(received, 0) AS rank FROM {from_clause})"
        )
    return ",\n".join(ctes)
