"""DuckDB reference SQL for the queries in :mod:`linkloom.plans.records`."""

_SUMMARY_AGGREGATES = "count(pair_value) AS n, sum(pair_value)::BIGINT AS total, total // nullif(n, 0) AS mean"

INTEGER_MEAN = f"SELECT {_SUMMARY_AGGREGATES} FROM kv_pairs"

SUMS_BY_KEY = f"""
SELECT pair_key, {_SUMMARY_AGGREGATES} FROM kv_pairs
WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL GROUP BY pair_key"""

SQUARES = "SELECT pair_value, pair_value::BIGINT * pair_value AS square FROM kv_pairs"

SUFFIXED_PAIRS = """
SELECT pair_key, pair_value, '(' || pair_key || ',' || pair_value || '_seq)' AS line
FROM kv_pairs WHERE line IS NOT NULL"""

_CSV_CTES = r"""
split AS (
    SELECT *, string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS texts FROM csv_lines),
csv AS (
    SELECT *,
           list_bool_and([regexp_full_match(t, '[+-]?[0-9]+|"[+-]?[0-9]+"') FOR t IN texts])
               AS integers,
           [try_cast(trim(t, '"') AS INT) FOR t IN texts] AS cells,
           integers AND list_count(cells) = len(cells) AS fits,
           fits AND list_max(cells) < 2147483647 AS good,
           array_to_string(['"' || (c::BIGINT + 1) || '"' FOR c IN cells], ',') AS output
    FROM split)"""

INCREMENTED_LINES = f"WITH {_CSV_CTES} SELECT line_id, output FROM csv WHERE good"

INCREMENTED_OR_QUARANTINED_LINES = f"""
WITH {_CSV_CTES} SELECT line_id, good AS accepted, if(good, output, line) AS written FROM csv"""

INCREMENTED_TABLE = f"""
WITH {_CSV_CTES}
SELECT {", ".join(f"cells[{n + 1}]::BIGINT + 1 AS c{n}" for n in range(6))}
FROM csv WHERE fits AND len(cells) <= 6"""

CSV_VALIDATION = f"""
WITH {_CSV_CTES}
SELECT file_name,
       count(*) FILTER (csv.good) AS good,
       count(*) FILTER (texts = ['']) AS blank,
       count(*) FILTER (texts <> [''] AND NOT integers) AS malformed,
       count(*) FILTER (integers AND NOT csv.good) AS out_of_range,
       min(line_id) FILTER (NOT csv.good) AS first_bad_line_id
FROM csv GROUP BY file_name"""

CSV_COLUMN_MEANS = f"""
WITH {_CSV_CTES}
SELECT file_name, column_no, count(*) AS n, min(cell) AS smallest, max(cell) AS largest,
       (sum(cell) // count(*))::BIGINT AS mean
FROM (SELECT file_name, unnest(range(len(cells)))::INT AS column_no, unnest(cells) AS cell
      FROM csv WHERE fits)
GROUP BY file_name, column_no"""

PEOPLE_AS_JSON = """
SELECT person_id, json_object('name', name, 'age', age)::VARCHAR AS json FROM people"""

AGES_IN_TWO_YEARS = "SELECT person_id, age::BIGINT + 2 AS future_age FROM people"

AGES_BY_DECADE = """
SELECT CASE WHEN age BETWEEN 1 AND 120 THEN age // 10 * 10 ELSE -1 END AS decade,
       count(*) AS records, count(DISTINCT name) AS names,
       (sum(age) // count(*))::BIGINT AS mean_age
FROM people GROUP BY decade"""
