"""DuckDB SQL reference queries for :mod:`linkloom.plans.tweets`."""

from linkloom.plans.inputs_sql import (
    LINK_VERTICES_SUBQUERY,
    TOKENIZE_TEMPLATE,
    build_rank_iterations_sql,
)


def _json_integer_sql(path: str) -> str:
    is_integer = f"json_type(record, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(json_extract_string(record, '$.{path}') AS BIGINT), NULL)"


def _json_string_sql(path: str) -> str:
    is_string = f"json_type(record, '$.{path}') = 'VARCHAR'"
    return f"if({is_string}, json_extract_string(record, '$.{path}'), NULL)"


_FEED_CTES = f"""
feed AS MATERIALIZED (
    SELECT line_id, received_at, line, {_json_integer_sql("id")} AS tweet_id,
           try_strptime({_json_string_sql("createdAt")}, '%b %-d, %Y %-I:%M:%S %p') AS created_at,
           {_json_integer_sql("user.id")} AS user_id, {_json_string_sql("user.screenName")} AS screen_name,
           {_json_string_sql("user.lang")} AS lang, {_json_string_sql("text")} AS body,
           nullif({_json_integer_sql("inReplyToStatusId")}, -1) AS reply_to_id,
           {_json_integer_sql("retweetCount")} AS retweet_count
    FROM (SELECT *, if(json_valid(line), line, NULL) AS record FROM tweet_lines)),
last_deliveries AS (
    FROM feed WHERE tweet_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY tweet_id))"""

_DISTINCT_TWEETS_SUBQUERY = "(SELECT DISTINCT ON (tweet_id) * FROM tweets)"

FEED_IDS = rf"""
WITH {_FEED_CTES} SELECT tweet_id AS id FROM feed WHERE regexp_matches(line, '[^ \t\r\n]')"""

LAST_DELIVERIES = f"""
WITH {_FEED_CTES} SELECT * EXCLUDE (line_id, received_at, line) FROM last_deliveries"""

FIRST_DELIVERIES = f"""
WITH {_FEED_CTES}
SELECT tweet_id, line_id, user_id, created_at,
       (epoch_us(received_at) - epoch_us(created_at)) // 1000000 AS delay_seconds
FROM feed WHERE tweet_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY tweet_id)"""

MERGED_ARCHIVE = f"""
WITH {_FEED_CTES}
SELECT coalesce(a.tweet_id, f.tweet_id) AS tweet_id,
       if(a.tweet_id IS NULL, f.user_id, a.user_id) AS user_id,
       if(a.tweet_id IS NULL, f.body, a.body) AS body,
       coalesce(f.retweet_count, a.retweet_count) AS retweet_count,
       CASE WHEN a.tweet_id IS NULL THEN 'feed' WHEN f.tweet_id IS NULL THEN 'archive'
            ELSE 'both' END AS origin
FROM {_DISTINCT_TWEETS_SUBQUERY} a FULL JOIN last_deliveries f ON a.tweet_id = f.tweet_id"""

HASHTAG_COUNTS_BY_AUTHOR = f"""
SELECT user_id, hashtag, count(*) AS n
FROM (SELECT user_id, unnest(hashtags) AS hashtag FROM {_DISTINCT_TWEETS_SUBQUERY})
WHERE user_id IS NOT NULL AND hashtag IS NOT NULL GROUP BY ALL"""

ACCOUNT_RANKS = f"""
WITH links AS MATERIALIZED (
    FROM (SELECT author.screen_name AS src, unnest(mentions) AS dst, 1 AS weight FROM {_DISTINCT_TWEETS_SUBQUERY})
    WHERE src IS NOT NULL AND dst IS NOT NULL),
{build_rank_iterations_sql(LINK_VERTICES_SUBQUERY)}
SELECT id AS screen_name, count(dst) AS mentioned, rank
FROM ranks_10 LEFT JOIN links ON dst = id GROUP BY id, rank"""

REPLY_THREADS = f"""
WITH RECURSIVE replies AS MATERIALIZED (SELECT tweet_id, reply_to_id FROM {_DISTINCT_TWEETS_SUBQUERY}),
traced AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth
    FROM replies r WHERE NOT EXISTS (FROM replies p WHERE p.tweet_id = r.reply_to_id)
    UNION ALL
    SELECT r.tweet_id, root_id, depth + 1 FROM replies r JOIN traced t ON t.tweet_id = reply_to_id)
SELECT tweet_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM replies LEFT JOIN traced USING (tweet_id)"""

TOP_WORDS_PER_GROUP = f"""
WITH counts AS (
    SELECT group_id, word, count(*) AS n, count(DISTINCT user_id) AS authors
    FROM (SELECT user_id, unnest({TOKENIZE_TEMPLATE.format("body")}) AS word FROM {_DISTINCT_TWEETS_SUBQUERY})
    JOIN graph_vertices ON vertex_id = user_id
    WHERE group_id IS NOT NULL GROUP BY ALL)
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY n DESC, word)::INT AS place,
       word, n, authors
FROM counts QUALIFY place <= 10"""

HASHTAG_WINDOWS = """
SELECT time_bucket(INTERVAL 3 HOURS, created_at) - to_hours(shift) AS window_start, hashtag,
       count(DISTINCT tweet_id) AS n
FROM (SELECT *, unnest([0, 3]) AS shift
      FROM (SELECT tweet_id, created_at, unnest(hashtags) AS hashtag FROM tweets))
WHERE created_at IS NOT NULL AND hashtag IS NOT NULL GROUP BY ALL"""
