"""Compare every query expressible in SQL with its reference SQL on each test dataset."""

from linkloom.plans import (
    graph,
    graph_sql,
    groups,
    groups_sql,
    links,
    links_sql,
    records,
    records_sql,
    text,
    text_sql,
    tweets,
    tweets_sql,
)
from tests.support import assert_same_rows, covers_queries

REFERENCE_SQL = {
    text.word_count: text_sql.WORD_COUNT_LINES,
    text.blank_line_count: text_sql.LINE_COUNTS,
    text.blank_line_side_metric: text_sql.BLANK_AND_WRITTEN_LINES,
    text.text_file_profile: text_sql.FILE_PROFILES,
    text.top_words_per_file: text_sql.TOP_WORDS_PER_FILE,
    text.word_graph_rank: text_sql.WORD_RANKS,
    text.stream_word_count: text_sql.WORD_COUNTS,
    text.stream_blank_line_monitor: text_sql.BLANK_SHARES,
    records.integer_mean: records_sql.INTEGER_MEAN,
    records.sum_by_key: records_sql.SUMS_BY_KEY,
    records.square_values: records_sql.SQUARES,
    records.sequence_file_round_trip: records_sql.SUFFIXED_PAIRS,
    records.csv_increment: records_sql.INCREMENTED_LINES,
    records.csv_table_increment: records_sql.INCREMENTED_TABLE,
    records.csv_validation_report: records_sql.CSV_VALIDATION,
    records.csv_column_means: records_sql.CSV_COLUMN_MEANS,
    records.stream_csv_increment: records_sql.INCREMENTED_OR_QUARANTINED_LINES,
    records.people_to_json: records_sql.PEOPLE_AS_JSON,
    records.people_age_in_two_years: records_sql.AGES_IN_TWO_YEARS,
    records.people_age_report: records_sql.AGES_BY_DECADE,
    tweets.tweet_ids: tweets_sql.FEED_IDS,
    tweets.tweet_ingest: tweets_sql.LAST_DELIVERIES,
    tweets.tweet_archive_upsert: tweets_sql.MERGED_ARCHIVE,
    tweets.hashtag_counts_by_author: tweets_sql.HASHTAG_COUNTS_BY_AUTHOR,
    tweets.mention_pagerank: tweets_sql.ACCOUNT_RANKS,
    tweets.reply_threads: tweets_sql.REPLY_THREADS,
    tweets.community_top_words: tweets_sql.TOP_WORDS_PER_GROUP,
    tweets.stream_tweet_ingest: tweets_sql.FIRST_DELIVERIES,
    tweets.stream_hashtag_windows: tweets_sql.HASHTAG_WINDOWS,
    links.adjacency_list_load: links_sql.LINK_COUNTS,
    links.link_recrawl_upsert: links_sql.NEWEST_CRAWLS,
    links.backlink_list_export: links_sql.BACKLINK_LINES,
    links.link_edge_list_export: links_sql.NUMBERED_LINKS,
    links.link_audit: links_sql.LINK_AUDIT,
    links.link_hubs_authorities: links_sql.HUBS_AND_AUTHORITIES,
    links.pagerank: links_sql.PAGE_RANKS,
    links.pagerank_resume: links_sql.RANK_TOTALS_BY_ITERATION,
    links.pagerank_keep_all: links_sql.RANKS_OF_ALL_PAGES,
    links.pagerank_personalised: links_sql.RANKS_FROM_HOME_PAGES,
    links.site_pagerank: links_sql.SITE_RANKS,
    graph.edge_list_load: graph_sql.LISTED_EDGES,
    graph.weighted_degrees: graph_sql.WEIGHTED_DEGREES,
    graph.merge_parallel_edges: graph_sql.MERGED_EDGES,
    graph.graph_totals: graph_sql.GRAPH_TOTALS,
    graph.edge_triplets: graph_sql.EDGE_TRIPLETS,
    graph.neighbour_age_mean: graph_sql.NEIGHBOUR_AGES,
    graph.triangle_counts: graph_sql.TRIANGLE_COUNTS,
    graph.stream_edge_merge: graph_sql.DIRECTED_EDGE_SIGHTINGS,
    groups.neighbour_community_weights: groups_sql.COMMUNITY_TIES,
    groups.community_bridges: groups_sql.PARTICIPATION,
    groups.modularity_gain: groups_sql.MODULARITY_GAINS,
    groups.community_totals: groups_sql.COMMUNITY_TOTALS,
    groups.partition_modularity: groups_sql.MODULARITY,
    groups.compress_graph: groups_sql.COMPRESSED_EDGES,
    groups.community_profile: groups_sql.COMMUNITY_PROFILES,
    groups.partition_agreement: groups_sql.GROUPING_AGREEMENT,
    groups.vertex_group_upsert: groups_sql.UPDATED_GROUPS,
    groups.stream_group_sizes: groups_sql.UPDATED_GROUP_SIZES,
    groups.stream_daily_modularity: groups_sql.DAILY_MODULARITY,
}


@covers_queries(*REFERENCE_SQL)
def test_query_matches_reference_sql(tables, query, rows):
    expected = tables.database.sql(REFERENCE_SQL[query])

    assert all(list(row.asDict()) == expected.columns for row in rows[:1])
    assert_same_rows(rows, expected.fetchall())
