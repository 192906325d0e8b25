"""Test source mixing against sequential apportionment and exact fractional targets.

All texts are synthetic.
"""

import heapq
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_size, col, desc, flatten

from linkloom.llm import queries
from linkloom.llm.source_mixing import MixSettings, assign_cyclic_weights, mix_sources
from linkloom.sources.tables import create_literal_table
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, documents, read_table_rows


def make_source_documents_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("lang", "source")


def make_weights_df(spark, weights):
    return create_literal_table(spark, list(weights), "source STRING, weight DOUBLE")


def count_words(text):
    return len(re.findall("[^ \t-\r]+", text or ""))


def count_words_by_source(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    return sizes


def reference_targets(sizes, weights, max_epochs=3):
    targets, uncapped_sources, remaining_budget = (
        {},
        set(sizes),
        Fraction(sum(sizes.values())),
    )
    while uncapped_sources:
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped_sources = {
            source
            for source in uncapped_sources
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            break
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        remaining_budget -= sum(targets[source] for source in capped_sources)
        uncapped_sources -= capped_sources
    return targets


def allocate_seats_sequentially(weights, capacities, n_seats):
    """Return the source assigned to each seat (output block) by capped Webster apportionment."""
    quotient_heap = [(-Fraction(w), source, 0) for source, w in weights.items()]
    assignments = []
    heapq.heapify(quotient_heap)
    while len(assignments) < n_seats:
        _, source, n_assigned = heapq.heappop(quotient_heap)
        if n_assigned < capacities[source]:
            assignments.append(source)
            heapq.heappush(
                quotient_heap,
                (
                    -Fraction(weights[source], 2 * n_assigned + 3),
                    source,
                    n_assigned + 1,
                ),
            )
    return assignments


def make_skewed_corpus():
    """Generate rows for one dominant source, three medium ones and one that is soon exhausted."""
    rng = random.Random(4)
    sources = ["big"] * 300 + ["b", "c", "d"] * 40 + ["tiny"] * 3
    return [(n, "w " * rng.randint(0, 90), source) for n, source in enumerate(sources)]


SOURCE_WEIGHTS = {"b": 3, "big": 1, "c": 1, "d": 2, "tiny": 5}


def assert_query_meets_targets(spark, data_dir, rows):
    make_source_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    results = queries.source_mix(spark, str(data_dir)).collect()
    sizes = count_words_by_source(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )

    doc_metadata = [
        (row.doc_id, row.size, row.source, row.source_size) for row in results
    ]
    assert sort_rows(doc_metadata) == sort_rows(
        (i, count_words(text), s, sizes[s]) for i, text, s in rows
    )
    assert all(
        row.target == pytest.approx(targets[row.source], rel=1e-14) for row in results
    )
    assert all(0 <= row.taken <= 3 * row.size for row in results)
    for source, target in targets.items():
        n_sampled = sum(row.taken for row in results if row.source == source)
        assert abs(n_sampled - target) <= 0.01 * target + 1


def test_query_meets_targets_on_sample(spark, sample, tmp_path, jvm_only):
    rows = read_table_rows(sample, "documents", "doc_id", "text", "source")
    assert_query_meets_targets(spark, tmp_path, rows)


def test_handles_edge_case_rows_and_source_names(spark, tmp_path, as_if_large):
    sources = [None, "", "=", "a", "B", "￿", "😀"]
    rows = [
        (*row, sources[n % 7])
        for n, row in enumerate(EDGE_CASE_ROWS + EDGE_CASE_ROWS[:7])
    ]
    assert_query_meets_targets(
        spark, tmp_path, rows + [(20, "", "no words")] + make_skewed_corpus()
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, None, None), (2, " ", "a")], [(1, "one", "a")]]
)
def test_handles_empty_or_minimal_input(spark, tmp_path, docs):
    assert_query_meets_targets(spark, tmp_path, docs)


@pytest.mark.parametrize("block_size", [10, 1500])
def test_shard_quotas_match_sequential_apportionment(spark, block_size):
    rows = make_skewed_corpus()
    settings = MixSettings(block_size=block_size, min_blocks=1, shard_blocks=7)
    mix = mix_sources(
        make_source_documents_df(spark, rows),
        make_weights_df(spark, SOURCE_WEIGHTS.items()),
        settings,
    )
    capacities = {
        source: 3 * -(-size // block_size)
        for source, size in count_words_by_source(rows).items()
    }
    assignments = allocate_seats_sequentially(
        SOURCE_WEIGHTS, capacities, mix.seats.count()
    )

    quotas = Counter(
        (block_index // 7, source) for block_index, source in enumerate(assignments)
    )
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas().collect()
    } == quotas


def test_pieces_fill_fixed_size_blocks_without_repeats_within_an_epoch(
    spark, as_if_large
):
    rows = make_skewed_corpus()
    settings = MixSettings(block_size=25, min_blocks=1)
    mix = mix_sources(
        make_source_documents_df(spark, rows),
        make_weights_df(spark, SOURCE_WEIGHTS.items()),
        settings,
    )
    block_sizes, token_usage = Counter(), Counter()
    for piece in mix.pieces().collect():
        block_sizes[piece.shard, piece.slot] += piece.tokens
        token_usage.update(
            (piece.doc_id, piece.offset + n) for n in range(piece.tokens)
        )

    assert len(block_sizes) == mix.seats.count() and max(block_sizes.values()) == 25
    assert sum(n_tokens < 25 for n_tokens in block_sizes.values()) <= 3 * len(
        SOURCE_WEIGHTS
    )
    for source in SOURCE_WEIGHTS:
        counts = [
            token_usage.pop((i, n), 0)
            for i, t, s in rows
            if s == source
            for n in range(count_words(t))
        ]
        assert max(counts) <= min(min(counts) + 1, 3)
    assert not token_usage


def test_block_contents_match_piece_ranges(spark, jvm_only):
    words = {
        i: [f"{i}-{n}" for n in range(count_words(text))]
        for i, text, _ in make_skewed_corpus()
    }
    docs_df = make_source_documents_df(
        spark,
        [(i, "\n".join(words[i]), source) for i, _, source in make_skewed_corpus()],
    )
    settings = MixSettings(block_size=25, min_blocks=1, shard_blocks=100)
    mix = mix_sources(docs_df, make_weights_df(spark, SOURCE_WEIGHTS.items()), settings)
    expected = {}
    for shard, slot, _, doc_id, offset, n_tokens in sorted(mix.pieces().collect()):
        expected.setdefault((shard, slot), []).append(
            (doc_id, words[doc_id][offset:][:n_tokens])
        )

    blocks = mix.blocks(docs_df).collect()
    assert {
        b[:2]: [(i, text.split()) for i, text in b.pieces] for b in blocks
    } == expected


def test_two_epochs_of_edge_case_rows_contain_every_word_twice(spark, as_if_large):
    rows = [
        (*row, None)
        for row in EDGE_CASE_ROWS + [(None, "equally long"), (None, "but different")]
    ]
    docs_df = make_source_documents_df(spark, rows)
    settings = MixSettings(volume=2, max_epochs=2)
    blocks = (
        mix_sources(docs_df, make_weights_df(spark, [(None, 1)]), settings)
        .blocks(docs_df)
        .collect()
    )

    def count_words_with_whitespace(texts):
        return Counter(
            word for text in texts for word in re.findall("[^ \t-\r]+[ \t-\r]*", text)
        )

    output_texts = [piece.content for block in blocks for piece in block.pieces]
    assert count_words_with_whitespace(output_texts) == count_words_with_whitespace(
        text or "" for _, text, _ in rows * 2
    )


@pytest.mark.parametrize("count", [0, 9])
def test_blocks_pack_token_ids_and_reject_mismatched_documents(spark, count):
    def make_tokenized_df(n_docs):
        ids_expr = "IF(id > 0, sequence(10 * id, 11 * id), NULL) AS ids"
        return spark.range(n_docs).selectExpr("id AS doc_id", "'a' AS source", ids_expr)

    docs_df = make_tokenized_df(count)
    settings = MixSettings(max_epochs=1, block_size=4)
    mix = mix_sources(
        docs_df, make_weights_df(spark, [("a", 1)]), settings, array_size("ids")
    )
    blocks = mix.blocks(docs_df, "ids").select(flatten("pieces.content")).collect()

    expected = [token for n in range(1, count) for token in range(10 * n, 11 * n + 1)]
    assert sorted(token for (block,) in blocks for token in block) == expected
    assert all(len(block) == 4 for (block,) in blocks)
    with pytest.raises(ValueError, match="not the documents"):
        mix.blocks(make_tokenized_df(count + 1), "ids")


def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(spark):
    docs_df = make_source_documents_df(spark, make_skewed_corpus())
    weights_df = make_weights_df(spark, SOURCE_WEIGHTS.items())

    def collect_pieces(df, seed):
        return sort_rows(
            mix_sources(df, weights_df, MixSettings(seed=seed)).pieces().collect()
        )

    assert (
        collect_pieces(docs_df, 1)
        == collect_pieces(docs_df.repartition(7).sort(desc("text")), 1)
        != collect_pieces(docs_df, 2)
    )


def test_handles_custom_sizes_missing_weights_and_volume_above_capacity(spark):
    docs_df = make_source_documents_df(
        spark, [(10, "", "a"), (7, "", "b"), (5, "", "unlisted"), (None, "", "a")]
    )
    weights_df = make_weights_df(
        spark, [("a", 1), ("a", 2), ("b", -1), ("b", None), ("absent", 9)]
    )
    mix = mix_sources(
        docs_df, weights_df, MixSettings(volume=5, max_epochs=2), size=col("doc_id")
    )

    allocations = {
        row.doc_id: (row.target, row.taken) for row in mix.documents().collect()
    }
    assert allocations == {10: (20, 20), None: (20, 0), 7: (0, 0), 5: (0, 0)}


def test_weights_cycle_in_code_point_order(spark):
    docs_df = make_source_documents_df(
        spark, [(0, "", source) for source in ["😀", None, "￿", "a", "B", "a"]]
    )
    weights = dict(assign_cyclic_weights(docs_df, [1, 2, 3]).collect())
    assert weights == {"B": 1, "a": 2, "￿": 3, "😀": 1, None: 2}
