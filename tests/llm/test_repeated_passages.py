"""Test repeated passage removal against a reference that tracks all n-grams in memory."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from hotcells.llm import hash_buckets, queries, repeat_routes, repeated_passages
from hotcells.llm.repeat_routes import find_routes
from hotcells.llm.repeated_passages import ShardingConfig, remove_repeated_passages
from hotcells.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    word_ngrams,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
    words_of,
)


def reference_retained_words(texts, width):
    seen, retained_words = set(), []
    for words in map(words_of, texts):
        ngrams = word_ngrams(words, width)
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        retained_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(ngrams)
    return retained_words


def assert_matches_reference(spark, texts, width, sharding=ShardingConfig()):
    rows = sorted(
        remove_repeated_passages(documents(spark, texts), width, sharding).collect()
    )
    assert [words_of(row.kept_text) for row in rows] == reference_retained_words(
        texts, width
    )
    for row in rows:
        assert row.n_words == len(words_of(row.text))
        assert row.n_removed == row.n_words - len(words_of(row.kept_text))
        boundaries = [boundary for span in row.removed_spans for boundary in span]
        assert boundaries == sorted(set(boundaries))


@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(st.text("ab", max_size=12), max_size=5), st.text("abc"), st.integers(0, 5)
)
def test_matching_statistics_use_only_earlier_documents(passages, text, doc_id):
    def longest_match_length(end):
        lengths = range(1, end + 1)
        return sum(
            any(text[end - length : end] in p for p in passages[:doc_id])
            for length in lengths
        )

    actual = SuffixAutomaton(enumerate(passages)).matching_statistics(text, doc_id)
    assert list(actual) == [
        longest_match_length(end) for end in range(1, len(text) + 1)
    ]


def test_matches_reference_sql_on_sample_data(spark, given):
    expected = run_sql(queries.REPEATED_PASSAGES_SQL, given)
    assert_same_rows(queries.repeated_passages(spark, given), expected)


def test_handles_edge_case_texts(spark):
    shifted_text = "new start " + EDGE_CASE_TEXTS[-1][5_000:200_000]
    assert_matches_reference(
        spark, [*EDGE_CASE_TEXTS, shifted_text, "x " * 3_000, "x " * 13, "x " * 12], 13
    )


@pytest.mark.parametrize("width", [1, 6])
def test_matches_reference_with_small_shards_and_chunks(
    spark, many_partitions, either_join, width
):
    texts = [
        " ".join(generate_words(seed, seed % 70, vocabulary=4)) for seed in range(150)
    ]
    assert_matches_reference(
        spark, texts, width, ShardingConfig(piece_windows=7, shard_pieces=5)
    )


@pytest.mark.parametrize("waves", [0, 1_000])
def test_matches_reference_with_no_or_all_shards_broadcast(spark, stored_tables, waves):
    texts = [" ".join(generate_words(seed, 30, vocabulary=3)) for seed in range(40)]
    assert_matches_reference(
        spark, texts, 6, ShardingConfig(10, shard_pieces=20, waves=waves, lane_pieces=9)
    )
    assert stored_tables() == 1


def test_multilevel_shuffle_colocates_matching_fingerprints(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(hash_buckets, "FAN_OUT_BITS", 3)
    assert [level.lanes for level in hash_buckets.plan_shuffle_levels(1)] == [64, 8, 1]
    assert_matches_reference(
        spark,
        [" ".join(generate_words(seed, 60, vocabulary=4)) for seed in range(100)],
        6,
    )


def test_shuffle_fan_out_per_batch_is_bounded_at_100_terabytes():
    levels = hash_buckets.plan_shuffle_levels(
        100e12 / repeat_routes.TEXT_BYTES_PER_BUCKET
    )
    batch = pa.record_batch(
        {"doc_id": range(200), "text": [generate_text(n, 1_012) for n in range(200)]}
    )
    windows = repeat_routes._hash_windows(batch, 13, 512)
    assert len(windows.hashes) == 200_000 and 2 ** levels[-1].bits * 4 * 2**20 >= 100e12
    for level in levels:
        packed_buckets = pa.table(repeat_routes._pack_buckets(windows, level))
        assert (
            len(packed_buckets) <= 1024
            and 2**level.bits * level.lanes == 2 ** levels[-1].bits
        )
        first_bucket = repeat_routes._merged(packed_buckets[:1], level)
        assert (first_bucket.hashes == windows.hashes[: len(first_bucket.hashes)]).all()
        windows = first_bucket


def test_lookups_of_hot_passage_are_salted_across_shards(spark):
    docs_df = documents(spark, [f"{generate_text(0, 20)} end{n}" for n in range(2_000)])
    routes_df = find_routes(docs_df.select("doc_id", "text"), 13, 512)
    assignments_df = repeated_passages._assign_shards(
        routes_df, ShardingConfig(waves=0, lane_pieces=100)
    )
    shard_counts_df = (
        assignments_df.selectExpr("inline(pieces)")
        .selectExpr("inline(roles)")
        .groupBy("shard")
        .count()
    )
    assert (
        shard_counts_df.count() == 20 and shard_counts_df.where("count > 150").isEmpty()
    )


def test_removes_repeated_passage_from_every_chunk(spark):
    passage = generate_text(0, 13)
    assert_matches_reference(
        spark, [passage, f"{passage} {generate_text(1, 2_000)} {passage}", None], 13
    )


def test_duplicate_documents_produce_one_route_each(spark):
    docs_df = documents(spark, [generate_text(0, 100)] * 2_000).select("doc_id", "text")
    assert find_routes(docs_df, 13, 512).count() == 1_999


def test_handles_duplicate_and_null_ids_with_conflicting_columns(spark):
    rows = [
        (None, "a b c"),
        (-3, "a b c a b c"),
        (-3, "a b c"),
        (8, "x\n a b\tc y"),
        (8, "b c"),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows + rows[3:4]),
        "n_words",
        "removed_spans",
        "piece",
    )
    result_df = remove_repeated_passages(docs_df, 3).orderBy("doc_id", "text")
    assert result_df.select("kept_text", "n_removed", "key").collect() == [
        ("a b c", 0, "theirs"),
        ("a b c", 0, "theirs"),
        ("a b c a b c", 0, "theirs"),
        ("b c", 0, "theirs"),
        *[("x\n y", 3, "theirs")] * 2,
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
