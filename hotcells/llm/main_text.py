"""Extract the main text of web pages by removing content repeated across their host.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared between pages. A host too large for one task is split into shards, each of which reports the
repeats that reach half the required share of its own pages. Unreported occurrences sum to less than
half the required page count, so the reported occurrences of every frequent repeat sum to more than
half (Cao and Wang, 2004). Only these candidates are sent back to the shards for exact counting.
There are at most ``2 / min_share`` times as many candidates as tokens in an average page,
regardless of host size, and the result does not depend on the sharding. All passes read the same
rows and columns, so Spark shuffles the pages only once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hotcells.llm.boilerplate import Boilerplate, extract_article_blocks
from hotcells.llm.page_blocks import Page, token_stream
from hotcells.llm.suffix_array import ConcatenatedStreams
from hotcells.llm.url_filter import url_host
from hotcells.llm.words import Ragged, Words, lengths_to_offsets
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import interim_tables, stored

HOST = ("host", "host_pages", "shards")
SHARD = ("host", "shard")
SHARD_PAGES, SHARD_BYTES = 1024, 32 * 2**20

# Pages are hashed in batches of this size so that the working arrays fit in the CPU cache.
PAGES_AT_ONCE = 32

EXTRACTED = {"text": "string", "n_repeated_words": "long", "n_other_words": "long"}
NO_COUNTS = pd.Series([], dtype=np.int64)


def extract_main_text(
    pages: DataFrame, rules: Boilerplate = Boilerplate(), shard_pages: int = SHARD_PAGES
) -> DataFrame:
    """Return the id, URL and article ``text`` for each ``(page_id, url, html)`` row.

    Character references are decoded, and the words of all blocks are joined with single spaces in
    page order. ``n_repeated_words`` counts words removed as host boilerplate, and ``n_other_words``
    counts non-repeated words outside the article; see :mod:`hotcells.llm.boilerplate` for both.

    Null or empty HTML yields empty text, malformed markup is parsed on a best-effort basis, and
    pages are never truncated. Pages with identical HTML are counted once, but every input row
    produces an output row, including duplicates. Pages without a host are compared with each other.
    Other columns are ignored.
    """
    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    url = F.col("url").cast("string")
    normalized = pages.select(
        "page_id", url, url_host(url).alias("host"), html.alias("html")
    )
    sharded = _deduplicate_and_shard(normalized, shard_pages)
    shards = sharded.repartition(*SHARD).groupBy(*SHARD)

    def extract_shard(shard: pa.Table, given: pa.Table) -> pa.Table:
        streams = _streams(shard)
        all_streams = ConcatenatedStreams(streams, rules.min_tokens)
        if shard["shards"][0].as_py() > 1:
            host_pages = shard["host_pages"][0].as_py()
            counts = _listed_counts(given)
        else:
            is_counted = shard["counts"].to_numpy()
            host_pages = int(is_counted.sum())
            distinct_streams = all_streams
            if host_pages < len(shard):
                distinct_streams = ConcatenatedStreams(
                    streams.where(is_counted[streams.owners]), rules.min_tokens
                )
            counts = distinct_streams.repeats(rules.min_pages(host_pages))
        results = []
        parsed_pages = (Page(source.as_py()) for source in shard["html"])
        for page, coverage in zip(
            parsed_pages, all_streams.coverage(counts).sequences(), strict=True
        ):
            unique_blocks = rules.unique_runs(page.blocks, coverage, host_pages)
            article = extract_article_blocks(unique_blocks)
            n_words = [
                sum(block.words for block in blocks)
                for blocks in (page.blocks, unique_blocks, article)
            ]
            text = b" ".join(block.text for block in article).decode()
            results.append((text, n_words[0] - n_words[1], n_words[1] - n_words[2]))
        passthrough_cols = ("page_id", "url", "copies")
        return pa.table(
            {name: shard[name] for name in passthrough_cols}
            | dict(zip(EXTRACTED, zip(*results)))
        )

    fields = dict(sharded.select("page_id", "url", "copies").dtypes) | EXTRACTED
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    extracted = shards.cogroup(_find_cross_shard_repeats(shards, rules)).applyInArrow(
        extract_shard, schema
    )
    # Restore duplicate rows with two explodes to keep each array small, even for many copies.
    return (
        extracted.selectExpr("*", "explode(sequence(0L, copies - 1, 65536L)) AS done")
        .selectExpr("*", "explode(sequence(1L, least(copies - done, 65536L)))")
        .select("page_id", "url", *EXTRACTED)
    )


def _deduplicate_and_shard(df: DataFrame, shard_pages: int) -> DataFrame:
    """Deduplicate rows, adding each row's ``shard`` and its host's number of ``shards``.

    ``copies`` is the number of identical input rows. Among a host's rows with the same HTML, only
    one has ``counts`` set and contributes to ``host_pages``; the rest are still sharded as usual.
    """
    keyed = df.selectExpr(
        "*", "xxhash64(host, html) AS content", "xxhash64(page_id, url) AS key"
    )
    with interim_tables(df.sparkSession) as persist_result:
        content_aggs = (
            "count(*) AS pages",
            "sum(octet_length(html)) AS bytes",
            "min(key) AS first_key",
        )
        content_stats = stored(
            keyed.groupBy("host", "content").agg(*map(F.expr, content_aggs))
        )
        duplicates = persist_result(
            content_stats.where("pages > 1").select("host", "content", "first_key")
        )
        n_shards = F.ceil(
            F.greatest(F.sum("pages") / shard_pages, F.sum("bytes") / SHARD_BYTES)
        )
        host_aggs = (F.expr("count(*) AS host_pages"), n_shards.alias("shards"))
        large_hosts = persist_result(
            content_stats.groupBy("host").agg(*host_aggs).where("shards > 1")
        )
    flagged = lookup_join(keyed, duplicates, ["host", "content"], "left")
    duplicate_counts = (
        flagged.where("first_key IS NOT NULL").groupBy(*flagged.columns).count()
    )
    deduplicated = (
        flagged.where("first_key IS NULL")
        .selectExpr("*", "1L AS copies")
        .union(duplicate_counts)
    )
    return lookup_join(deduplicated, large_hosts, ["host"], "left").selectExpr(
        *df.columns,
        "copies",
        "coalesce(key = first_key, true) AS counts",
        "host_pages",
        "coalesce(shards, 1) AS shards",
        "pmod(xxhash64(key, content), coalesce(shards, 1)) AS shard",
    )


def _find_cross_shard_repeats(shards: GroupedData, rules: Boilerplate) -> GroupedData:
    """Return each large host's repeated ``windows`` with exact counts, replicated per shard."""

    def propose_candidates(shard: pa.Table) -> pa.Table:
        if not len(pages := _filter_cross_shard_pages(shard)):
            return _counts_to_table(pages, NO_COUNTS)
        host_pages = pages["host_pages"][0].as_py()
        local_threshold = -(
            -rules.min_pages(host_pages) * len(pages) // (2 * host_pages)
        )
        concatenated = ConcatenatedStreams(_streams(pages), rules.min_tokens)
        return _counts_to_table(pages, concatenated.repeats(local_threshold))

    def count_candidates(shard: pa.Table, given: pa.Table) -> pa.Table:
        pages = _filter_cross_shard_pages(shard)
        counts = ConcatenatedStreams(_streams(pages), rules.min_tokens).count(
            _listed_counts(given).index
        )
        return _counts_to_table(pages, counts[counts > 0])

    def replicate_frequent_windows(counts: DataFrame, predicate: str) -> GroupedData:
        totals = counts.groupBy(*HOST, "fingerprint").agg(F.sum("pages").alias("pages"))
        buckets = totals.where(predicate).groupBy(*HOST, F.expr("fingerprint % 32"))
        windows = F.collect_list(F.struct("fingerprint", "pages")).alias("windows")
        shard_expr = "explode(sequence(0L, shards - 1)) AS shard"
        return (
            buckets.agg(windows)
            .selectExpr("host", shard_expr, "windows")
            .groupBy(*SHARD)
        )

    schema = "host string, host_pages long, shards long, fingerprint long, pages long"
    min_pages = f"greatest(2, {rules.min_share}D * host_pages)"
    candidates = replicate_frequent_windows(
        shards.applyInArrow(propose_candidates, schema), f"2 * pages > {min_pages}"
    )
    exact_counts = shards.cogroup(candidates).applyInArrow(count_candidates, schema)
    return replicate_frequent_windows(exact_counts, f"pages >= {min_pages}")


def _filter_cross_shard_pages(shard: pa.Table) -> pa.Table:
    return shard.filter(pc.and_(shard["counts"], pc.greater(shard["shards"], 1)))


def _streams(pages: pa.Table) -> Ragged:
    hashes, lengths = [np.zeros(0, np.uint64)], []
    for start in range(0, len(pages), PAGES_AT_ONCE):
        sources = pages["html"][start : start + PAGES_AT_ONCE].to_pylist()
        tokens = Words(pa.array(map(token_stream, sources), pa.large_binary())).hashes()
        hashes.append(tokens.values)
        lengths.extend(tokens.lengths)
    return Ragged(np.concatenate(hashes), lengths_to_offsets(lengths))


def _listed_counts(given: pa.Table) -> pd.Series:
    windows = given["windows"].combine_chunks().flatten()
    return pd.Series(
        windows.field("pages").to_numpy(), windows.field("fingerprint").to_numpy()
    )


def _counts_to_table(shard: pa.Table, counts: pd.Series) -> pa.Table:
    host_columns = {
        name: shard[name].take(np.zeros(len(counts), np.int64)) for name in HOST
    }
    return pa.table(
        host_columns | {"fingerprint": counts.index.values, "pages": counts.values}
    )
