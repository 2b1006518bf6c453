"""Test main text extraction against known articles and brute-force counts on synthetic pages."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from hotcells.llm import main_text, queries
from hotcells.llm.boilerplate import Boilerplate, extract_article_blocks
from hotcells.llm.main_text import extract_main_text
from hotcells.llm.page_blocks import Page, token_stream
from hotcells.llm.suffix_array import ConcatenatedStreams, suffix_array
from hotcells.llm.words import Ragged, mix_hashes, lengths_to_offsets
from hotcells.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    word_ngrams,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.llm.sites import MARKUP_STYLES, SyntheticSite
from tests.samples import create_df

PAGE_SCHEMA = "page_id long, url string, html string"

STANDALONE_PAGES = {
    "a<b>b</b> <i>c</i><br>d<p>e\n\t f</p>": "ab c d e f",
    "<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &copy &x; 1 < 2 > 0": "<p> &amp; éé © &x; 1 < 2 > 0",
    f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000};": "A �",
    '<title>t</title><SCRIPT>a="</p><p>b"</SCRIPT ><style>p{}</style><!-- <p>c --><!-->d': "d",
    """<p title="a > b" alt='c > d'>e</p><p hidden>f</p><p style="display: none">g<script>h""": "e",
    "<header><h1>Site</h1></header><nav>Home</nav><aside>More</aside><footer>Legal</footer>": "",
    "<div>Motto of the site</div><article><header><h1>T</h1>By me</header><p>a<footer>Tags": "T a",
    '<article><p>a <span class="ad">Buy <span>it</span> now</span> b<form>Name</form>': "a b",
    '<article><p>a</p><article>Nice one</article><div id="userComments">Me too</div>': "a",
    "<article><h1>T</h1>a</article><article><h2>Also</h2>a much longer teaser</article>": "T a",
    '<form><div class="has-sidebar"><h1>T</h1><p>a b</div><div class="sidebar">d</div>': "T a b",
    '<pre>x <span class="comment"># why</span></pre>': "x # why",
    "<ul><li><a href=/>Home</a><li><a href=x>X</ul><h1>T</h1><div><p>a b c d e": "T a b c d e",
    "<div class=x><h1>T</h1><p>a b</div><div class=y><div>Very nice post</div></div>": "T a b",
    "</div></p><section><p>a b</section><section><p>c</section><div class=z>d</div>": "a b c",
    "<div><p>Notice</div><div><h1>T</h1><p>a b</div><div><p>c d</div>": "T a b c d",
    "<div><h1>T</h1><p>a</div><ul><li><a href=x>X<li><a href=y>Y</ul><div><p>Legal</div>": "T a",
    "<div><h1>T</h1><p>a</div><nav><p>X<p>Y<p>Z</nav><div><p>b c<p>d e</div>": "T a b c d e",
    "<main><h1>T</h1>a<div>Jo wrote:<p>b</div><div>Al, 2 days ago<p>c</div></main>": "T a",
    "<main><h1>T</h1>a<div><h3>1 Kommentar</h3><div>Jo schrieb:<p>b</div></div></main>": "T a",
    "<main><h1>T</h1><div>By Jo, 2015-03-07<p>a</div></main>": "T By Jo, 2015-03-07 a",
    "<main><h1>T</h1><section><h2>Comments</h2><p>follow a #</section>": "T Comments follow a #",
    "<div>" * 50_000 + "deep" + '<a b="' * 50_000: "deep",
}

LONG_PARAGRAPH = generate_text(0, 20) + "."
COMMENT_THREAD_HTML = f"<div class=comments><p>{LONG_PARAGRAPH}</div>"

MISLEADING_PAGES = {
    "<form><nav>Home</nav><main><h2>T</h2><p>a b</main></form>": "T a b",
    "<form><div>Site</div><article><h2>T</h2><p>a b</article></form>": "T a b",
    "<form><p>Please sign in</form>": "",
    f"<article class='post comments-open'><h2>T</h2><p>a</article>{COMMENT_THREAD_HTML}": "T a",
    f"<header><h1>Site</h1></header><article class=sponsored><h1>T</h1>a</article>{COMMENT_THREAD_HTML}": "T a",
    f"<div class=sidebar-left><article><h1>T</h1><p>a</article></div>{COMMENT_THREAD_HTML}": "T a",
    f"<div class=content-sidebar-wrap><main><p>a</main><aside>b</aside></div>{COMMENT_THREAD_HTML}": "a",
    "<div><h1>T</h1><p>a b</div><div class=related><article><h1>U</h1>c</article></div>": "T a b",
    "<div><h2>T</h2><p>a b</div><aside><article><h1>U</h1>c</article></aside>": "T a b",
    "<main><h1>T</h1><p>a</p><article><p>b c d</article></main>": "T a b c d",
    "<main><h1>T</h1><p>a b</p><article>teaser</article></main>": "T a b",
    "<h1>T</h1><article><p>a b</article>": "T a b",
    "<h1>Site</h1><nav>Home</nav><article><p>a b</article>": "a b",
    "<h1>Site</h1><article><h2>T</h2><p>a b</article>": "T a b",
    f"<article><header><h1>T</h1><p>By me.<p>{LONG_PARAGRAPH}</header><p>a": f"T {LONG_PARAGRAPH} a",
    "<article><blockquote>a<footer>b</footer></blockquote><footer>Tags": "a b",
    "<article>a<section id=related-work><h2>2 Related work</h2><p>b": "a 2 Related work b",
    "<article>a<section id=related-posts><h2>Related posts</h2><p><a href=x>b</a>": "a",
    "<article>a<section id=user-comments><h2>User comments</h2><p>b": "a",
    "<article>a<p aria-hidden=true>x<p style='visibility:hidden'>y<p style='DISPLAY: NONE'>z": "a",
    "<article><h2 class=sr-only>x</h2><p>a <b hidden>y</b> b <a class=ad href=x>z</a> c": "a b c",
    "<article><p>a <a class=share href=x>b<p>c <code><i class=comment>d</i></code>": "a b c d",
    "<article>a<ins class=adsbygoogle>x</ins><video>No player</video><acronym>b</acronym>c": "a bc",
    f"<div itemprop=articleBody><p>a b</div><div itemprop=comment><p>{LONG_PARAGRAPH}</div>": "a b",
    f"<div class=post><h1>T</h1>a</div><ol class=commentlist><li>{LONG_PARAGRAPH}</ol>": "T a",
    "<article class=ad>" * 20_000
    + "<h1>deep</h1>"
    + "</article>" * 20_000
    + COMMENT_THREAD_HTML: "deep",
}

TAGS = sorted(set(re.findall("<[^<>]*>", "".join(STANDALONE_PAGES | MISLEADING_PAGES))))


def extract_page_texts(spark, pages, **options):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(
        create_df(spark, rows, PAGE_SCHEMA).repartition(3), **options
    )
    return [row.text for row in result_df.orderBy("page_id").collect()]


def extract_expected_article(source):
    article_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1].replace(
        "<b>", ""
    )
    return " ".join(words_of(html.unescape(re.sub("<[^>]*>", " ", article_html))))


def make_unlabelled_page(*paragraphs, advert=0):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = generate_text(-1, 40)
    footer = generate_text(-2, 12)
    return f"<p>{header}</p>{body}<blockquote>{generate_text(-10 - advert, 15)}</blockquote><p>{footer}</p>"


@settings(deadline=None, max_examples=300)
@for_all(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffix_array(np.array(tokens, np.uint64)).tolist() == expected


@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(st.lists(st.integers(1, 3), max_size=12)),
    st.integers(1, 4),
    st.integers(1, 3),
)
def test_repeated_ngram_counts_and_coverage_match_brute_force(
    streams, width, min_streams
):
    doc_freq = Counter(
        ngram for stream in streams for ngram in set(word_ngrams(stream, width))
    )
    tokens = mix_hashes(
        np.array([token for stream in streams for token in stream], np.uint64)
    )
    concatenated = ConcatenatedStreams(
        Ragged(tokens, lengths_to_offsets([len(s) for s in streams])), width
    )
    repeats = concatenated.repeats(min_streams)
    assert sorted(repeats) == sorted(n for n in doc_freq.values() if n >= min_streams)
    assert concatenated.count(repeats.index).equals(repeats)
    for stream, coverage in zip(
        streams, concatenated.coverage(repeats).sequences(), strict=True
    ):
        counts = [
            doc_freq[ngram] * (doc_freq[ngram] >= min_streams)
            for ngram in word_ngrams(stream, width)
        ]
        counts_by_position = [
            counts[max(pos - width + 1, 0) : pos + 1] for pos in range(len(stream))
        ]
        assert coverage[:-1].tolist() == [
            max(covering_counts, default=0) for covering_counts in counts_by_position
        ]


@pytest.mark.parametrize(
    ("source", "text"), STANDALONE_PAGES.items(), ids=range(len(STANDALONE_PAGES))
)
def test_the_markup_of_a_lone_page(source, text):
    assert (
        b" ".join(
            block.text for block in extract_article_blocks(Page(source).blocks)
        ).decode()
        == text
    )


@pytest.mark.parametrize("source", MISLEADING_PAGES, ids=range(len(MISLEADING_PAGES)))
def test_extracts_exact_article_despite_misleading_markup(source):
    test_the_markup_of_a_lone_page(source, MISLEADING_PAGES[source])


@settings(deadline=None, max_examples=300)
@for_all(st.lists(st.sampled_from([*'<>/ a"&', *TAGS])))
def test_block_offsets_match_token_stream_for_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    tokens = token_stream("".join(fragments)).split()
    assert all(
        tokens[b.start : b.start + b.words] == b.text.split() for b in page.blocks
    )
    assert set(extract_article_blocks(page.blocks)) <= set(page.blocks)


def test_extracts_exact_articles_from_sample_dataset(spark, data_dirs):
    data_dir = data_dirs["sf0.1"]
    pages = [
        (r["page_id"], r["url"], extract_expected_article(r["html"]))
        for r in read_input_rows(data_dir, "pages")
    ]
    actual = queries.main_texts(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*page, len(page[2])) for page in pages
    )


def test_repetition_alone_separates_boilerplate_from_articles_and_duplicates(spark):
    quote = generate_text(-3, 20)
    slogan = generate_text(-4, 9)
    articles = [
        [generate_text(100 + n, 30), *[quote] * (n % 3 == 0), f"End {n}."]
        for n in range(12)
    ]
    articles.append(articles[1])
    pages = [
        ("http://a.org/", make_unlabelled_page(*a, advert=n % 5))
        for n, a in enumerate(articles)
    ]
    pages += [
        ("http://b.org/", f"{generate_text(n, 20)} {slogan} {generate_text(3 * n, 5)}")
        for n in (20, 21)
    ]
    pages.append(("http://c.org/", make_unlabelled_page("alone")))
    assert extract_page_texts(spark, pages) == [
        *map(" ".join, articles),
        *(f"{generate_text(n, 20)} {generate_text(3 * n, 5)}" for n in (20, 21)),
        " ".join(
            [
                generate_text(-1, 40),
                "alone",
                generate_text(-10, 15),
                generate_text(-2, 12),
            ]
        ),
    ]


def test_removes_unlabelled_comments_teasers_and_adverts(spark):
    def build_page_html(n):
        comments = "".join(
            f"<div class=q><p>{generate_text(300 * n + k, 25)}</div>" for k in range(n)
        )
        advert = f"<div class=k>{generate_text(-10 - n % 3, 12)}</div>"
        article = f"<h1>{generate_text(n, 6)}</h1><p>{generate_text(100 + n, 30)}{advert}<p>The end."
        teaser = f"<div class=z><a href=/{n}>{generate_text(200 + n, 9)}</a></div>"
        return f"<div class=t>{generate_text(-1, 30)}</div><div class=m>{article}</div>{comments}{teaser}"

    texts = extract_page_texts(
        spark, [("http://a.org/", build_page_html(n)) for n in range(9)]
    )
    assert texts == [
        f"{generate_text(n, 6)} {generate_text(100 + n, 30)} The end." for n in range(9)
    ]


def test_accuracy_across_site_styles_and_sizes(spark):
    cases = [
        ((style, size), f"http://{seed}.{size}.{style_index}.org/", *site.page())
        for style_index, style in enumerate(MARKUP_STYLES)
        for size in (1, 3, 30)
        for seed in range(120 // size)
        for site in [SyntheticSite(style, 1_000 * size + seed)] * size
    ]
    texts = extract_page_texts(spark, [(url, source) for _, url, source, _ in cases])
    exact_matches = Counter()
    for (site_type, _, _, article), text in zip(cases, texts, strict=True):
        exact_matches[site_type] += text == article
        assert article in text
    assert min(exact_matches.values()) >= 0.9 * 120


def test_removes_boilerplate_inside_article_tag_but_keeps_duplicated_content(spark):
    boilerplate = generate_text(-1, 10)
    article = generate_text(-2, 50)
    pages = [
        ("//", f"<article><p>{generate_text(n, 30)}<p>{boilerplate}</article>")
        for n in range(10, 16)
    ]
    pages += [
        ("http://b.org/", f"<article><p>{article}<p>Copy {n}</article>")
        for n in range(6)
    ]
    expected = [generate_text(n, 30) for n in range(10, 16)] + [
        f"{article} Copy {n}" for n in range(6)
    ]
    assert extract_page_texts(spark, pages) == expected


@pytest.mark.parametrize("min_share", [0.01, 0.1])
def test_sharding_large_host_preserves_extracted_text(
    spark, either_join, monkeypatch, min_share
):
    def streams_with_size_check(shard, original=main_text._streams):
        assert len(shard) < 30
        return original(shard)

    # Adverts appear on 1, 3, 5, ... pages, most of which are assigned to different shards.
    sources = [
        make_unlabelled_page(generate_text(100 + n, 20), advert=int(n**0.5))
        for n in range(100)
    ]
    pages = [("http://a.org/", source) for source in sources + sources[:1] * 50]
    rules = Boilerplate(min_share=min_share)
    is_rare = [2 * int(n**0.5) + 1 < rules.min_pages(100) for n in range(100)]
    expected = [
        generate_text(100 + n, 20)
        + f" {generate_text(-10 - int(n**0.5), 15)}" * is_rare[n]
        for n in range(100)
    ]
    monkeypatch.setattr(main_text, "_streams", streams_with_size_check)
    assert (
        extract_page_texts(spark, pages, rules=rules, shard_pages=10)
        == expected + expected[:1] * 50
    )


def test_small_shards_do_not_receive_counts_for_unique_host_text(spark, monkeypatch):
    def counts_with_size_check(entries, original=main_text._listed_counts):
        assert len(counts := original(entries)) < 200
        return counts

    articles = [generate_text(100 + n, 200) for n in range(240)]
    monkeypatch.setattr(main_text, "_listed_counts", counts_with_size_check)
    pages = [("http://a.org/", make_unlabelled_page(article)) for article in articles]
    assert extract_page_texts(spark, pages, shard_pages=20) == articles


def test_repeat_counts_are_exact_when_below_threshold_in_some_shards(spark):
    # Adverts appear on 29, 30 or 31 pages. The host threshold is 30; shards report at about 3.
    adverts = [advert for advert in range(9) for _ in range(29 + advert % 3)] + [9] * 30
    articles = [generate_text(100 + n, 20) for n in range(300)]
    pages = [
        ("//", make_unlabelled_page(text, advert=k))
        for text, k in zip(articles, adverts, strict=True)
    ]
    expected = [
        text + f" {generate_text(-10 - k, 15)}" * (adverts.count(k) < 30)
        for text, k in zip(articles, adverts, strict=True)
    ]
    assert (
        extract_page_texts(
            spark, pages, rules=Boilerplate(min_share=0.1), shard_pages=50
        )
        == expected
    )


def test_pages_are_shuffled_to_shards_once(spark, given, capsys):
    texts = extract_main_text(read_table(spark, given, "pages"), shard_pages=10)
    texts.collect()
    texts.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[[^]]*html[^]]*shard#", final_plan)) == 2


def test_handles_edge_case_texts_duplicates_nulls_and_conflicting_columns(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    rows = [
        (n, None, f"<article>{html.escape(text)}</article>")
        for n, text in enumerate(texts)
    ]
    rows += [(None, "http://a.org/", make_unlabelled_page("a"))] * 3 + [
        (-1, "", None),
        (-2, "x", ""),
    ]
    pages = add_conflicting_columns(
        create_df(spark, rows, PAGE_SCHEMA), "host", "text", "shard", "copies"
    )
    full_text = " ".join(
        [generate_text(-1, 40), "a", generate_text(-10, 15), generate_text(-2, 12)]
    )
    expected = [(n, " ".join(words_of(text))) for n, text in enumerate(texts)]
    expected += [(None, full_text)] * 3 + [(-1, ""), (-2, "")]
    actual = extract_main_text(pages).select("page_id", "text").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert extract_page_texts(spark, []) == []
    with pytest.raises(ValueError, match="shares"):
        Boilerplate(min_share=0)
