"""Tests for main text extraction from HTML. All sites and pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookwarden.llm import jobs
from bookwarden.llm.extraction import extract_main_text
from bookwarden.llm.host_repeats import RepeatConfig
from bookwarden.llm.html_blocks import parse_blocks
from bookwarden.llm.suffix_arrays import repeat_support, suffix_array
from bookwarden.llm.tables import read
from bookwarden.sources.book import create_literal_df
from tests.support import to_sorted_lines

LAYOUTS = {
    "nameless boxes": (
        "<div>Home News Sport</div><div>We use biscuits to improve your visit to this site</div>"
        "<div><div>{title}</div><div>{first}</div><div>Read more below</div><div>{second}</div></div>"
        "<div>All rights are held by the owners of this site, page {number}</div>"
    ),
    "table": (
        "<table><tr><td><a href=/>Home</a><br><a href=/{number}>Story {number}</a>"
        "<td><h2>{title}</h2>{first}<br><br>{second}<tr><td>Printed for you by the same old publisher</table>"
    ),
    "named boxes": (
        '<body class="has-sidebar"><div id="header"><h1>The Daily {number}</h1></div><div class="post">'
        '<h1>{title}</h1><p>{first}<div class="adSlot">{other}</div><p>{second}</div>'
        '<div id="comments"><div class="post">{other}</div></div><form>{other}<input></form>'
    ),
    "semantic": (
        "<header>{other}</header><main><article><header><h1>{title}</h1></header><p>{first}</p>"
        "<p>Subscribe today for more stories like this one</p><aside>{other}</aside><ul><li>{second}</ul>"
        '</article><section class="comment-list"><article><p>{other}</p></article></section></main>'
    ),
    "misleading names": (
        '<div>Skip to the story</div><div class="sidebar-layout"><div class="story x7ad3"><h1>{title}</h1>'
        "<p>{first}</p><p>{second}</p></div><div>{other}</div></div>"
    ),
    "generated names": '<div class="q1ad9z"><h1>{title}</h1><p>{first}<p>{second}</div><div class="ad2">{other}</div>',
    "nameless comments": "<div><h1>{title}</h1><p>{first}</p><p>{second}</p></div><div><p>{other}</p></div>",
    "comments under a heading": "<div><h1>{title}</h1><p>{first}<p>{second}<h3>{number} Comments</h3><p>{other}</div>",
    "nested comments": "<article><h1>{title}</h1><p>{first}<p>{second}<div><article><p>{other}</article></article>",
    "article in an article": "<article><h1>{title}</h1><article><p>{first}<p>{second}</article></article>",
}


@pytest.fixture
def extract(spark):
    def extract_texts(pages, **options):
        rows = [(page_id, *page) for page_id, page in enumerate(pages)]
        pages_df = create_literal_df(
            spark, rows, "page_id long, url string, html string"
        )
        return [
            row.text
            for row in extract_main_text(pages_df, **options)
            .orderBy("page_id")
            .collect()
        ]

    return extract_texts


def generate_article(rng):
    word_counts = {"title": 4, "first": 40, "second": 25, "other": 15}
    return {
        part: " ".join(f"w{rng.randrange(5_000)}" for _ in range(count))
        for part, count in word_counts.items()
    }


@pytest.mark.parametrize("length", [1, 3, 4])
def test_suffix_array_and_repeat_support_match_brute_force(length):
    rng = np.random.default_rng(length)
    streams = [rng.integers(3, size=size).tolist() for size in (30, 0, 2, 25, 40)]
    tokens = sum(streams, [])
    suffix_order, _ = suffix_array(np.array(tokens), length)
    assert suffix_order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + length]
    )
    ngrams = [
        [tuple(stream[i : i + length]) for i in range(len(stream) - length + 1)]
        for stream in streams
    ]
    expected = [
        max(
            (
                sum(ngram in candidates for candidates in ngrams)
                for ngram in stream_ngrams[max(i - length + 1, 0) : i + 1]
            ),
            default=1,
        )
        for stream, stream_ngrams in zip(streams, ngrams)
        for i in range(len(stream))
    ]
    assert (
        repeat_support(
            np.array(tokens), np.cumsum([0, *map(len, streams)]), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("shard_pages", [300, 25])
def test_extracts_only_article_text_from_every_layout(extract, shard_pages):
    rng, pages, expected = random.Random(0), [], []
    for site_no, layout in enumerate(LAYOUTS.values()):
        for page_no in range(60):
            article = generate_article(rng)
            pages.append(
                (
                    f"https://site{site_no}.example/{page_no}",
                    layout.format(number=page_no, **article),
                )
            )
            expected.append("{title}\n{first}\n{second}".format(**article))
    assert extract(pages, shard_pages=shard_pages) == expected


def test_boilerplate_is_detected_per_host(extract):
    slogan = "the best site in all of the whole wide world"
    rng = random.Random(1)
    articles = [generate_article(rng)["first"] for _ in range(4)]
    urls = [
        "http://A.example/1",
        "https://user@a.example:8080/2",
        "a.example?3",
        "http://b.example/",
    ]
    pages = [
        (url, f"<div>{slogan}</div><p>{text}</p>") for url, text in zip(urls, articles)
    ]
    assert extract(pages) == [*articles[:3], f"{slogan}\n{articles[3]}"]


def test_preserves_shared_paragraphs_and_duplicate_articles(extract):
    rng = random.Random(2)
    articles = [generate_article(rng) for _ in range(12)]
    for quoting_article in articles[1:4]:
        quoting_article["second"] = articles[0]["second"]
    articles += [
        articles[5] | {"other": generate_article(rng)["other"]} for _ in range(3)
    ]
    pages = [
        (f"http://a.example/{i}", LAYOUTS["semantic"].format(**article))
        for i, article in enumerate(articles)
    ]
    assert extract(pages) == [
        "{title}\n{first}\n{second}".format(**article) for article in articles
    ]


@pytest.mark.parametrize("shard_pages", [1_000, 70, 3])
def test_repeats_are_counted_per_host_regardless_of_sharding(extract, shard_pages):
    rng = random.Random(3)
    articles = [generate_article(rng)["first"] for _ in range(200)]
    frequent_note = "this line is on exactly a tenth of the pages"
    infrequent_note = "one page too few has these words to make them a repeat"
    notes = [frequent_note] * 20 + [infrequent_note] * 19 + [""] * 161
    bodies = [f"<div>{note}</div><p>{text}</p>" for note, text in zip(notes, articles)]
    expected = [
        f"{infrequent_note}\n{text}" if note == infrequent_note else text
        for note, text in zip(notes, articles)
    ]
    duplicate_indices = [25] * 60
    pages = [
        (f"http://a.example/{page_no}", bodies[i])
        for page_no, i in enumerate([*range(200), *duplicate_indices])
    ]
    actual = extract(
        pages, repeats=RepeatConfig(repeated_share=0.1), shard_pages=shard_pages
    )
    assert actual == expected + [expected[i] for i in duplicate_indices]


@pytest.mark.usefixtures("large_table_plans")
def test_handles_shards_without_pages_text_or_repeats(extract):
    pages = [(None, None)] * 3 + [
        (f"http://a.example/{i}", f"<p>text {i}</p>") for i in range(5)
    ]
    assert extract(pages, shard_pages=1) == [""] * 3 + [f"text {i}" for i in range(5)]


def test_sharded_host_pages_are_parsed_once(spark, sample_book):
    texts_df = extract_main_text(read(spark, sample_book, "pages"), shard_pages=5)
    assert sorted(texts_df.collect()) == sorted(
        extract_main_text(read(spark, sample_book, "pages")).collect()
    )
    final_plan = (
        texts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    # The parsing UDF appears once for hosts that fit in a single task and once for sharded hosts.
    assert final_plan.count("ArrowEvalPython [visible_blocks") == 2


def test_handles_edge_case_html(extract):
    cases = {
        None: "",
        "": "",
        " plain\n text ": "plain text",
        "<p>a &amp; b&nbsp;&lt;c&gt; &#x1F600;<b>bo</b>ld &#0;<p>  <p>next": "a & b <c> 😀bold �\nnext",
        '<title>t</title><script>s = "</p>"</script><style>p {}</style><!-- c --><p title="a>b">x</i></div>': "x",
        '<p hidden>a</p><p style="display: none">b</p><![weird]><p>c <span class="ad">d</span> e': "c e",
        "<form><article><p>wrapped</p></article></form>": "wrapped",
        "<nav>only a menu</nav>": "",
        "<div>" * 20_000 + "word " * 50_000: " ".join(["word"] * 50_000),
    }
    assert extract(
        [(f"http://host{i}.example", page) for i, page in enumerate(cases)]
    ) == list(cases.values())


@pytest.mark.usefixtures("large_table_plans")
def test_handles_null_keys_duplicates_column_name_collisions_and_empty_input(spark):
    pages_df = create_literal_df(
        spark,
        [(None, None, "<p>same</p>")] * 6,
        "page_id long, url string, html string",
    )
    assert (
        to_sorted_lines(
            extract_main_text(
                pages_df.withColumns({"text": F.lit(0), "host": F.lit(0)})
            )
        )
        == ["||same"] * 6
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_book):
    for row in (
        jobs.main_texts(spark, sample_book)
        .join(read(spark, sample_book, "pages"), "page_id")
        .collect()
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", row.html)[0])
        assert row.text == "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert row.n_chars == len(row.text)


def test_comments_heading_marks_rest_of_parent_as_boilerplate_unless_it_is_the_title():
    page = (
        "<h1>Comments</h1><p>a<h2>Discussion</h2><p>b<h2>Comments on the method</h2><p>c"
        "<section><h2><b>Kommentare</b> (2)</h2><p>d</p>e</section><p>f"
    )
    assert [block.text for block in parse_blocks(page) if block.is_furniture] == [
        "Kommentare (2)",
        "d",
        "e",
    ]
