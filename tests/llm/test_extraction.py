"""Tests for repeated-substring detection and main text extraction. All pages are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm.extraction import extract_main_text
from cardsift.llm.html_blocks import parse_blocks
from cardsift.llm.page_layout import Page
from cardsift.llm.suffix_array import count_sharing_streams, build_suffix_array
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import prose, table, with_conflicting_columns

TOKEN_STREAMS = st.lists(
    st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=5
)
MARKUP_FRAGMENTS = "< > </ <!-- --> <p> <li> <div </div> <article> <h1> <header> <style> <a href = ' x &#"


@given(TOKEN_STREAMS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_suffix_array_and_shared_substring_counts_match_brute_force(streams, width):
    tokens = sum(streams, [])
    expected_order = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, int)).tolist() == expected_order

    texts = ["".join(map(str, stream)) for stream in streams]
    expected = []
    for text in texts:
        for pos in range(len(text)):
            starts = range(max(pos - width + 1, 0), min(pos, len(text) - width) + 1)
            counts = (
                sum(text[s : s + width] in other for other in texts) for s in starts
            )
            expected.append(max(counts, default=1))
    lengths = np.array([len(stream) for stream in streams])
    assert (
        count_sharing_streams(np.array(tokens, int), lengths, width).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        (
            "<title>t</title><script>var p='</p>'</script><style>p{}</style>x<!-- <p> -->y",
            ["xy"],
        ),
        (
            "<P title='1 > 0'>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy</P>",
            ["<b> &amp; é😀 ©"],
        ),
        ("1 < 2 </div> and <3", ["1 < 2", "and <3"]),
        ("<ul><li>a<li>b</ul>c<hr>d<div", ["a", "b", "c", "d"]),
        ("&#" + "9" * 5000 + "; &#0000000065;", ["\ufffd A"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_parse_blocks_handles_markup_edge_cases(html, blocks):
    assert [block.text for block in parse_blocks(html)[1]] == blocks


@given(st.lists(st.sampled_from([*MARKUP_FRAGMENTS.split(), " "])).map("".join))
@settings(deadline=None, database=None)
def test_arbitrary_markup_parses_without_error(html):
    page = Page(html)
    assert all(block.text for block in page.main_blocks(page.unmarked))


@pytest.mark.parametrize(
    "html",
    [
        "<header><h1>Site</h1></header><nav>menu</nav><main>{story}<aside>more</aside></main>",
        "<article>{story}<div class=ad-slot>buy</div><form>mail</form><footer>tags</article>",
        "<article>{story}</article><div id=comments><article><p>{long}</p></article></div>",
        "<article>{story}</article><article><h2>teaser</h2><p>{long}</p></article>",
        "<body class=has-sidebar><form><div>{story}</div><div class=sideBar>links</div></form>",
        "<div><a href=/>home</a> | <a href=/a>about</a></div><div>{story}<p hidden>no</div><div>c",
        "<table><tr><td><a href=/>home</a><td>{story}<tr><td>small print</table>",
        "<div><div>{story}</div><div><div><p>{long}</p></div><div><p>{long}</p></div></div></div>",
        "<article class='post tag-social'>{story}</article><footer>{long}</footer>",
        "<div>{story}</div><div><article><p>{long}</article><article><p>{long}</article></div>",
    ],
    ids=range(10),
)
def test_extracts_article_from_single_page_using_only_markup(html):
    article = "<h1>Title</h1><p>First <a href=/x>linked</a> paragraph.<ul><li>A point</ul><p>End."
    page = Page(html.format(story=article, long="other words " * 20))
    main_text = " ".join(block.text for block in page.main_blocks(page.unmarked))
    assert main_text == "Title First linked paragraph. A point End."


def generate_site_pages(
    rng: Random, template: str, n_pages: int
) -> list[tuple[str, str]]:
    """Generate (html, main text) pairs. Some pages share a quotation, and two share an article."""
    adverts = [prose(rng, 8) for _ in range(3)]
    quotation = prose(rng, 60)
    articles = [
        [prose(rng, rng.randint(3, 40)) for _ in range(4)] for _ in range(n_pages)
    ]
    for article in articles[::7]:
        article[2] = quotation
    articles[1] = articles[2]
    pages = [
        template.format(*article, advert=rng.choice(adverts)) for article in articles
    ]
    return list(zip(pages, map(" ".join, articles)))


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 40_000], ids=["whole hosts", "split hosts"]
)
def test_removes_repeated_boilerplate_without_markup_hints(
    spark, shard_bytes, without_broadcasts
):
    rng = Random(0)
    div_template = (
        "<div>Home News Sport Weather</div><div>{}</div><div>{}</div><div class=x1>{advert}</div>"
        "<div>{}</div><div>Advertisement</div><div>{}</div><div>Made by the example team</div>"
    )
    semantic_template = (
        "<article><h1>{}</h1><p>{}</p><p>Sign up for our letter today</p><p>{}</p>"
        "<div><p>{advert}</p></div><p>{}</p></article>"
    )
    pages = [
        ("http://a.example/", *page)
        for page in generate_site_pages(rng, div_template, 150)
    ]
    pages += [
        ("https://user@WWW.B.example:8/?q", *page)
        for page in generate_site_pages(rng, semantic_template, 30)
    ]
    # The same text is not boilerplate on a host where it appears only once.
    pages.append(
        ("http://c.example", "<p>Home News Sport Weather", "Home News Sport Weather")
    )
    pages_df = table(
        spark, "pages", [(page_id, *page[:2]) for page_id, page in enumerate(pages)]
    )
    result_df = extract_main_text(pages_df, shard_bytes=shard_bytes).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result_df, [(page_id, page[2]) for page_id, page in enumerate(pages)]
    )


def test_removes_rare_adverts_and_minority_template_from_sharded_host(spark):
    rng = Random(5)
    adverts = [prose(rng, 8) for _ in range(300)]
    common_template = (
        "<article><h1>{}</h1><p>{}</p><div class=k>{advert}</div><p>{}</p></article>"
    )
    rare_template = "<div class=m>Archive of older stories</div><div>{}</div><div>{}</div><div>{}</div>"
    articles = [[prose(rng, 12) for _ in range(3)] for _ in range(603)]
    pages = [
        common_template.format(*article, advert=advert)
        for article, advert in zip(articles, adverts * 2)
    ]
    pages += [rare_template.format(*article) for article in articles[600:]]
    pages_df = table(
        spark, "pages", [(n, "http://a.example", page) for n, page in enumerate(pages)]
    )
    unsharded_df = extract_main_text(pages_df, shard_pages=1000)
    assert_rows_equal(
        unsharded_df.select("page_id", "text"), enumerate(map(" ".join, articles))
    )
    assert_rows_equal(extract_main_text(pages_df), collect_tuples(unsharded_df))
    assert_rows_equal(
        extract_main_text(pages_df, shard_pages=8), collect_tuples(unsharded_df)
    )


@pytest.mark.parametrize(
    "shard_pages, full_filter", [(1, False), (12, False), (12, True)]
)
def test_sharded_extraction_uses_host_level_statistics(
    spark, monkeypatch, shard_pages, full_filter, without_broadcasts
):
    rng, pages = Random(6), []
    templates = [
        "<article><h1>{}</h1><p>{}</p><p>{notice}</p><div class=k>{}</div></article>",
        "<div class=a><p>{}<p>{notice}</div><div class=b><p>{}</p><p>{}</p></div>",
        "<div class=a><p>{}<p>{notice}</div><div class=b><p>{}</div><div class=b><p>{}</div>",
    ]
    for host in range(12):
        texts = [prose(rng, rng.randint(1, 20)) for _ in range(30 * (host + 1))]
        notice, url = prose(rng, 9), f"http://h{host}.example"
        for _ in range(30):
            parts, page_notice = rng.sample(texts, 3), (
                notice if rng.random() < 0.7 else ""
            )
            page_templates = rng.choices(templates, k=rng.choice([1, 1, 3]))
            pages += [
                (url, template.format(*parts, notice=page_notice))
                for template in page_templates
            ]
        pages += [(url, None), (url, "<p>word")]
    pages_df = table(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    if full_filter:
        monkeypatch.setattr("cardsift.llm.repeats._FILTER_CELLS", 1)
    assert_rows_equal(
        extract_main_text(pages_df, shard_pages=shard_pages),
        collect_tuples(extract_main_text(pages_df)),
    )


@pytest.mark.parametrize("container", ["article", "div"])
def test_preserves_articles_on_host_of_near_duplicates(spark, container):
    article = prose(Random(1), 50)
    html = f"<nav>menu</nav><{container}><h1>One and the same title</h1><p>{article}<p>edit"
    pages_df = table(
        spark, "pages", [(n, "http://a.example", f"{html}{n}") for n in range(9)]
    )
    result_df = extract_main_text(pages_df).select("page_id", "text")
    assert_rows_equal(
        result_df, [(n, f"One and the same title {article} edit{n}") for n in range(9)]
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    long_text = prose(Random(2), 400_000)
    short_text = "😀 the same page again and again"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<div></div>"),
        (4, "x", f"<p>{long_text}"),
    ]
    rows += [(5, "http://a.example", f"<p>{short_text}")] * 3000
    result_df = extract_main_text(with_conflicting_columns(table(spark, "pages", rows)))
    texts = ["", "", "", long_text, *[short_text] * 3000]
    assert_rows_equal(
        result_df, [(*row[:2], text, len(text), 0) for row, text in zip(rows, texts)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(extract_main_text(table(spark, "pages", []))) == []


def test_host_layout_distinguishes_short_article_from_longer_comments(spark):
    rng = Random(3)
    template = (
        "<div class=k7><p>{}</p><div class=zq><h3>What our readers say</h3>"
        "<div class=w><p>{}</p></div></div></div><div class=r2><p>{}</p></div>"
    )
    articles = [prose(rng, 4), *(prose(rng, 90) for _ in range(6))]
    pages = [
        template.format(article, prose(rng, 30), prose(rng, 30)) for article in articles
    ]
    pages_df = table(
        spark, "pages", [(n, "http://a.example", page) for n, page in enumerate(pages)]
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "text"), enumerate(articles)
    )


def test_removing_inline_advert_preserves_article_body(spark):
    rng = Random(4)
    template = (
        "<article><h1>{}</h1><p class=lead>{}</p>"
        "<div><div class=k>{advert}</div><p>{}</p><p>{}</p></div></article>"
    )
    pages = generate_site_pages(rng, template, 30)
    pages_df = table(
        spark,
        "pages",
        [(n, "http://a.example", page[0]) for n, page in enumerate(pages)],
    )
    result_df = extract_main_text(pages_df).select("page_id", "text")
    assert_rows_equal(
        result_df, [(page_id, page[1]) for page_id, page in enumerate(pages)]
    )
