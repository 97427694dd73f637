"""Test main-text extraction on synthetic sites with known article text."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from roadtick.llm import queries
from roadtick.llm.arrays import lengths_to_offsets
from roadtick.llm.html_article import select_article_blocks
from roadtick.llm.html_blocks import read_blocks
from roadtick.llm.html_extraction import BoilerplateRules, extract_main_text
from roadtick.llm.suffix_array import count_substring_pages
from roadtick.llm.tables import SCHEMAS, read_corpus_table
from tests.compare import assert_rows, collect_rows
from tests.costs import costs
from tests.llm.corpora import LONG_TEXT, make_random_text, table

# In the first ten layouts, boilerplate can only be detected by its repetition across pages.
LAYOUTS = {
    "flat": "<p>{menu}<p>{notice}{article}<p>{footer}",
    "boxes": "<div class=a>{menu}</div><div class=b>{advert}</div><div class=c>{article}</div>"
    "<div class=d>{notice}</div><div class=e><p>{comment}</p></div><div class=f>{footer}</div>",
    "table": "<table><tr><td>{menu}<tr><td>{advert}<td>{article}<p>{notice}<tr><td>{footer}</table>",
    "bare": "<div>{menu}</div><div>{article}</div><div><p>{comment}</div><div>{footer}</div>",
    "nested": "<div>{menu}</div><div>{article}<div><h3>Comments</h3><div><p>{comment}</div></div></div>{footer}",
    "sections": "<div>{menu}</div><div>{sections}</div><div><h2>Comments</h2><p>{comment}</div>",
    "sitename": "<div><h1>Made-up site</h1></div><div class=c>{subtitled}</div><div class=e><p>{comment}</div>",
    "boxed": "<div>{menu}</div><div>{boxed}</div><div><div>{comment}</div></div><div>{footer}</div>",
    "apart": "<div>{menu}</div><div><div class=c1>{title}</div><div class=c2>{body}</div></div><div>{comment}</div>",
    "spread": "<p>{menu}{title}<div class=c1>{body}</div><div class=c2>{comment}</div><p>{footer}",
    "named": '<body class="has-sidebar"><div id="top-menu">{menu}</div><div class="post">{article}'
    '<div class="ad-slot">{advert}</div></div><div class="comments"><p>{comment}</div><form>{notice}</form>',
    "semantic": "<header><h1>{menu}</h1></header><main><article>{article}<aside>{advert}</aside>"
    "<article>{comment}</article></article><p>{comment}</main><footer>{footer}</footer>",
    "wrapped": "<form><nav>{menu}</nav><article>{article}</article><p>{comment}</form>",
    "misnamed": "<div>{advert}</div><div class=right-sidebar><div>{article}</div><aside>{comment}</aside></div>",
    "teased": "<nav>{menu}</nav><div>{article}</div><article><h2><a href=/>Next</a></h2><p>{advert}</article>",
    "headed": "<nav>{menu}</nav><main>{title}<article>{body}</article><p>{comment}</main>",
    "bannered": "<nav>{menu}</nav><div class=c><header>{title}</header>{body}</div><div class=e>{comment}</div>",
    "discussed": "<article>{article}<section><h2>3 comments</h2><p>{comment}</section></article><article>{comment}",
}
# These layouts mix boilerplate with the article's paragraphs, so detecting it requires multiple pages.
MULTI_PAGE_LAYOUTS = {"flat", "table"}
TAG_SOUP = [
    f"<{slash}{tag}>"
    for tag in "div article main nav h1 h2 a p".split()
    for slash in ("", "/")
]
TAG_SOUP += [
    "<div class=other>",
    "<h2>Comments</h2>",
    "word",
    make_random_text(40, "soup"),
]


def make_site_pages(layout, n_pages):
    """Yield the URL, HTML and expected main text of each page. Some articles are duplicates, and some share a quote."""
    for page in range(n_pages):
        article_seed = (layout, page if page % 4 else 0)
        lines = [
            make_random_text(size, (article_seed, size)) for size in (6, 40, 1, 55)
        ] + [make_random_text(15, "quote")] * (page % 8 == 1)
        parts = {
            part: make_random_text(60, (layout, part))
            for part in ("menu", "notice", "footer")
        }
        parts |= {
            "advert": make_random_text(12, page % 3),
            "comment": make_random_text(150, ("comment", page)),
        }
        parts |= {
            "title": f"<h1>{lines[0]}</h1>",
            "body": "".join(f"<p>{line}</p>" for line in lines[1:]),
        }
        article = parts["title"] + parts["body"]
        parts |= {
            "subtitled": article.replace("h1>", "h2>"),
            "boxed": article.replace("p>", "div>"),
        }
        parts["sections"] = article.replace(
            f"<p>{lines[2]}</p>", f"</div><div><h2>{lines[2]}</h2>"
        )
        markup = LAYOUTS[layout].format(article=article, **parts)
        yield f"https://{layout}{n_pages}.example/{page}", markup, "\n".join(lines)


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 6000], ids=["whole hosts", "sharded hosts"]
)
def test_separates_articles_from_boilerplate(spark, shard_bytes):
    pages = [
        page
        for layout in LAYOUTS
        for n_pages in (3, 24)
        for page in make_site_pages(layout, n_pages)
    ]
    pages += [
        page
        for layout in LAYOUTS
        if layout not in MULTI_PAGE_LAYOUTS
        for page in make_site_pages(layout, 1)
    ]
    pages_df = table(
        spark,
        [(i, url, markup) for i, (url, markup, _) in enumerate(pages)],
        SCHEMAS["pages"],
    )
    result_df = extract_main_text(
        pages_df, BoilerplateRules(shard_bytes=shard_bytes)
    ).select("url", "text", "n_chars")
    assert_rows(result_df, [(url, text, len(text)) for url, _, text in pages])


def assert_extracted(spark, pages, shard_bytes):
    pages_df = table(
        spark,
        [(i, url, markup) for i, (url, markup, _) in enumerate(pages)],
        SCHEMAS["pages"],
    )
    result_df = extract_main_text(
        pages_df, BoilerplateRules(shard_bytes=shard_bytes)
    ).select("url", "text")
    assert_rows(result_df, [(url, text) for url, _, text in pages])


@pytest.mark.parametrize(
    "shard_bytes", [4 << 20, 50_000], ids=["whole host", "sharded host"]
)
def test_removes_low_frequency_boilerplate_on_large_host(spark, shard_bytes):
    pages = []
    for page in range(3000):
        title, first, last = (
            make_random_text(size, (page, size)) for size in (6, 30, 20)
        )
        advert = (
            f"<div class=box>{make_random_text(12, ('advert', page < 2))}</div>"
            * (page < 20)
        )
        markup = f"<article><h1>{title}</h1><p>{first}</p>{advert}<p>{last}</article>"
        lines = [title, first, last]
        if page >= 2990:
            markup = f"<div class=a>{make_random_text(90, 'notice')}</div><div class=b><p>{first}<p>{last}"
            lines = lines[1:]
        pages.append((f"https://large.example/{page}", markup, "\n".join(lines)))
    assert_extracted(spark, pages, shard_bytes)


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 6000], ids=["whole hosts", "sharded hosts"]
)
def test_removes_edition_specific_footer_and_keeps_shared_quote(spark, shard_bytes):
    # Each site distinguishes its four editions by just one signal: URL directory, first block or last block.
    sites = {
        "https://folder.example/{edition}/{page}": "<p>{menu}{article}<p>{footer} {page}",
        "https://opening.example/{page}": "<p>{menu} {edition}{article}<p>{footer} {page}",
        "https://closing.example/{page}": "<p>{menu}{article}<p>{footer}<p>Imprint of edition {edition}",
    }
    pages = []
    for page in range(48):
        lines = [make_random_text(size, (page, size)) for size in (6, 40, 55)] + [
            make_random_text(15, "quote")
        ] * (page < 16)
        parts = {
            "page": page,
            "edition": page % 4,
            "menu": make_random_text(20, "menu"),
            "footer": make_random_text(30, page % 4),
        }
        parts["article"] = f"<h1>{lines[0]}</h1>" + "".join(
            f"<p>{line}</p>" for line in lines[1:]
        )
        pages += [
            (url.format(**parts), markup.format(**parts), "\n".join(lines))
            for url, markup in sites.items()
        ]
    assert_extracted(spark, pages, shard_bytes)


def test_extracts_article_text_from_sample(spark, sample_dir):
    expected = []
    for page_id, _, markup in collect_rows(
        read_corpus_table(spark, sample_dir, "pages")
    ):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        expected.append((page_id, "\n".join(filter(None, blocks))))
    assert_rows(
        queries.main_texts(spark, sample_dir).select("page_id", "text"), expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(strategies.lists(strategies.integers(0, 1), max_size=30)),
    strategies.integers(1, 7),
)
def test_suffix_array_counts_pages_per_substring(pages, length):
    tokens = np.array(sum(pages, []), np.uint64)
    starts, counts = count_substring_pages(
        tokens, lengths_to_offsets(list(map(len, pages))), length
    )
    substrings = [
        {tuple(page[i : i + length]) for i in range(len(page) - length + 1)}
        for page in pages
    ]
    expected = Counter(
        substring for page_substrings in substrings for substring in page_substrings
    )
    assert sorted(
        (tuple(tokens[i : i + length]), n) for i, n in zip(starts, counts)
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<P>a <b>bo</b>ld\n\t&amp;lt; &#233;&#x1F69A;<BR/>next",
            ["a bold &lt; é🚚", "next"],
        ),
        (
            "<title>t</title><script>x = '</p>'</script><style>p{}</style><!-- <p>no -->1 < 2",
            ["1 < 2"],
        ),
        (
            '<p title="a > b">x</p><p hidden>y<p>z<button>no</button><svg><text>no</text></svg>',
            ["x", "z"],
        ),
        (
            "</div></p>stray<ul><li>one<li>two</ul><p class='cut",
            ["stray", "one", "two"],
        ),
        ("<div>" * 20_000 + "deep" + "<!--" * 20_000, ["deep"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65; &#0;", ["� A �"]),
    ],
    ids=["entities", "unseen", "attributes", "broken", "deep", "huge numbers"],
)
def test_parses_malformed_html_into_blocks(markup, texts):
    assert [block.text for block in read_blocks(markup)] == texts


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(TAG_SOUP), min_size=10, max_size=60),
    strategies.randoms(),
)
def test_selects_ordered_subset_of_blocks_from_any_tag_soup(fragments, rng):
    blocks = enumerate(read_blocks("".join(fragments)))
    page = [
        block._replace(
            text=f"{block.text} {position}", support=rng.choice([1, 1, 2, 9])
        )
        for position, block in blocks
    ]
    selected_texts = [
        block.text for block in select_article_blocks(page, rng.choice([0, 8]))
    ]
    assert selected_texts == [
        block.text for block in page if block.text in selected_texts
    ]


@pytest.mark.parametrize(
    "unit", ["<p>text", "<div>text</div>", "<div>text", "<div><h2>Part</h2>text</div>"]
)
def test_keeps_all_blocks_of_very_long_article(unit):
    page = read_blocks(
        f"<nav>menu</nav><div><h1>Title</h1><p>{make_random_text(40, 0)}{unit * 20_000}"
    )
    assert select_article_blocks(page, 0) == page[1:]


def test_layout_metadata_shuffles_few_bytes_per_block(spark):
    n_pages, n_blocks = 20, 500
    markup = f"<nav>{'<div>Home</div>' * n_blocks}</nav><article>Made-up news</article>"
    pages_df = table(
        spark,
        [(i, f"https://site.example/{i}", markup) for i in range(n_pages)],
        SCHEMAS["pages"],
    )
    with costs(spark) as metrics:
        assert_rows(
            extract_main_text(pages_df).select("text"), n_pages * [("Made-up news",)]
        )
    assert 0 < metrics.shuffled_bytes < 4 * n_pages * n_blocks


def test_handles_edge_cases_and_empty_input(spark, no_broadcast):
    duplicate_page = (
        4,
        "http://twice.example",
        f"<nav>menu</nav><p>{make_random_text(30, 4)}",
        make_random_text(30, 4),
    )
    pages = [
        (1, None, None, ""),
        (2, "no host", "", ""),
        (None, None, "<p>only", "only"),
        duplicate_page,
        duplicate_page,
    ]
    pages += [
        (5, "http://long.example", LONG_TEXT, LONG_TEXT),
        (6, "http://bare.example", "<nav>menu</nav>", ""),
    ]
    pages += [(7, "http://empty.example", None, "")]
    result_df = extract_main_text(table(spark, pages, SCHEMAS["pages"])).select(
        "page_id", "url", "text"
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in pages])
    assert_rows(extract_main_text(table(spark, [], SCHEMAS["pages"])), [])
