from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.web.alignment import lcs_indices
from tallyhouse.llm.web.extraction import extract_main_text
from tallyhouse.llm.web.html_lines import Zone, page_lines
from tests.builders import make_df

# All pages are synthetic test data.
SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>s = "</p><p>no"</script></head>
<body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li>Home<li>News</ul></nav><!-- <p>no</p> -->
<div id="cookieNotice">Accept?</div><div class="page-sidebar-left"><main><article>
<header><h1>Fish &amp; chips</h1></header><p>One <b>bold</b>ly\n  said&nbsp;&lt;b&gt;<br>Two &#233;&#x4E2D;
<div class="ad ad-wide">Buy</div><p title="a > b">Three<button>Like</button><span class=share>Share</span></p>
<p hidden>Unseen<ul><li>Four<li>Four</ul><form><label>Mail</label></form><p>A long last paragraph, as a real one is.
<section id="comments"><article><p>First!</p></article></section></article><div>More from us</div></main>
<aside>Popular</aside></div><footer>Imprint</footer>"""


def make_non_semantic_page(*blocks: str, section: str = "News") -> str:
    """Build a page of plain divs with no semantic markup."""
    return "".join(
        f"<div>{block}</div>"
        for block in ("Welcome", section, *blocks, "Contact", "Imprint")
    )


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    df = make_df(
        spark,
        "page_id int, url string, html string",
        [(page_id, *page) for page_id, page in enumerate(pages)],
    )
    return [
        row.text
        for row in extract_main_text(df.repartition(3), **options)
        .orderBy("page_id")
        .collect()
    ]


@settings(max_examples=500)
@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    indices = lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)


@given(
    st.lists(
        st.sampled_from(
            "< > </ /> p li div script svg <!-- --> = \" ' & &# 9 ; x hidden".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_lines_with_normalised_whitespace(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text, _ in page_lines("".join(fragments))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b><p>x",
        "</i>",
        "<a b='",
        "<!--",
        "<script>",
        "&#9",
        "9",
        "<p class=a ",
    ],
)
def test_parses_adversarial_markup_in_linear_time(unit):
    assert page_lines("<p>start</p>&#" + unit * 100_000)[0][0] == "start"


def test_removes_marked_up_boilerplate_and_decodes_entities(spark):
    expected = "Fish & chips\nOne boldly said <b>\nTwo é中\nThree\nFour\nFour\nA long last paragraph, as a real one is."
    assert extract_texts(spark, [("http://a.test/", SEMANTIC_HTML)]) == [expected]


@pytest.mark.parametrize(
    "html",
    [
        "<form class=sidebar><article class=sponsored><h1>Title</h1>Text</article></form><p>"
        + "Other words " * 50,
        "<div class=site-header>Site</div><div class=post-header><h1>Title</h1></div><h2 class=header>Text</h2>",
        "<main><h1>Title</h1><p>Text</main><aside><p>Other</aside>",
        "<article><h1>Title</h1>Text<div id=comments><article><h1>Re</h1>No</article></div></article>",
        "<article><h1>Title</h1>Text</article><aside><article><h1>Teaser</h1></article></aside>",
        "<div><a>Home</a> | <a><b>News</b></a></div><h1><a>Title</a></h1><p>Te<a>xt</a>",
    ],
)
def test_distinguishes_content_wrappers_from_teasers_and_link_menus(html):
    assert [text for text, zone in page_lines(html) if zone != Zone.FURNITURE] == [
        "Title",
        "Text",
    ]


def test_removes_per_section_templates_when_host_spans_many_blocks(spark, as_if_large):
    articles = [(section, i) for section in ("news", "shop") for i in range(150)]
    pages = [
        (
            f"http://a.test/{section}/{i:03d}",
            make_non_semantic_page(f"{section} {i}", section=section),
        )
        for section, i in articles
    ]
    actual = extract_texts(spark, pages)
    # The two pages at the section boundary keep their section name because no majority of neighbours shares it.
    assert actual[149:151] == ["news\nnews 149", "shop\nshop 0"]
    assert actual[:149] + actual[151:] == [
        f"{section} {i}" for section, i in articles[:149] + articles[151:]
    ]


def test_template_line_repeated_in_article_is_removed_only_where_aligned(spark):
    pages = [
        ("http://a.test/1", make_non_semantic_page("Read our", "Imprint", "today")),
        ("http://a.test/2", make_non_semantic_page("Other")),
    ]
    assert extract_texts(spark, pages) == ["Read our\nImprint\ntoday", "Other"]


def test_preserves_content_shared_with_duplicate_pages_or_other_hosts(spark):
    story_html = make_non_semantic_page("Story")
    pages = [(f"http://a.test/copy{i // 2}", story_html) for i in range(8)] + [
        ("http://A.test/z", make_non_semantic_page("Other"))
    ]
    pages += [
        ("http://a.test/z?page=2", make_non_semantic_page("Other", "2")),
        ("http://b.test/", story_html),
        (None, story_html),
    ]
    full_text = "Welcome\nNews\nStory\nContact\nImprint"
    assert extract_texts(spark, pages) == ["Story"] * 8 + [
        "Other",
        "Other\n2",
        full_text,
        full_text,
    ]


def test_trust_markup_preserves_shared_paragraph_but_not_shared_widget(spark):
    html = "<nav>Menu {0}</nav><article><p>Own {0}</p><p>Quoted by both</p><div>Print this</div></article>"
    pages = [(f"http://a.test/{i}", html.format(i)) for i in range(2)]
    assert extract_texts(spark, pages) == [
        "Own 0\nQuoted by both",
        "Own 1\nQuoted by both",
    ]
    assert extract_texts(spark, pages, trust_markup=False) == [
        "Menu 0\nOwn 0",
        "Menu 1\nOwn 1",
    ]


def test_handles_null_empty_and_long_pages_and_column_name_collisions(spark):
    lines = [f"line {i}" for i in range(50_000)]
    pages = [
        (None, None),
        ("http://a.test/", ""),
        ("http://a.test/1", make_non_semantic_page(*lines)),
    ]
    df = make_df(
        spark,
        "url string, html string",
        [*pages, ("http://a.test/2", make_non_semantic_page())],
    )
    df = df.withColumns({name: lit(1) for name in ("host", "row", "text")})
    result_df = extract_main_text(df).orderBy("url")
    assert result_df.columns == ["url", "host", "row", "text"]
    assert [row[1:] for row in result_df.collect()] == [
        (1, 1, text) for text in ("", "", "\n".join(lines), "")
    ]
