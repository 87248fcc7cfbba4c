"""Tests for main text extraction. The sites and their malformed markup are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.llm import queries
from tastekin.llm.markup import Page
from tastekin.llm.site_templates import extract_main_text, find_site_templates
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    read_pandas_table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain &amp; simple &amp": "plain & simple &",
    "<p>a \n\t b&nbsp;&#233;&#x1F600;<p><b>c<br><p>d<i>e</i> f": "a b é😀\nc\nde f",
    "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>kept": "kept",
    "<nav>n</nav><header>h</header><p>kept</p><aside>a</aside><form>f</form><footer>f": "kept",
    "<div>outside</div><article><header><h1>T</h1><p>by me</header><p>kept</article>": "T\nkept",
    "<main><p>kept<div class='ad-slot'>a</div><div id=userComments><article>c</main>": "kept",
    "<div class='has-sidebar'><p>kept <a href=x>it</a></p><p><a>only link</a>": "kept it",
    "<p>one <span hidden>x</span>two<div style='display: none'><p>y</div><![if x]>": "one two",
    "<ul><li class=menu>m<li>1 < 2<li>b</ul></div></p><p>cut <a href='": "1 < 2\nb\ncut",
    "<form id=page><main><p>kept</p></main></form>": "kept",
    "<div>" * 20_000 + "deep": "deep",
}


def build_non_semantic_page(site: str, story: str) -> str:
    return (
        f"<div><div>Welcome to {site}</div><div>We bake cookies</div></div>"
        f"<div>{story}Tell a friend<p>Thanks for reading</p></div><div>Made by {site}</div>"
    )


def collect_page_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result = extract_main_text(create_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    return [text for _, text in collect_sorted_rows(result)]


def test_pages_without_host_are_extracted_from_markup_alone(spark):
    urls = [None, "", "no address"] * len(SINGLE_PAGE_CASES)
    assert collect_page_texts(spark, zip(urls, SINGLE_PAGE_CASES)) == list(
        SINGLE_PAGE_CASES.values()
    )


def test_removes_per_host_boilerplate_without_semantic_markup(spark):
    stories = [
        [f"Story {n}", *["A much quoted line"] * (n % 3 == 0)] for n in range(30)
    ]
    pages = [
        (
            f"https://News.example:80/{n}",
            build_non_semantic_page("news", f"<p>{'<p>'.join(story)}</p>"),
        )
        for n, story in enumerate(stories)
    ]
    other_host_page = ("http://other.example", "<div><p>Thanks for reading</p></div>")
    expected = ["\n".join(story) for story in stories] + ["Thanks for reading"]
    assert collect_page_texts(spark, [*pages, other_host_page]) == expected


def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate(spark):
    stories = [["Copied"]] * 40 + [
        [f"Story {n}", *["Common"] * (n < 7)] for n in range(10)
    ]
    pages = [
        (
            f"//a.example/{n}",
            f"<p>Visitor {n}<article><p>{'<p>'.join(story)}<p>Like us</article>",
        )
        for n, story in enumerate(stories)
    ]
    assert collect_page_texts(spark, pages) == ["\n".join(story) for story in stories]


def test_removes_multiple_non_semantic_layouts_and_rotating_ads_on_large_host(spark):
    layouts = [
        "<div>News menu</div><div>{story}</div><div>{advert}</div><div>News desk</div>",
        "<div>Sport menu</div><div>Scores may lag</div><div>{story}</div><div>{advert}</div><p>Bye",
        "<ul><li>Start<li>Shop</ul><section>{story}<div>{advert}</div></section><center>Imprint",
    ]
    pages, expected = [], []
    for n in range(900):
        story = [f"Part {part} of story {n}" for part in range(2 + n % 5)]
        story[1:1] = ["A much quoted line"] * (n % 4 == 0)
        parts = {
            "story": f"<p>{'<p>'.join(story)}</p>",
            "advert": f"Buy gadget {n % 41}",
        }
        pages.append((f"//big.example/{n}", layouts[n % 3].format(**parts)))
        expected.append("\n".join(story))
    assert collect_page_texts(spark, pages) == expected


def test_removes_section_boilerplate_but_keeps_quotations_and_reprints(spark):
    pages, expected = [], []
    for n in range(90):
        quoted = ["To be", "Or not"] * (n < 10)
        story = f"<p>Story {n}</p><blockquote><p>{'<p>'.join(quoted)}</blockquote><p>End {n}</p>"
        pages.append(
            ("//marked.example", f"<article>{story}<p>Follow desk {n % 3}</article>")
        )
        pages.append(("//plain.example", f"<div>Menu {n % 3}</div><div>{story}</div>"))
        expected += ["\n".join([f"Story {n}", *quoted, f"End {n}"])] * 2
        pages.append(
            (
                "//reprints.example",
                f"<div>Menu {n % 3}</div><p>Of {n // 3}<p>To {n // 3}",
            )
        )
        expected.append(f"Of {n // 3}\nTo {n // 3}")
    assert collect_page_texts(spark, pages) == expected


def test_precomputed_templates_apply_to_new_pages_and_preserve_columns(spark):
    pages = [
        (n, "http://a.example", build_non_semantic_page("a", f"<p>Story {n}</p>"))
        for n in range(4)
    ]
    new_pages = with_clashing_columns(
        create_df(spark, pages[3:] * 2, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS text")
    result = extract_main_text(
        new_pages, find_site_templates(create_df(spark, pages[:3], PAGES_SCHEMA))
    )
    assert collect_sorted_rows(result.select("text")) == [("Story 3",)] * 2
    assert_clashing_columns_kept(result)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from('< > </ <! <![ <? -- & &# ; " = p li b svg script x /'.split())
    )
)
def test_parses_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )


def test_page_texts_query_returns_article_text(spark, medium_data):
    expected = []
    for page_id, url, markup in read_pandas_table(medium_data, "pages").itertuples(
        index=False
    ):
        fragments = re.split(
            r"<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, medium_data)) == sorted(
        expected
    )
