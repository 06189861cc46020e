"""Tests for HTML main text extraction, using synthetic sites."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from starledger.llm.html_extraction import extract_main_text
from starledger.llm.html_templates import find_class_placements
from starledger.llm.html_tokens import Page
from starledger.operators.frames import create_local_table
from tests.llm.support import prose, with_clashing_columns
from tests.support import collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages):
    pages_df = create_local_table(
        spark, [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        text
        for _, text in collect_sorted(extract_main_text(pages_df), "page_id", "text")
    ]


def make_non_semantic_page(n, blocks, aside):
    """Build a page without semantic markup, so only template detection can locate its article."""
    title, *paragraphs = blocks
    return (
        f"<html><body><div>{prose(-1, 300)}</div><div><div><h1>{title}</h1>"
        + "".join(f"<p>{text}" for text in paragraphs)
        + "<p class=q>Printed on every page.</p>"
        + ("<div class=w><h4>Printed on some</h4></div>" if n % 2 else "")
        + f"<ul><li><a href=/{n}>{prose(n, 6)}</a></ul></div><div>{aside}</div></div></body></html>"
    )


def test_template_detection_finds_article_without_semantic_markup(
    fine_grained, counts_every_row
):
    articles = [
        [f"Title {n}", prose(n, 40), "A line that all authors use."] for n in range(40)
    ]
    articles[0] = ["Brief", "Just this."]
    asides = [prose(1000 + n, 200 if n == 0 else 8) for n in range(40)]
    pages = [
        ("http://a.test/", make_non_semantic_page(n, articles[n], asides[n]))
        for n in range(40)
    ]
    *same_host_texts, other_host_text = extract_page_texts(
        fine_grained, [*pages, ("http://b.test/", pages[1][1])]
    )
    assert same_host_texts == ["\n\n".join(blocks) for blocks in articles]
    assert prose(-1, 300) in other_host_text


def test_distinguishes_similar_grid_cells_but_groups_similar_paragraphs(spark):
    layouts = {
        "<div class=row>{aside}</div><div class=row><div class=col-8><h1>{title}</h1><div class=t>"
        "{blocks}</div></div><div class=col-4>{aside}</div></div>": "<div class=p>{}</div>",
        "<table><tr><td>{aside}<tr><td>{aside}<td><h2>{title}</h2>{blocks}</table>": "<p>{}",
    }
    pages, articles = [], []
    for host, (layout, block_template) in enumerate(layouts.items()):
        for n in range(12):
            texts = [
                prose(10 * n + i, 20 + 30 * (i == n % 4)) for i in range(1 + n % 5)
            ]
            blocks = "".join(map(block_template.format, texts))
            html = layout.format(title=n, aside=prose(-n, 6), blocks=blocks)
            pages.append((f"http://{host}.test", html))
            articles.append("\n\n".join([str(n), *texts]))
    assert extract_page_texts(spark, pages) == articles


def test_removes_marked_up_boilerplate_and_preserves_article(spark):
    long_text = prose(1, 100_000)
    cases = {
        "<title>T</title><script>a='</p><p>x'</script><header><h1>Site</h1></header><nav>Home</nav>"
        "<div class=cookie-notice>Accept</div>"
        "<article><header><h1>A &amp; B</h1></header><!-- c -->"
        "<p title='a>b'>one <b>t</b>wo\n\t&#233;<br>x < y<div class=ad>Buy</div><p hidden>no</p>"
        "<ul><li>item<li>item</ul><p><a href=/>cited</a><form>Join<button>Go</button></form>"
        "<section id=comments><article>First!</article></section></article><aside>More</aside>"
        "<footer>&copy;": "A & B\n\none two é x < y\n\nitem\n\nitem\n\ncited",
        "<form><div class=with-sidebar><h1>Kept</h1><p>though wrapped": "Kept\n\nthough wrapped",
        f"<main><section><p>{long_text}</section><section><p>end</section></main>": f"{long_text}\n\nend",
        "<div>" * 5000 + "deep": "deep",
        "no markup at all": "no markup at all",
        "<nav>only a menu</nav>": "",
        "": "",
        None: "",
    }
    assert extract_page_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )


def test_parses_malformed_html_like_a_browser(spark):
    cases = {
        "<font><p>one</font> block</p>": "one block",
        "<a name=top><h1>Title</h1><div>This is no link.</div>": "Title\n\nThis is no link.",
        "<p>seen <span hidden><span>not</span> at all</span> again": "seen again",
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
    }
    assert extract_page_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )


def test_article_duplicated_within_host_is_not_treated_as_template(spark):
    article = "<article><h1>Same</h1><p>text"
    pages = [("http://a.test", f"<nav>{n % 4}</nav>{article}") for n in range(8)]
    assert extract_page_texts(spark, pages) == ["Same\n\ntext"] * 8


def test_class_placement_requires_consistent_order_and_single_slot():
    class_by_token = {
        token: token // 10 for token in (10, 11, 12, 20, 21, 30, 31, 40, 41, 50, 51)
    }
    tokens = [10, 20, 7, 21, 20, 21, 50, 51, 30, 11, 31, 12, 50, 51, 40, 41, 41, 40]
    placements = find_class_placements(tokens, class_by_token)
    assert {
        class_id: placement and placement[0]
        for class_id, placement in placements.items()
    } == {
        1: -1,
        2: 1,
        3: None,
        4: None,
        5: None,
    }


@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <li> <b> </b> <a x=" <!-- < > t'.split())
    )
)
def test_arbitrary_markup_produces_balanced_tokens(fragments):
    page = Page("".join(fragments))
    assert len(page.tokens) == 2 * len(page.elements) + len(page.blocks)


def test_handles_null_ids_duplicate_ids_extra_columns_and_empty_input(spark):
    rows = [
        (None, None, "<p>😀"),
        (1, "http://a.test", "<p>a"),
        (1, "http://a.test", "<p>a"),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(create_local_table(spark, rows, PAGE_SCHEMA))
    )
    assert collect_sorted(extracted_df) == [
        (None, None, "😀", 1),
        *[(1, "http://a.test", "a", 1)] * 2,
    ]
    assert (
        collect_sorted(extract_main_text(create_local_table(spark, [], PAGE_SCHEMA)))
        == []
    )
