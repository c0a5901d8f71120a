"""Test that HTML extraction recovers the article text from pages built with known templates.

All pages, including malformed ones, are synthetic.
"""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwright.llm import html_outline
from foldwright.llm.html_extraction import (
    TemplateThresholds,
    find_equivalence_classes,
    extract_main_text,
    outline_pages,
)
from foldwright.llm.html_outline import TEXT, outline_of
from foldwright.llm.html_slots import NO_PARENT, Page, nest_classes
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows

# Only the first layout uses semantic markup to identify its sections.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav><ul>{menu}</ul></nav><main><article><header>"
        "<h1>{title}</h1></header>{body}<div class=ad>{advert}</div><footer>{advert}</footer>"
        "</article><section id=comments>{comments}</section></main><aside>{advert}</aside>"
    ),
    "boxes": (
        "<div class=k1>{notice}</div><div class=k2><ul>{menu}</ul></div><div class=k3>"
        "<div class=k4><h1>{title}</h1><div class=k5>{body}<div class=k6>Tell a friend</div></div>"
        "</div><div class=k7><h3>What others say</h3>{comments}</div></div><div class=k8>{advert}"
    ),
    "table": (
        "<table><tr><td><ul>{menu}</ul><td><h2>{title}</h2>{body}<p>Printed with permission</p>"
        "<td><p>{advert}</table><p>{notice}"
    ),
}
FULL_ARTICLE_TEMPLATES = [
    '<article class="post tag-social"><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p></article>',
    '<div><h1>{}</h1><p>{}</p><p>{}</p><section id="side-effects"><p>{}</p></section></div>',
    '<div class=a><h1>{}</h1><p>{} <span class="share-price">{}</span> {}</p></div>',
    "<div><h1>{}</h1><div class=lead>{}</div><div class=body><p>{}</p><p>{}</p></div></div>",
    "<div class=a><div class=lead><p>{} {}</p></div><div class=body><p>{}</p><p>{}</p></div></div>",
    "<div><h1>{}</h1><div class=b><p>{}</p><p>{}</p></div><div class=c><p>{}</p></div></div>",
    "<article><h1>{}</h1><p>{}</p><h2>Ingredients</h2><p>{}</p><h2>Method</h2><p>{}</p></article>",
    "<div class=a><h1>{}</h1><p>{}</p><p>See <a href=/x>{}</a></p><p>{}</p></div>",
]
TAG_SOUP_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <nav> <h1> <article> <a x &# <!--".split()
)


def generate_page(rng: Random, layout: str, words: int = 60) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    title = generate_text(rng, 5)
    paragraphs = [generate_text(rng, words) for _ in range(rng.randint(2, 5))]
    comment_template = "<div class=c><b>someone</b><p>{}</p></div>"
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f"<li><a href=/>{generate_text(rng, 2)}</a>"
            for _ in range(rng.randint(3, 8))
        ),
        comments="".join(
            comment_template.format(generate_text(rng, 25))
            for _ in range(rng.randint(1, 4))
        ),
        advert=generate_text(rng, 12),
        notice="By staying here you agree to all that we do. " * 3,
    )
    return html, "\n\n".join([title, *paragraphs])


def extract_content_blocks(html: str) -> list[str]:
    outline = outline_of(html)
    content_mask = Page(*outline[:-1]).article()
    return [text for text, is_content in zip(outline.texts, content_mask) if is_content]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e", ["a bc d e"]),
        ("<p> &lt;i&gt; &amp;amp; <p>&#233;&euro;", ["<i> &amp;", "é€"]),
        ('<title>t</title><script>x="</p><p>y"</script><!-- <p>z -->a', ["a"]),
        ('<P TITLE="a>b">1 < 2</i></div><p>c<a href=', ["1 < 2", "c"]),
        ("<p>a<button>Go <b>on</b></button><span hidden>x</span> b", ["a b"]),
        ("<p><a href=/>Home</a> | <a href=/>Weather</a><p>See <a>it</a>.", ["See it."]),
        ("<article><p>a<h2>Comments (2)</h2><div><p>b</div><p>c</article>", ["a"]),
        (
            "<h1>T</h1><div><p>lead<p>rest</div><div><p>a longer<p>remark",
            ["T", "lead", "rest"],
        ),
        ("<nav>menu</nav><form><p>Your address</form><footer>end</footer>", []),
        (
            "<div class=has-sidebar><h1>T</h1><p>text<div class=sidebar>x</div>",
            ["T", "text"],
        ),
        (
            "<article><section><p>a</section><ul><li>b<li>c</ul></article><p>longer",
            list("abc"),
        ),
    ],
)
def test_extracts_content_from_single_page(html, blocks):
    assert extract_content_blocks(html) == blocks


@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_classifies_every_block_with_valid_slot_shares_on_malformed_html(fragments):
    *structure, texts = outline_of("".join(fragments))
    assert len(Page(*structure).article()) == len(texts)
    assert all(0 <= share <= 1 for share in Page(*structure).slot_shares().values())


def test_handles_very_long_and_deeply_nested_pages():
    blocks = [f"Block {i}." for i in range(20_000)]
    assert (
        extract_content_blocks("<nav>menu</nav><div><p>" + "<p>".join(blocks)) == blocks
    )
    assert extract_content_blocks("<article><div>" + "<div>".join(blocks)) == blocks


def test_equivalence_classes_match_grouping_by_occurrence_vector(spark):
    rng = Random(1)
    html_pages = [
        generate_page(rng, layout)[0]
        for layout in ["boxes", "table"] * 6 + ["semantic"] * 3
    ]
    outlines = list(map(outline_of, html_pages))
    page_token_counts = [Counter(outline.tokens) for outline in outlines]
    groups = defaultdict(dict)
    for token, kind in {pair for outline in outlines for pair in zip(*outline[:2])}:
        groups[tuple(counts[token] for counts in page_token_counts)][token] = (
            kind != TEXT
        )
    expected = [
        sorted(group)
        for vector, group in groups.items()
        if sum(map(bool, vector)) >= 4 and sum(group.values()) > 1
    ]

    pages_df = spark.createDataFrame(
        [(i, "a.test", html) for i, html in enumerate(html_pages)]
    )
    outlines_df = outline_pages(pages_df, *pages_df.columns).checkpoint()
    hosts_df = outlines_df.groupBy("host").count().toDF("host", "pages")
    (actual,) = find_equivalence_classes(
        outlines_df, hosts_df, TemplateThresholds()
    ).collect()
    assert sorted(
        sorted(eq_class.markup + eq_class.fixed) for eq_class in actual.classes
    ) == sorted(expected)


def test_preserves_full_article_on_small_and_large_hosts(spark):
    rng, pages = Random(2), []
    for i, template in enumerate(FULL_ARTICLE_TEMPLATES):
        for host_size in [3] * 3 + [12] * 12:
            article = template.format(
                *[generate_text(rng, num_words) for num_words in (5, 20, 60, 60)]
            )
            html = f"<nav><a href=/>Home</a></nav>{article}<footer>{generate_text(rng, 9)}</footer>"
            blocks = re.split(r"</?(?:h\d|p|div)\b[^>]*>", article)
            texts = filter(None, (re.sub("<[^>]*>", "", block) for block in blocks))
            pages.append(
                (len(pages), f"//{i}-{host_size}.test", html, "\n\n".join(texts))
            )
    pages_df = spark.createDataFrame(pages, ["page_id", "url", "html", "text"])
    assert [row[2] for row in collect_sorted_rows(extract_main_text(pages_df))] == [
        page[3] for page in pages
    ]


def test_template_extracts_articles_without_boilerplate_keywords(spark, monkeypatch):
    monkeypatch.setattr(html_outline, "_FURNITURE_WORDS", frozenset())
    monkeypatch.setattr(html_outline, "_FURNITURE_HEADING", re.compile("(?!)"))
    rng = Random(3)
    pages = [(host, *generate_page(rng, host)) for host in ["boxes", "table"] * 8]
    assert all(
        "\n\n".join(extract_content_blocks(html)) != article
        for _, html, article in pages
    )
    pages_df = spark.createDataFrame([(i, *page[:2]) for i, page in enumerate(pages)])
    actual = collect_sorted_rows(extract_main_text(pages_df, *pages_df.columns))
    assert [row[2] for row in actual] == [page[2] for page in pages]


def test_only_ordered_and_properly_nested_classes_are_valid():
    classes = [[1, 2, 3], [4, 5], [6, 7], [8, 9]]
    token_to_class = {
        token: class_id
        for class_id, eq_class in enumerate(classes)
        for token in eq_class
    }
    tokens = [1, 4, 5, 4, 5, 6, 2, 7, 8, 9, 9, 8, 3]
    assert list(nest_classes(tokens, token_to_class, [3, 2, 2, 2])) == [
        (0, (1, 2, 3), NO_PARENT),
        (1, (4, 5), 0),
    ]


def test_extracts_articles_using_host_templates(spark, as_on_a_cluster):
    rng = Random(0)
    pages = [
        (layout, *generate_page(rng, layout)) for layout in LAYOUTS for _ in range(10)
    ]
    pages += [
        ("mixed", *generate_page(rng, layout)) for layout in ["boxes", "table"] * 6
    ]
    pages += [("lonely", *generate_page(rng, "semantic"))]
    pages += [("copies", *generate_page(rng, "semantic"))] * 5 + [pages[12]] * 6
    # Without the host template, this page's comments would be misclassified as the article.
    short_article_page = generate_page(rng, "boxes", words=1)
    assert (
        "\n\n".join(extract_content_blocks(short_article_page[0]))
        != short_article_page[1]
    )
    pages += [("boxes", *short_article_page)]

    rows = [
        (i, f"https://{host}.test:80/{i}", html)
        for i, (host, html, _) in enumerate(pages)
    ]
    actual = collect_sorted_rows(
        extract_main_text(spark.createDataFrame(rows, ["page_id", "url", "html"]))
    )
    assert [text for _, _, text in actual] == [article for _, _, article in pages]


def test_edge_case_rows_without_markup_yield_single_block(odd_documents):
    actual = collect_sorted_rows(
        extract_main_text(odd_documents, "doc_id", "source", "text")
    )
    expected = [
        (row[0], row[3], " ".join((row[1] or "").split()))
        for row in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(no_documents):
    assert extract_main_text(no_documents, "doc_id", "source", "text").collect() == []
