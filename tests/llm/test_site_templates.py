"""Tests for main text extraction. All pages and URLs are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tamiz.llm.kernels.markup import parse_page
from tamiz.llm.site_templates import extract_main_text
from tests.llm.corpus import generate_prose, table, to_sorted_tuples


def make_plain_page(article: str, banner: str = "") -> str:
    """Build a page with no semantic markup to distinguish the menu and footer from the article."""
    return f"<div><a>Home</a> <a>News</a></div><div>{banner}</div><div><p>{article}</div><p>Small print"


QUOTE = "A much quoted line."
STORY = generate_prose(1000, 40)
GIANT = generate_prose(0, 50_000)
CASES = [
    *(
        (
            f"https://A.example/{n}",
            make_plain_page(generate_prose(n, 30), f"Offer {n % 5}"),
            generate_prose(n, 30),
        )
        for n in range(20)
    ),
    *(
        (
            f"http://u@a.example:80/q{n}",
            make_plain_page(f"Post {n}<p>{QUOTE}"),
            f"Post {n}\n{QUOTE}",
        )
        for n in range(9)
    ),
    *(
        (
            f"https://a.example/copy?{n}",
            make_plain_page(generate_prose(99, 30), f"Offer {n % 5}"),
            generate_prose(99, 30),
        )
        for n in range(40)
    ),
    ("https://a.example/giant", make_plain_page(GIANT), GIANT),
    ("https://b.example/", make_plain_page("Alone."), "Home News\nAlone.\nSmall print"),
    *(
        (None, make_plain_page(f"Page {n}."), f"Home News\nPage {n}.\nSmall print")
        for n in range(4)
    ),
    ("https://a.example/null", None, ""),
    ("", "", ""),
]


def assert_cases_extracted(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = table(
        spark, [(n, url, html) for n, (url, html, _) in cases], "page_id url html"
    )
    expected = to_sorted_tuples((n, url, text) for n, (url, _, text) in cases)
    assert (
        to_sorted_tuples(extract_main_text(pages_df), "page_id", "url", "text")
        == expected
    )


def test_removes_host_boilerplate_but_keeps_duplicate_articles_and_quotes(spark):
    assert_cases_extracted(spark)


def test_splits_skewed_host_when_templates_cannot_be_broadcast(spark, as_if_huge):
    assert_cases_extracted(spark)


def test_removes_repeated_article_text_at_or_above_text_threshold(spark):
    pages, expected = [], []
    for wrapper, tag in (
        ("article", "p"),
        ("article", "h2"),
        ("main", "li"),
        ("main", "td"),
    ):
        for n in range(10):
            content = [f"Post {n}", *[QUOTE] * (n < 5)]
            boilerplate = ["Subscribe to our newsletter", *["Follow us"] * (n < 6)]
            blocks = "".join(f"<{tag}>{text}</{tag}>" for text in content + boilerplate)
            expected.append((len(pages), "\n".join(content), len(boilerplate)))
            pages.append(
                (
                    len(pages),
                    f"https://{tag}.example/{n}",
                    f"<{wrapper}>{blocks}</{wrapper}>",
                )
            )
    extracted_df = extract_main_text(table(spark, pages, "page_id url html"))
    assert to_sorted_tuples(
        extracted_df, "page_id", "text", "n_template_blocks"
    ) == to_sorted_tuples(expected)


def test_keeps_shared_recipe_headings_and_items_but_removes_boilerplate(spark):
    def make_recipe_page(n: int) -> str:
        return (
            f"<h1>My kitchen</h1><ul><li><a>Home</a></ul><div><h1>Dish {n}</h1><h2>Ingredients</h2>"
            f"<ul><li>salt<li>{n} eggs<li>oil</ul><h2>Method</h2><p>{generate_prose(n, 20)}<h2>Follow us</h2><p>Subscribe!</div>"
        )

    pages_df = table(
        spark,
        [(n, f"https://cook.example/{n}", make_recipe_page(n)) for n in range(5)],
        "page_id url html",
    )
    expected = [
        (
            n,
            f"Dish {n}\nIngredients\nsalt\n{n} eggs\noil\nMethod\n{generate_prose(n, 20)}",
            4,
        )
        for n in range(5)
    ]
    assert (
        to_sorted_tuples(
            extract_main_text(pages_df), "page_id", "text", "n_template_blocks"
        )
        == expected
    )


def test_extraction_without_semantic_markup_matches_reference_subtree_counts(spark):
    """Compare with a reference that models pages as nested tuples: a tuple is a div and a string is a paragraph."""

    def render_html(node) -> str:
        return (
            f"<p>{node}</p>"
            if isinstance(node, str)
            else f"<div class=c>{''.join(map(render_html, node))}</div>"
        )

    def get_subtrees(node) -> set:
        return (
            {node} if isinstance(node, str) else {node}.union(*map(get_subtrees, node))
        )

    def remove_boilerplate(node, counts: Counter, n_pages: int) -> list[str]:
        if (
            counts[node] >= 3
            and 100 * counts[node] >= (60 if isinstance(node, str) else 1) * n_pages
        ):
            return []
        return (
            [node]
            if isinstance(node, str)
            else [
                text
                for child in node
                for text in remove_boilerplate(child, counts, n_pages)
            ]
        )

    def make_page_tree(seed: int) -> tuple:
        article = (
            generate_prose(seed, 40),
            *["Share this"] * (rng.random() < 0.6),
            generate_prose(-seed, 9),
        )
        return (
            ("Home", "News"),
            ((f"Offer {rng.randrange(12)}",), article),
            (("Imprint",), f"Visitor {seed}"),
        )

    rng, pages, expected = random.Random(0), [], []
    for host, n_pages in enumerate([1, 2, 3, 4, 5, 8, 13, 21, 34, 400] * 2):
        trees = [make_page_tree(1000 * host + n + 1) for n in range(n_pages)]
        counts = Counter(node for tree in trees for node in get_subtrees(tree))
        for tree in trees:
            expected.append(
                (len(pages), "\n".join(remove_boilerplate(tree, counts, n_pages)))
            )
            pages.append((len(pages), f"https://h{host}.example/", render_html(tree)))
    assert to_sorted_tuples(
        extract_main_text(table(spark, pages, "page_id url html")), "page_id", "text"
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], "page_id url html")).count() == 0


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&nbsp;&lt;p&gt; &#233;\n\t c<b>d</b></p>", ["a & b <p> é cd"]),
        (
            "<title>t</title><style>p{}</style><SCRIPT>x='</p>'</script><!-- <p>no</p> -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<p><b>one<br>two<p title='a>b'>three</i></span></div><ul><li>x<li>y</ul>",
            ["one two", "three", "x", "y"],
        ),
        (
            "<header>h</header><nav>n</nav><div>text</div><aside>a</aside><form>f</form><footer>f</footer>",
            ["text"],
        ),
        (
            "<div>out</div><article><header><h1>T</h1></header><p>x<div class='top ad'>buy</div></article>",
            ["T", "x"],
        ),
        (
            "<div>post</div><section id=comments><article>First!</article></section>",
            ["post"],
        ),
        (
            "<form><div class='has-sidebar'><main>text<button>Go</button></main></div></form>",
            ["text"],
        ),
        (
            "<div class='shadow read'>kept</div><div hidden>gone</div><p style='display: none'>gone",
            ["kept"],
        ),
        ("<div>" * 5000 + "deep<script>never closed", ["deep"]),
        (
            "<main><article class='post tag-social'>text</article></main><div>small print</div>",
            ["text"],
        ),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        (
            "<div class='page has-sidebar'><p>text</p><div class='left-sidebar'>links</div></div>",
            ["text"],
        ),
        (
            "<article class='post comments-open'>text<div class=comments>First!</div></article>",
            ["text"],
        ),
        ("<div class='post category-social no_ads'>text</div>", ["text"]),
        (
            "<p>one <span hidden>not <span>this</span> either</span>two <span class=x>three</span>",
            ["one two three"],
        ),
        (
            "<p>one <ins class='advert'>buy</ins> two <span class=comment># code</span>",
            ["one two # code"],
        ),
        ("<p>one <span class=ad>never closed<p>two", ["one", "two"]),
        ("<div>one <button><div>Go</div> now</button> two</div>", ["one two"]),
        ("<body><span class=ad>never closed<article>text</article>", ["text"]),
        (
            f"<div class='layout sidebar-right'><p>{STORY}</p><div class=sidebar>links</div></div>",
            [STORY],
        ),
        (f"<form><nav>n</nav><div><p>{STORY}</div><form>Search</form></form>", [STORY]),
        (f"<main><p>{STORY}</main><article>Teaser</article>", [STORY]),
        (
            f"<main><h1>T</h1><p>{STORY}</p><article><h2>Teaser</h2></article></main>",
            ["T", STORY],
        ),
        (
            f"<article>{STORY}<section id=related-work>a</section><h2 id='social-impact'>b</h2>",
            [STORY, "a", "b"],
        ),
        (
            f"<article>{STORY}<h2 id=comments>a</h2><section id=informed-consent>b</section>",
            [STORY, "a", "b"],
        ),
        (
            f"<header><h1><a>Site</a></h1></header><div class=post><header><h1>T</h1></header>{STORY}",
            ["T", STORY],
        ),
        (
            "<p title='use display:none here' data-x=\"class='ad' hidden\">kept",
            ["kept"],
        ),
        (
            f"<article><p>{STORY} <a class='ad' href=x>Buy</a></p><article><p>First!</article></article>",
            [STORY],
        ),
        (
            f"<article><h1>T</h1>short<article>{STORY}</article></article>",
            ["T", "short"],
        ),
        (
            f"<div>short</div><div class=user-comments>{STORY}</div><div class=related-posts>{STORY}</div>",
            ["short"],
        ),
        (
            "<nav><a>Home</a></nav><div class=ad>Buy</div><footer>Small print</footer>",
            [],
        ),
        (
            "&#" + "0" * 5000 + "233; &#0; &#1114112;",
            ["é \N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=range(32),
)
def test_extracts_main_text_from_markup_alone(html, blocks):
    assert parse_page(html).main_blocks() == (blocks, 0)


FRAGMENTS = [
    "<p",
    "<div",
    "</div>",
    "<!--",
    "<article>",
    "<li>",
    "<svg>",
    "</svg>",
    "<span hidden>",
    "</span>",
]


@given(st.lists(st.sampled_from([*"<>/\"'= x&", *FRAGMENTS])))
def test_malformed_html_yields_trimmed_nonempty_blocks(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in parse_page("".join(fragments)).main_blocks()[0]
    )
