"""Tests for article extraction on synthetic pages outside the decision tree's training set."""

import pytest
from pyspark.sql.functions import lit

from shelfwise.llm.html_blocks import flatten
from shelfwise.llm.main_text import (
    Split,
    load_labelled_pages,
    extract_main_text,
    train_block_tree,
)
from shelfwise.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator
from tests.support import data_folder, physical_plan, select

MENU = "<ul>" + "<li><a href='/x'>Some link</a>" * 5 + "</ul>"
MARKED_LAYOUTS = [
    "<nav>{menu}</nav><div class='ad'>{noise}</div><article>{article}</article><footer>{noise}</footer>",
    "<header>{noise}</header><main>{article}<form>{noise}</form></main><aside><article>{noise}</article></aside>",
    "<body class='has-sidebar'><div id='cookieBar'>{noise}</div><div class='entry-content'>{article}</div>"
    "<div class='comment-list'><p>{noise}<p>{noise}</div><div>{noise}</div>",
    "<form><div>{menu}</div><div id='content'>{article}</div><p hidden>{noise}</p></form>",
    "<div>{noise}</div><article>{article}<div class='promo'>{noise}</div></article><div><p>{noise}</p></div>",
]
UNMARKED_LAYOUTS = [
    "<div>Site name</div><div>{menu}</div><div>{article}</div><div>{menu}</div><div>All rights kept</div>",
    "<table><tr><td>{menu}</td><td>{article}</td></tr></table><p><a href='/'>Home</a></p>",
    "<div class='a'>{noise}</div>{menu}<div class='b'>{article}</div><div class='c'><p>{noise}</p></div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = create_small_dataframe(
        spark, enumerate(pages), "page_id int, html string"
    ).withColumn("text", lit(1))
    return [
        row.text
        for row in extract_main_text(pages_df, tree).orderBy("page_id").collect()
    ]


def filled(layouts, paragraph_lengths):
    generator, pages = TextGenerator(), {}
    for layout in layouts * 15:
        paragraphs = [
            generator.text(n)
            for n in (40, *generator.random.choices(paragraph_lengths, k=4))
        ]
        generator.random.shuffle(paragraphs)
        article = "".join(f"<p>{text}</p>" for text in paragraphs)
        noise = generator.text(generator.random.randint(3, 40))
        pages[layout.format(menu=MENU, noise=noise, article=article)] = paragraphs
    return pages


def test_extracts_marked_articles_exactly(spark, tree):
    pages = filled(MARKED_LAYOUTS, [1, 2, 5, 12, 30, 200])
    assert extract_texts(spark, tree, pages) == [
        "\n".join(paragraphs) for paragraphs in pages.values()
    ]


def test_extracts_unmarked_articles_by_word_count_and_link_density(spark, tree):
    pages = filled(UNMARKED_LAYOUTS, [4, 12, 25, 30, 60, 200])
    extracted = [set(text.split("\n")) for text in extract_texts(spark, tree, pages)]
    true_positives = sum(
        len(blocks.intersection(expected))
        for blocks, expected in zip(extracted, pages.values())
    )
    assert (
        true_positives / sum(map(len, extracted)) > 0.95
        and true_positives / sum(map(len, pages.values())) > 0.9
    )


def test_handles_misleading_and_unusual_classes_and_ids(spark, tree):
    generator = TextGenerator(seed=5)
    first, second, third, noise = (generator.text(n) for n in (45, 30, 25, 60))
    body = f"<p>{first}<p>{second}</p>"
    expected = [first, second]
    pages = {
        f"<nav>{MENU}</nav><div class='content-sidebar-wrap'><article>{body}</article><aside>{noise}</aside>": expected,
        f"<div class='content-sidebar-wrap'>{body}</div><div class='sidebar'>{noise}</div>": expected,
        f"<div class='page header-fixed'>{MENU}<div>{body}</div><footer>{noise}</footer></div>": expected,
        f"<article class='post comments-open'>{body}</article><div class='comments'>{noise * 9}</div>": expected,
        f"<div class='sidebar-left'><article><h1>Title</h1>{body}</article></div>": [
            "Title",
            *expected,
        ],
        f"<article>{body}<section id='legal-history'><h2>Law</h2><p>{third}</section></article>": [
            *expected,
            "Law",
            third,
        ],
        f"<article><header><h1>A title here</h1></header>{body}</article>": [
            "A title here",
            *expected,
        ],
        f"<article><p>{first}<p><a href='/r'>the whole report</a><p>{second}": [
            first,
            "the whole report",
            second,
        ],
        f"<main>{body}<div id='disqus_thread'><p>{noise}</div></main>": expected,
        f"<article>{body}</article><section id='responses'><article><p>{noise * 3}</article></section>": expected,
        f"<article><p>{first} <span class='ad'>{noise}</span><p>{second}</article>": expected,
    }
    assert extract_texts(spark, tree, pages) == [
        "\n".join(blocks) for blocks in pages.values()
    ]


def test_link_classification_depends_on_adjacent_blocks(spark, tree):
    prose = f"<p>{TextGenerator().text(40)}"
    link = "<p><a href='/r'>the same four words</a>"
    link_in_prose, link_in_menu = (
        f"<article>{prose}{context}{link}{context}{prose}" for context in ("", MENU)
    )
    assert [
        "same four" in text
        for text in extract_texts(spark, tree, [link_in_prose, link_in_menu])
    ] == [True, False]


def test_compiled_tree_matches_reference_traversal(spark, tree):
    sample_pages = [
        html for (html,) in select(data_folder("sf0.001"), "SELECT html FROM pages")
    ]
    pages = [*sample_pages, *filled(MARKED_LAYOUTS + UNMARKED_LAYOUTS, [1, 4, 12, 60])]
    assert extract_texts(spark, tree, pages) == [
        brute_force.main_text(flatten(page), tree) for page in pages
    ]


def test_handles_edge_case_pages(spark, tree):
    long_text = TextGenerator().text(200_000)
    pages = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>Only furniture here</footer>": "",
        f"<article>{'<div>' * 5000}{long_text}": long_text,
        f"<article>{'short ' * 30}</article><div><p>{'unnamed ' * 40}<p>{'box ' * 40}</div>": (
            "short " * 30
        ).strip(),
        "<article><p>twice<p>twice</article>": "twice\ntwice",
    }
    assert extract_texts(spark, tree, [*pages, *pages]) == [*pages.values()] * 2


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<title>t</title><script>var t='</p>';</script><style>p{}</style><!-- <p>c --><p>a",
            ["a"],
        ),
        ("<p> a\n\t<b>b</b>c &amp;amp; &#x263A; &lt;i&gt; </p>", ["a bc &amp; ☺ <i>"]),
        ("<p><b>one<br><p>two</i></p>three", ["one", "two", "three"]),
        ("<p title='a>b'>1 < 2<script>x</script> holds", ["1 < 2 holds"]),
        ("<p style='display: none'>hidden<p>shown", ["shown"]),
        ("<![odd[x]]><p>after", ["after"]),
        ("<p>cut off<a href='/x", ["cut off"]),
        ("<p>cut off &amp<!-- note", ["cut off &"]),
    ],
)
def test_flattens_html_into_text_blocks(html, texts):
    assert [block.text for block in flatten(html)] == texts


def test_tree_fits_training_labels_and_extracts_without_shuffle(spark):
    labelled_df = create_small_dataframe(
        spark,
        [("<p>plain words<p><a href='/'>¶link words</a>" * 3 + "<p>a b<p>c d",)],
        "html string",
    )
    links_only_tree = train_block_tree(labelled_df)
    assert links_only_tree == Split("link_density", 0.5, False, True)
    assert extract_texts(
        spark, links_only_tree, ["<p>text<p><a href='/'>link</a>"]
    ) == ["link"]
    assert "Exchange" not in physical_plan(
        extract_main_text(labelled_df, links_only_tree)
    )
