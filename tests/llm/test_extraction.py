"""Test HTML block parsing, CRF inference and text extraction on held-out synthetic pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import sorted_rows
from wardlight.llm import jobs
from wardlight.llm.arrays import indices_by_position
from wardlight.llm.crf import compute_marginals, viterbi
from wardlight.llm.extraction import main_text, train_extractor
from wardlight.llm.html_blocks import extract_blocks

LABELLED_SCHEMA = "html string, main_text string"


def make_labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *texts = (random_text(rng.random(), rng.randint(2, 50)) for _ in range(10))
    body = texts[4 : rng.randint(5, 9)]
    boilerplate = [
        f'<div class="ad">{texts[0]}</div>',
        f"<aside><p>{texts[1]}</p></aside>",
        f'<section id="comments"><p>{texts[2]}</p></section>',
    ]
    rng.shuffle(boilerplate)
    article_blocks = [f"<p>{text}</p>" for text in body]
    article_blocks.insert(rng.randint(1, len(article_blocks)), boilerplate[0])
    return (
        f"<title>{title}</title><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>{boilerplate[1]}"
        f"<article><h1>{title}</h1>{''.join(article_blocks)}</article>"
        f"{boilerplate[2]}<footer>{texts[3]}</footer>",
        "\n\n".join([title, *body]),
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [make_labelled_page(seed) for seed in range(150)]
    return with_clashing_columns(
        make_df(spark, LABELLED_SCHEMA, rows + [(None, ""), ("", ""), ("x", None)])
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_extractor(labelled, max_pages=100)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n <b>b</b>c<br>d&nbsp;&amp;lt; &#233;</p>", ["a bc d &lt; é"]),
        ("<div>one<p>two<p><b>three</div>four", ["one", "two", "three", "four"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- c -->seen',
            ["seen"],
        ),
        (
            '<p>a<span hidden>x</span>b</p><div style="display: none"><p>x</div>c',
            ["ab", "c"],
        ),
        ("<p hidden>x<p>a<button><div>x</div></button>b", ["ab"]),
        ("</p></div>a < b <![bogus[ x ]]><i><p>c</i>d", ["a < b", "cd"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"a</p>&#{'9' * 5000};", ["a", "\N{REPLACEMENT CHARACTER}"]),
        (None, []),
    ],
    ids=range(10),
)
def test_extracts_visible_text_blocks(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_blocks_inherit_features_from_ancestors_except_body():
    page = '<body class="has-sidebar"><h1>Title</h1><nav id="mainMenu"><li><a>Home</a></nav></body>'
    title_features, link_features = (
        set(block.features) for block in extract_blocks(page)
    )
    assert {"in:nav", "named:menu", "leaf:li", "links:3", "suspect"} <= link_features
    assert (
        "named:sidebar" not in title_features | link_features
        and "suspect" not in title_features
    )


def test_viterbi_and_marginals_match_brute_force():
    sample_normal = np.random.default_rng(0).normal
    lengths = np.array([4, 0, 1, 6])
    emissions = sample_normal(size=11)
    transitions = sample_normal(size=(11, 2, 2))
    position_indices = indices_by_position(lengths)
    best_labels = viterbi(emissions, transitions, position_indices)
    marginals = compute_marginals(emissions, transitions, position_indices)[0]
    for indices in np.split(np.arange(11), [4, 5]):
        paths = np.array(list(product([0, 1], repeat=len(indices))))
        weights = np.exp(
            paths @ emissions[indices]
            + transitions[indices[1:], paths[:, :-1], paths[:, 1:]].sum(1)
        )
        assert (best_labels[indices] == paths[weights.argmax()]).all()
        assert marginals[indices] == pytest.approx(weights @ paths / weights.sum())


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages_df = make_df(
        spark, LABELLED_SCHEMA, [make_labelled_page(seed) for seed in range(1000, 1200)]
    )
    assert (
        pages_df.filter(main_text("html", model) == pages_df.main_text).count() >= 198
    )


def test_handles_null_empty_and_very_long_pages(spark, model):
    paragraphs = [random_text(seed, 30) for seed in range(5000)]
    long_page = f"<nav><li><a>Home</a></nav><article><h1>{paragraphs[0]}</h1>"
    long_page += "".join(f"<p>{paragraph}" for paragraph in paragraphs[1:])
    rows = [(1, None), (1, None), (2, ""), (3, "<script>x</script>"), (None, long_page)]
    extracted_df = make_df(spark, "n int, html string", rows).select(
        "n", main_text("html", model)
    )
    assert sorted_rows(extracted_df) == [
        (None, "\n\n".join(paragraphs)),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, ""),
    ]
    assert (
        make_df(spark, "html string", []).select(main_text("html", model)).collect()
        == []
    )


def test_training_requires_labelled_blocks(spark):
    with pytest.raises(ValueError, match="labelled"):
        train_extractor(make_df(spark, LABELLED_SCHEMA, []))


def test_extraction_job_returns_article_text_for_every_page(
    spark, small_folder, labelled
):
    def extract_article(page: str) -> str:
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages_df = jobs.read_table(spark, small_folder, "pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in sorted_rows(pages_df)
    ]
    assert sorted_rows(jobs.extract_page_articles(pages_df, labelled)) == expected
