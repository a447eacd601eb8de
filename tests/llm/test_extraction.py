"""Tests for HTML text extraction. The pages and reader comments here are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.prose import generate_text
from wagewheel.llm import queries
from wagewheel.llm.extraction import BoilerplateRules, extract_text, learn_templates
from wagewheel.llm.html_blocks import parse_blocks
from wagewheel.llm.suffix_array import compute_run_keys, find_shared_runs

TAGS = "<p> </p> <li> <td> <tr> <div> </div> <a> </a> <b> </b> <br>".split()
PROMO_TEXT = "If you liked this story please tell all your friends"


@pytest.fixture
def pages(spark):
    def create_df(rows):
        rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
        return spark.createDataFrame(
            rows_with_ids, "page_id long, url string, html string"
        ).coalesce(3)

    return create_df


def collect_extracted_texts(df):
    return [row.text for row in sorted(extract_text(df).collect())]


def story(seed):
    return [
        generate_text(5, seed),
        generate_text(40, seed + 1000),
        generate_text(30, seed + 2000),
    ]


def make_page_without_hints(seed, visit=0):
    """Build a page with no semantic tags or class names that identify its boilerplate."""
    title, first, second = story(seed)
    return (
        "<body><div class=a>Welcome to the one and only site</div>"
        f"<div class=b><h1>{title}</h1><p>{first}<p>{PROMO_TEXT}</p><div>{second}</div></div>"
        f"<div class=c><div class=d><p>{generate_text(25, seed + 3000)}</div>"
        f"<div class=d><p>{visit}</div></div>"
        "<div class=e>All rights reserved by the owners</div>"
    )


@settings(deadline=None, database=None)
@given(
    streams=st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1),
    length=st.integers(1, 7),
    min_pages=st.integers(1, 3),
)
def test_suffix_array_finds_all_shared_runs(streams, length, min_pages):
    tokens = [np.array(stream, np.uint64) for stream in streams]
    counts = Counter(
        key for page in tokens for key in set(compute_run_keys(page, length).tolist())
    )
    actual = dict(zip(*find_shared_runs(tokens, length, min_pages)))
    assert actual == {key: count for key, count in counts.items() if count >= min_pages}


def test_extracts_exact_article_text_from_sample(spark, sample, sample_rows):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in sample_rows("pages")
    ]
    assert sorted(map(tuple, queries.page_texts(spark, sample).collect())) == sorted(
        expected
    )


def test_detects_host_boilerplate_from_repetition_alone(pages):
    rows = [
        (f"https://Plain.test:80/{seed}", make_page_without_hints(seed))
        for seed in range(5)
    ]
    rows += [("http://plain.test/copy", make_page_without_hints(0))] * 20
    rows += [("http://plain.test/again", make_page_without_hints(1, visit=2))]
    rows += [("http://lone.test", make_page_without_hints(9))]
    *same_host_texts, single_page_text = collect_extracted_texts(pages(rows))
    assert same_host_texts == [
        "\n".join(story(seed)) for seed in [*range(5), *[0] * 20, 1]
    ]
    assert PROMO_TEXT in single_page_text


def test_removes_article_text_only_if_shared_by_nearly_all_articles(pages):
    def make_page(title, *blocks):
        return (
            "http://news.test",
            f"<article><h1>{title}</h1><p>{'<p>'.join(blocks)}</article>",
        )

    articles = [story(seed) + [generate_text(60, 0)] * (seed < 7) for seed in range(10)]
    rows = [make_page(title, PROMO_TEXT, *blocks) for title, *blocks in articles]
    assert collect_extracted_texts(pages(rows)) == list(map("\n".join, articles))


def test_host_templates_are_independent_of_sharding(pages):
    rng = np.random.default_rng(0)
    probs = np.linspace(0.4, 0.6, 150).tolist() + [0.89, 0.91, 1]
    seeds_per_page = (
        np.flatnonzero(rng.random(len(probs)) < probs).tolist() for _ in range(160)
    )
    rows = [
        ("http://big.test", "".join(f"<p>{generate_text(6, n)}" for n in seeds))
        for seeds in seeds_per_page
    ] * 2
    unsharded_df, sharded_df = (
        learn_templates(pages(rows), BoilerplateRules(lot_bytes=n))
        for n in (1 << 30, 1)
    )
    assert (
        sharded_df.collect() == unsharded_df.collect()
        and unsharded_df.first().firm_runs
    )


def test_removes_section_boilerplate_and_keeps_near_duplicate_content(pages):
    rows, expected = [], []

    def add_page(section, blocks, notices=()):
        title, *body = blocks
        page = f"<div><h1>{title}</h1><p>{'<p>'.join([*body, *notices])}</div>"
        rows.append((f"http://wide.test:80{section}/{len(rows)}?from=/a/b", page))
        expected.append("\n".join(blocks))

    for seed in range(40):
        add_page("/en", story(seed) + [generate_text(20, 900)] * (seed < 10))
    for seed in range(40, 52):
        add_page(f"/fr/{seed}", story(seed), [PROMO_TEXT])
    for seed in range(52, 60):
        add_page(
            "/fr/news/sport",
            story(seed),
            [PROMO_TEXT, f"{generate_text(20, 901)} {seed}"],
        )
        add_page("/en/thread", [*story(99), generate_text(90, seed + 4000)])
    assert collect_extracted_texts(pages(rows)) == expected


def test_section_templates_are_independent_of_sharding(pages):
    rng = np.random.default_rng(0)
    probs = np.linspace(0.4, 0.6, 150)
    seeds_per_page = (
        np.flatnonzero(rng.random(len(probs)) < probs).tolist() for _ in range(160)
    )
    bodies = (
        "".join(f"<p>{generate_text(6, n)}<nav>Up</nav>" for n in seeds)
        for seeds in seeds_per_page
    )
    rows = [(f"http://big.test/en/{i % 2}/", body) for i, body in enumerate(bodies)]
    unsharded_df, sharded_df = (
        learn_templates(pages(rows), BoilerplateRules(lot_bytes=n))
        for n in (1 << 30, 1)
    )
    assert sorted(sharded_df.collect()) == sorted(unsharded_df.collect())
    assert {row.section for row in unsharded_df.collect()} == {
        "",
        "/en",
        "/en/0",
        "/en/1",
    }


@pytest.mark.parametrize("pages_per_host", [1, 6])
def test_common_layouts(pages, pages_per_host):
    layouts = [
        "<header><h1>{site}</h1></header><nav>{menu}</nav><main><article>{story}</article>"
        "<article><p>{other}</article></main><aside>{other}</aside><footer>{site}</footer>",
        "<div id=header><h1>{site}</h1>{menu}</div><div class=cookie-bar>{other}</div>"
        "<div id=content>{story}<div class=comments><p>{other}<p>{other}</div></div>",
        "<table><tr><td colspan=3><h1><a>{site}</a></h1><tr><td>{menu}<td>{story}<td><p>{other}",
        "<form><div>{site}{menu}</div><div>{story}</div><div class=footer>{site}</div></form>",
        "<div class='page sidebar-left'><div>{story}</div><div class=sidebar>{other}</div></div>",
        "<div><h1>{site}</h1>{menu}</div><div>{story}</div><div><div><p>{other}</div></div>",
    ]
    body = (
        "<h1>{}</h1><p>{}</p><div class=ad>Buy</div><h2><a>{}</a></h2><ul><li>{}<li>{}</ul>"
        "<blockquote><p>{}</blockquote><table><tr><td>{}<td>{}</table><p><a>{}</a>"
    )
    menu = "<ul><li><a>Home</a><li><a>About us</a></ul>"
    rows, expected = [], []
    for seed, layout in enumerate(layouts * pages_per_host):
        blocks = [
            generate_text(size, 100 * seed + size)
            for size in (5, 60, 3, 8, 9, 20, 1, 2, 7)
        ]
        parts = {
            "story": body.format(*blocks),
            "other": generate_text(40, seed),
            "site": "The Daily Test",
        }
        rows.append(
            (f"http://{seed % len(layouts)}.test", layout.format(menu=menu, **parts))
        )
        expected.append("\n".join(blocks))
    assert collect_extracted_texts(pages(rows)) == expected


def test_preserves_content_split_across_different_containers(pages):
    layouts = [
        "<div class=post><h1>{}</h1><div class=lead><p>{}</div><div class=text><p>{}<p>{}</div>",
        "<div><div class=top><h1>{}</h1><p>{}</div><div class=a><p>{}</div><section><p>{}",
        "<div><h1>{}</h1><div class=lead><p>{}</div><article><p>{}</article><div><p>{}</div>",
        "<div><article><h1>{}</h1><p>{}<article><p>{}</article><p>{}</article>",
        "<div><article><h1>{}</h1><p>{}</article><article><h1>{}</h1><p>{}</article>",
    ]
    rows, expected = [], []
    for sizes in (1, 100, 150, 150), (1, 10, 300, 20), (1, 200, 20, 30):
        blocks = [generate_text(size, seed) for seed, size in enumerate(sizes)]
        for layout in layouts:
            rows.append(
                (None, f"<p>The Daily Test{layout.format(*blocks)}<div class=ad>Buy")
            )
            expected.append("\n".join(blocks))
    assert collect_extracted_texts(pages(rows)) == expected


def test_edge_case_pages(pages):
    long_text = generate_text(150_000, 1)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain &lt;text&gt; 1 < 2 &#x1F600; &bogus;": "plain <text> 1 < 2 😀 &bogus;",
        "<P>a<B>b</b>\n c<br>d<br> <br>e<p title='x>y'>f</i>": "ab c d\ne\nf",
        "<p>a<script>'</p><p>x'</script>b<!-- <p>x --><style>x": "ab",
        "<p>a<span hidden>x</span><button>x</button><svg/>b<form>x</form>": "ab",
        "<header><h1>x</h1></header><article><header><h1>a</h1></header><ul><li>b<li><a>c</a></ul>"
        "<div class='adSlot'>x</div>"
        "<section id=comments><article>x x x x x x</article></section>": "a\nb\nc",
        "<body class=sidebar><div class=has-sidebar><p>a<p>b</div><aside>x</aside>": "a\nb",
        "<main><h1>a</h1><section><p>b b b<p>c</section>"
        "<section><p>d</section></main>": "a\nb b b\nc\nd",
        "<div>" * 5000 + "deep": "deep",
        "<a " * 50_000: "",
        f"a&#{'9' * 5000};b": "a\N{REPLACEMENT CHARACTER}b",
        f"<article>{long_text}": long_text,
    }
    df = pages([(None, page) for page in cases] + [("no host", "twice")] * 2)
    df = df.withColumns({name: lit("mine") for name in ("text", "host", "runs")})
    assert collect_extracted_texts(df) == [*cases.values(), "twice", "twice"]
    assert collect_extracted_texts(pages([])) == []


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*TAGS, "w"])))
def test_parser_preserves_words_under_arbitrary_nesting(parts):
    assert sum(
        len(block.words) for block in parse_blocks(" ".join(parts))
    ) == parts.count("w")
