import html
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.markup import Zone, split_page
from orderloom.llm.queries import page_texts
from orderloom.sources.literals import literal_dataframe
from tests.comparing import values
from tests.llm.corpus import random_text

BANNER = "<div>Welcome to the made-up gazette of Examplia</div>"
LEGAL = "<div>Nothing here may be copied without asking us first</div>"


def make_pages(spark, rows):
    return literal_dataframe(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a<b>b</b> &amp;lt; &#233;\n\t c<br>d<p>e", ["ab &lt; é c", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><style>p{}</style>1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a>b">x<span hidden>y</span><svg><path/><text>s</text></svg>z</p></div></p>',
            ["xz"],
        ),
        (
            "<nav>n</nav><header>h</header><aside>s</aside><form>f</form>x<footer>e</footer>",
            ["x"],
        ),
        (
            '<div id="comments"><article>c</article></div><p class="cookie-notice">n<p>x',
            ["x"],
        ),
        ('<body class="sidebar"><div class="has-sidebar"><p class="shadow">x', ["x"]),
        (
            "<div><a href=/>Home</a> | <a href=/n>News</a></div><p>see <a href=/>this</a> page</p>",
            ["see this page"],
        ),
        (
            "<article><header><h1>t</h1></header><p><a href=/>x</a></p><button>b</button></article>",
            ["t", "x"],
        ),
        ('<form><main>x <span class="comment">y</span></main></form>', ["x y"]),
        ("x&#" + "9" * 5000 + ";" + '<a b="' * 50_000, ["x�"]),
        ("<nav><a href=/>never closed</a><article>x</article>", ["x"]),
    ],
    ids=range(11),
)
def test_split_page_extracts_content_blocks(page, expected):
    assert [
        block for block, zone in zip(*split_page(page)) if zone >= Zone.PLAIN
    ] == expected


def test_locates_article_by_headline_without_semantic_markup(spark):
    blocks = "<div class=k><h1>Title</h1><p>The first half.</div><div class=z>Buy</div><div class=k><p>The rest.</div>"
    page = f'<div class="w">{blocks}<div class="q"><p>A made-up reply.</p></div></div>'
    assert values(extract_main_text(make_pages(spark, [(1, "//h", page)])), "text") == [
        "Title The first half. The rest."
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 1500])
def test_detects_unmarked_boilerplate_regardless_of_host_partitioning(
    spark, no_broadcasts, part_bytes
):
    rng, rows, expected = random.Random(6), [], []
    quote = random_text(rng, 20)
    for page_id in range(50):
        # The legal notice is on exactly 40% of the pages, and the quote on one page fewer.
        article = [
            random_text(rng, 4),
            random_text(rng, 30),
            *[quote] * (page_id >= 31),
        ]
        body = "".join(f"<div>{block}</div>" for block in article)
        rows.append(
            (
                page_id,
                f"https://Gazette.example:80/{page_id}",
                BANNER + body + LEGAL * (page_id < 20),
            )
        )
        expected.append((page_id, " ".join(article), 1 + (page_id < 20)))
    rows.append((50, "https://other.example/", BANNER))
    expected.append((50, "Welcome to the made-up gazette of Examplia", 0))
    result = extract_main_text(make_pages(spark, rows), part_bytes=part_bytes)
    assert values(result, "page_id", "text", "n_template_blocks") == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 1500])
def test_counts_duplicate_pages_once_regardless_of_host_partitioning(
    spark, no_broadcasts, part_bytes
):
    rng = random.Random(10)
    duplicate_text = random_text(rng, 40)
    unique_texts = [random_text(rng, 40) for _ in range(6)]
    layouts = {
        "plain": "<p>{}</p>",
        "main": "<main>{}</main>",
        "titled": "<div><h1>{}</h1></div>",
    }
    # Synthetic session IDs make the duplicates differ in URL and markup, but not in visible text.
    cases = [
        (
            f"//{host}.example/?session={session_id}",
            f"<!-- {session_id} -->{layout.format(duplicate_text)}",
            duplicate_text,
        )
        for host, layout in layouts.items()
        for session_id in range(100)
    ]
    # The legal notice is on 3 of 7 distinct pages, so counting duplicates would push it below the threshold.
    cases += [("//mixed.example", f"<p>{duplicate_text}</p>", duplicate_text)] * 100
    cases += [
        ("//mixed.example", f"<p>{text}</p>" + LEGAL * (index < 3), text)
        for index, text in enumerate(unique_texts)
    ]
    pages = make_pages(
        spark,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)],
    )
    result = extract_main_text(pages, part_bytes=part_bytes)
    assert values(result, "page_id", "text") == [
        (page_id, text) for page_id, (_, _, text) in enumerate(cases)
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 1500])
def test_removes_boilerplate_per_layout_and_language(spark, no_broadcasts, part_bytes):
    rng, cases = random.Random(11), []
    for host, wrapper in {
        "skins": '<div class="{} post-{}">',
        "languages": '<html lang="{}" id="{}"><body>',
    }.items():
        # Each banner is on at most a third of its host's pages, and each quote on a third of its layout's pages.
        for variant in ("en", "de", "fr"):
            banner, quote = random_text(rng, 10), random_text(rng, 10)
            for post_id in range(100, 130):
                article = [random_text(rng, 40), *[quote] * (post_id < 110)]
                body = "".join(f"<p>{block}</p>" for block in [banner, *article])
                cases.append(
                    (
                        f"//{host}.example",
                        wrapper.format(variant, post_id) + body,
                        " ".join(article),
                    )
                )
    # Near-duplicate pages with their own layout keep their text.
    duplicate_text = random_text(rng, 40)
    cases += [
        (
            "//skins.example",
            f"<section><p>{duplicate_text}<p>{index}",
            f"{duplicate_text} {index}",
        )
        for index in range(12)
    ]
    pages = make_pages(
        spark,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)],
    )
    result = extract_main_text(pages, part_bytes=part_bytes)
    assert values(result, "page_id", "text") == [
        (page_id, text) for page_id, (_, _, text) in enumerate(cases)
    ]


def test_removes_repeated_notice_but_keeps_duplicate_article_text(spark):
    rng = random.Random(7)
    unique_texts = [random_text(rng, 40) for _ in range(6)]
    duplicate_text = random_text(rng, 40)
    rows = [
        (page_id, "http://a.example", f"<article><p>{text}</p>{LEGAL}</article>")
        for page_id, text in enumerate(unique_texts)
    ]
    rows += [
        (
            page_id,
            "http://b.example",
            f"<p>{page_id}</p><article>{duplicate_text}</article>",
        )
        for page_id in range(6, 12)
    ]
    rows += [
        (page_id, "http://c.example", f"<p>{duplicate_text}</p>")
        for page_id in (12, 13)
    ]
    assert values(
        extract_main_text(make_pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(unique_texts + [duplicate_text] * 8))


def test_handles_edge_case_pages(spark):
    long_text = random_text(random.Random(8), 200_000)
    rows = [
        (None, None, None),
        (1, None, "é"),
        (2, "no url", ""),
        (3, "//h", "<p></p>"),
        *[(4, "//h", long_text)] * 2,
    ]
    pages = make_pages(spark, rows).withColumns(
        {"text": lit(0), "host": lit(0), "part": lit("x")}
    )
    assert values(extract_main_text(pages), "page_id", "url", "text", "n_chars") == [
        (None, None, "", 0),
        (1, None, "é", 1),
        (2, "no url", "", 0),
        (3, "//h", "", 0),
        *[(4, "//h", long_text, len(long_text))] * 2,
    ]
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, large_shop):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    sample = pq.read_table(f"{large_shop}/pages.parquet").to_pylist()
    expected = sorted((row["page_id"], extract_article(row["html"])) for row in sample)
    assert values(page_texts(spark, large_shop), "page_id", "text") == expected
