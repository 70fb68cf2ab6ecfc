import html
import re
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift import scratch
from feedsift.llm import plans
from feedsift.llm.batches import sizes_to_offsets
from feedsift.llm.html_blocks import parse_page
from feedsift.llm.html_extraction import TemplateRules, extract_main_text
from feedsift.llm.sorted_lists import pack_sorted, unpack_sorted
from feedsift.llm.suffix_array import build_suffix_array, max_doc_frequency_per_token
from tests.llm.support import (
    generate_text,
    collect_row_counts,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)

# Synthetic HTML pages, some deliberately malformed, mapped to their expected main text.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just &lt;text&gt; a < b &#233;&#x41; &amp;amp;": "just <text> a < b éA &amp;",
    "<P>One\n <B>wo</B>rd<BR>two<p>three</i></div>": "One word\ntwo\nthree",
    '<p title="a>b">x</p><script>"</p>"</script><style>p{}</style><!-- <p>no</p> -->y': "x\ny",
    "<p>cut off</p><script>never closed": "cut off",
    "<p>cut off</p><div class='": "cut off",
    "<div>" * 20_000 + "deep": "deep",
    "<header><h1>Site</h1></header><nav>Menu</nav><main><article><header><h1>Title</h1></header>"
    "<p>Body <span class='ad'>Buy</span><a href=x>link</a></p><div class=cookieNotice>Cookies</div>"
    "<form>Sign up</form><p hidden>Secret</p><h2>3 comments</h2><p>First!</p></article>"
    "<article><p>A teaser</p></article></main><aside>More</aside><footer>End</footer>": (
        "Title\nBody link"
    ),
    "<body class='has-sidebar'><form><div class='sidebar-layout'><div id=side>Links</div><div>"
    "<h1>Title</h1><p>The text of the page</p><pre><span class=comment># code</span></pre></div>"
    "<div id='comments'><p>Nice</p></div></div></form>": "Title\nThe text of the page\n# code",
    "<div class=left-sidebar><article class=comments-open><h1>Hi</h1>Short</article></div>"
    "<div>A much longer text that is not in the article</div>": "Hi\nShort",
    "<div><a href=/>Home</a> <a href=/a>About</a></div><div><h1>Title</h1><section>First part of it"
    "</section><section>Second part of it</section></div><div>A reader</div>": (
        "Title\nFirst part of it\nSecond part of it\nA reader"
    ),
}


def extract_page_texts(spark, rows, **options) -> dict:
    result = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)), **options
    ).collect()
    assert len(result) == len(rows)
    return {row.page_id: row.text for row in result}


@pytest.mark.parametrize("size", ["small_data", "medium_data"])
def test_extracts_exact_article_text_from_corpus_pages(spark, request, size):
    data_dir = request.getfixturevalue(size)
    expected = set()
    for page in read_parquet_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.add((page["page_id"], page["url"], text, len(text)))
    result_df = plans.main_texts(spark, data_dir)
    assert (
        set(collect_row_counts(result_df, "page_id", "url", "text", "n_chars"))
        == expected
    )


def test_single_page_extraction_relies_on_markup(spark):
    rows = [
        (i, None if i % 2 else f"//h{i}.test", page)
        for i, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract_page_texts(spark, rows) == dict(
        enumerate(SINGLE_PAGE_CASES.values())
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 1, "min_shard_pages": 20}])
def test_detects_repeated_boilerplate_without_semantic_markup(spark, options):
    rng = Random(3)
    rows = []
    expected = {}
    quote = generate_text(rng, 60)
    for host, num_pages in (("big.test", 120), ("small.test", 3)):
        header = generate_text(rng, 15)
        footer = generate_text(rng, 30)
        for i in range(num_pages):
            blocks = [generate_text(rng, 30), "Yes.", generate_text(rng, 12)] + [
                quote
            ] * (i % 30 == 0)
            body = "".join(f"<div>{block}</div>" for block in blocks)
            page = (
                f"<div>{header}</div><div>Print</div>{body}<div>{footer} page {i}</div>"
            )
            expected[len(rows)] = "\n".join(blocks)
            rows.append((len(rows), f"https://user@{host.title()}:80/{i}", page))
    assert extract_page_texts(spark, rows, **options) == expected


def test_text_outside_article_shared_by_two_pages_is_boilerplate(spark):
    rng = Random(7)
    ads = [generate_text(rng, 12) for _ in range(15)]
    articles = [[generate_text(rng, 30), generate_text(rng, 30)] for _ in range(29)]
    articles.append(articles[0])
    layout = "<div><div><p>{}</div></div><div><p>{}<p>{}</div>"
    rows = [
        (i, "http://a.test/", layout.format(ads[i // 2], *blocks))
        for i, blocks in enumerate(articles)
    ]
    assert extract_page_texts(spark, rows) == {
        i: "\n".join(blocks) for i, blocks in enumerate(articles)
    }


@pytest.mark.parametrize("min_shard_pages", [1, 5])
def test_removes_ad_shared_by_two_pages_regardless_of_sharding(spark, min_shard_pages):
    rng = Random(9)
    ads = [generate_text(rng, 12) for _ in range(20)]
    articles = [[generate_text(rng, 30), generate_text(rng, 30)] for _ in range(41)]
    layout = "<div><div><p>{}</div></div><div><p>{}<p>{}</div>"
    rows = [
        (i, "//a.test/", layout.format(ads[i // 2], *articles[i])) for i in range(40)
    ]
    expected = {i: "\n".join(articles[i]) for i in range(40)}
    # A second host keeps one of the ads because it only appears on duplicates of one article.
    for i in range(40, 60):
        rows.append(
            (i, "//b.test/", f"{layout.format(ads[0], *articles[40])}<nav>{i}</nav>")
        )
        expected[i] = "\n".join([ads[0], *articles[40]])
    assert (
        extract_page_texts(spark, rows, shard_bytes=1, min_shard_pages=min_shard_pages)
        == expected
    )


def test_page_frequencies_and_near_duplicates_are_computed_across_shards(spark):
    rng = Random(10)
    notice = generate_text(rng, 12)
    quote = generate_text(rng, 20)
    long_text = generate_text(rng, 60)
    pages = [(None, f"<p>{quote}<p>{i}") for i in range(6)] + [
        ("//empty.test", None)
    ] * 6
    for i in range(30):
        unique_text = generate_text(rng, 200 if i < 3 else 10)
        pages += [
            (
                "//marked.test",
                f"<article><p>{unique_text}{f'<p>{quote}' * (i < 24)}<div>{notice}",
            ),
            ("//near.test", f"<article><p>{long_text}<p>{unique_text}"),
            (
                "//plain.test",
                f"<p>{unique_text}{f'<p>{quote}' * (i < 11)}{f'<p>{notice}' * (i > 16)}",
            ),
            (
                "//plain.test",
                f"<p>{long_text}<footer>{quote} {i}</footer>" if i % 3 else "",
            ),
        ]
    rows = [(i, *page) for i, page in enumerate(pages)]
    pages_df = table(spark, rows + rows[::7], PAGE_SCHEMA)
    unsharded = collect_row_counts(extract_main_text(pages_df))
    assert (
        collect_row_counts(
            extract_main_text(pages_df, shard_bytes=1, min_shard_pages=3)
        )
        == unsharded
    )


def test_sharded_host_intermediate_data_is_smaller_than_input_html(
    spark, tmp_path, monkeypatch
):
    def list_shuffle_files() -> set[Path]:
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        local_dirs = [
            Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()
        ]
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    rng = Random(11)
    ads = [generate_text(rng, 12) for _ in range(200)]
    articles = [generate_text(rng, 1000) for _ in range(400)]
    layout = "<div><div><p>{}</div></div><div><p>{}</div>"
    rows = [
        (i, "//a.test/", layout.format(ads[i // 2], articles[i])) for i in range(400)
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages"))
    pages_df = spark.read.parquet(str(tmp_path / "pages"))
    existing_files = list_shuffle_files()
    monkeypatch.setattr(scratch, "_FREE_SHUFFLE_FILES", {})
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    result_df = extract_main_text(pages_df, shard_bytes=100_000)
    assert {row.page_id: row.text for row in result_df.collect()} == dict(
        enumerate(articles)
    )
    new_files = [
        *(list_shuffle_files() - existing_files),
        *(tmp_path / "shared").rglob("*.parquet"),
    ]
    html_bytes = sum(len(page) for _, _, page in rows)
    assert (
        html_bytes / 4
        < sum(file.stat().st_size for file in new_files)
        < 0.8 * html_bytes
    )


@pytest.mark.parametrize("run_tokens", [1, 3, 8])
def test_detects_single_ngram_shared_by_two_shards(spark, run_tokens):
    def make_ad(ad_id: int) -> str:
        return " ".join(f"a{ad_id}.{i}" for i in range(run_tokens))

    # Each ad is one n-gram that starts one page and ends another. The last ad occurs only once.
    articles = [" ".join(f"p{page_id}.{i}" for i in range(30)) for page_id in range(41)]
    layouts = (
        "{0}<div><div><p>{1}</div></div>",
        "<section><div><p>{1}</div></section>{0}",
    )
    rows = [
        (i, "//a.test/", layouts[i % 2].format(make_ad(i // 2), articles[i]))
        for i in range(41)
    ]
    rules = TemplateRules(run_tokens=run_tokens, min_coverage=1)
    expected = dict(enumerate(articles)) | {40: f"{make_ad(20)}\n{articles[40]}"}
    assert (
        extract_page_texts(spark, rows, rules=rules, shard_bytes=1, min_shard_pages=1)
        == expected
    )


def test_text_in_article_tag_is_removed_only_if_on_nearly_all_pages(spark):
    rng = Random(4)
    notice = generate_text(rng, 12)
    shared_text = generate_text(rng, 40)
    articles = [
        [generate_text(rng, 80)] + [shared_text] * (page_id % 2)
        for page_id in range(10)
    ]
    rows = [
        (
            i,
            "http://a.test/",
            f"<article><p>{'<p>'.join(blocks)}<div>{notice}</div></article>",
        )
        for i, blocks in enumerate(articles)
    ]
    assert extract_page_texts(spark, rows) == {
        i: "\n".join(blocks) for i, blocks in enumerate(articles)
    }


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><h1>{}</h1><p>{}</p></section><section><p>{}</p></section></main>",
        "<nav>Menu</nav><div><h1>{}</h1><p>{}</div><div><p>{}</div><div class=comments>Nice</div>",
    ],
)
def test_extracts_full_article_from_sibling_containers(spark, layout):
    rng = Random(8)
    articles = [
        (generate_text(rng, 4), generate_text(rng, 40), generate_text(rng, 40))
        for _ in range(3)
    ]
    urls = ["http://a.test/1", "http://a.test/2", None]
    rows = [(i, url, layout.format(*articles[i])) for i, url in enumerate(urls)]
    assert extract_page_texts(spark, rows) == {
        i: "\n".join(blocks) for i, blocks in enumerate(articles)
    }


def test_preserves_text_of_duplicate_and_near_duplicate_pages(spark):
    text = generate_text(Random(5), 50)
    long_text = generate_text(Random(6), 200_000)
    rows = [(1, "http://a.test/", f"<p>{text}")] * 3 + [
        (None, "http://a.test/2", f"<div>{text}")
    ]
    rows += [(i, "http://b.test/", f"<article><p>{text}<p>{i}") for i in range(10, 20)]
    expected = {1: text, None: text, 2: long_text} | {
        i: f"{text}\n{i}" for i in range(10, 20)
    }
    assert (
        extract_page_texts(spark, [*rows, (2, "http://c.test", long_text)]) == expected
    )


@pytest.mark.parametrize(
    "tag", "article body button div form header html main nav span".split()
)
def test_irrelevant_attribute_does_not_change_element_role(tag):
    layout = f"<p>Before <{tag}{{}}>the text within</{tag}><p><a href=/>After</a>"
    assert parse_page(layout.format(" class=plain")) == parse_page(layout.format(""))


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == {}


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> <h1> <h2>comments <article> <nav> </b> < x".split()
        )
    )
)
def test_parses_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert len(page.texts) == len(page.tags) == len(page.furniture)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)).map(sorted)))
def test_sorted_list_packing_round_trips(sorted_lists):
    values = np.array([value for items in sorted_lists for value in items], np.int64)
    offsets = sizes_to_offsets([len(items) for items in sorted_lists])
    unpacked = unpack_sorted(pack_sorted(values, offsets))
    assert [items.tolist() for items in unpacked] == [values.tolist(), offsets.tolist()]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 50))
def test_suffixes_are_sorted_to_the_given_depth(tokens, depth):
    suffix_array, matches_previous = build_suffix_array(np.array(tokens), depth)
    prefixes = [tokens[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(tokens))) and prefixes == sorted(
        prefixes
    )
    assert matches_previous.tolist() == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_ngram_doc_frequencies_match_brute_force(texts, ngram_size):
    def get_max_doc_frequency(text: str, position: int) -> int:
        starts = range(
            max(0, position - ngram_size + 1), min(position, len(text) - ngram_size) + 1
        )
        ngrams = [text[start : start + ngram_size] for start in starts]
        return max(
            (sum(ngram in other for other in texts) for ngram in ngrams), default=1
        )

    tokens = np.array([ord(character) for text in texts for character in text])
    doc_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    actual = max_doc_frequency_per_token(
        tokens, doc_indices, ngram_size, np.arange(len(texts))
    )
    assert actual.tolist() == [
        get_max_doc_frequency(text, i) for text in texts for i in range(len(text))
    ]
