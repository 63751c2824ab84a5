import html
import re
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings, strategies

from riskflow.llm import alignment, queries
from riskflow.llm.html_lines import extract_visible_lines
from riskflow.llm.main_text import extract_main_text
from riskflow.operators import ordering
from tests.llm.corpora import count_rows_by, generate_text, table
from tests.support import get_column_values, collect_records, read_table_records

LINES = strategies.lists(strategies.sampled_from("abcd"), max_size=20)


def make_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    lines = [
        "Example Daily",
        "Home",
        *paragraphs,
        "We use biscuits",
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def generate_paragraph(seed):
    return " ".join(generate_text(seed, 30).split())


@settings(deadline=None, database=None, max_examples=400)
@given(LINES, LINES)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths = lengths[:]
        for i, right_line in enumerate(right):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if left_line == right_line
                else max(prev_lengths[i + 1], lengths[i])
            )
    with patch.object(alignment, "_STRIPE", 3):
        positions = alignment.find_lcs_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[i] in remaining for i in positions
    )
    assert len(positions) == lengths[-1]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<b>b</b>\n c&amp;d&#65;&nbsp;e<br>f<p>g", ["ab c&dA e", "f", "g"]),
        (
            "<title>t</title><script>x='</p>'</script><!-- c --><style>p{}</style>a",
            ["a"],
        ),
        ("a<span hidden><p>b</p></span>c<div style='display: none'>d</div>", ["ac"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul>d</i></div> < &amp;lt;",
            ["a", "b", "c", "d < &lt;"],
        ),
        (f"<![if x]>a<![bogus[ ]]>&#{'9' * 5000};&#{'0' * 5000}66;", ["a\ufffdB"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("a" + "<b " * 100_000, ["a"]),
        ("a" + "<!-- <p>" * 100_000, ["a"]),
    ],
    ids=[
        "inline",
        "unseen",
        "hidden",
        "unclosed",
        "bogus",
        "deep",
        "open tag",
        "open comment",
    ],
)
def test_extracts_visible_lines(markup, expected):
    assert [line.text for line in extract_visible_lines(markup)] == expected


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from("< > </ <! <![ -- & &# p a script = ' \0".split())
    )
)
def test_handles_malformed_markup(fragments):
    assert all(line.text for line in extract_visible_lines("".join(fragments)))


def test_diff_removes_non_semantic_boilerplate_across_range_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 1)
    rows = [
        (
            n,
            f"http://host{n // 2}.com/{n}",
            make_non_semantic_page(generate_paragraph(n)),
        )
        for n in range(40)
    ]
    result_df = extract_main_text(table(spark, "pages", rows))
    assert count_rows_by(
        result_df, "page_id", "text", "neighbour_id", "n_shared_lines"
    ) == Counter((n, generate_paragraph(n), n ^ 1, 4) for n in range(40))


def test_selects_nearest_non_duplicate_neighbour_by_path(spark):
    seed_by_path = {"a/9": 0, "news/1": 1, "news/2": 2, "news/2?from=feed": 2, "z": 3}
    rows = [
        (
            page_id,
            f"http://a.com/{path}",
            make_non_semantic_page(generate_paragraph(seed)),
        )
        for page_id, (path, seed) in enumerate(seed_by_path.items())
    ]
    results = collect_records(
        extract_main_text(table(spark, "pages", rows)).orderBy("page_id")
    )
    assert get_column_values(results, "neighbour_id") == [1, 2, 1, 1, 3]
    assert get_column_values(results, "text") == [
        generate_paragraph(seed) for seed in seed_by_path.values()
    ]


@pytest.mark.parametrize("rows_per_range", [1000, 3])
def test_consecutive_duplicates_pair_with_nearest_distinct_page(
    spark, monkeypatch, rows_per_range
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", rows_per_range)
    # Each group of duplicates is (base URL, page count, expected neighbour ID).
    groups = [("a/about", 1, 100), ("a/news/1", 15, 200), ("a/news/2", 3, 114)]
    groups += [("b/1", 12, 400), ("b/2", 12, 311), ("c/1", 12, None)]
    rows, expected = [], Counter()
    for group_no, (base_url, n_pages, neighbour_id) in enumerate(groups):
        full_text = " ".join(
            line.text
            for line in extract_visible_lines(
                make_non_semantic_page(generate_paragraph(group_no))
            )
        )
        for page_id in range(100 * group_no, 100 * group_no + n_pages):
            rows.append(
                (
                    page_id,
                    f"http://{base_url}?v={page_id}",
                    make_non_semantic_page(generate_paragraph(group_no)),
                )
            )
            expected[
                page_id,
                generate_paragraph(group_no) if neighbour_id else full_text,
                neighbour_id,
            ] += 1
    for n in range(901, 910):
        rows.append(
            (
                n,
                f"http://d/1?v={n}",
                make_non_semantic_page(generate_paragraph("near"), f"v{n}"),
            )
        )
        expected[n, f"{generate_paragraph('near')} v{n}", 910] += 1
    rows.append(
        (910, "http://d/2", make_non_semantic_page(generate_paragraph("other")))
    )
    expected[910, generate_paragraph("other"), 909] += 1
    result_df = extract_main_text(table(spark, "pages", rows))
    assert count_rows_by(result_df, "page_id", "text", "neighbour_id") == expected


def test_preserves_text_shared_with_neighbour_of_duplicate(spark):
    bodies = [
        [generate_paragraph(0), generate_paragraph(1)],
        [generate_paragraph(0), generate_paragraph(2)],
        [generate_paragraph(0)],
        [generate_paragraph(3)],
    ]
    rows = [
        (n, f"http://a.com/{n}", make_non_semantic_page(*body))
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(table(spark, "pages", rows)).filter("page_id = 2")
    assert count_rows_by(result_df, "text", "neighbour_id") == {
        (generate_paragraph(0), 3): 1
    }


def test_uses_markup_to_remove_dynamic_boilerplate_and_keep_shared_article_text(spark):
    def make_page(n):
        return f"""<body class="has-sidebar"><header>Site {n}</header><nav>Menu {n}</nav>
            <article><header><h1>Title {n}</h1></header><div>Print this</div><p>{generate_paragraph(n)}
            <p>A common saying.<div class="ad-slot">Buy {n}</div><form>Join {n}</form>
            <section id="userComments"><article><p>First {n}</article></section></article>
            <aside>More {n}</aside><div>Stray {n}</div><footer>Year {n}"""

    rows = [(n, f"http://a.com/{n}", make_page(n)) for n in (1, 2)]
    result_df = extract_main_text(table(spark, "pages", rows))
    assert count_rows_by(result_df, "text") == {
        (f"Title {n} {generate_paragraph(n)} A common saying.",): 1 for n in (1, 2)
    }


def test_handles_edge_case_pages(spark):
    lines = [f"line {i % 700}" for i in range(30_000)]
    cases = [
        (1, None, None, ""),
        (2, "http://a/2", "", ""),
        (None, "no url", "<p>a", "a"),
    ]
    cases += [(3, None, "<p>a<p>b", "a b"), *[(4, "http://b/4", "<p>c", "c")] * 3]
    cases += [(5, "http://c/5", "<br>".join(lines), " ".join(lines))]
    result_df = extract_main_text(table(spark, "pages", [case[:3] for case in cases]))
    assert count_rows_by(result_df, "page_id", "url", "text") == Counter(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_main_text(table(spark, "pages", [])).isEmpty()


def test_query_extracts_article_text_from_each_page(spark, sample_dir):
    def extract_article(page):
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return page["page_id"], text, len(text)

    expected = Counter(map(extract_article, read_table_records(sample_dir, "pages")))
    assert (
        count_rows_by(
            queries.main_texts(spark, sample_dir), "page_id", "text", "n_chars"
        )
        == expected
    )
