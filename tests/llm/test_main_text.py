"""Tests that main text extraction returns the full article without boilerplate on synthetic pages."""

import random

import pytest

from roadtick.llm.html_blocks import parse_blocks
from roadtick.llm.main_text import (
    _propagate_scores,
    _build_tag_paths,
    extract_main_text,
)
from tests.building import create_df
from tests.comparing import collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def generate_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{generate_text(seed + n, 5)}, {generate_text(-seed - n, 6)}."
        for n in range(count)
    )


PARAGRAPHS = [
    generate_sentences(100 * n, count) for n, count in enumerate((4, 1, 6, 3), start=1)
]
BODY = (
    f"<p>{PARAGRAPHS[0]}</p><h2>Part two</h2><p>{PARAGRAPHS[1]}<ul><li>one<li>two</ul>"
    f"<blockquote><p>Quoted.</p></blockquote><p>{PARAGRAPHS[2]}</p>"
    f"<table><tr><td>3<td>4</table><p>{PARAGRAPHS[3]}</p><p><a href='/s'>Source</a></p>"
)
ARTICLE = [
    "Headline",
    PARAGRAPHS[0],
    "Part two",
    PARAGRAPHS[1],
    "one",
    "two",
    "Quoted.",
]
ARTICLE += [PARAGRAPHS[2], "3", "4", PARAGRAPHS[3], "Source"]

HEAD = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>a='<p>x</p>'</script>"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9)) + "</ul>"
)
NOTICE = generate_sentences(1, 1)
BLURB = generate_sentences(2, 2)
LEGAL = "© Someone, all rights reserved."


def make_comments_html(attributes: str, num_sentences: int) -> str:
    return "".join(
        f"<div {attributes}><p>Reader {n}</p><p>{generate_sentences(900 + 20 * n, num_sentences)}</p></div>"
        for n in range(5)
    )


LAYOUTS = {
    "semantic": f"""{HEAD}<body><header><h1>Site</h1></header><nav>{MENU}</nav>
        <div class=ad>{NOTICE}</div><main><article><header><h1>Headline</h1></header>{BODY}
        <div class="share-bar">Share this, please.</div></article>
        <section id=comments><article>{make_comments_html("", 12)}</article></section></main>
        <aside><p>{BLURB}</p></aside><form><p>{NOTICE}</p></form><footer>{LEGAL}</footer>""",
    "classes": f"""{HEAD}<div class="page with-sidebar"><div id=topMenu>{MENU}</div>
        <div class=cookie-notice>{NOTICE}</div><div class=post><h1>Headline</h1>
        <div class=text>{BODY}</div></div><div>{make_comments_html("class=comment", 12)}</div>
        <div class=sidebar><p>{BLURB}</p></div></div><div id=footer>{LEGAL}</div>""",
    "meaningless classes": f"""<div class=q1>{MENU}</div><div class=q2>{NOTICE}</div>
        <div class=q3><div class=q4><h1>Headline</h1>{BODY}</div>
        <div class=q5><h3>About</h3><p>{BLURB}</p></div></div>
        <div class=q6>{make_comments_html("class=q7", 2)}</div><div class=q8>{LEGAL}</div>""",
    "bare": f"""<div>{MENU}</div><div><h1>Headline</h1>{BODY}</div>
        <div><h3>About</h3><p>{BLURB}</p></div><div>{make_comments_html("", 2)}</div><div>{LEGAL}</div>""",
    "table in a form": f"""<form><table><tr><td>{MENU}<td><H1>Headline</H1>{BODY}
        <td><p>{NOTICE}<p>Buy!<tr><td>{LEGAL}</table></form>""",
}

SMALL_PAGES = {
    None: "",
    "": "",
    "Plain text.": "Plain text.",
    f"<nav>{MENU}</nav><footer>{LEGAL}</footer>": "",
    "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x41;&nbsp;in<b>li</b>ne <!-- no --> ": "a&b <i> éA inline",
    "<p><b>Open.<br><p>Next.<span hidden>No.</span><p style='display: none'>No.": "Open.\nNext.",
    "</div></p><![odd[ x ]]><p>Stray &amp": "Stray &",
    f"<div class=ad>{BLURB}</div><article><h1>Hi</h1><p>Ok</article>": "Hi\nOk",
    "<div class=a><p>A tie.<p>A tie.</div><div class=b><p>A tie.<p>A tie.</div>": (
        "A tie.\nA tie.\nA tie.\nA tie."
    ),
    f"<div class=popup><h1>We ask for your consent</h1><p>{BLURB}</div><h1>Hi</h1><p>Ok": "Hi\nOk",
    "<div class=has-sidebar><h1>Hi</h1><p>Ok.<div class=sidebar>No.</div></div>": "Hi\nOk.",
    "<div>" * 5000 + "Deep.": "Deep.",
}


def extract_texts(spark, pages: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        create_df(spark, "number long, html string", list(enumerate(pages)))
    )
    return [
        text
        for _, text in sorted(
            collect_rows(pages_df.select("number", extract_main_text()))
        )
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, layout):
    [text] = extract_texts(spark, [LAYOUTS[layout]])
    assert text.split("\n") == ARTICLE


def test_handles_small_malformed_and_duplicate_pages(spark):
    assert extract_texts(spark, list(SMALL_PAGES) * 2) == list(SMALL_PAGES.values()) * 2


def test_prefers_short_article_with_headline_over_longer_unmarked_comments(spark):
    page = f"<div><h1>Headline</h1><p>{PARAGRAPHS[3]}</div><div>{make_comments_html('class=q', 4)}</div>"
    assert extract_texts(spark, [page]) == [f"Headline\n{PARAGRAPHS[3]}"]


def test_extracts_all_individually_wrapped_paragraphs(spark):
    wrapped = "".join(f"<div><p>{text}</p></div>" for text in PARAGRAPHS)
    assert extract_texts(spark, [f"<div>{MENU}</div><div>{wrapped}</div>"]) == [
        "\n".join(PARAGRAPHS)
    ]


@pytest.mark.parametrize("count", [12, 3000])
def test_preserves_lists_in_every_section_of_long_article(spark, count):
    sections = [
        (PARAGRAPHS[0], PARAGRAPHS[3], f"one {n}", f"two {n}") for n in range(count)
    ]
    body = "".join(
        "<div><p>{}<p>{}<ul><li>{}<li>{}</ul></div>".format(*section)
        for section in sections
    )
    [text] = extract_texts(spark, [f"<nav>{MENU}</nav><main>{body}</main>"])
    assert text.split("\n") == [line for section in sections for line in section]


def test_propagated_scores_match_brute_force():
    def proximity(path, source) -> float:
        decay = 0.75 if path.article and path.article is source.article else 0.3
        return decay ** len(set(path.areas) ^ set(source.areas)) if path.weight else 0.0

    rng = random.Random(5)
    tags = (
        "div div div /div /div article /article section /section nav /nav li p".split()
    )
    for _ in range(200):
        lengths = rng.choices((0, 1, 2, 40), k=50)
        fragments = (
            f"<{rng.choice(tags)}>{'Ka lo, mi. ' * length}" for length in lengths
        )
        paths = _build_tag_paths(*parse_blocks("".join(fragments)))
        fused_scores = {path: path.fused_score() for path in paths}
        for path, propagated_score in _propagate_scores(fused_scores).items():
            candidates = (
                fused_scores[other] * proximity(path, other)
                for other in fused_scores
                if other is not path
            )
            assert propagated_score == pytest.approx(max(candidates, default=0))


def test_very_long_article_is_not_truncated(spark):
    lines = [f"Line {number}, of many." for number in range(40_000)]
    page = f"<nav>{MENU}</nav><div>{''.join(f'<p>{line}' for line in lines)}</div>"
    assert extract_texts(spark, [page]) == ["\n".join(lines)]


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
