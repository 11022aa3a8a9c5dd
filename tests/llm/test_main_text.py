"""The article is extracted whole and alone. The pages are made up for the test."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.main_text import (
    compute_density_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.support import generate_text
from tests.support import assert_rows, create_df

ONE, TWO, THREE, OTHER = (generate_text(seed, 40) for seed in range(4))
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(9, 6).split()
    )
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>End.</p>"
ARTICLE = f"Title\n\n{ONE}\n\nYes.\n\n{TWO}\n\nEnd."

LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{MENU}</nav><article>{BODY}</article><aside>{OTHER}</aside>",
    "named": f'<div id="cookieBar">{OTHER}</div><div class="post has-sidebar">{BODY}</div><p class="ad">{OTHER}</p>',
    "unnamed": f'<div class="a">{MENU}Hi</div><div class="b">{BODY}</div><div class="c">{MENU}<p>Since 1999</p></div>',
    "flat": f"<body><div>{MENU}</div>{BODY}<div>{MENU}</div><div><b><i><u>(c)</u></i></b></div></body>",
    "comments": f'<article>{BODY}</article><section id="comments">{f"<article><p>{OTHER}</article>" * 9}</section>',
    "unnamed replies": f'<div class="a">{BODY}</div><div>{f"<div><b>Ann</b><p>{OTHER}</p></div>" * 9}</div>',
    "inserts": f'<article>{BODY}<div class="ad">{OTHER}</div><form>Join <button>Go</button></form>{MENU}</article>',
    "in a form": f"<form><nav>{MENU}</nav><article>{BODY}</article></form>",
    "in a layout": f'<div class="sidebar-left"><div id="main-content">{BODY}</div><div><p>{OTHER}</div></div>',
    "long reply": f'<div class="a">{BODY}</div><div class="b"><p>{OTHER * 4}</p></div>',
    "own header": f"<article>{BODY.replace('<h1>Title</h1>', '<header><h1>Title</h1><p>By Ann</header>')}</article>",
    "divisions": f'<div>{BODY.replace("p>", "div>")}</div>{MENU}',
    "table": f"<table><tr><td>{MENU}<td>{BODY}</table>",
    "hidden": f'<title>x</title><script>"</p>"</script><article>{BODY}<p hidden>x<style>p{{}}</style><!-- y -->',
    "sections": f"<main><h1>Title</h1><section><p>{ONE}<p>Yes.</section><section><p>{TWO}<p>End.</section></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_handles_inline_markup_entities_and_whitespace():
    page = f'<article><p> a&amp;b &#233;&lt;i&gt;\n<b>bo</b>ld <a href="/">link</a><br>on<p><b>{ONE}<br><br>{THREE}'
    assert main_text(page) == f"a&b é<i> bold link on\n\n{ONE}\n\n{THREE}"


def test_smoothing_and_density_threshold():
    smoothed = smooth(np.array([0, 0, 0, 0, 9, 9, 0, 9, 9, 0, 0, 0, 1.0]), 1.0)
    assert np.flatnonzero(smoothed >= compute_density_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]
    assert smooth(np.array([3.0]), 2.0) == pytest.approx([3])


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&;/!-[ x",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a href>",
                "<article>",
                "<li>",
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_returns_text_for_every_input_row(spark):
    nested_html = "<div>" * 20_000 + f"<p>{ONE}</p>" * 2000
    rows = [
        (None, "old"),
        ("", None),
        (f"<nav>{MENU}</nav>", None),
        ("bare", None),
        ("bare", None),
        (nested_html, None),
    ]
    result_df = extract_main_text(
        create_df(spark, rows, "html string, text string")
    ).select("text")
    assert_rows(
        result_df,
        [("",), ("",), ("",), ("bare",), ("bare",), ("\n\n".join([ONE] * 2000),)],
    )
