"""Operators on single texts: main text, secrets, language, pieces.  All texts are made up."""

from __future__ import annotations

import base64
import gzip
import os
import urllib.parse

import pyarrow as pa
import pytest
import sentencepiece

from wardstat.llm import language, main_text, secrets, tokens

LONG = "A long paragraph about something that has happened, with more than eighty characters in it."


def test_main_text_leaves_boilerplate_out():
    page = f"""<html><head><title>t</title><script>var a="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">{LONG}</div>
    <article><h1>Title &amp; more</h1><p><b>{LONG}<br>  next&nbsp;line</p><p>Short.</article>
    <section id="comments"><p>{LONG}</section><aside>{LONG}</aside><footer>&copy; me</footer></body></html>"""
    assert main_text.main_text(page) == f"Title & more\n\n{LONG} next line\n\nShort."


@pytest.mark.parametrize("page", [None, "", "<p>", "<!-- open", "<div class='", "<a><b><i>"])
def test_main_text_of_odd_pages(page):
    assert isinstance(main_text.main_text(page), str)


@pytest.mark.parametrize("page", [
    "<head><title>t</title><body><p>{}", "<head><title>t</title><meta charset=utf-8><p>{}", "<svg width='1'/><p>{}",
    "<p><svg-icon name=a></svg-icon>{}", "<video-player></video-player><p>{}", "<button>Menu<p>{}<button>x</button>",
    "<svg><svg/><svg>a</svg>b</svg><p>{}<script>x", "<title>a <!-- b</title><p>{}", "<object><object>a</object>b</object><p>{}",
])
def test_unseen_elements_end_where_they_are_closed(page):
    found = main_text.main_text(page.format(LONG))
    assert found.removeprefix("Menu").strip() == LONG


@pytest.mark.parametrize("page", [
    '<main class="content with-sidebar"><p>{}</main>', '<article class="post tag-social"><p>{}</article>',
    '<div class="has-banner no-comments"><p>{}</div>', '<div id="sidebar-layout"><main class="widget"><p>{}</main></div>',
    '<main><div class="search"><article><p>{}</article></div></main>',
    '<main><article><p>{}</article><div id="comments"><article class="comment"><p>I agree with all of this.</article></div></main>',
])
def test_names_do_not_outweigh_the_article(page):
    assert main_text.main_text(page.format(LONG)) == LONG


def test_minimum_cut_follows_neighbours():
    # The doubtful node in the middle costs less on its neighbours' side.
    assert main_text.content_side([5, -0.5, 5], [(0, 1, 1), (1, 2, 1)]) == [True, True, True]
    assert main_text.content_side([5, -0.5, -5], [(0, 1, 0.2), (1, 2, 0.2)]) == [True, False, False]


def test_secrets_in_nested_encodings():
    # An invented credential under up to three layers.
    plain = b"password=hunter2hunter"
    packed = base64.b64encode(gzip.compress(plain)).decode()
    for wrapped in (base64.b64encode(plain).decode(), packed, urllib.parse.quote(packed), "p%61ssword=hunter2hunter"):
        direct, every = secrets.findings(f"é {wrapped} x")
        assert direct == [] and every[0][0] == "assign"
        assert every[0][1] >= 2 and every[0][2] <= 2 + len(wrapped)


def test_every_copy_of_an_encoded_secret_is_found():
    # An invented credential, encoded and repeated.
    run = base64.b64encode(b"password=hunter2hunter").decode()
    text = f"{run} and%20{run}, again {run}"
    places = {(i, i + len(run)) for i in range(len(text)) if text.startswith(run, i)}
    assert len(places) == 3 and places <= {(s, e) for _, s, e in secrets.findings(text)[1]}
    # Thousands of layers around one letter; the digits themselves look like a key.
    assert secrets.findings("%" + "25" * 3000 + "41")[0] == [("hex", 1, 6003)]


@pytest.mark.parametrize("plain", ["token=abcdef", "passwd=hunter2", "api_key=abcdef", "a\0b\x01 secret=abcdef"])
def test_short_encoded_secrets_and_control_characters(plain):
    # Invented credentials.
    run = base64.b64encode(plain.encode()).decode()
    assert [(s, e) for _, s, e in secrets.findings(f"see {run} there")[1]] == [(4, 4 + len(run))]


@pytest.mark.parametrize("width", [10, 19, 64, 76])
@pytest.mark.parametrize("frame", ["{}", "-----BEGIN DATA-----\n{}\n-----END DATA-----", "some words\n{}\nand others", "key: {}"])
def test_secrets_in_wrapped_base64(width, frame):
    # An invented credential in the middle of made-up lines, plain and compressed.
    plain = " ".join(f"line{i * i}" for i in range(40)).encode() + b" password=hunter2hunter " + bytes(range(65, 90)) * 3
    for data in (plain, gzip.compress(plain)):
        run = base64.b64encode(data).decode()
        wrapped = "\n".join(run[i : i + width] for i in range(0, len(run), width))
        text = frame.format(wrapped)
        start = text.index(wrapped)
        assert any(k == "assign" and s <= start + 9 and e >= start + len(wrapped) - 9 for k, s, e in secrets.findings(text)[1])


def test_plain_secrets_and_their_limits():
    text = 'Token = "abcdef" token: abc AKIA' + "A" * 16 + " " + "0f" * 12 + " " + "0f" * 11
    assert [(k, text[s:e]) for k, s, e in secrets.findings(text)[0]] == [
        ("assign", 'Token = "abcdef'), ("access", "AKIA" + "A" * 16), ("hex", "0f" * 12),
    ]
    assert secrets.findings(None) == secrets.findings("") == ([], [])
    assert secrets.mask("abcdef", [(1, 3), (2, 4)], "*") == "a*ef"


def test_language_of_held_out_texts(spark, documents):
    samples = {"en": "the cat and the dog went to that house with this man", "de": "der Hund und die Katze gingen nicht in das schöne Haus"}
    rows = [(" ".join(text.split()[i % 5 :] * 2), name) for name, text in samples.items() for i in range(40)]
    model = language.fit([t for t, _ in rows], [name for _, name in rows])
    found = language.identify(documents([(1, "the dog and that man"), (2, "die Katze und der Hund"), (3, None), (4, "12 !")]), model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert [r["accepted"] for r in found.orderBy("doc_id").collect()] == [True, True, False, False]


def test_pieces_equal_the_merge_procedure():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = tokens.Encoder(tokens.Vocabulary(model))
    texts = ["", "a", "  two  spaces ", "\n\tx\r\n", "a\0b\0", "日本語 🎉🎉x", "x" * 70, " " * 40 + "q", "naïve café, unbelievable!", "</s>"]
    found = [ids.tolist() for ids in encoder.encode(texts)]
    assert found == sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)
    assert tokens.decode(encoder.vocabulary, pa.array(found, pa.list_(pa.int32()))).to_pylist() == texts
    assert [len(ids) for ids in encoder.encode([None])] == [0]
