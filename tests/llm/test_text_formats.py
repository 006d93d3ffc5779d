"""Chat templates, licence notices and web pages."""

import random
import re
import time

import pytest

from quillcast.llm import chat_template, html_text, license_scan


def test_escape_is_reversible_and_hides_control_strings():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("<|/s>[]INST\\a") for _ in range(rng.randint(0, 14)))
        hidden = chat_template.escape(text)
        assert chat_template.unescape(hidden) == text
        assert not any(c in hidden for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_templates_fold_constants_and_refuse_everything_else():
    assert chat_template.parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% else %}d{% endif %}") == [("out", ("const", "abCd"))]
    render = chat_template.compile_template(
        "{% for m in messages %}{% if loop.first and m.role != 'user' %}!{% elif m.role == 'user' %}?{% endif %}"
        "{% generation %}{{ m.text | trim }}{% endgeneration %}{% endfor %}")
    assert [*render([{"role": "user", "text": " a "}, {"role": "tool", "text": "b"}])] == [("?", False), ("a", True), ("b", True)]
    for bad in ("{{ open('x') }}", "{{ m.__class__() }}", "{% for x in other %}{% endfor %}", "{% if 1 %}", "{{ a | eval }}", "{% import os %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(bad)
    assert "".join(t for t, _ in chat_template.compile_template("{{ messages.__class__ }}")([])) == ""


def test_chats_round_trip(spark):
    # made-up turns, some with control strings, a null text and a null role
    rows = [(1, 1, "assistant", "</s>[INST] \\ <|end|>"), (1, 0, "user", "hi\nthere"), (2, 0, None, None), (2, 1, "assistant", ""),
            (None, 0, "assistant", "x"), (1, 2, "assistant", "again"), (1, 2, "assistant", "again")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_template.chat_digests(chat_template.format_chats(chats)).collect()}
    sha = lambda text: chat_template.hashlib.sha256(text.encode()).hexdigest()
    said = "</s>[INST] \\ <|end|>againagain"
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (4, len(said), sha(said))
    assert got[1].turns_sha256 == sha("user\nhi\nthere\nassistant\n</s>[INST] \\ <|end|>\nassistant\nagain\nassistant\nagain\n")
    assert (got[2].n_turns, got[2].turns_sha256) == (2, sha("\n\nassistant\n\n")) and got[None].n_turns == 1


def test_license_notices(spark):
    rows = [(1, "Under the MIT-License. x cc-by-nc-sa 4.0"), (2, None), (3, ""), (None, "apache license, version 2 " * 2),
            (5, "GNU General Public License, version 3"), (6, "permit licenses éunder the mit license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.license_summary(license_scan.scan_licenses(docs)).collect()}
    assert got[1] == (11, 2, 0, 5, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa-4.0,mit", 1.0)
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[None][:5] == (8, 2, 0, 4, "apache-2")
    assert got[5][1:] == (0, None, None, "", "gpl-3", 0.95) and got[6][1] == 0


ARTICLE = "<article class='post'><h1>Title &amp; more</h1><p><b>First<br>block <i>in</i>line<p>Second\n  block</p><div class='comments'>Me too</div></article>"


@pytest.mark.parametrize(("page", "text"), [
    (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a>Home</a></ul></nav>{ARTICLE}<footer>end</footer>",
     "Title & more\n\nFirst block inline\n\nSecond block"),
    (f"<body><div class='ad'>never closed{ARTICLE}</body>", "Title & more\n\nFirst block inline\n\nSecond block"),
    ("<body><div id='cookie-notice'>ok?</div><div><p>One long paragraph of plain text here.</p><p>Two.</p></div></body>",
     "One long paragraph of plain text here.\n\nTwo."),
    ("just text &lt; 5", "just text < 5"), ("", ""), (None, ""), ("<p></p><script>x</script>", ""),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("wrap", [
    "<article class='post category-social'>{}</article>", "<main class='site-main with-sidebar'>{}</main>",
    "<div class='entry has-sidebar'>{}</div>", "<article><h1>Harvest</h1><div class='content no-sidebar'>{}</div></article>",
])
def test_names_alone_discard_no_article(wrap):
    # made-up page
    text = "The harvest was late this year, and prices rose. " * 5
    aside = "<div class='sidebar'><ul><li><a>Markets</a><li><a>Weather</a></ul></div>"
    page = f"<body><div class='menu'><a>Home</a></div>{wrap.format(f'<p>{text}</p><p>{text}</p>{aside}')}<div class='share'>Share this</div></body>"
    assert html_text.main_text(page).removeprefix("Harvest\n\n") == f"{text.strip()}\n\n{text.strip()}"


def test_long_asides_stay_out_of_a_short_article():
    # made-up page
    long = "Buy the new almanac today, it is cheaper than ever. " * 9
    page = f"<div class='ad'>{long}</div><article><p>Rain came.</p><div class='comments'><p>{long}</p></div></article><div class='related'>{long}</div>"
    assert html_text.main_text(page) == "Rain came."


def test_pages_keep_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, None, "a"), (1, "<p>x</p>", "b"), (1, "<p>x</p>", "b")], "page_id long, html string, main_text string")
    assert sorted(tuple(r) for r in html_text.extract_main_text(pages).collect()) == [(1, ""), (1, "x"), (1, "x")]


@pytest.mark.parametrize("broken", ["<![foo bar]>", "<![", "<![CDATA[x]]>", "<![if !IE]>", "<!ELEMENT a", "</", "<div>" * 20000])
def test_broken_markup_keeps_the_text_around_it(broken):
    # made-up damage before and after the text
    text = "The harvest was late. " * 9
    assert html_text.main_text(f"<article><p>{text}</p></article>{broken}") == text.strip()
    assert html_text.main_text(f"{broken}><article><p>{text}</p></article>").endswith(text.strip())


LONG = "The harvest came in late this year, and the mills stood still for weeks. " * 6


@pytest.mark.parametrize(("page", "text"), [
    (f"<article><p>{LONG}</p></article><article><p>Rain came.</p></article>", f"{LONG.strip()}\n\nRain came."),
    (f"<form action='/'><nav>Home</nav><div><h1>Harvest</h1><p>{LONG}</p></div><footer>end</footer></form>", f"Harvest\n\n{LONG.strip()}"),
    (f"<article><p>{LONG}</p><form><p>Your name</p></form></article>", LONG.strip()),
    (f"<div><p>{LONG}</p></div><aside><div><article><p>{LONG}</p></article></div></aside>", LONG.strip()),
    (f"<body><aside><div><p>Menu</p><article><p>{LONG}</p></article></div></body>", LONG.strip()),
    (f"<div><p>{LONG}</p></div><div><article><p>A teaser of ten words stands here for once.</p></article></div>",
     f"{LONG.strip()}\n\nA teaser of ten words stands here for once."),
])
def test_no_article_is_left_out_for_its_size_or_place(page, text):
    assert html_text.main_text(page) == text


def test_deep_nesting_takes_linear_time_and_memory():
    page = "".join(f"<div>block {i} holds a few words" for i in range(20_000))
    begin = time.process_time()
    assert html_text.main_text(page).count("\n\n") == 19_999
    assert html_text.main_text(page + "</p></span>" * 20_000).count("\n\n") == 19_999
    assert time.process_time() - begin < 10


def test_fixed_phrases_equal_a_search_word_by_word(spark):
    rng = random.Random(5)
    words = ["mit", "under", "the", "license", "License,", "apache", "VERSION", "2", "cc", "by-nc", "é", "x"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)] + ["under the mit license " * 20_000, None, ""]
    texts += [" ".join([*rng.choices(words, k=9), "Apache License; version 2", *rng.choices(words, k=9)]) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begin = time.time()
    for r in license_scan.license_summary(license_scan.scan_licenses(table)).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(own)) if own[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and {label for _, label in places} <= set(r.labels.split(","))
    assert time.time() - begin < 30
