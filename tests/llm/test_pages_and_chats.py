"""Page text and chat formatting on small inputs that the tests make up."""

from __future__ import annotations

from barkeep.llm.chat import conversation_digests, format_conversations, read_turns, unescape
from barkeep.llm.html_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body><header>Site name</header>
<nav><a href="/">Home</a> <a href="/x">More</a></nav><div class="cookie-notice">We use cookies on this site.</div>
<article><h1>A &amp; B</h1><p><b>First</b>   part<br>goes on.<p>Short.</p><form>Sign up <input name=q></form></article>
<aside>Other stories that you may like to read.</aside><section id="comments"><p>A reader says that this is nonsense.</p></section>
<footer>&copy; Someone</footer></body></html>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "A & B First part goes on. Short."


def test_wrappers_named_after_furniture_keep_their_article():
    story = "<h1>A title</h1><p>" + "Some words of the story. " * 12 + "</p>"
    want = main_text(f"<body><article>{story}</article></body>")
    assert want.startswith("A title Some words")
    side = "<div class='sidebar'><p>Other things that stand beside it.</p></div>"
    comments = "<section id='comments'><article class='comment'><p>A reader says that this is nonsense.</p></article></section>"
    for page in (
        f"<div class='content-sidebar-wrap'><article>{story}</article>{side}</div>{comments}",
        f"<div class='has-sidebar'><main>{story}</main>{side}</div>{comments}",
        f"<div class='has-sidebar'><div role='main'>{story}</div>{side}</div>",
        f"<main><div class='has-sidebar'><article>{story}</article>{side}</div></main>",
        f"<form id='page'><div class='share-wrap'><article class='post social'>{story}</article></div></form>",
        f"<article>{story}</article>{comments}{side}",
    ):
        assert main_text(f"<body class='has-sidebar'>{page}</body>") == want, page


def test_all_parts_of_an_article_stay():
    story = "<p>" + "Some words of the story. " * 12 + "</p>"
    for part, text in (
        ("<section class='related-work'><p>Others did this before.</p></section>", "Others did this before."),
        ("<div class='search-algorithms'><p>Trees are searched.</p></div>", "Trees are searched."),
        ("<div id='commentary'><p>Remarks.</p></div><div class=alertness><p>Sleep.</p></div>", "Remarks. Sleep."),
        ("<ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul>", "First source Second source"),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>", "So x=2 holds."),
        ("<button>Share this</button><p>Then <button>open it.</p>", "Then open it."),
        ("<div class='share-buttons'>Send</div><div class='relatedPosts'>More</div><div id=comments_area>Nonsense</div>", ""),
    ):
        page = f"<body><ul><li><a href=c>Start</a></ul><article>{story}{part}</article><footer>Someone</footer></body>"
        assert main_text(page) == " ".join([("Some words of the story. " * 12).strip(), text]).strip(), part


def test_pages_of_other_templates():
    """Pages as common site software builds them, with made-up text."""
    story = "A first paragraph with enough words to look like running text on any page. " * 3
    blog = f"""<body class="home single-post"><div id="page" class="site"><header id="masthead" class="site-header">My blog</header>
    <div id="content" class="site-content"><main id="main" class="site-main"><article id="post-1" class="post hentry">
    <h1 class="entry-title">Title</h1><div class="entry-content"><p>{story}</p></div></article>
    <div id="comments" class="comments-area"><ol><li>Well said.</ol></div></main></div>
    <aside id="secondary" class="widget-area"><section class="widget widget_search">Find</section></aside></div></body>"""
    manual = f"""<body><div class="navbar-fixed-top"><a href=/>Docs</a></div><div class="document"><div class="body" role="main">
    <h1>Title</h1><p>{story}</p></div></div><div class="sidebar-left"><a href=/a>Contents</a></div></body>"""
    old = f"<table><tr><td class=menu><a href=a>One</a><td><h1>Title</h1><p>{story}</table><div class=footer>(c)</div>"
    for page in (blog, manual, old):
        assert main_text(page) == f"Title {story}".strip()
    assert main_text(f"<h1>Title</h1><p>{story}</p><p>Thanks.</p>") == f"Title {story}Thanks."
    assert main_text("<p>Hello.</p>") == "Hello."


def test_broken_and_missing_pages(spark):
    pages = [(1, "u", None), (2, "u", ""), (3, None, "<article><p>Cut off <a hre"), (3, None, "<article>x &#xD800; y"), (None, "u", "<")]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in rows)[:3] == [(0, 1), (1, 0), (2, 0)]
    assert "Cut off" in {r.text for r in rows}


def test_conversations_read_back_whatever_they_contain(spark):
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<<|\\|", "", None, "a\nb\n", "é" * 3000]
    turns = [(1, i, "assistant" if i % 2 else "us\ner", text) for i, text in enumerate(odd)] + [(2, None, None, "x"), (None, 0, "user", "y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in format_conversations(frame).collect()}
    assert set(rows) == {1, 2, None}
    assert read_turns(rows[1].formatted) == [(role, text or "") for _, _, role, text in turns[:-2]]
    body = rows[1].formatted.encode()
    learned = [unescape(body[a:b].decode()) for a, b in zip(rows[1].loss_starts, rows[1].loss_ends)]
    assert learned == [text or "" for text in odd[1::2]]
    assert {r.conv_id: r.n_turns for r in conversation_digests(frame).collect()} == {1: 7, 2: 1, None: 1}
    assert format_conversations(frame.limit(0)).count() == 0
