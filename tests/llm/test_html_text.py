import html
import os
import random

from strata.llm.html_text import best_container, blocks, extract_text, main_text

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy this now, it is a very long and tempting offer for everybody.</div>
<div class="post-%d main"><h1>Title &amp; more</h1><p>First <b>bold</b>\n  text,&nbsp;with a long enough sentence to count as text.<br>Next line
<p>Second paragraph &lt;tag&gt; &#233; is also long enough to be counted as text.
<form><input name="q"><p>Your mail</p></form><ul><li>Point one<li>Point two</ul></div>
<div id="comments"><p>A reader wrote a rather long comment here that is not part of the article at all.</p></div>
<footer>&copy; all</footer></body></html>"""
TEXT = ("Title & more\n\nFirst bold text, with a long enough sentence to count as text. Next line\n\n"
        "Second paragraph <tag> é is also long enough to be counted as text.\n\nPoint one\n\nPoint two")


def test_article_without_the_rest():
    assert best_container(blocks(PAGE % 12)) == "/body/div.main.post-#"
    assert main_text(PAGE % 12, None) == TEXT
    assert main_text(PAGE % 12, "/body/div.main.post-#") == TEXT
    assert [main_text(x, None) for x in (None, "", "<p>", "plain", "a < b & c")] == ["", "", "", "plain", "a < b & c"]


def test_host_vote_finds_short_articles(spark):
    short = '<body><div class="x">A much longer text that sits beside the article on this page only, by mistake.</div><div class="main post-7"><p>Hi.</p></div></body>'
    rows = [(i, "https://one.example/a", PAGE % i, "z") for i in range(5)] + [(9, "https://one.example/b", short, "z"), (10, None, None, "z"), (11, "no url", "", "z")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[9] == ("Hi.", 3) and got[10] == got[11] == ("", 0)
    assert got[0] == (TEXT, len(TEXT))


def test_long_and_broken_pages():
    assert main_text("<div>" * 5000 + "deep", None) == "deep"
    assert main_text("<article><p>" + "word " * 200_000, None).count("word") == 200_000
    assert main_text('<article><p>Open <a href="x>rest</p>', None).startswith("Open")


def test_self_closed_drawings_hide_nothing():
    for drawing in ("<svg class='i'/>", "<svg/>", "<math />", '<svg viewBox="0 0 1 1"><path d="M0"/><title>no</title></svg>'):
        assert main_text(f"<article><p>One{drawing}</p><p>Two</p></article>", None) == "One\n\nTwo"


def test_article_inside_what_looks_like_noise():
    story = "<h1>Title</h1><p>A sentence that is long enough to be taken for running text.</p>"
    text = "Title\n\nA sentence that is long enough to be taken for running text."
    rest = '<nav><a href="/">Home</a></nav>%s<div class="comments"><p>' + "A reader's comment is longer than the story. " * 9 + "</p></div>"
    around = ['<form action="x">%s</form>', '<div class="elementor-widget-container">%s</div>', '<div class="has-sidebar">%s</div>',
              '<div class="site-content no-sidebar">%s</div>', '<div class="search"><div class="widget">%s</div></div>']
    for wrapper in around:
        for element in ("article", "main", "div"):
            inner = f"<{element}>{story}</{element}>"
            assert main_text(f"<body>{wrapper % inner}</body>", None) == text, (wrapper, element)
            if element != "div":
                assert main_text(f"<body>{wrapper % (rest % inner)}</body>", None) == text, (wrapper, element)
                assert main_text(f"<body>{rest % (wrapper % inner)}</body>", None) == text, (wrapper, element)


def test_teasers_and_comments_stay_noise():
    story = "<div class='post'><p>" + "The story of the page, told at length. " * 5 + "</p></div>"
    teaser = "<aside><article><p>Another story, of which only the first sentence is here.</p></article></aside>"
    comment = "<div id='comments'><article class='comment-body'><p>" + "A comment of many words. " * 40 + "</p></article></div>"
    for page in (story + teaser + comment, f"<form>{story}{teaser}{comment}</form>"):
        assert main_text(page, None) == ("The story of the page, told at length. " * 5).strip()


def test_given_pages(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pages.parquet"))
    rows = {r.page_id: r for r in extract_text(pages).collect()}
    assert len(rows) == pages.count()
    for p in pages.collect():
        title = p.html.split("<h1>")[1].split("</h1>")[0]
        assert rows[p.page_id].text.startswith(title.split("&")[0].split("  ")[0][:20])
        assert "<p>" not in rows[p.page_id].text and "track(" not in rows[p.page_id].text


def test_short_article_with_comments_and_related_links_inside():
    extras = '<div class="comments"><p>' + "A reader wrote this at length below the story. " * 9 + '</p></div><div class="related"><a href="/x">Another story of the site</a></div>'
    beside = "<div class='box'><p>Some words beside it.</p></div>"
    for before, after in (("", extras), (extras, ""), (extras, extras)):
        for element in ("article", "div", "section"):
            page = f"<body><nav><a href='/'>Home</a></nav>{beside}<{element}>{before}<p>A short article of some sixty characters, no longer than this.</p>{after}</{element}></body>"
            assert "A short article of some sixty characters, no longer than this." in main_text(page, None)
            assert "reader" not in main_text(page, None) and "Another" not in main_text(page, None)


def test_elements_named_like_hidden_ones_and_formulas():
    for opened in ("<svg-icon name='i'></svg-icon>", "<svg-icon>", "<template-box>", '<svg aria-label="a>b"/>', '<script data-x="a>b">no</script>'):
        assert main_text(f"<article><p>One {opened}two</p><p>Three</p></article>", None) == "One two\n\nThree", opened
    formula = '<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding="tex">x=2</annotation></math>'
    assert main_text(f"<article><p>Where {formula} holds.</p></article>", None) == "Where x=2 holds."


def test_repeated_rows_ties_and_empty_tables(spark):
    schema = "page_id long, url string, html string, _host string, text string"
    one, two = ("<body><div class='%s'><p>A sentence that is long enough to be taken for running text.</p></div></body>" % c for c in "ab")
    rows = [(1, "http://h/1", one, "x", "y"), (1, "http://h/1", one, "x", "y"), (2, "http://h/2", two, "x", "y"), (2, "http://h/2", two, "x", "y")]
    got = extract_text(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 4 and {r.text for r in got} == {"A sentence that is long enough to be taken for running text."}
    assert extract_text(spark.createDataFrame([], schema)).count() == 0


def test_articles_put_into_templates_come_out_whole(spark):
    """Made-up articles, each written into its host's template between made-up menus, adverts and comments."""
    draw = random.Random(3)
    words = ["rain", "café", "a<b", "R&D", "“so”", "x" * 40, "the", "of", "2 > 1", "naïve", "日本語"]
    templates = ["<body><nav><a href='/'>Home</a></nav><article class='p{n}'>{story}</article><aside><p>{other}</p></aside></body>",
                 "<body><header><p>{other}</p></header><div class='page'><div class='story-{n}'>{story}</div><div class='comments'><p>{other}</p></div></div></body>",
                 "<html><body><table><tr><td><ul class='menu'><li><a href='/'>{other}</a></ul><td class='text'>{story}</table><footer>{other}</footer></body></html>",
                 "<body><main><div class='ad'>{other}</div>{story}<form><p>{other}</p><input></form></main><script>'{other}'</script></body>"]
    rows, want = [], {}
    for n in range(400):
        story = [" ".join(draw.choices(words, k=draw.randint(12, 60))) for _ in range(draw.randint(1, 8))]
        marked = "".join(draw.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<blockquote>{}</blockquote>"]).format(
            html.escape(block).replace(" ", draw.choice([" ", "\n  ", "&#32;"]))) for block in story)
        page = templates[n % 4].format(n=n, story=marked, other=" ".join(draw.choices(["noise", "buy", "login"], k=draw.randint(1, 12))))
        rows.append((n, f"https://host{n % 4}.example/{n}", page))
        want[n] = "\n\n".join(story)
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wrong = [n for n in want if got[n] != want[n]]
    assert not wrong, (len(wrong), rows[wrong[0]], got[wrong[0]])
