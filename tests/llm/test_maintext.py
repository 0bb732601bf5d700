import random
import time

import pytest

from showroom.llm.maintext import Token, best_run, extract_main_text, fit_weights, learn_weights, main_text

# A page made up for the test, with all kinds of parts that are no main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/b">B</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does these days, sorry.</div>%s
<aside>Other stories you may like to read</aside><form><label>Mail</label><input name=m></form>
<section id="comments"><p>Great article, thanks a lot for writing it down!</p></section><footer>&copy; Site</footer></body>"""
STORY = """<h1>A &amp; B</h1><!-- <p>hidden</p> --><p><b>First   line<br>goes on<p>Then a <a href=x>link</a>, 1 &lt; 2.</p>
<div class="ad">Buy now, only today, only here, only for you.</div><p>Last.</p>"""
TEXT = "A & B\nFirst line goes on\nThen a link, 1 < 2.\nLast."


def test_story_of_labelled_and_plain_pages():
    weights = learn_weights([PAGE % f"<article>{STORY}</article>"] * 20)
    assert weights[""] > 0 > max(w for t, w in weights.items() if t)
    assert weights["li"] < weights["p"]
    assert main_text(PAGE % f"<article>{STORY}</article>", weights) == TEXT
    assert main_text(PAGE % f"<div class=content>{STORY}</div>", weights) == TEXT


def test_odd_pages(spark):
    rows = [(1, "u", PAGE % f"<main>{STORY}</main>", "x"), (1, "u", None, "x"), (None, None, "", "x"),
            (2, "u", "<article><p>one é<p>two", "x"), (3, "u", "<nav>menu</nav>", "x"), (4, "u", "no markup at all", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()]
    assert found == [(1, TEXT, len(TEXT)), (1, "", 0), (None, "", 0), (2, "one é\ntwo", 9), (3, "", 0),
                     (4, "no markup at all", 16)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_weights_come_from_rare_labelled_pages(spark):
    labelled = PAGE % f"<article>{STORY}</article>"
    rows = [(i, f"https://a.example/{i}", labelled if i == 77 else "<p>plain</p>") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert fit_weights(pages, labelled_pages=3) == learn_weights([labelled])


@pytest.mark.parametrize("story", [
    '<div class="social-policy">%s</div>', '<article><section class="social">%s</section></article>', '<div id="share-prices"><article>%s</article></div>',
    '<div class="notice-of-results">%s</div>', '<div class="with-comments"><main>%s</main></div>'])
def test_a_long_article_outweighs_its_name(story):
    weights = learn_weights([PAGE % f"<article>{STORY}</article>"] * 20)
    text = STORY + "<p>" + "and so on " * 40 + "</p>"
    assert main_text(PAGE % (story % text), weights) == TEXT + "\n" + ("and so on " * 40).strip()


def test_only_headline_may_stand_in_a_header():
    weights = learn_weights([PAGE % f"<article>{STORY}</article>"] * 20)
    body = "<p>" + "One word more. " * 30 + "</p>"
    assert main_text(f"<body><header><h1>Headline</h1></header>{body}", weights).startswith("Headline\nOne word")
    assert main_text(f"<body><header>Site</header><h1>Headline</h1>{body}", weights).startswith("Headline\nOne word")


def test_best_run_matches_all_runs():
    draw = random.Random(3)
    weights = {"": 0.5, "p": -0.4, "/p": -0.01, "li": -2.0, "b": -3.0}
    for _ in range(200):
        tokens = [Token(draw.choice(["", "", "p", "/p", "li", "b", "x"]), "", draw.random() < 0.2, False, 0) for _ in range(draw.randint(0, 12))]
        tokens = [t if t.tag else t._replace(text="w " * draw.randint(0, 4)) for t in tokens]
        value = [(0 if t.aside else 0.5 * len(t.text.split())) if not t.tag else -0.1 if t.tag == "b" else weights.get(t.tag, -0.5) for t in tokens]
        best = max([sum(value[i:j]) for i in range(len(tokens) + 1) for j in range(i, len(tokens) + 1)])
        begin, end = best_run(tokens, weights)
        assert sum(value[begin:end]) == pytest.approx(best)


@pytest.mark.parametrize("broken", ["<a ", "<a b='", '<a b="\'', "<!", "<div></b>", "<div>", "<main><p>a", "<div class=ad>a", "<header>", "<script", "&lt;<"])
def test_broken_pages_take_linear_time(broken):
    start = time.time()
    main_text(broken * (500_000 // len(broken)), {"": 0.25})
    assert time.time() - start < 8
