"""Main text of invented pages with ordinary class names, odd markup and great length."""

import random

import pytest

from roadpulse.llm import main_text

WEIGHTS = {"": 1.0, "p": -0.5, "/p": -0.5, "div": -1.5, "/div": -1.5, "h1": -0.5, "/h1": -0.5}
PARTS = ["Rivers rise after long rain.", "Nobody measured the old bridge &amp; its piers.", "Then the gauge failed."]
ARTICLE = "<h1>Flood</h1>" + "".join(f"<p>{p}</p>" for p in PARTS)
TEXT = "Flood " + " ".join(PARTS).replace("&amp;", "&")


@pytest.mark.parametrize("names", ["container has-sidebar", "post comments-open", "layout no-sidebar", "content", "page with-banner", "sidebar", "ad-free menu"])
def test_layout_classes_keep_the_article(names):
    page = f'<body><nav><a href="/">Home</a></nav><div class="{names}">{ARTICLE}</div><footer>Imprint and more</footer></body>'
    assert main_text.main_text(page, WEIGHTS) == TEXT


@pytest.mark.parametrize("extra", [
    '<div class="comments"><h2>Two comments</h2><article class="comment"><p>First!</p></article></div>', '<ul id="site-menu"><li>Home</li></ul>',
    '<div class="cookie-banner">We use cookies</div>', '<div class="ad">Buy now</div>', '<aside>See also</aside>', '<form>Your name</form>',
])
def test_notices_inside_the_article_go(extra):
    middle = ARTICLE.replace("<p>Then", f"{extra}<p>Then")
    assert main_text.main_text(f"<body><div class='post'>{middle}</div></body>", WEIGHTS) == TEXT
    assert main_text.main_text(f"<body><article class='post comments-open'>{middle}</article></body>", WEIGHTS) == TEXT


def test_words_and_tags_survive_a_very_long_page(spark):
    pick = random.Random(1)
    words = [pick.choice("river stone bridge water gauge".split()) for _ in range(150_000)]
    paragraphs = [" ".join(words[i : i + 30]) for i in range(0, len(words), 30)]
    rows = [(1, "u", "<body><nav>Home</nav><div>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</div></body>"), (2, "u", None), (3, None, ""), (None, "u", "<p>a  b")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: " ".join(words), 2: "", 3: "", None: "a b"}


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
