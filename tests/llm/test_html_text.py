import os

import pytest

from memberlens.llm.html_text import extract_text, main_text

# Made-up pages for the tests.
BODY = "<p>" + "Long sentences tell the story of the day. " * 6 + "</p><p>Short end &amp; <b>bold</b>face.</p>"
TEXT = " ".join(["Long sentences tell the story of the day."] * 6) + " Short end & boldface."
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(9)) + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><body><nav>{MENU}</nav><article><h1>Head</h1>{BODY}</article><footer>F</footer>",
        f"<body><header>Site</header><div class='sidebar'>{MENU}</div><div id='content'><h1>Head</h1>{BODY}</div>"
        "<div class='cookie-notice'>We use cookies and much more of that kind, so please agree.</div></body>",
        f"<main><article><header><h1>Head</h1></header>{BODY}<script>var a='<p>no</p>'</script><form>Send <input></form>"
        "</article><section id='comments'><p>A reader wrote this rather long comment, which isn't the article.</p></section></main>",
        f"<div><div class='ad'>Buy now</div><h1>Head</h1>{BODY}<aside>More</aside><div style='display: none'>x</div></div>",
    ],
)
def test_only_the_article_is_left(page):
    assert main_text(page) == "Head " + TEXT


@pytest.mark.parametrize("names", ["post has-sidebar", "content with-sidebar", "post comments-open", "category-social entry", "widget", "sidebar-right"])
def test_names_of_the_article_or_its_wrapper_do_not_lose_it(names):
    comments = "<div class='comment-list'><p>A reader wrote this rather long comment, which isn't the article.</p></div>"
    for tag in ("article", "div"):
        assert main_text(f"<body><{tag} class='{names}'><h1>Head</h1>{BODY}{comments}</{tag}><div class='main-menu'>{MENU}</div>") == "Head " + TEXT
    assert main_text(f"<body><div class='{names}'><div><h1>Head</h1>{BODY}</div></div>") == "Head " + TEXT


def test_parts_in_containers_of_their_own_are_kept():
    top = "<div><h1><a href='/'>Title</a></h1><p>Lead by <a href='/x'>X</a></p></div>"
    page = f"<body><div>{MENU}</div>{top}<div>{BODY * 3}</div><div><h2>Note</h2><p>A short one.</p></div><div><a href='/a'>Home</a> | <a href='/b'>News</a></div>"
    assert main_text(page) == " ".join(["Title Lead by X", TEXT, TEXT, TEXT, "Note A short one."])


@pytest.mark.parametrize("article", [f"<article><h1>Head</h1>{BODY}</article>", f"<div><h1>Head</h1>{BODY}</div>", f"<main><h1>Head</h1>{BODY}</main>"])
def test_a_form_around_the_page_and_an_open_menu_do_not_lose_the_article(article):
    search = "<form id='search'><label>Search all pages</label> <input></form>"
    assert main_text(f"<body><form action='/' id='aspnetForm'><nav>{MENU}</nav>{article}<footer>F</footer></form></body>") == "Head " + TEXT
    assert main_text(f"<body>{search}<nav>{MENU}{article}<footer>F</footer></body>") == "Head " + TEXT


def test_long_comments_are_not_the_article():
    comments = "<article class='comment'><p>" + "A reader wrote this. " * 30 + "</p></article>"
    assert main_text(f"<body><div><h1>Head</h1>{BODY}</div><div id='comments'>{comments * 2}</div>") == "Head " + TEXT


def test_broken_and_empty_pages():
    assert main_text("<article><h1>A\n  title</h1><p><b>Never closed<br>line</article><footer>x</footer>") == "A title Never closed line"
    assert main_text("just text") == "just text"
    assert main_text("<p>cut <a hre") in ("cut", "cut <a hre")
    assert main_text("<nav>a</nav>") == main_text("") == main_text("<!-- x --><p> </p>") == ""


def test_pages_of_a_table(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet"))
    for row in extract_text(pages).select("html", "text", "n_chars").collect():
        article = row.html.split("<article>")[1].split("</article>")[0]
        assert row.n_chars == len(row.text) and "©" not in row.text
        assert row.text.endswith(main_text(article)[-30:]) and row.text == main_text(article)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "u"), (1, None, "u"), (2, "<p>x</p>", None)], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_text(df).collect()) == [(1, "", 0), (1, "", 0), (2, "x", 1)]
    assert extract_text(df.limit(0)).columns == ["page_id", "html", "text", "n_chars"]
