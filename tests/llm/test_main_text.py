"""Main text of pages written for the test."""

from marketlake.llm.html_tree import PageTree
from marketlake.llm.main_text import add_main_text, learn_layouts

SENTENCE = "The old bridge over the river was closed for repairs in spring, and traders had to take the ferry."
ARTICLE = ["A bridge &amp; its town", SENTENCE, "Work  began\n early.   " + SENTENCE, SENTENCE + " It ended late."]
PAGE = (
    "<html><head><title>t</title><style>p {{}}</style></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>"
    "<article><h1>{}</h1><p>{}</p><script>var x = '<p>no</p>';</script><p>{}</p><p>{}</p></article>"
    "<section class='comments'><div class='comment'><p>First!</p></div></section><footer><p>All rights reserved</p></footer></body></html>"
)


def test_article_and_odd_pages(spark):
    html = PAGE.format(*ARTICLE)
    rows = [(1, "u1", html), (2, "u2", None), (3, "u3", ""), (4, "u4", html), (5, "u5", "<p"), (6, "u6", "<div>" * 3000)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in add_main_text(pages, learn_layouts(pages)).collect()}
    wanted = "\n\n".join(" ".join(block.replace("&amp;", "&").split()) for block in ARTICLE)
    assert got[1] == got[4] == wanted
    assert got[2] == got[3] == got[6] == "" and got[5] is not None


def test_end_tags_that_may_be_left_out(spark):
    html = PAGE.format(*ARTICLE)
    choice = "<body><form><select><optgroup label=l><option>Red<option>Blue</select><datalist><option>Green</datalist></form>"
    forms = [html, html.replace("</head>", ""), html.replace("</head><body>", ""), html.replace("<body>", choice)]
    pages = spark.createDataFrame(list(enumerate(forms)), "page_id long, html string")
    learned = learn_layouts(pages.withColumn("url", pages.page_id.cast("string")))
    wanted = "\n\n".join(" ".join(block.replace("&amp;", "&").split()) for block in ARTICLE)
    assert [r.text for r in add_main_text(pages, learned).orderBy("page_id").collect()] == [wanted] * 4
    shown = [[text for _, text, _ in PageTree(form).blocks] for form in forms]
    assert shown == [shown[0]] * 4


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert add_main_text(pages, learn_layouts(pages)).count() == 0
