"""Main text of pages made up for the test."""

import pytest

from waterledger.llm.main_text import learn, main_text, marked_pages, page_texts

SCHEMA = "page_id long, url string, html string, text string, n_chars string"
WEIGHTS = learn(marked_pages())


@pytest.mark.parametrize("html,expected", [
    ("<p>One&nbsp;&amp; <b>tw</b>o<br>three\n four<p>five &lt;b&gt; &#x41;", "One & two three four five <b> A"),
    ("<article><h1>T</h1><p><b>not closed<br><p>next</p></article><footer>foot note here</footer>", "T not closed next"),
    ("<script>var t='</p><p>no'</script><style>p{}</style><p>a < b and c > d</p><!-- <p>no</p> --><p>end", "a < b and c > d end"),
    ("<p>before <span class='ad'>buy <span>me</span> now</span> after all this", "before after all this"),
    ("<form id=page><div class=menu><a>Home</a></div><article><p>A whole page in a form.</p></article></form>", "A whole page in a form."),
    ("<header><h1>Site</h1></header><article><header><h1><a href=x>Linked title</a></h1></header><p>text it is</p></article>",
     "Linked title text it is"),
    ('<p title="a > b">quoted</p><p title="open>quote', "quoted quote"),
    ("<nav><ul><li><a>x</a></li></ul></nav>", ""), ("", ""), ("plain text only", "plain text only"), ("<script>never closed", ""),
    ("<article><p>" + "long " * 50_000 + "</p></article>", ("long " * 50_000).strip()),
    ("<article>" + "<div><b>" * 20_000 + "deep</article>", "deep"),
])
def test_main_text(html, expected):
    assert main_text(html, WEIGHTS) == expected


def with_furniture(paragraphs, furniture):
    """A page with long texts, and each piece of furniture before, within and after them."""
    return f"<body>{furniture}<div class='story'><h1>{paragraphs[0]}</h1><p>{paragraphs[1]}</p>{furniture}<p>{paragraphs[2]}</p></div>{furniture}</body>"


@pytest.mark.parametrize("furniture", [
    "<nav><a>Go</a> <a>there</a></nav>", "<aside><p>Side words here.</p></aside>", "<form><p>Fill me in.</p></form>",
    "<div class='cookie-notice'><p>Cookies are served.</p></div>", "<section id='userComments'><h2>Talk</h2><p>I say no.</p></section>",
    "<div role='navigation'><p>Go on</p></div>", "<div class='ad'>Buy <b>it</b>.</div>", "<div hidden><p>Not seen</p></div>",
    "<div style='display: none'>Not seen</div>", "<ul class='share-buttons'><li>Send it</li></ul>", "<script>x</script><!-- y -->",
])
def test_furniture_goes_wherever_it_stands(furniture):
    texts = ["A title of some words", "First words of a paragraph. " * 9, "Last words of a paragraph. " * 9]
    assert main_text(with_furniture(texts, furniture), WEIGHTS) == " ".join(text.strip() for text in texts)


def test_weights_come_from_the_labelled_pages():
    page = "<div class='gazette'><p>Daily words.</p></div><div class='stuff'><p>Other words.</p></div>"
    assert main_text(page, WEIGHTS) == "Daily words. Other words."
    assert main_text(page, learn([*marked_pages(), (page, "Daily words.")])) == "Daily words."
    for html, main in marked_pages():
        if "no names at all" not in html:
            assert main_text(html, WEIGHTS) == " ".join(main.split("\n"))


def test_rows(spark):
    rows = [(1, "u", "<p>é😀 x</p>", None, "a"), (1, "u", "<p>é😀 x</p>", None, "a"), (2, None, None, "b", None), (None, "v", "", None, None)]
    found = page_texts(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", "é😀 x", 4)] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert page_texts(spark.createDataFrame([], SCHEMA)).collect() == []
