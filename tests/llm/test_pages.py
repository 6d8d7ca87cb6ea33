from __future__ import annotations

import random

from sensorlake.llm import pages
from sensorlake.llm.pages import ARTICLE, DROPPED, OPEN, blocks, main_text


def texts(spark, rows, **settings):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_blocks_know_their_part_of_the_page():
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var x="</p>";</script></head>
    <body class="has-menu"><header>Site</header><nav><ul><li>Home<li>About</ul></nav>
    <article><header><h1>A &amp; B</h1></header><p>One<br>two&nbsp; three <span class="ad">buy</span> four
    <p>a < b</p><aside>More</aside><div id="comments"><p>First!</p></div></article>
    <p>outside</p><form>Name</form><footer>&copy; me</footer>"""
    assert blocks(html) == [
        ("Site", DROPPED), ("Home", DROPPED), ("About", DROPPED), ("A & B", ARTICLE), ("One two three four", ARTICLE),
        ("buy", DROPPED), ("a < b", ARTICLE), ("More", DROPPED), ("First!", DROPPED), ("outside", OPEN), ("Name", DROPPED), ("© me", DROPPED),
    ]


def test_article_is_kept_even_if_other_pages_quote_it(spark):
    quote = "<p>one two three four five six seven eight nine</p>"
    rows = [(i, "http://h.example/x", f"<nav>menu</nav><article>{quote}<p>own {i}</p></article>") for i in range(4)]
    assert texts(spark, rows) == {i: f"one two three four five six seven eight nine\nown {i}" for i in range(4)}


def test_pages_without_a_marked_article_lose_what_the_host_repeats(spark):
    notice = "<div>we keep your data safe and</div><div>never sell it</div><div>ok</div>"
    rows = [(i, f"https://www.h.example/{i}", f"{notice}<div>unique words of page number {i} stay on the page</div>") for i in range(30)]
    # Elsewhere the same text is not repeated, and copies of a page count as one.
    rows += [(100, "http://other.example", rows[0][2]), (101, "http://other.example", rows[0][2]), (102, None, rows[0][2])]
    found = texts(spark, rows)
    for i in range(30):
        assert found[i] == f"unique words of page number {i} stay on the page"
    assert all(found[i].startswith("we keep your data safe and\nnever sell it\nok\n") for i in (100, 101, 102))


def test_repeated_text_equals_comparing_all_pages(spark):
    rng = random.Random(5)
    words = ["a", "b c", "d e f", "g h i j k", "l m n o p q r s t"]
    content = [[rng.choice(words) for _ in range(rng.randint(0, 9))] for _ in range(60)]
    rows = [(i, f"http://{'ab'[i % 3 == 0]}.example/", "".join(f"<p>{t}</p>" for t in page)) for i, page in enumerate(content)]
    found = texts(spark, rows)

    def shares(i, j):
        a, b, covered = content[i], content[j], set()
        if i == j or a == b or (i % 3 == 0) != (j % 3 == 0):
            return covered
        for x in range(len(a)):
            for y in range(len(b)):
                n = 0
                while x + n < len(a) and y + n < len(b) and a[x + n] == b[y + n]:
                    n += 1
                if sum(len(t.split()) for t in a[x : x + n]) >= pages.LONG:
                    covered |= set(range(x, x + n))
        return covered

    for i, page in enumerate(content):
        covered = set().union(*(shares(i, j) for j in range(len(content))))
        assert found[i] == "\n".join(t for n, t in enumerate(page) if n not in covered), i


def test_odd_pages(spark):
    rows = [(None, None, None), (1, "", ""), (1, "http://h.example", "<article>x"), (2, "no address", "<<p <a b='>'>t"), (3, "http://h.example", "<p>" * 3000 + "deep")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as N_chars", "2 as id", "3 as blocks", "'t' as text")
    found = main_text(df)
    assert found.columns == ["page_id", "url", "id", "blocks", "text", "n_chars"]
    result = sorted((str(r.page_id), r.text, r.n_chars) for r in found.collect())
    assert ("None", "", 0) in result and ("1", "", 0) in result and ("1", "x", 1) in result and ("3", "deep", 4) in result
    assert len(result) == 5
    assert main_text(df.limit(0)).count() == 0
