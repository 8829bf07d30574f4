"""Main texts of made-up pages."""

import html as references
import os
import re

import pytest

from linkrank.llm.page_text import extract, host_wrappers, main_text, read_page, wrapper_of
from linkrank.llm.page_wrappers import Part, align, main_region, pack, unpack

PROSE = "This sentence is long enough to count as prose, as it has more than twelve words."


def wrapper(*pages):
    parts = wrapper_of(read_page(pages[0])).parts
    for page in pages[1:]:
        parts = align(parts, wrapper_of(read_page(page)).parts)
    return Part("html", "", parts)


def test_wrappers_have_optional_and_repeated_parts():
    one = f"<div id=top>Site</div><div class=story><h1>A</h1><p>{PROSE}</p></div>"
    two = f"<div class=story><h1>B</h1><p>{PROSE}</p><p>short</p></div><ul><li>x<li>y</ul>"
    assert str(wrapper(one)) == "html(div.top(#) div.story(h1(¶) p(¶)))"
    assert str(wrapper(one, two)) == "html(div.top(#)? div.story(h1(¶) p(¶)+) ul(li(#)+)?)"
    assert str(wrapper(one, two, one)) == str(wrapper(two, one, one)) == str(wrapper(one, two))
    assert unpack(pack(wrapper(one, two))) == wrapper(one, two)
    assert main_region(wrapper(one, two)) == "html/div.story"


@pytest.mark.parametrize(
    "page,text",
    [
        ("", ""),
        ("plain &amp; simple\n text", "plain & simple text"),
        ("<article><header><h1>Title</h1></header><p>One<br>two<p>th<b>re</b>e &lt;b&gt;</article>", "Title One two three <b>"),
        (f"<div class='cookie-notice'>{PROSE}</div><article><p>Short.</p></article><footer>{PROSE}</footer>", "Short."),
        ("<main><h1>T</h1><form><p>Name</form><p>a<script>if (a<b) '</p>'</script>b</main><aside>c</aside>", "T ab"),
        ("<article>Text<section id=comments><article>Nice!</article></section></article>", "Text"),
        (f"<div class='page with-sidebar'><nav>Home</nav><div class=text><p>{PROSE}<p>End.</div></div>", f"{PROSE} End."),
        ("<article><!-- <p>no</p> --><table><tr><td>1<td>2<tr><td>3</table><ul><li>a<li>b</ul></article>", "1 2 3 a b"),
        ("<article>cut off <p>in the mid<a href='", "cut off in the mid"),
        ("a < b and <div>" * 400 + "end", "a < b and " * 400 + "end"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_region_comes_from_the_pages_of_a_host(spark):
    page = lambda text: f"<div class=teaser>See also</div><div class=body><h2>{text}</h2><p>{text}</p></div>"
    rows = [(i, f"http://A.example/{i}", page(PROSE if i % 9 == 0 else f"n{i}" + " <i>x</i>" * (i % 5)), "own") for i in range(90)]
    rows += [(100, None, None, ""), (101, None, "", ""), (102, "no url", "<p>alone", ""), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, Text string").repartition(4)
    got = sorted((r.page_id, r.text) for r in extract(pages).collect())
    text = lambda i: PROSE if i % 9 == 0 else f"n{i}" + " x" * (i % 5)
    assert got == sorted([(i, f"{text(i)} {text(i)}") for i in range(90)] + [(0, f"{PROSE} {PROSE}"), (100, ""), (101, ""), (102, "alone")])
    assert extract(pages.limit(0)).count() == 0


def test_wrappers_of_a_host_are_combined_in_groups(spark):
    rows = [("a", "<p>" + "".join(f"<{t}>x</{t}>" for t in "abcdefg" if i >> ord(t) - 97 & 1) + f"<div class=k{'x' * (i % 70)}>y</div>") for i in range(128)]
    found = host_wrappers(spark.createDataFrame(rows, "host string, html string"), group=4).collect()
    assert len(found) == 1


def test_pages_of_the_tables(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "odd", "pages.parquet"))
    want = {}
    for r in pages.collect():
        article = re.search("<article>(.*?)</article>", r.html or "", re.S)
        blocks = re.split("<(?!/?b>)[^>]*>", article[1]) if article else []
        lines = (" ".join(references.unescape(re.sub("</?b>", "", b)).split()) for b in blocks)
        want.setdefault(r.page_id, []).append(" ".join(x for x in lines if x))
    got = {}
    for r in extract(pages).collect():
        got.setdefault(r.page_id, []).append(r.text)
    assert got == want
