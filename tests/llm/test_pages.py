"""Web archives and page text; all pages here are made up for the tests."""

from __future__ import annotations

import io
import itertools
import random
import re
from hashlib import sha256

import pytest

from seatline.llm import archive
from seatline.llm.html import extract_text, page_text

LONG = "<p>" + "long enough to be stored once " * 8
PAGES = [
    (1, "http://a.example/x y", "<p>short"), (2, None, "<p>short"), (7, "http://a.example/é", LONG), (5, "http://b.example", LONG),
    (9, "http://c.example\r\nX: y", LONG), (9, "http://c.example\r\nX: y", LONG), (None, "http://d.example", LONG), (10, "u", None), (11, "u", ""),
]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    got = archive.read_archives(archive.write_archives(pages)).collect()
    key = lambda r: (r[0] is not None, r[0] or 0)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        again = html == LONG and page_id != 5
        expected.append((page_id, len(data), sha256(data).hexdigest(), "revisit" if again else "response", 5 if again else None))
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got), key=key) == sorted(expected, key=key)
    payloads = {r["page_id"]: r["payload"] for r in got}
    assert bytes(payloads[5]) == LONG.encode() and payloads[7] is None
    assert archive.read_archives(archive.write_archives(pages.limit(0))).count() == 0


def test_reader_checks_lengths_and_digests():
    record = lambda text: archive.encode_record(1, "u", text, None, False, "2026-03-01T00:00:00Z")
    good = record(b"a" * 200_000) + record(b"b")
    assert [len(r.payload) for r in archive.read_records(io.BytesIO(good))] == [200_000, 1]
    with pytest.raises(ValueError, match="ends within"):
        list(archive.read_records(io.BytesIO(good[:-5])))
    import gzip

    plain = gzip.decompress(record(b"payload"))
    for wrong in (plain.replace(b"payload\r\n\r\n", b"Payload\r\n\r\n"), plain[:-1]):
        with pytest.raises(ValueError, match="digest|Content-Length"):
            list(archive.read_records(io.BytesIO(gzip.compress(wrong))))


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain  text\n here", "plain text here"), ("<p>one<p>two", "one\n\ntwo"), ("<div>a</div><div>b</div>c", "a\nb\nc"),
    ("a<br>b<br><br>c", "a\nb\n\nc"), ("1 < 2 &amp; 3 &lt; 4 <", "1 < 2 & 3 < 4 <"), ("<b>bo</b>ld <i>it</i>", "bold it"),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "- a\n- b\n  - c\n- d"), ("<ol start=9><li>a</li><li>b<p>more</ol>", "9. a\n10. b\n\n    more"),
    ("<script>var t='</p>'</script>x<style>.no{display:none} p{margin:0}</style><p class='a no'>gone</p><p hidden>gone<p style='display: none'>gone", "x"),
    ("<!-- a > b --><title>t</title><h1>H</h1><p>text", "H\n\ntext"), ("<p title='a > b'>x</p>", "x"), ("x<p title='never closed>y", "x"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td><td>22</table>", "name       n\nlong name  1\n           22"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"), ("<table><td>a<td>b<table><tr><td>in</table></table>z", "a  b\n\n   in\n\nz".replace("a  b\n\n", "a  b\n\n")),
    ("<head><title>t</title><h1>H</h1><p>text", "H\n\ntext"), ("<head>\n<meta name=a><title>t</title>\ntext <b>bold</b>", "text bold"),
    ("<head><noscript><p>no</p></noscript><template><p>no</p></template><style>i{display:none}</style><i>no</i>yes", "yes"), ("<head><title>t</title></head>x", "x"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"), ("x<pre><code>\nif a:\r\n    b  = 1\n\n    c\n</code></pre>y", "x\n\nif a:\n    b  = 1\n\n    c\n\ny"),
    ("<pre>  <b>let</b>  x\n\t<i>of  <u>y\n  z</u></i> end</pre>a  b", "  let  x\n\tof  y\n  z end\n\na b"), ("a<pre> \n </pre>b", "a\n\nb"),
    ("<ul><li><pre><code>a\n  b</code></pre></ul>", "- a\n    b"), ("<pre><table><tr><td>a\n  b<td>c</table></pre>", "a    c\n  b"), ("a&nbsp;&nbsp;b", "a  b"),
])
def test_page_text(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize(("style", "shown"), [
    ("@media print{nav{display:none}}", True), ("@media (max-width: 600px) { p{margin:0} nav{display:none} }", True), ("@media screen{nav{display:none}}", False),
    ("@media print{p{margin:0}} nav{display:none}", False), ("@media print, (min-width: 30em){nav{display:none}}", False), ("@media not print{nav{display:none}}", False),
    ("@media (400px <= width < 700px){nav{display:none}}", True), ("@media only screen and (not (width < 700px)){nav{display:none}}", False),
    ("@media (made-up: 1){nav{display:none}}", True), ("@media 3d, ²{nav{display:none}}", True), ("@media not (made-up: 1){nav{display:none}}", True), ("@supports (display: grid){@media print{nav{display:none}}}", True),
    ("nav{display:none} @media (min-width: 700px){nav{display:block}}", True), ("nav{display:none !important} nav{display:block}", False),
    ("/* @media print{ */ nav{display:none}", False), ("p::after{content:'}'} @media print{a::after{content:'}'} nav{display:none}}", True),
])
def test_style_rules_for_other_media_hide_nothing(style, shown):
    assert page_text(f"<style>{style}</style><nav>menu</nav><p>text") == ("menu\n\ntext" if shown else "text")
    assert page_text(f"<style media=print>{style}</style><nav>menu</nav>") == "menu"


@pytest.mark.parametrize(("style", "body", "text"), [
    (".tab{display:none} .active{display:block}", "<div class='tab active'>a</div><div class=tab>b</div>", "a"),
    (".tab{display:none} .tab.active{display:block}", "<div class='tab active'>a</div><div class=tab>b</div>", "a"),
    ("nav{display:none} #main nav{display:block}", "<nav>a</nav><div id=main><p><nav>b</nav></div>", "b"),
    ("nav{display:none}", "<nav style='display:block'>a</nav><nav style='color:red'>b</nav>", "a"),
    ("nav{display:none !important}", "<nav style='display:block'>a</nav><nav style='display:block !important'>b</nav>", "b"),
    (".a.b{display:none} .b{display:block}", "<p class='a b'>x<p class=b>y<p class=a>z", "y\n\nz"),
    ("ul>li{display:none} ol li{display:none}", "<ul><li>a</ul><div><li>b</div><ol><div><li>c</ol>", "- b"),
    ("nav[data-open]{display:none} nav:not(.x){display:none}", "<nav data-open>a</nav>", "a"),
    ("nav{display:none} nav:hover{display:block}", "<nav>a</nav>b", "b"), ("nav{display:none} nav[data-open]{display:block}", "<nav data-open>a</nav>", "a"),
    ("p{visibility:hidden} b{visibility:visible}", "<p>a <b>b</b> c", "b"), ("", "<p style='visibility:hidden'>a<i style='visibility:visible'>b</i>", "b"),
    ("", "<p>pick <select><option>a<option>b</select> now", "pick\na\nb\nnow"), (".open{display:block}", "<p hidden class=open>a<p hidden>b", "a"),
])
def test_the_strongest_rule_decides_what_shows(style, body, text):
    assert page_text(f"<style>{style}</style>{body}") == text


def test_rules_against_a_matcher_that_tries_them_all():
    pick = random.Random(8)
    names = ["div", "b", ".x", ".y", ".z", "#i", "#j"]

    def compound():
        own = pick.sample(names, pick.choice((1, 1, 2)))
        tags = [n for n in own if n[0] not in ".#"]
        return "".join(tags[:1] + [n for n in own if n[0] in ".#"])

    def fits(selector, path):
        *rest, last = selector
        wanted = set(re.findall(r"[.#]?\w+", last))
        if not path or not wanted <= path[-1]:
            return False
        if not rest:
            return True
        if rest[-1] == ">":
            return fits(rest[:-1], path[:-1])
        return any(fits(rest, path[:i]) for i in range(1, len(path)))

    for _ in range(300):
        rules = []
        for _ in range(pick.randint(1, 6)):
            selector = [compound()]
            for _ in range(pick.choice((0, 0, 1, 2))):
                selector += pick.choice(([">"], [])) + [compound()]
            rules.append((selector, pick.choice(("none", "block")), pick.random() < 0.15))

        def grow(path, shown, depth=0):
            tag, classes, name = pick.choice(("div", "b")), pick.sample("xyz", pick.randint(0, 2)), pick.choice(("i", "j", ""))
            path = [*path, {tag, f"#{name}", *(f".{c}" for c in classes)}]
            best = (False, (), -1), "block"
            for order, (selector, value, important) in enumerate(rules):
                if fits(selector, path):
                    text = "".join(s for s in selector if s != ">")
                    parts = re.findall(r"[.#]?\w+", " ".join(s for s in selector if s != ">"))
                    weight = text.count("#"), text.count("."), sum(p[0] not in ".#" for p in parts)
                    best = max(best, ((important, weight, order), value))
            shown = shown and best[1] == "block"
            word = f"w{next(count)}"
            if shown:
                seen.append(word)
            inner = "".join(grow(path, shown, depth + 1) for _ in range(pick.randint(0, 3) if depth < 3 else 0))
            return f"<{tag} class='{' '.join(classes)}' id='{name}'>{word} {inner}</{tag}>"

        count, seen = itertools.count(), []
        body = "".join(grow([{"html"}], True) for _ in range(3))
        sheet = " ".join(f"{' '.join(s)} {{display:{v}{' !important' * i}}}" for s, v, i in rules)
        assert page_text(f"<style>{sheet}</style>{body}").split() == seen, (sheet, body)


def test_deep_and_long_pages():
    assert page_text("<div>" * 50_000 + "deep") == "deep"
    assert page_text("<b>x" * 20_000).count("x") == 20_000
    assert page_text("<table><tr><td>" * 300 + "cell").strip() == "cell"


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    assert extract_text(pages).count() == len(PAGES)
