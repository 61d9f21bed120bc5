"""Web page jobs: extracted text, and archives that are written and read back."""

from __future__ import annotations

import hashlib

from shelfline.llm import page_text, warc


def test_main_text_leaves_boilerplate_out(spark):
    shared = "<div>Read our other stories</div>"  # on every page of the host, and not marked in any way
    pages = [(k, "http://a.example/x", f"<body><nav>menu</nav>{shared}<p>Story&nbsp;{k} <b>bold</b><br>end<p>More &amp; more {k}<footer>f</footer>") for k in range(10)]
    pages += [
        (20, None, "<div class='cookie-notice'>x</div><article><header><h1>T</h1></header>a<ul><li>b<li>c</ul><div id=comments>no</div></article>after"),
        (21, "http://b.example/x", None),
        (22, "not a url", "<script>'</p>'</script><!-- <p>no</p> --><form>z</form>"),
        (23, "http://b.example/y", "plain < text"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    assert all(texts[k] == f"Story {k} bold end\nMore & more {k}" for k in range(10))
    assert (texts[20], texts[21], texts[22], texts[23]) == ("T\na\nb\nc", "", "", "plain < text")
    assert page_text.extract_text(table.where("false")).isEmpty()


def test_archives_give_back_every_payload(spark):
    long, quoting = "x" * 120, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(1, "u", long), (2, "http://a b/", long), (3, None, None), (4, "u", quoting), (5, "u", quoting), (6, "u", "é" * 60), (0, "é", "é" * 60)]
    first = {long: 1, "é" * 60: 0}
    expected = set()
    for key, _, html in pages:
        payload, original = (html or "").encode(), first.get(html, key)
        revisit = original != key
        expected.add((key, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", original if revisit else None))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {tuple(r) for r in warc.archive_round_trip(table).collect()} == expected


def test_pages_without_an_id_or_with_a_shared_one_are_archived(spark):
    long, other = "x" * 120, "y" * 120
    pages = [(None, long), (None, other), (None, "short"), (None, "short"), (7, long), (7, other), (7, None), (3, other)]
    table = spark.createDataFrame([(k, "u", h) for k, h in pages], "page_id long, url string, html string")
    rows = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_round_trip(table).collect()]
    expected = [(None, 120, "revisit", 7), (None, 120, "revisit", 3), (None, 5, "response", None), (7, 120, "response", None)]
    expected += [(7, 120, "revisit", 3), (7, 0, "response", None), (3, 120, "response", None)]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_captures_are_joined_by_links_alone(spark):
    rows = [("request", "q", None), ("response", "r", "q"), ("metadata", "m", "r"), ("response", "alone", None), ("metadata", None, "r")]
    records = spark.createDataFrame(rows, "type string, record_id string, concurrent_to string")
    found = {tuple(part and part.record_id for part in r) for r in warc.assemble_captures(records).collect()}
    assert found == {("q", "r", "m"), (None, "alone", None)}


def test_main_text_is_the_same_when_hosts_are_shuffled(spark):
    from shelfline.llm.page_text import extract_text
    from shelfline.operators import joins

    # made-up pages: every page of the first host repeats a line
    rows = [(k, f"http://{'big' if k < 40 else f'h{k}'}.example/{k}", f"<p>Same line everywhere</p><p>Own text {k}</p>") for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    plain = {r.page_id: r.text for r in extract_text(pages).collect()}
    spark.conf.set(joins.BROADCAST_LIMIT_CONF, "0")
    try:
        shuffled = {r.page_id: r.text for r in extract_text(pages).collect()}
    finally:
        spark.conf.unset(joins.BROADCAST_LIMIT_CONF)
    assert plain == shuffled
    assert plain[3] == "Own text 3" and plain[50] == "Same line everywhere\nOwn text 50"


def test_wrappers_with_boilerplate_names_keep_the_main_text():
    def texts(html):
        return [text for _, text in page_text.page_blocks(html)]

    story = "<p>The whole story of the day</p><p>and how it went on</p>"
    expected = ["The whole story of the day", "and how it went on"]
    assert texts(f"<form id=aspnetForm><div>{story}</div><div class=sidebar>links</div></form>") == expected
    assert texts(f"<div class='layout has-sidebar'>{story}<div class=sidebar><p>links</p></div></div>") == expected
    widget = "<div class='elementor-widget-text-editor'><p>{}</p></div>"
    assert texts("".join(widget.format(t) for t in expected) + "<div class='widget newsletter'><p>join</p></div>") == expected
    other = "<div>" + "Unmarked text around it. " * 9 + "</div>"
    assert texts(f"<div class='layout no-sidebar'><article>{story}</article></div>{other}") == expected
    # Short articles in a list of related ones are not the page's own.
    assert texts(f"{story}<div class=related><article>One</article><article>Two</article></div>") == expected
    assert texts("<form>Name <input></form><div class=cookie-notice>We use cookies</div>") == []


def test_the_same_share_of_pages_counts_on_hosts_of_any_size(spark):
    # made-up pages: a line on four fifths of each host's pages, another on all
    rows = [
        (f"http://h{size}.example/{k}", ("<p>On most pages</p>" if k % 5 else "") + f"<p>On all pages</p><p>Own text {k}</p>")
        for size in (10, 2000)
        for k in range(size)
    ]
    texts = page_text.extract_text(spark.createDataFrame(rows, "url string, html string"))
    assert texts.where("text like '%On most pages%'").count() == 8 + 1600
    assert texts.where("text like '%On all pages%'").isEmpty()


def test_lines_that_all_articles_of_a_host_repeat_are_cut(spark):
    # made-up pages: a notice in each article of one host, and copies of a single article on another
    rows = [(f"http://a.example/{k}", f"<article><p>Story {k}</p><p>Join our newsletter</p></article>") for k in range(10)]
    rows += [(f"http://b.example/{k}", "<article><p>The only story</p></article>") for k in range(10)]
    texts = page_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.text for r in texts} == {*(f"Story {k}" for k in range(10)), "The only story"}
