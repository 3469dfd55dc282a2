"""Web archives and page texts. All pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time
from collections import Counter

from ledgerline.llm import page_text, warc
from ledgerline.session import new_workspace

LONG = "<p>" + "a page " * 40 + "é</p>"
PAGES = [(3, "http://h/3", LONG), (1, "http://h/1", LONG), (2, "u r\nl", "short"), (4, None, "short"), (5, "x", None), (1, "again", LONG), (-7, "x", "y")]


def test_archives_round_trip(spark):
    path = f"{new_workspace(spark, 'test-warc')}/archives"
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    expected = Counter()
    for page, _, html in PAGES:
        data = (html or "").encode()
        revisit = html == LONG and page != 1
        expected[page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None] += 1
    found = warc.read_archives(spark, path).where("problem IS NULL")
    rows = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert Counter(map(tuple, rows)) == expected


def test_damaged_records_are_skipped_and_reported():
    records = [warc.record(i, "u", hashlib.sha256(b"x" * i).hexdigest(), i, None, b"x" * i) for i in (1, 2, 3, 4)]
    for pack in (gzip.compress, bytes):
        packed = [pack(r) for r in records]
        broken = bytearray(packed[1])
        broken[len(broken) // 2] ^= 0xFF
        data = packed[0] + bytes(broken) + packed[2] + packed[3][:-20]
        found = list(warc.salvaged(data))
        good = [headers["WARC-Record-ID"] for _, _, problem, headers, _ in found if problem is None]
        assert good[0] == "<urn:page:1>" and "<urn:page:3>" in good and "<urn:page:4>" not in good
        assert found[0][0] == 0 and found[-1][1] == len(data)
        assert all(a[1] == b[0] for a, b in zip(found, found[1:], strict=False))
    assert list(warc.salvaged(b"")) == []


def test_archives_of_other_writers_are_read_whole():
    """The records are made up; their digests are of the usual kind."""
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    def other(name, block, *headers):
        lines = ["WARC/1.0", "WARC-Type: response", f"WARC-Record-ID: {name}", *headers, f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\n\r\nbody"
    records = [
        other("a", b"one", f"WARC-Payload-Digest: {digest(b'one')}"),
        other("b", b"two", f"WARC-Payload-Digest: {digest(b'2')}"),
        other("c", http, "Content-Type: application/http", f"WARC-Payload-Digest: {digest(b'body')}", f"WARC-Block-Digest: {digest(http)}"),
        other("d", b"four", "WARC-Payload-Digest: blake3:unknown"),
    ]
    for data in (b"".join(records), gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        found = [(problem, headers.get("WARC-Record-ID")) for _, _, problem, headers, _ in warc.salvaged(data)]
        assert found == [(None, "a"), ("wrong digest", None), (None, "c"), (None, "d")]


def test_only_the_article_is_left():
    html = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a>Menu</a></nav><header>Top</header>
    <div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One <b>two<br>three<p>Four<div class="comments"><p>Mine</p></div>
    </article><aside>Side</aside><form>Form</form><footer>&copy; Foot</footer>"""
    assert page_text.page_blocks(html) == ([("A & B", True), ("One two three", True), ("Four", True)], [])
    assert page_text.page_blocks("") == ([], [])


def test_parts_of_an_article_stay_unless_their_whole_name_says_otherwise():
    parts = {"related-work": 1, "share-price": 1, "related-articles": 0, "comments": 0, "wide ad": 0, "share-buttons": 0, "navy": 1}
    html = "".join(f"<div class='{name}'><h2 id=menu>{name}</h2></div>" for name in parts)
    for tag in ("article", "main"):
        blocks, _ = page_text.page_blocks(f"<body><{tag}>{html}</{tag}></body>")
        assert [text for text, _ in blocks] == [name for name, stays in parts.items() if stays]


def test_broken_and_deep_pages_take_linear_time():
    start = time.monotonic()
    for part in ("a <b ", "<p x='", '<p x="y', "<script ", "<!x ", "<!--", "<div>x", "</div>", "<div><p>x</div>", "= ", "<p class=", "<title>"):
        blocks, subtrees = page_text.page_blocks(part * (1_000_000 // len(part)))
        page_text.text_without(blocks, [(first, last) for _, first, last in subtrees])
    assert time.monotonic() - start < 60


def test_subtrees_that_recur_on_a_host_are_deleted(spark):
    html = "<body><div>Site <i>name</i></div><div><p>Text %d is here</p></div></body>"
    pages = [(i, f"http://h.com/{i}", html % i) for i in range(20)] + [(50, "http://other.com/", html % 50), (51, None, None)]
    found = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: f"Text {i} is here" for i in range(20)} | {50: "Site name\nText 50 is here", 51: ""}


def test_text_outside_an_article_stays_unless_it_recurs(spark):
    html = "<body>Site name<div>Follow us<article><p>Card %d</p></article><p>Main text %d</p></div></body>"
    pages = [(i, f"http://h.com/{i}", html % (i, i)) for i in range(20)]
    found = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Card {i}\nMain text {i}" for i in range(20)}


def test_templates_in_the_main_part_are_counted(spark):
    html = "<body><main><div><p>Our best</p><p>Follow us</p></div><header><h1>Title %d</h1></header><p>Text %d</p></main></body>"
    pages = [(i, f"http://h.com/{i}", html % (i, i)) for i in range(20)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_texts(table).collect()} == {i: f"Title {i}\nText {i}" for i in range(20)}
    assert page_text.main_texts(table.limit(0)).count() == 0
