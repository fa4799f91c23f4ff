"""Page texts, archives, chat formats and nearest vectors on small rows."""

from __future__ import annotations

import gzip
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenaflow.llm import chat_format, jobs, neighbours, warc
from arenaflow.llm.main_text import extract_text, main_text
from arenaflow.session import new_output_dir


@pytest.mark.parametrize("html, text", [
    ("", ""), ("just text, no tags", "just text, no tags"),
    ("<header>Site</header><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One &amp; two,<br>three<p><b>Four</article><footer>f</footer>",
     "Title\nOne & two, three\nFour"),
    ("<div class='sidebar'><p>Long, long, long, other text</p></div><div class=story><p>Short, text.</p><ul><li>a<li>b</ul></div>", "Short, text.\na\nb"),
    ("<main><p>Body, text</p><div id=comments><p>A comment, by a reader, long</p></div><form>Mail <input></form></main>", "Body, text"),
    ("<script>var t='</p>';</script><!-- no --><p>a \n b&nbsp;c</p></div></p>", "a b c"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("page", [
    "<div class='wrap has-sidebar'><article><p>{0}</article><div class=sidebar><p>Beside</div></div>",
    "<form id=page><header>Site</header><div><p>{0}</div><div class=comments><p>By a reader: {0}{0}</div></form>",
    "<div class=page-widget><p>{0}</div><p>(c) us</p>",
    "<main><div class=has-banner><article><p>{0}</article></div><div id=comments><article><p>By a reader: {0}{0}</article></div></main>",
])
def test_names_on_wrappers_do_not_hide_the_article(page):
    story = "A sentence of the story, with commas, that goes on. " * 8
    text = main_text(page.format(story))
    assert text.startswith(story.strip()) and "Beside" not in text and "reader" not in text


def test_an_article_in_many_named_parts_is_whole():
    parts = [f"Part {i} of the story, which goes on, and on, for a while, until it ends." for i in range(6)]
    text = main_text("".join(f"<div class='page-widget'><p>{part}</p></div>" for part in parts))
    assert text == "\n".join(parts)


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ("<div>", "</div>")])
def test_short_parts_beside_a_long_section_are_kept(start, end):
    long = "A sentence of the story, with commas, that goes on. " * 8
    page = (f"{start}<div><h1>Title</h1></div>Opening words<section>{f'<p>{long}' * 9}</section><section><p>Short, last part.</section>"
            f"<ul><li>a<li>b</ul><table><tr><td>1</table><figure><figcaption>Figure</figcaption></figure>{end}")
    lines = main_text(page).split("\n")
    assert lines == ["Title", "Opening words", *[long.strip()] * 9, "Short, last part.", "a", "b", "1", "Figure"]


def test_link_lists_beside_the_article_are_not_text():
    assert main_text("<main><h1>Title</h1><article><p>One, two, three</article><ul><li><a href=/>More</a></ul></main>") == "Title\nOne, two, three"


def test_sentences_with_links_several_articles_and_long_notices():
    story = "<p>" + "The council met on Monday, and it agreed on the plan. " * 8 + "</p>"
    linked = "<p>Read <a href='/r'>the full report of the commission</a>.</p><p><a href='/a'>Home</a> | <a href='/b'>News</a></p>"
    assert main_text(f"<div>{story}</div>{linked}").split("\n")[1:] == ["Read the full report of the commission."]
    both = main_text(f"<article><p>First, a story.</p></article><article>{story}</article>")
    assert both.startswith("First, a story.\nThe council met")
    notice = "<div class='cookie-notice'><p>" + "We use cookies, as others do, to count our visitors. " * 20 + "</p></div>"
    assert main_text(f"{notice}<div><p>A short story, but a true one.</p></div>") == "A short story, but a true one."


@pytest.mark.parametrize("tag", ["blockquote", "div", "li", "header", "b"])
def test_deep_nesting_takes_linear_time(tag):
    start = time.process_time()
    main_text(f"<{tag}>quoted, " * 20_000 + "</section>" * 20_000)
    assert time.process_time() - start < 5


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, "<p>a", "y"), (2, "<div>" * 2000 + "deep", None)], "page_id long, html string, text string")
    assert sorted(row.text for row in extract_text(pages).collect()) == ["", "a", "deep"]
    assert extract_text(pages.limit(0)).count() == 0


def test_archive_round_trip_with_revisits_and_pushed_filters(spark):
    long = "<p>" + "é word " * 300
    pages = spark.createDataFrame([(1, "http://a/1", long), (2, "http://a/2\r\nx: y", long), (3, None, long), (4, "u", "short"), (5, "u", "short"),
                                   (6, "u", None), (None, "u", long)], "page_id long, url string, html string")
    path = new_output_dir(spark, "archive")
    warc.write_archive(warc.page_records(pages), path)
    rows = warc.read_archive(spark, path).collect()
    kinds = sorted((row.record_id, row.record_type, row.refers_to) for row in rows)
    assert kinds == [("page:", "response", None), ("page:1", "revisit", "page:3"), ("page:2", "revisit", "page:3"),
                     *((f"page:{i}", "response", None) for i in (3, 4, 5, 6))]
    assert {row.record_id: row.payload for row in rows}["page:3"] == long.encode()
    assert all(row.payload_bytes == len(long.encode()) for row in rows if row.record_type == "revisit")
    revisits = warc.read_archive(spark, path, payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 2 and "payload" not in revisits.columns


def test_archived_pages_are_measured_by_what_is_stored(spark):
    pages = spark.createDataFrame([(1, "u", "x" * 2000), (2, "u", "x" * 2000), (3, "u", "whole")], "page_id long, url string, html string")
    path = new_output_dir(spark, "archive")
    # Payloads cut on purpose, under the headers of the whole ones.
    warc.write_archive(warc.page_records(pages).withColumn("payload", F.substring("payload", 1, 4)), path)
    rows = {row.page_id: row for row in jobs.archived_pages(spark, path).collect()}
    assert [rows[i].record_type for i in (1, 2, 3)] == ["revisit", "response", "response"]
    assert [rows[i].payload_digest for i in (1, 2, 3)] == [hashlib.sha1(text).hexdigest() for text in (b"x" * 2000, b"xxxx", b"whol")]
    assert rows[2].payload_bytes == rows[3].payload_bytes == 4


def test_later_writes_add_to_an_archive(spark):
    path = new_output_dir(spark, "archive")
    for page_id in (1, 2):
        warc.write_archive(warc.page_records(spark.createDataFrame([(page_id, "u", f"page {page_id}")], "page_id long, url string, html string")), path)
    assert sorted(bytes(row.payload) for row in warc.read_archive(spark, path).collect()) == [b"page 1", b"page 2"]


def test_archives_of_other_writers(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/http\r\n"
              b"Content-Length: %d\r\n\r\n" % len(body)) + body + b"\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(record))
    (tmp_path / "b.warc").write_bytes(record * 3)
    assert [bytes(row.payload) for row in warc.read_archive(spark, str(tmp_path)).collect()] == [b"hello"] * 5


def test_layouts_can_be_mixed_in_one_table(spark):
    # Made-up chats.
    records = spark.createDataFrame([
        (1, [("user", "hi"), ("assistant", "<turn x></turn>\\")], None, None, None, None), (2, None, [("human", "q"), ("gpt", None)], None, None, None),
        (3, None, None, "do", "this", "done"), (4, None, None, "do", None, "done"), (5, None, None, "do", None, None),
        (6, None, None, "do", "", "done")],
        "id long, messages array<struct<role: string, content: string>>, conversations array<struct<`from`: string, value: string>>, "
        "instruction string, input string, output string")
    read = chat_format.format_turns(chat_format.canonical_turns(records)).withColumn("back", chat_format.read_turns("formatted"))
    rows = {row.id: row for row in read.withColumn("loss", chat_format.loss_text("segments")).collect()}
    assert all(row.back == row.turns for row in rows.values())
    assert [rows[i].layout for i in range(1, 6)] == ["messages", "speakers", "instruction with input", "instruction", None]
    assert [turn.text for turn in rows[6].turns] == ["do", "done"]  # an empty input adds nothing
    assert rows[1].loss == "<turn x></turn>\\" and [tuple(turn) for turn in rows[2].turns] == [("user", "q"), ("assistant", "")]
    assert [turn.text for turn in rows[3].turns] == ["do\n\nthis", "done"] and rows[5].turns == [] and rows[5].formatted == ""


def test_turn_rows_are_gathered_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, None, None, None), (2, 1, "user> \n", "<\\turn <\\\\/turn")],
                                 "conv_id long, turn long, role string, text string")
    read = chat_format.format_turns(chat_format.gather_turns(rows)).select("conv_id", chat_format.read_turns("formatted").alias("turns"))
    got = {row.conv_id: [tuple(turn) for turn in row.turns] for row in read.collect()}
    assert got == {1: [("", ""), ("user", "a"), ("assistant", "b")], 2: [("user> \n", "<\\turn <\\\\/turn")]}


def test_nearest_vectors_reach_the_promised_recall(spark, monkeypatch):
    for name, value in (("CELL_ROWS", 100), ("LEAF_ROWS", 16), ("QUERY_ROWS", 40)):
        monkeypatch.setattr(neighbours, name, value)
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[200:700] = vectors[0]  # one very common vector
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    assert set(found.query_id) == set(range(0, 1500, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores.round(9)))[:10]
        hits += len(set(best) & set(own.vec_id))
        assert sorted(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, scores[own.vec_id])
    assert hits >= 0.9 * 10 * 75


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in got] == [(2, 1.0), (1, 0.0)]
    assert neighbours.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
