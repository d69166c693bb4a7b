"""Languages, fingerprints, archives and main text of made-up documents and pages."""

from __future__ import annotations

import time
import io
import random
from hashlib import sha1

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from reelrank.llm import archives, fingerprints, languages, main_text, page_nodes
from reelrank.session import fresh_dir

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["tion", "eau", "oui", "é"]}


@pytest.fixture(scope="module")
def spoken(spark):
    """Texts in three made-up languages, and some in none."""
    draw = random.Random(4)
    rows = []
    for k in range(600):
        lang = draw.choice([*SYLLABLES])
        words = ["".join(draw.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(draw.randrange(3, 60))]
        rows.append((k, " ".join(words), lang if k % 3 else None, lang))
    return spark.createDataFrame([*rows, (900, None, "aa", ""), (901, "12 ... 3", "aa", ""), (902, "", None, "")], "doc_id bigint, text string, lang string, truth string").cache()


def test_languages_are_told_apart_without_their_labels(spoken):
    codes = languages.fit(spoken)
    found = spoken.select("truth", "lang", languages.identified(F.col("text"), codes).alias("found")).select("truth", "lang", "found.*").toPandas()
    unseen = found[(found.truth != "") & found.lang.isna()]
    assert (unseen.truth == unseen.lang_pred).mean() > 0.98
    assert (found[found.truth == ""].lang_pred == languages.UNKNOWN).all() and found.score.between(0, 1).all()


def test_a_much_copied_text_takes_one_place_in_the_sample(spark):
    # Made-up labels: `aa` has one text 300000 times and 500 others.
    labelled = spark.range(300_500).selectExpr("if(id < 500, concat('text ', id), 'copied') as text", "'aa' as lang")
    names, sample = languages.sampled(labelled)
    texts = [row.text for row in sample.collect()]
    assert names == ["aa"] and len(texts) == len({*texts}) == languages.LANGUAGE_ROWS


def test_texts_without_letters_leave_the_corpus(spoken):
    kept = languages.in_known_languages(spoken)
    assert kept.columns == spoken.columns and kept.where("doc_id >= 900").count() == 0 and kept.count() >= 595
    unlabelled = spoken.withColumn("lang", F.lit(None).cast("string"))
    assert languages.in_known_languages(unlabelled).count() == 600
    assert languages.in_known_languages(spoken.limit(0)).count() == 0


def test_codewords_differ_in_many_bits():
    for n in (1, 2, 4, 30):
        words = languages.codewords(n)
        assert len(words) == n and all((words[i] != words[j]).sum() >= 4 for i in range(n) for j in range(i))


def test_likeness_falls_with_the_share_that_is_edited(spark):
    draw = random.Random(8)
    text = " ".join("".join(draw.choice("abcdefghijklmno") for _ in range(6)) for _ in range(500))
    other = " ".join("".join(draw.choice("abcdefghijklmno") for _ in range(6)) for _ in range(500))
    rows = [(k, text, text[: len(text) * k // 4] + other[len(text) * k // 4 :]) for k in range(5)] + [(9, "", None), (10, "ab", "ab")]
    pairs = spark.createDataFrame(rows, "k int, a string, b string").select("k", fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    found = {row.k: row.likeness for row in pairs.select("k", fingerprints.likeness("a", "b").alias("likeness")).collect()}
    assert found[0] < found[1] < found[2] < found[3] < found[4] == found[9] == found[10] == 1
    assert {len(row.a) for row in pairs.collect()} == {132}


@pytest.fixture(scope="module")
def web(spark):
    big = "<p>made up</p>" * 100
    rows = [(1, "http://a/ b\n", big), (2, None, big), (5, "http://c", big), (3, "http://d", None), (4, "http://e", "é"), (6, "http://f", "é"), (None, "x", big)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archives_give_back_every_page(spark, web):
    written = archives.write_archives(web.coalesce(2), fresh_dir(spark, "test-warc"))
    found = {row.page_id: row for row in archives.read_archives(written).collect()}
    pages = {row.page_id: (row.html or "").encode() for row in web.collect() if row.page_id}
    assert found.keys() == pages.keys()
    for page_id, payload in pages.items():
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if page_id in (1, 2) else ("response", None))
        assert row.payload == (None if page_id in (1, 2) else payload)
    assert archives.read_archives(archives.write_archives(web.limit(0), fresh_dir(spark, "test-warc"))).count() == 0


def test_pages_that_fill_several_archives_are_all_written(spark):
    pages = spark.range(1000).selectExpr("id as page_id", "'http://x' as url", "repeat(concat('page ', id), 20) as html").coalesce(1)
    written = archives.write_archives(pages, fresh_dir(spark, "test-warc"), most_bytes=50_000)
    assert written.count() > 5 and written.agg(F.sum("records")).first()[0] == 1000
    assert {row.page_id for row in archives.read_archives(written).collect()} == {*range(1000)}


def test_damaged_archives_are_refused():
    records = [archives.record(k, "http://x", f"page {k}".encode() * 50, None, "2024-01-01T00:00:00Z") for k in range(300)]
    file = io.BytesIO()
    assert archives.write_archive(file, iter(records)) == 300
    data = file.getvalue()
    assert int.from_bytes(data[4:8], "little") > 0  # there is a dictionary
    assert list(archives.frames(io.BytesIO(data))) == records
    for damaged in (data[:-3], data[8:]):
        with pytest.raises((archives.BadRecord, zstandard.ZstdError)):
            list(archives.frames(io.BytesIO(damaged)))
    # Deliberately corrupted records.
    for old, new in ((b"Content-Length: 650", b"Content-Length: 651"), (b"page 10page", b"page 11page"), (b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Type", b"WARC-Tipe")):
        assert old in records[10] or old.startswith(b"Content")
        with pytest.raises(archives.BadRecord):
            archives.parsed(records[10].replace(old, new) if old in records[10] else records[10] + b"x")


PROSE = [f"Paragraph {k} of the made-up story goes on for a good while, so that it looks like prose that someone wrote &amp; others read." for k in range(12)]


def test_main_text_of_a_page_in_another_design(spark):
    story = "".join(f"<p>{text}" for text in PROSE[:5])
    page = (
        "<!doctype html><title>x</title><script>if (a<b) '</p>'</script><div id=top-menu><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div>"
        f"<div class='cookie-consent'><p>We use cookies to make this page work for you.</p></div><div class=entry-content><h1>A   made-up\n title</h1>{story}</div>"
        f"<div class=comments><p>{PROSE[7]}</p><p>{PROSE[8]}</p></div><footer>&copy; nobody</footer>"
    )
    learned = [(k, "u", f"<body><nav><a>menu {k}</a></nav><article>{''.join(f'<p>{text}</p>' for text in PROSE)}</article><footer>end {k}</footer>") for k in range(20)]
    web = spark.createDataFrame([*learned, (50, "u", page), (51, None, None), (52, "u", ""), (53, "u", "<<>&am")], "page_id bigint, url string, html string")
    found = {row.page_id: row for row in main_text.main_texts(web).collect()}
    plain = [text.replace("&amp;", "&") for text in PROSE]
    assert found[0].text == "\n".join(plain)
    assert found[50].text == "\n".join(["A made-up title", *plain[:5]]) and found[50].n_chars == len(found[50].text)
    assert found[51].text == found[52].text == "" and len(found) == 24
    assert main_text.main_texts(web.limit(0)).count() == 0


def test_pages_in_large_groups_of_equals_give_a_full_sample(spark):
    copies = spark.range(100_000).selectExpr("concat('<p>made-up page ', id % 100, '</p>') as html")
    found = main_text.sampled(copies)
    assert len(found) == len({*found}) == main_text.SAMPLE_PAGES


def test_a_chosen_node_has_a_chosen_parent():
    nodes, _ = page_nodes.parse("<body><div><p>a</p></div><nav><p>b</p></nav></body>")
    scores = np.array([1.0, 1.0, -1.0, 3.0, -9.0, 5.0])
    assert main_text.chosen(nodes, scores).tolist() == [True, True, True, True, False, False]


def test_open_elements_end_where_they_must():
    _, blocks = page_nodes.parse("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table><p>h<b>i<p>j<br>k<!-- l --> &lt;m 3 < 4")
    assert [text for _, text in blocks] == ["a", "b", "c", "d", "e", "f", "g", "hi", "j k <m 3 < 4"]


def test_damaged_markup_loses_no_text():
    def lines(html: str) -> list[str]:
        return [text for _, text in page_nodes.parse(html)[1]]

    assert lines("<div data-is-main=>a</div><p data-is-main=1>b") == ["a", "b"]
    assert lines("<p title=it's>a</p><p>b's</p>") == ["a", "b's"]
    assert lines("<p title=\"x>y\" class='z'>a<p id=\"open>b</p><p>c") == ["a", "b", "c"]
    assert lines("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds") == ["so x=2 holds"]
    assert not any(node.mark for node in page_nodes.parse("<p data-is-main=1>a")[0])
    assert page_nodes.parse("<p data-is-main=1>a", marked=True)[0][1].mark == "1"


def test_random_markup_keeps_its_words_and_takes_linear_time():
    """The same signs come out as from the standard library's parser, white space aside."""
    from html.parser import HTMLParser

    draw = random.Random(3)
    parts = ["<div>", "</div>", "<p class=a>", "</p>", "<li>", "</ul>", "<ul id='b c'>", "<td>", "</table>", "<b>", "</b>", "<br/>", "<!-- no -->", "<a href=\"x?a=1&b='2'\">", "</a>", "</x>", " ", "&amp;"]
    for _ in range(300):
        html = "".join(draw.choice(parts) if draw.random() < 0.6 else f" w{draw.randrange(99)} " for _ in range(40))
        plain, seen = HTMLParser(), []
        plain.handle_data = seen.append
        plain.feed(html)
        plain.close()
        assert "".join("".join(text for _, text in page_nodes.parse(html)[1]).split()) == "".join("".join(seen).split())
    started = time.process_time()
    for html in ("<div>" * 40_000 + "</p>" * 40_000, "<ul>" + "<div>" * 20_000 + "<li></li>" * 20_000, "<p a='" * 40_000, "<" * 100_000, "<a b=" * 50_000):
        page_nodes.parse(html)
    assert time.process_time() - started < 30
