"""Corpus operators on small made-up tables with odd rows: nulls, empty and very long texts, copies, extra columns."""

import math
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

from retentio.llm import (decontamination, main_text, mixing, near_copies, near_lines, private_data, quality, token_files,
                          toxicity, vectors)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def words(start, count):
    return [f"w{(start * 7919 + i * 104729) % 99991}" for i in range(count)]


def documents(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], None, "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def item():
    return " ".join(words(1, 20))


def test_benchmark_passages(spark, item):
    texts = [None, "", "short", item.upper() + " tail", " ".join(words(2, 2000)) + " " + item, " ".join(words(1, 12)), "one two"]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(1, item), (2, item), (3, "one, TWO!"), (4, None), (5, "")], "item_id long, text string")
    for limit in (10**6, 150):  # in one block, and in several
        rows = {r.doc_id: r for r in decontamination.find_passages(docs, bench, block_chars=limit).select(
            "doc_id", "_found.*", decontamination.hit_words().alias("hit"), decontamination.contaminated().alias("bad")).collect()}
        assert [rows[i].hit for i in range(7)] == [0, 0, 0, 20, 20, 0, 2]
        assert [rows[i].bad for i in range(7)] == [False, False, False, True, False, False, True]
        assert sorted(rows[3]["items"]) == ["1", "2"] and rows[6]["items"] == ["3"]
    kept = decontamination.clean_documents(docs, bench)
    assert kept.columns == docs.columns and kept.count() == 5
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, bench).collect()}
    assert cut[3] == " tail" and cut[2] == "short" and cut[0] is None


def test_near_copies(spark):
    base = words(3, 200)
    near = base[:100] + ["other"] + base[101:]
    far = base[:60] + words(4, 140)
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(), None, "", "a b", "a b", " ".join(words(5, 30000))]
    docs = documents(spark, texts)
    rows = {r.doc_id: (r.class_id, r.first) for r in near_copies.near_copy_groups(docs).collect()}
    assert rows == {0: (0, True), 1: (0, False), 2: (2, True), 3: (0, False), 4: (4, True), 5: (5, True), 6: (6, True),
                    7: (6, False), 8: (8, True)}
    kept = near_copies.one_of_each(docs.union(docs.where("doc_id in (0, 2)")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("text <> ''").collect()) == [0, 2, 6, 8]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_copies_with_a_repeated_added_line(spark):
    texts = []
    for i in range(10):
        text, line = words(100 + i, 200), words(500 + i, 40)
        texts += [" ".join(text), " ".join(text + line * 100)]
    rows = {r.doc_id: r.class_id for r in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert rows == {i: i - i % 2 for i in range(20)}


def test_mixture_meets_targets(spark):
    docs = documents(spark, [" ".join(words(i, 1 + i * 37 % 400)) for i in range(300)] + [None, ""])
    rows = mixing.mixture(docs).toPandas()
    assert len(rows) == 302 and (rows.taken <= 2 * rows["size"]).all()
    sums = rows.fillna({"source": "-"}).groupby("source").agg({"taken": "sum", "target": "first", "size": "sum"})
    assert ((sums.taken - sums.target).abs() <= 2 * mixing.BLOCK).all()
    assert abs(sums.target.sum() - 1.5 * sums["size"].sum()) < 1
    mixed = mixing.mixed_documents(docs).select(mixing.count_words(F.col("text")).alias("n")).agg(F.sum("n")).first()[0]
    assert mixed == sums.taken.sum()
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_quality_scores_junk_low(spark):
    good = [". ".join(" ".join(words(i * 50 + k, 9)) for k in range(8)) + "." for i in range(150)]
    junk = [" | ".join(words(i + 9000, 60)) for i in range(10)] + [t.upper().replace(" ", "!! ") for t in good[:10]]
    docs = documents(spark, good + junk + [None, ""])
    rows = {r.doc_id: r.q for r in quality.score_quality(docs, out="q").select("doc_id", "q").collect()}
    assert min(rows[i] for i in range(150)) > 0.5 > max(rows[i] for i in range(150, 172))
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_toxic_segments(spark):
    rows = [(" ".join(words(i, 60) + ["vile"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(200)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    found = toxicity.find_toxic(documents(spark, ["so VILE! it is", "all is well", None, ""]), model).orderBy("doc_id").collect()
    assert [r.toxicity.score >= 0.7 for r in found] == [True, False, False, False]
    assert [(s.first, s.last) for s in found[0].toxicity.segments] == [(1, 2)]


def test_weak_toxic_words_do_not_hide_strong_ones(spark):
    # "odd" stands out in toxic texts but is common in clean ones too.
    rows = [(" ".join(words(i, 60) + ["vile"] * (i % 5 == 0) + ["odd"] * (i % 5 == 0 or i % 5 < 3)), int(i % 5 == 0)) for i in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [" ".join(words(900, 60) + end) for end in (["vile"], ["odd"], [])]
    strong, weak, none = (r.toxicity.score for r in toxicity.find_toxic(documents(spark, texts), model).orderBy("doc_id").collect())
    assert strong >= 0.7 > weak >= none


def test_maximal_segments():
    assert toxicity.maximal_segments([0, 1, 30], [1.0, 2.0, 1.0], 0.1) == [(0, 2, 3.0), (30, 31, pytest.approx(1.0))]
    assert toxicity.maximal_segments([0, 3], [2.0, 2.0], 0.5) == [(0, 4, 3.0)]


def test_vectors(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [1.0, 0.2, 0.0]), (4, [0.0, 1.0, 0.0]), (5, None), (6, [0.0, 0.0, 0.0]),
            (7, [1.0, None, 0.0]), (8, [float("nan"), 1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert got == {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 9: (3, 1, False),
                   **{i: (0, i, True) for i in (4, 5, 6, 7, 8)}}


def test_chains_of_vectors_stay_whole(spark):
    # Each chain lies in a plane of its own; only neighbours, 15 degrees apart, are linked.
    rows = []
    for chain in range(24):
        for step in range(4):
            vector = [0.0] * 48
            vector[2 * chain], vector[2 * chain + 1] = math.cos(math.radians(15 * step)), math.sin(math.radians(15 * step))
            rows.append((4 * chain + step, vector))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.linked_vectors(table, tables=1, planes=0).collect()}
    assert got == {i: (1 if i % 4 in (0, 3) else 2, i - i % 4) for i in range(96)}


def test_repeated_lines(spark):
    line = "A line of text that is long enough to be compared."
    texts = [line + "\nown line of the first text", line.replace("text", "test") + "\n\nshort", "short\n" + line[:-9] + "\n" + line, None, ""]
    got = {r.doc_id: r.removed for r in near_lines.repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [0], 2: [0, 2], 3: [], 4: []}
    left = {r.doc_id: r.text for r in near_lines.without_repeats(documents(spark, texts)).collect()}
    assert left[1] == "\nshort" and left[2] == line[:-9] and left[3] is None


def test_token_files(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    texts = ["It's Aé, b!! <|endoftext|> 12a\x00 日本 x́", None, "", "word " * 5000]
    got = token_files.encoded(spark, documents(spark, texts), tokenizer=path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, texts):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_private_data(spark):
    # Made-up addresses and numbers; the card and account numbers are public test numbers.
    text = "é😀 Mail a.b@c.example.org, ip 10.0.0.255 not 1.2.3.256, card 4111 1111 1111 1111, 4111111111111112, " \
           "call +44 (20) 7946-0958 or iban GB82 WEST 1234 5698 7654 32."
    rows = private_data.find_private(documents(spark, [text, None, "", "1" * 20000])).orderBy("doc_id").collect()
    found = [(s.kind, text[s.start:s.end]) for s in rows[0].private]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+44 (20) 7946-0958"), ("account", "GB82 WEST 1234 5698 7654 32")]
    assert [len(r.private) for r in rows[1:]] == [0, 0, 0]


def test_main_text(spark):
    # Made-up pages of one host: the line about cookies is the same on all of them.
    page = "<html><body><div><p>We bake&nbsp;our own.</p></div><div><h1>Title {0}</h1><p>Text <b>no</b>.{0} &amp; more<p>End {0}" \
           "<div class='side-menu ad'>Buy {0}</div></div><script>x='</p>'</script></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(12)] + [(12, None, None), (13, "http://b.example", "plain  text")]
    got = {r.page_id: r.text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 Text no.3 & more End 3"
    assert got[12] == "" and got[13] == "plain text"
    assert not re.search("bake", got[0])


def test_text_outside_of_one_article_stays(spark):
    # A made-up page.
    html = "<h1>News</h1><p>Lead</p><article><p>First story</p></article><article><p>Second</p></article><nav>Home</nav>"
    pages = spark.createDataFrame([(1, "http://a.example", html)], "page_id long, url string, html string")
    assert main_text.extract_text(pages).first().text == "News Lead First story Second"


def test_template_of_few_pages(spark):
    # Made-up pages of one host.
    page = "<div><p>We bake our own.</p></div><div><h1>Title {0}</h1><p>Text {0}</p></div>"
    rows = [(i, "http://a.example", page.format(i)) for i in range(3)]
    got = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == [f"Title {i} Text {i}" for i in range(3)]


def test_optional_block_leaves_the_template_its_slot():
    shape = main_text.pattern_of(main_text.parse("<div><ul><li>Home<li>Shop</ul></div><div><h1>A</h1><p>B</div>"))
    page = main_text.parse("<div><p>Sale</p></div><div><ul><li>Home<li>Shop</ul></div><div><h1>C</h1><p>D</div>")
    slots = main_text.align(page, shape)
    assert [slots.get(id(n)) for n, _ in main_text.blocks(page)] == [None, "/0/0/0", "/0/0/0", "/1/0", "/1/1"]


def test_parts_named_after_the_article_still_go(spark):
    # Made-up pages; each class also holds a word for the main part.
    names = ("main-menu", "main-nav", "post-comments", "comments-content", "article-sidebar", "post-footer", "cookie-text")
    html = "<div class='content has-sidebar'>" + "".join(f"<div class='{n}'>Not this</div>" for n in names) + "<p>Story</p></div>"
    pages = spark.createDataFrame([(1, "http://a.example", html, "clash")], "page_id long, url string, html string, text string")
    got = main_text.extract_text(pages)
    assert got.columns == ["page_id", "url", "html", "text"] and got.first().text == "Story"


def test_versions_of_one_story_stay_whole(spark):
    # Made-up pages of one host that differ in one line.
    story = "".join(f"<p>Line {i} of a story with several words.</p>" for i in range(9))
    rows = [(i, "http://a.example", f"<div>{story}<p>Update {i}</p></div>") for i in range(3)]
    got = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text.startswith("Line 0") and r.text.endswith(f"Update {r.page_id}") for r in got)


def test_long_tables_finish(spark):
    # A made-up page and a copy with other cells.
    rows = [(k, "http://a.example", "<table>" + "".join(f"<tr><td>{i}<td>{i * k}</tr>" for i in range(5000)) + "</table>") for k in (1, 2)]
    got = {r.page_id: r.text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2].split() == [str(x) for i in range(5000) for x in (i, 2 * i)]


def test_many_addresses_in_one_text(spark):
    # Made-up addresses and a made-up key.
    text = " ".join(f"user{i}@mail.example.org" for i in range(10_000)) + " token = '" + "0123456789abcdef" * 2 + "'"
    found = private_data.find_private(documents(spark, [text])).first().private
    assert len(found) == 10_001 and all(text[s.start:s.end] == f"user{i}@mail.example.org" for i, s in enumerate(found[:-1]))
    assert found[-1].kind == "secret"


def test_small_sources_get_their_share(spark):
    texts = [" ".join(words(i, 10)) for i in range(20)] + [" ".join(words(i, 500)) for i in range(50)]
    docs = spark.createDataFrame([(i, t, f"s{min(i, 20):02}", "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, size string")
    rows = mixing.mixture(docs).toPandas().groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((rows.taken - rows.target).abs() <= 1).all()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_columns_with_the_names_of_helpers(spark):
    extra = "text string, size string, same string, removed string, key string, node string, class_id string"
    rows = [(i, " ".join(words(i % 3, 40)) + "\n" + " ".join(words(7, 9)), *"abcdef") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, " + extra)
    assert near_copies.one_of_each(docs).columns == docs.columns and near_copies.one_of_each(docs).count() == 3
    assert near_lines.without_repeats(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.withColumn("source", F.lit("a"))).count() > 0
    assert decontamination.clean_documents(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(1)).count() == 4
