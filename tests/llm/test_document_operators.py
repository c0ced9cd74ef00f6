"""Mixing, packing, page text, licences, chats and classifiers on small made-up rows."""

from __future__ import annotations

import os
import textwrap
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpline.llm.conversations import render_conversations
from pumpline.llm.licence_scan import scan_licences
from pumpline.llm.licence_templates import NOTICES
from pumpline.llm.main_text import extract_main_text, main_text
from pumpline.llm.packing import cheapest_cuts, pack_documents
from pumpline.llm.quality import score_quality
from pumpline.llm.source_mixing import first_words, mix_sources
from pumpline.llm.toxicity import score_toxicity


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, "w " * (1 + i * 37 % 900)) for i in range(300)] + [(999, "s0", None), (998, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    found = mix_sources(docs).collect()
    sources = defaultdict(lambda: [0, 0, 0])
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        sources[r.source] = [r.source_size, r.target, sources[r.source][2] + r.taken]
    words = sum(r.size for r in found)
    assert len(found) == len(rows) and sum(r.taken for r in found) == int(1.5 * words + 0.5)
    # Code point order gives weights 5 to "empty", 2 to s0, 1 to s1, 5 to s2 and 2 to null.
    uncapped = {s: v[1] / w for s, w, v in ((s, w, sources[s]) for s, w in (("s0", 2), ("s1", 1), ("s2", 5), (None, 2))) if v[1] < 2 * v[0]}
    assert uncapped and max(uncapped.values()) == pytest.approx(min(uncapped.values()))
    assert all(abs(taken - target) <= 256 for _, target, taken in sources.values())
    again = mix_sources(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}
    assert mix_sources(docs.limit(0)).collect() == []


def test_first_words_keep_white_space(spark):
    row = spark.createDataFrame([("  a\n\nb c ",)], "t string").select(*(first_words(F.col("t"), F.lit(k)) for k in (1, 2, 3))).first()
    assert tuple(row) == ("  a", "  a\n\nb", "  a\n\nb c")


def test_cuts_are_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(50):
        places = np.cumsum([0, *rng.integers(1, 6, 12)]).tolist()
        costs = [0, *rng.integers(0, 9, 12).tolist()]
        best = {0: 0}
        for k in range(1, 13):
            best[k] = min(best[j] + 10 - places[k] + places[j] + costs[k] for j in range(k) if places[k] - places[j] <= 10)
        cuts = cheapest_cuts(places, costs, 10)
        spent = sum(10 - b + a + costs[places.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == places[-1] and spent == best[12]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a  b\n c", "it's 12 o'clock, \t né 😀", "<|endoftext|> x", "a <|endoftext|><|endoftext|>b  c", "Long text. " * 3000, "nospace" * 2000, "é 　 b  c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).orderBy("sequence_id", "offset").collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts):
        ids = [i for r in sorted(pieces[doc_id], key=lambda r: r.start) for i in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for r in pieces[doc_id]:
            assert r.ids == ids[r.start : r.start + r.length] and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
    for rows in sequences.values():
        assert [r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows)])[:-1].tolist()
        assert sum(r.length for r in rows) <= 1024
    filled = sum(r.length for rows in sequences.values() for r in rows)
    assert filled > 0.97 * 1024 * (len(sequences) - 1)
    assert pack_documents(docs.limit(0)).collect() == []


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site, name.</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies, many of them. Accept, or leave.</div><main><h1>A title</h1><p>First <b>par</b>agraph, with
  text &amp; more. <p>Second one; also long enough.<br>Next line.<script>var x = "</p>";</script></main>
<section id="comments"><p>Great article, really. I liked it, a lot.</p></section><aside>Ad</aside><footer>&copy; x</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<nav>only a menu</nav>"), (5, "x", "<div " * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert found[1].text == "A title First paragraph, with text & more. Second one; also long enough. Next line."
    assert found[1].n_chars == len(found[1].text)
    assert [found[k].text for k in (2, 3, 4)] == ["", "", ""]
    assert main_text("<div>" * 20_000 + "deep") == "deep"


PARAGRAPH = "<p>Some words, and more of them. They go on, for a while, as articles do.</p>"


def test_article_of_several_parts_is_whole():
    text = PARAGRAPH[3:-4]
    lead = '<h1>A title</h1><div class="lead"><p>A lead, short.</p></div>'
    assert main_text(f'<article>{lead}<div class="body">{PARAGRAPH * 5}</div></article>') == " ".join(["A title A lead, short.", *[text] * 5])
    assert main_text(f"<article><section>{PARAGRAPH * 3}</section><section>{PARAGRAPH * 2}</section></article>") == " ".join([text] * 5)
    assert main_text(f"<div><h1>A title</h1><div>{PARAGRAPH * 5}</div></div>") == " ".join(["A title", *[text] * 5])


@pytest.mark.parametrize(
    "page",
    [
        '<div class="elementor-widget-container">{}</div>',
        '<div class="content has-sidebar">{}</div><div class="sidebar">Ad, ad.</div>',
        '<form id="aspnetForm"><nav><a>Home</a></nav>{}<div class="comments"><p>Great, really.</p></div></form><footer>x, y.</footer>',
        '<div class="widget">{}</div><p>Short, too.</p>',
    ],
)
def test_article_in_an_element_named_like_an_aside(page):
    assert main_text(page.format(PARAGRAPH * 3)).startswith(" ".join([PARAGRAPH[3:-4]] * 3))
    assert "Great" not in main_text(page.format(PARAGRAPH * 3)) and "Ad," not in main_text(page.format(PARAGRAPH * 3))


def test_sections_without_telling_names():
    menu, footer = '<div><a href="/">Home</a> <a href="/n">News</a></div>', "<div>Copyright 2020 by nobody. All rights reserved.</div>"
    page = f"<body>{menu}<div><h1>A title</h1>{PARAGRAPH * 5}<ul><li>One</li><li>Two</li></ul>{PARAGRAPH}</div>{footer}</body>"
    text = PARAGRAPH[3:-4]
    assert main_text(page) == " ".join(["A title", *[text] * 5, "One Two", text])


@pytest.mark.parametrize("opened", ["<b>", "<div>", "<blockquote>", "<li><ul>", "<li>x</li><x-y>"])
def test_time_grows_with_length_not_with_depth(opened):
    start = time.process_time()
    assert PARAGRAPH[3:-4] in main_text(opened * 100_000 + PARAGRAPH)
    assert time.process_time() - start < 10


def test_long_comments_are_not_the_article():
    assert main_text(f'<div>{PARAGRAPH}</div><div class="comment-list">{PARAGRAPH * 9}</div>') == PARAGRAPH[3:-4]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [
        ("LICENSE", mit), ("a/x.py", "code here"), ("a/b/LICENSE.txt", apache), ("a/b/c/y.py", "more code"), ("a/bc/z.py", None),
        ("a/b/own.py", f"Some prose first.\n{mit}\nAnd more prose."), (None, "text"), ("d/notes.txt", apache), ("d/e.py", ""),
    ]
    found = {r.path: (r.licence, r.stated_in) for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/x.py"] == found["a/bc/z.py"] == found["d/e.py"] == ("MIT", "")
    assert found["a/b/c/y.py"] == ("Apache-2.0", "a/b") and found["a/b/own.py"] == ("MIT", "a/b/own.py")
    assert found["d/notes.txt"] == ("Apache-2.0", "d/notes.txt") and found[None] == (None, None)


def test_related_licences_are_told_apart(spark):
    stated = {f"SPDX-License-Identifier: {name}": name for name in ("GPL-2.0", "LGPL-2.1", "AGPL-3.0", "ISC", "MIT-0", "BSD-2-Clause", "CC-BY-NC-4.0")}
    stated |= {notice.text: notice.licence for notice in NOTICES}
    rows = [(str(k), text) for k, text in enumerate(stated)] + [(f"x{k}", f"Made-up words {k} of plain prose.") for k in range(300)]
    found = {r.path: r.licence for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {text: found[str(k)] for k, text in enumerate(stated)} == stated
    assert not any(found[f"x{k}"] for k in range(300))


def test_licence_expressions_count_whole(spark):
    expressions = ["Apache-2.0 OR MIT", "BSD-3-Clause-Clear", "GPL-2.0-only WITH Classpath-exception-2.0", "(MIT OR Apache-2.0)", "MIT"]
    rows = [(f"{k}/LICENSE", f"# SPDX-License-Identifier: {text} \nsome code") for k, text in enumerate(expressions)]
    rows += [(f"{k}/a.py", "some code") for k in range(len(expressions))]
    found = {r.path: r.licence for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{k}/{name}": text for k, text in enumerate(expressions) for name in ("LICENSE", "a.py")}
    empty = spark.createDataFrame([], "path string, text string, licence int")
    assert scan_licences(empty).collect() == []


def test_wrapped_notices_before_code(spark):
    texts = {notice.licence: notice.text for notice in NOTICES if notice.licence in ("MIT", "BSD-2-Clause", "ISC")}
    texts["GPL-3.0"] = next(notice.text for notice in NOTICES if notice.licence == "GPL-3.0" and notice.text.startswith("This program"))
    code = "\n".join(f"value_{k} = compute_{k}(other_{k})" for k in range(400))
    rows = [(name, "# Copyright 2020 Somebody\n# " + "\n# ".join(textwrap.wrap(text, 60)) + "\n\n" + code) for name, text in texts.items()]
    found = scan_licences(spark.createDataFrame([*rows, ("none", code)], "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {name: name for name in texts} | {"none": None}


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chats: 2 continues 1, 3 repeats 2, 4 branches off, 5 has one odd turn.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (5, None, None, None), (None, 0, "user", "lost")]
    turns += [(c, t, r, x) for c in (2, 3) for t, r, x in ((0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "bye"))]
    turns += [(6, t, "user", "x") for t in range(600)]
    table = spark.createDataFrame(turns + turns[:1], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in render_conversations(table).collect()}
    assert set(found) == {2, 4, 5, 6}
    assert found[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"
    assert found[6].text.count("<|im_end|>") == found[6].n_turns == 600
    assert render_conversations(table.limit(0)).collect() == []


@pytest.mark.parametrize("score, label, threshold", [(score_toxicity, "toxic", 0.5), (score_quality, "quality", 0.3)])
def test_classifiers_on_held_out_documents(spark, data_root, score, label, threshold):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = score(docs, labels).join(labels, "doc_id").where("held_out").select("score", "predicted", F.col(label).alias("label")).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in found)
    right = [r.predicted == r.label for r in found]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "!"), (2, "ok " * 9)], "doc_id long, text string").withColumn("label", F.lit(1))
    assert len(score(odd, labels).collect()) == 4
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert len({r.score for r in score(odd.where("doc_id = 2"), none).collect()}) == 1
    assert score(odd.limit(0), none).collect() == []


def test_offending_sentence_is_located(spark):
    # Made-up insult word in every toxic document.
    rows = [(i, f"Fine words {i}. You zorgblat {i}. More words." if i % 3 == 0 else f"Fine words {i}. More words.") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")).collect()
    assert all(bool(r.predicted) == (r.doc_id % 3 == 0) for r in found)
    assert all(r.sentences == [f"You zorgblat {r.doc_id}."] for r in found if r.predicted)
