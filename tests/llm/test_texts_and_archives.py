"""Toxicity, packing, chat formatting, archives and page text on small rows."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoflow.llm import chat, extraction, packing, toxicity, warc

ODD_TEXTS = [None, "", " ", "\n\n", "It's I'll s\x1cb\x85c\r\nd\te", "İSTANBUL ΣΑΣ é é 12,5. x_. <|endoftext|>a",
             "你好 \U0001F600x £$% a.b,c .,", "word " * 5000, "x" * 3000]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_ordinal_model_orders_grades():
    rng = random.Random(3)
    rows, grades = [], []
    for _ in range(600):
        grade = rng.randrange(3)
        rows.append(np.array(sorted({*rng.sample(range(10, 30), 5), *rng.sample(range(10), 3 * grade)})))
        grades.append(grade)
    weights, limits = toxicity.fit_ordinal(rows, np.array(grades), 30)
    score = np.array([weights[r].sum() for r in rows])
    assert limits[0] < limits[1]
    assert ((score > limits[0]).astype(int) + (score > limits[1]) == grades).mean() > 0.98


def test_toxicity_is_learned_from_labels_and_holds_on_other_texts(spark):
    # made-up texts: the word "grumble" stands for an insult
    rng = random.Random(5)
    text = lambda bad: " ".join([rng.choice(["the", "sea", "is", "calm", "today", "ship"]) for _ in range(30)]
                                + (["grumble"] * bad))
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(400)] + [(400, None), (401, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit_on_tables(docs, labels)).collect()
    assert len(scored) == 402
    assert all(r.toxic == (r.doc_id % 5 == 0) for r in scored if r.doc_id < 400)
    assert not any(r.toxic for r in scored if r.doc_id >= 400)
    nothing = toxicity.fit_on_tables(docs, labels.limit(0))
    assert {r.expected_severity for r in toxicity.score(docs, nothing).collect()} == {0.0}


def test_chunked_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer

    rng = random.Random(8)
    signs = [*"aZé09.,'- \n_", "\u0130", "\u0958", "e\u0301", "I\u0307", "ß", "ﬁ", "你", "\u200b", "\x1c"]
    signs += [chr(c) for c in rng.sample(range(0xA0, 0x3000), 400)]
    texts = [t or "" for t in ODD_TEXTS] + ["İ. x", "İ, क़. y"]
    texts += ["".join(rng.choices(signs[:19], k=8)) + rng.choice(signs) + rng.choice([".", ",", ". a"]) for _ in range(20000)]
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.ChunkEncoder(file.read(), group_chars=100)
    whole = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]


@pytest.mark.parametrize("histogram", [{}, {10: 3, 1: 5}, {7: 4, 3: 4, 6: 9, 5: 2}, {1: 500}, {i: 40 - 4 * i for i in range(1, 10)}])
def test_plan_uses_up_the_histogram(histogram):
    used = {}
    for times, runs in packing.plan_sequences(histogram, 10):
        assert sum(length * each for length, each in runs) <= 10
        for length, each in runs:
            used[length] = used.get(length, 0) + times * each
    assert used == histogram


def test_packed_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (1, "a repeated key")], "doc_id long, text string")
    pieces = packing.tokenise(docs, tokenizer_path(), capacity=64).cache()
    packed = packing.pack(pieces, capacity=64)
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.assemble(packed).collect()}
    assert sum(map(len, sequences.values())) == sum(4 * r.length for r in pieces.collect())
    for r in packed.collect():
        assert sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids)
        assert len(sequences[r.sequence_id]) <= 4 * 64
    assert packing.pack(pieces.limit(0), capacity=64).count() == 0


def test_chat_layouts_give_the_same_turns_and_read_back(spark):
    # made-up chat turns that contain the format's own markers
    said, reply = "<|turn|>user<|says|>\\<\\|end|>", "<|end|> fine"
    records = [
        {"messages": [{"role": "user", "content": said}, {"role": "assistant", "content": reply}], "id": 5},
        {"conversations": [{"from": "human", "value": said}, {"from": "gpt", "value": reply}]},
        {"instruction": said, "output": reply}, {"prompt": said, "completion": reply, "formatted": "clash"}]
    import json

    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(10, None), (11, "no json"), (12, '{"other": 1}'), (13, '{"messages": []}'),
             (14, '{"messages": [{"role": null, "content": null}]}')]
    df = spark.createDataFrame(rows, "id long, record string")
    formatted = {r.id: r for r in chat.digest_formatted(chat.format_records(df)).collect()}
    for i in range(4):
        r = formatted[i]
        assert chat.read_turns(r.formatted) == [("user", said), ("assistant", reply)]
        assert [chat.unescape(r.formatted[m.start:m.end]) for m in r.loss_mask] == [reply]
        assert r.loss_chars == len(reply) and r.n_turns == 2
    assert all(formatted[i].formatted is None and formatted[i].n_turns is None for i in (10, 11, 12))
    assert formatted[13].formatted == "" and chat.read_turns(formatted[14].formatted) == [("", "")]


@pytest.mark.parametrize("range_bytes", [300, 4096, 1 << 20])
def test_archives_read_back_whatever_the_payload_holds(spark, scratch, range_bytes):
    # made-up page that looks like a record of its own
    fake = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/", fake), (2, None, fake), (3, "http://b/\r\nX: y", None), (4, "u", ""), (5, "u", "é" * 900),
             (6, "u", fake * 20)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    records = {r.record_id: r for r in warc.read_archive(spark, f"{scratch}/a", range_bytes).collect()}
    assert len(records) == 6
    for page, _, html in pages:
        r = records[f"<urn:page:{page}>"]
        if page in (1, 3):
            assert (r.type, r.refers_to) == ("revisit", f"<urn:page:{page + 1}>")
            assert r.payload_length == len((html or "").encode())
        else:
            assert (r.type, bytes(r.payload)) == ("response", (html or "").encode())


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("a &lt; b <b>c</b>", "a < b c"), ("<script>if (a<b) '</p>'", ""),
    ("<nav><a href='/'>Home</a></nav><article><h1>T</h1><p>One<br>two<p>Three &amp; four</article><footer>f</footer>",
     "T\n\nOne two\n\nThree & four"),
    ("<div class='sidebar'>" + "side " * 90 + "</div><div><p>" + "body " * 40 + "<p>end of it</div><div id=comments>"
     + "nice " * 90 + "</div>", ("body " * 40).strip() + "\n\nend of it"),
    ("<html><head><meta charset=utf-8><title>T</title><body><p>One<p>Two</html>", "One\n\nTwo"),
    ("<head><title>T</title><style>p {}</style><p>One", "One"), ("<head><title>T</title>One", "One"),
    ("<form><div class='content has-sidebar'><article><p>One<p>Two</article><div class=sidebar>side</div></div></form>",
     "One\n\nTwo"),
    ("<form id=page-header-wrap><div><p>" + "body " * 40 + "</div><div class=ad>buy</div></form>", ("body " * 40).strip()),
    ("<article><p>One</article><div id=comments>" + "<article class=comment-body>nice</article>" * 90 + "</div>", "One"),
    ("<div class=ad>" + "buy " * 90 + "</div><article><p>One</article>", "One")])
def test_main_text(page, text):
    assert extraction.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<div><section>" + "<p>The first part goes on.</p>" * 5 + "</section><section>" + "<p>So does the second.</p>" * 6
     + "</section></div>", ["The first part goes on."] * 5 + ["So does the second."] * 6),
    ("<div><div>" + "<p>The text goes on and on.</p>" * 9 + "</div><div><p>The end.</p></div></div>",
     ["The text goes on and on."] * 9 + ["The end."]),
    ("<article><p data-x=it's>One.</p><p>It isn't lost.</p></article>", ["One.", "It isn't lost."]),
    ('<article><p title="a"b">One.</p><p =>Two.</p><p x="open>Three.</p></article>', ["One.", "Two.", "Three."]),
    ('<article><p>A.</p><p class="search-results">B.</p><p class="share-your-story">C <b id="share-price">1</b>.</p>'
     '<div class="ad">D.</div><p class="share">E.</p></article>', ["A.", "B.", "C 1."]),
    ("<div><p>" + "Text that goes on. " * 9 + "</p></div><ul><li><a href=1>One link to read</a><li><a href=2>Another link</a></ul>",
     [("Text that goes on. " * 9).strip()]),
])
def test_page_text_is_whole(page, text):
    assert extraction.main_text(page) == "\n\n".join(text)


def test_pages_are_read_in_time_that_follows_their_size():
    for page in ("<b>" * 40000 + "</i>" * 40000, "<p><div>" + "<b>" * 40000 + "<p>x</p>" * 40000, "<div>" * 40000 + "x" + "</p>" * 40000,
                 '<p a="' * 40000, "<p a='b\"" * 40000):
        start = time.process_time()
        extraction.main_text(page)
        assert time.process_time() - start < 5


def test_ranges_of_an_archive_are_read_by_several_tasks(spark, scratch):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * 2000) for i in range(300)], "page_id long, url string, html string")
    warc.write_archive(pages.coalesce(1), f"{scratch}/archive")
    read = warc.read_archive(spark, f"{scratch}/archive", range_bytes=1 << 10)
    tasks = read.select(F.spark_partition_id().alias("task")).distinct().count()
    assert read.filter("type != 'warcinfo'").count() == 300 and tasks > 1
