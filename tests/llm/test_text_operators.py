"""Text operators on small tables made up for the tests, against brute force where there is one."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from walletscore.llm import archive, decontamination, fingerprints, main_text, near_duplicates, packing, personal_data, repeated_passages, token_counts, toxicity
from walletscore.llm.common import new_path

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
SCHEMA = "doc_id long, text string, key string, hash long, component long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 60)
    words = base.split()
    return [
        (1, base),
        (2, base),
        (3, " ".join([*words[:30], "changed", *words[31:]])),
        (4, prose(2, 20) + " " + " ".join(words[10:40]) + "\n" + prose(3, 20)),
        (5, None),
        (6, ""),
        (7, "!!! ???"),
        (8, "two words"),
        (9, prose(4, 5000)),
        (9, prose(4, 5000)),
        (None, base),
        (10, "x" * 3000),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in texts], SCHEMA).repartition(3)


def test_winnowing_keeps_the_rightmost_minimum_of_every_window(spark, docs):
    from pyspark.sql import functions as F

    rows = docs.select("text", fingerprints.winnow(F.col("text")).alias("kept")).collect()
    for row in rows:
        n = len((row["text"] or "").split())
        places = [fingerprints.LAST_POSITION - (k & fingerprints.LAST_POSITION) for k in row["kept"]]
        assert places == sorted(places) and bool(places) == bool(n)
        grams = max(n - fingerprints.GRAM + 1, 1)
        if n:  # no window is without a kept position
            assert all(b - a <= fingerprints.WINDOW for a, b in itertools.pairwise([-1, *places, grams]))
    same = "a b c d e " * 20  # equal hashes five apart: the rightmost of each window
    kept = spark.createDataFrame([(same,)], "text string").select(fingerprints.winnow(F.col("text"))).first()[0]
    assert len({k >> fingerprints.POSITION_BITS for k in kept}) == 1


def test_next_documents_follow_descending_ids_over_block_edges(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(i * i, str(i)) for i in range(200)], "doc_id long, text string").repartition(5)
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next(rows, F.length("text")).collect()}
    assert found == {str(i): str((i - 1) % 200) for i in range(200)}
    assert fingerprints.with_next(rows.limit(0), F.length("text")).count() == 0


@needs_vocabulary
def test_pieces_join_to_the_whole_token_sequence(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = sorted(b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for _, t in texts)
    pieces = sorted(packing.pack_documents(docs, VOCABULARY, size=64).collect(), key=lambda p: (p["doc_id"] or 0, p["doc_tokens"], p["sequence_id"], p["offset"]))
    assert sum(p["length"] for p in pieces) == sum(len(w) // 4 for w in want)
    assert [b"".join(p["token_ids"] for p in pieces if p["doc_id"] == i) for i in (1, 4)] == [
        b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(dict(texts)[d], add_special_tokens=False).ids, 2]) for d in (1, 4)
    ]
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), key=lambda p: p["sequence_id"]):
        at = 0
        for p in group:
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64 and at & (at - 1) == 0


@needs_vocabulary
def test_plain_and_odd_words_have_the_tokenizers_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    # Made-up words at the edge of what is merged without the vocabulary's Unicode rules.
    words = ["", "Word", "word...", "Straße,", "É!", "e\u0301!", "don't", "it's,", "x'", "'s", "µm", "x÷y", "a1b", "İΣ", "中文", "<|endoftext|>", "a<|endoftext|>", "Ab" * 30 + "!", "_a_"]
    texts = [*words, " ".join(words), "\t".join(words)]
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    ids = packing.word_ids(VOCABULARY)
    for _ in range(2):  # new words, then known ones
        assert [np.frombuffer(b, ids.dtype).tolist() for b in ids.encode(texts, 2)] == want


def test_hilbert_neighbours_are_one_step_apart():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    ordered = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


@needs_vocabulary
def test_merge_counts_equal_the_tokenizer(docs, texts):
    from pyspark.sql import functions as F
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    odd = ["It's <|endoftext|>x <|ENDOFTEXT|>", "ΣΑΣ ΟΔΟΣ", "é É  x\x1cy", "日本語 😀😀", "İ'LL we'Ll 1234"]
    counter = token_counts.counter(VOCABULARY)
    assert [counter.count(t) for t in odd] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in odd]
    from walletscore.llm.common import python_workers

    python_workers(docs.sparkSession)
    got = docs.select(token_counts.count_tokens(F.col("text"), VOCABULARY).alias("n")).collect()
    assert sorted(r["n"] for r in got) == sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t in texts)


def test_toxic_words_are_found_when_misspelt(spark):
    # Made-up insults in made-up prose.
    insults = ["grumbolt", "snarkle", "wopfish"]
    rows = [(i, prose(i, 40) + (f" {insults[i % 3]} {prose(-i - 1, 5)}" if i % 2 else "")) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)] + [(None, 1), (999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    from pyspark.sql import functions as F

    held_out = [(1, prose(1001, 30) + " grumbollt"), (1, "s.n.a.r.k.l.e " + prose(1002, 30)), (1, prose(1003, 20) + " w o p f i s h"), (0, prose(1004, 30)), (0, ""), (0, None)]
    found = spark.createDataFrame(held_out, "toxic int, text string").select("toxic", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert [int(r["p"] >= 0.5) for r in found] == [r["toxic"] for r in found]
    assert toxicity.train(docs, labels.limit(0)).weights[-1] < 0


def test_toxicity_keeps_to_the_share_of_toxic_labels(spark, monkeypatch):
    # Made-up insults in every other toxic text; the rest read like clean ones.
    rows = [(i, prose(i, 30) + (" grumbolt snarkle" if i % 20 == 0 else "")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1200)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 120)
    model = toxicity.train(docs, labels)
    from pyspark.sql import functions as F

    mean = docs.select(F.avg(toxicity.toxicity(F.col("text"), model))).first()[0]
    assert mean == pytest.approx(0.1, abs=0.03)


def test_benchmark_items_are_found_in_long_documents(spark, docs, texts):
    item = " ".join(texts[8][1].split()[2000:2030])
    benchmark = spark.createDataFrame([(1, item.upper().replace(" ", ", ")), (2, prose(77, 30)), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contained_items(docs, benchmark).collect()
    assert [(r["item_id"], r["containment"]) for r in found] == [(1, 1.0)]
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 2


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_links_equal_brute_force(spark):
    draw = random.Random(5)
    rows = []
    for group in range(12):
        words = prose(group, 50).split()
        for _ in range(draw.randint(1, 12)):
            some = [w if draw.random() > 0.02 else "other" for w in words]
            rows.append((len(rows), " ".join(some)))
    different = sorted({t for _, t in rows})
    links = {t: sum(len(a & b) >= 0.8 * len(a | b) for b in map(shingles, different)) - 1 for t in different for a in [shingles(t)]}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    from pyspark.sql import functions as F

    found = near_duplicates.near_duplicates(table).join(table.select(F.xxhash64("text").alias("text_key"), "text").distinct(), "text_key").collect()
    assert {r["text"]: r["links"] for r in found} == links


def test_one_document_of_each_class_stays(docs):
    kept = near_duplicates.one_of_each(docs)
    # Document 3 differs from 1 by one word: 51 of 61 shingles are shared.
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 7, 8, 9, 10]
    assert kept.columns == docs.columns
    assert near_duplicates.one_of_each(docs.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(docs, texts):
    first: dict[tuple[str, ...], int] = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    n = repeated_passages.WINDOW
    for i, words in split:
        for k in range(len(words) - n + 1 if i is not None else 0):
            w = tuple(words[k : k + n])
            first[w] = min(first.get(w, i), i)
    want = []
    for i, words in split:
        gone = {j for k in range(len(words) - n + 1 if i is not None else 0) if first[tuple(words[k : k + n])] < i for j in range(k, k + n)}
        want.append((i or 0, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    found = repeated_passages.without_repeats(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept"]) for r in found) == sorted(want)


def test_personal_data_is_found_and_replaced(spark):
    # Made-up personal data.
    text = "é write to ann.b@mail.example.com or +1 (555) 010-9999; host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    rows = spark.createDataFrame([(text,), ("",), (None,), ("none here",)], "text string")
    found = {r["text"] for r in personal_data.redacted(rows).collect()}
    assert found == {"é write to <email> or <phone>; host <ip> not 10.0.0.256; card <card> not 4111 1111 1111 1112", "", None, "none here"}


def test_overlapping_personal_data_is_replaced_whole(spark):
    # Made-up numbers and addresses: a phone number around an IP address, and an e-mail address that ends in one.
    texts = {
        "call +33.1.23.45.67.89 now": "call <phone> now",
        "to ann@10.0.0.25 or +33.1.23.45.67.89, 10.0.0.7": "to <email> or <phone>, <ip>",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"] for r in personal_data.redacted(rows).collect()} == set(texts.values())
    from pyspark.sql import functions as F

    spans = "array(named_struct('kind', 1, 'start', 3, 'end', 5), named_struct('kind', 0, 'start', 0, 'end', 9), named_struct('kind', 2, 'start', 7, 'end', 12), named_struct('kind', 3, 'start', 12, 'end', 14))"
    found = spark.range(1).select(F.expr(spans).alias("s")).select(personal_data.merged(F.col("s")).alias("s")).first()["s"]
    assert [tuple(s) for s in found] == [(0, 12, 0), (12, 14, 3)]


def test_labelers_that_agree_gain_trust():
    share = personal_data.estimate({"1111": 900, "0111": 30, "0001": 60, "0000": 40})
    assert share["1111"] > 0.99 and share["0000"] < 0.1
    weights = personal_data.train({"1111": 900, "0001": 60}, {"1111": 1.0, "0001": 0.0})
    assert sum(weights) > 0 > weights[0] + weights[-1]
    assert personal_data.estimate({}) == {}


def test_archive_restores_every_record(spark):
    pages = [(3, "http://a/", "<p>é</p>"), (1, "http://b/ c", "<p>é</p>"), (2, None, None), (4, "http://d/", ""), (None, "http://e/", "x")]
    path = new_path(spark, "archive")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = archive.read_archive(spark, path).collect()
    assert sorted(bytes(r["payload"]) for r in records) == sorted((h or "").encode() for _, _, h in pages)
    for r in records:
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        assert block.endswith(b"\r\n\r\n") and f"Content-Length: {len(block) - 4}".encode() in head
        digest = base64.b32encode(hashlib.sha1(r["payload"]).digest())
        assert b"WARC-Payload-Digest: sha1:" + digest in head
    assert sum(b"revisit" in r["record"] for r in records) == 2


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><article><h1>One &amp; <b>two</b></h1><p>First  text.<p>Second text.<aside>Read more</aside></article><footer>c</footer>",
    "<body class='has-sidebar'><div id='menu'><a href=x>a</a> <a href=y>b</a></div><div><h1>One &amp; two</h1><p>First text.</p><p>Second text.</p></div><section class='comments'><article><p>I liked this very much indeed.</p></article></section><script>'<p>no</p>'</script>",
])
def test_main_text_leaves_boilerplate_out(page):
    assert main_text.extract(page) == "One & two First text. Second text."
    assert main_text.extract("") == "" and main_text.extract("<p") == ""


@pytest.mark.parametrize("page", [
    "<nav><a href=x>Home</a></nav><div class='content has-sidebar'><h1>One</h1><p>First text.</p><p>Second text.</p><div class='sidebar'><p>About us.</p></div></div>",
    "<div class='site-content right-sidebar'><article><h1>One</h1><p>First text.</p><p>Second text.</p></article></div><div class='sidebar'><p>About us.</p></div>",
    "<div class='elementor-widget-heading'><h1>One</h1></div><div class='elementor-widget-container'><p>First text.</p></div><div class='elementor-widget-container'><p>Second text.</p></div>",
    "<form id='form'><div class='has-comments'><h1>One</h1><p>First text.</p><div class='ad'><p>Buy now.</p></div><p>Second text.</p></div></form><div id='comments'><article><p>I liked this very much indeed.</p></article></div>",
    "<div class='widget'><main><h1>One</h1><p>First text.</p><p>Second text.</p></main></div><div class='related'><article><a href=x>Another page</a></article></div>",
])
def test_main_text_survives_wrappers_named_after_boilerplate(page):
    assert main_text.extract(page) == "One First text. Second text."


def test_formulas_stay_in_their_sentence():
    page = "<article><h1>One</h1><p>Here <math display='block'><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup><mspace/></mrow></math> holds.</p></article>"
    assert main_text.extract(page) == "One Here a=b2 holds."


def test_minimum_cut_equals_trying_every_labelling():
    draw = random.Random(2)
    for _ in range(60):
        n = draw.randint(1, 7)
        gain = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, draw.uniform(0, 2)) for i, j in itertools.combinations(range(n), 2) if draw.random() < 0.5]

        def cost(keep, gain=gain, edges=edges):
            return sum(max(g, 0) if not k else max(-g, 0) for g, k in zip(gain, keep, strict=True)) + sum(w for i, j, w in edges if keep[i] != keep[j])

        assert cost(main_text.minimum_cut(gain, edges)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=n))))
