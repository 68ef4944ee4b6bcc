"""Personal data, benchmark items, main text and near duplicates on hard inputs made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from walletscore.llm import decontamination, main_text, near_duplicates, personal_data

# The strict patterns without any help against long texts.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 - (i + 1) % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_strict_spans_match_plain_patterns(spark):
    """Invented addresses and numbers, whole and broken."""
    draw = random.Random(8)
    parts = ["a@b.c", "@", ".", "x", "é", " ", "-", "+", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+33 (1) 23-45.67", "0", "7", "12", "\n", "[at]", "a.b"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1500)] + [None, "", "a@b.c " * 700]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    found = 0
    for text, spans in df.select("text", personal_data.find_spans(F.col("text"), [-1.0, 0.0, 0.0, 0.0, 0.0])).collect():
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if holds(k, m[0])]
        assert [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in spans if s["strict"]] == want
        found += len(want)
    assert found > 2000


@pytest.mark.parametrize("text", ["a1[at]b" + ".c" * 500_000, "x[at]y.zz " * 100_000, "+33123456789, 202-555-0123; " * 35_000])
def test_spans_in_very_long_texts(spark, text):
    start = time.monotonic()
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(F.size(personal_data.candidate_spans(F.col("text")))).first()[0] >= 1
    assert time.monotonic() - start < 60


def test_short_items_are_found_in_long_texts(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    docs = spark.createDataFrame([(1, f"{filler} Which planet? {filler}"), (2, f"which {filler} planet"), (3, "planet"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("two", "which planet"), ("four", "w7 w8 w9 w10"), ("none", "?"), ("null", None)], "item_id string, text string")
    key = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    found = decontamination.contained_items(docs, items).join(key, "text_key").select("doc_id", "item_id", "containment").collect()
    assert sorted(map(tuple, found)) == [(1, "four", 1.0), (1, "two", 1.0), (2, "four", 1.0)]


def test_one_document_of_each_class_keeps_columns_with_any_name(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(2, text, 5, 6, 7), (1, text, 5, 6, 7), (3, "other words", 5, 6, 7), (None, None, 5, 6, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept_id long, kept_key long, class_key long")
    kept = near_duplicates.one_of_each(df)
    assert kept.columns == df.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3]


def test_short_paragraphs_between_adverts_stay():
    advert = "<div class=ad>Buy</div>"
    page = f"<h1>Title</h1><p>Short one.</p>{advert}<p>Short two.</p>{advert}<p>Short three.</p>"
    assert main_text.extract(page) == "Title Short one. Short two. Short three."


@pytest.mark.parametrize("page", ["<div>" * 200_000, "<div>x" * 160_000, "<p>ab cd. " * 100_000, "<p>ab cd.<p><a href=x>z</a>" * 30_000])
def test_long_pages_take_seconds(page):
    start = time.monotonic()
    main_text.extract(page)
    assert time.monotonic() - start < 30
