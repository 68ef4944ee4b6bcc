"""Finds personal data by patterns, gazetteers and context that vote on each span.

Strict patterns give the spans that always count: e-mail and IP addresses,
card numbers with a valid check digit, international phone numbers. Looser
patterns suggest more. On every suggested span several labelers vote;
expectation-maximisation over all documents estimates how far each labeler
can be trusted, without any labelled data, and the probabilities it gives
train the classifier that decides on the loose spans. Only counts of vote
patterns, of which there are a few hundred at most, leave the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import let, read_table

KINDS = ["email", "ip", "card", "phone", "id"]
#: Elements of long arrays that are handled together.
CHUNK = 256

#: Strict patterns. The look-behinds and possessive repeats keep long runs of letters or digits linear.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns: spelled-out addresses, national phone numbers, social security numbers.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?: ?[\[(]dot[\])] ?[a-z0-9-]{1,63}+|\.[a-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
    "id": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
}
#: Words before a span that speak for its kind, and words that speak against any.
CUES = {
    "email": "mail|contact|write|reach",
    "ip": "ip|address|host|server|client",
    "card": "card|visa|credit|payment|account",
    "phone": "phone|tel|call|mobile|cell|fax|contact",
    "id": "ssn|social|security|passport|tax",
}
COUNTER_CUES = "version|isbn|issn|part|serial|order|article|figure|table|chapter|build"
#: Gazetteers: frequent top-level domains, first digits of card issuers, first digits that area codes and numbers can't have.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+|\(?[2-9])",
    "id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}


def chunks(values: Column) -> Column:
    """An array in parts of ``CHUNK`` elements, so that no step below takes time in the square of its size."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / CHUNK).cast("int")), lambda i: F.slice(values, (i * CHUNK + 1).cast("int"), F.lit(CHUNK)))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def sums_before(values: Column) -> Column:
    """For each of some integers, the sum of those before it."""

    def within(parts: Column, sums: Column) -> Column:
        return F.transform(parts, lambda part, i: let(total(F.slice(sums, F.lit(1), i)), lambda base: F.transform(part, lambda _, k: base + total(F.slice(part, F.lit(1), k)))))

    return F.flatten(let(chunks(values), lambda parts: let(F.transform(parts, total), lambda sums: within(parts, sums))))


def pieces(text: Column, pattern: str) -> Column:
    """All matches in order: start (code points), value and the text before, back to the previous match."""

    def placed(found: Column, gaps: Column) -> Column:
        gaps = F.slice(gaps, F.lit(1), F.size(found))
        sizes = F.zip_with(found, gaps, lambda value, gap: F.length(value) + F.length(gap))
        matches = F.arrays_zip(found.alias("value"), gaps.alias("gap"), sums_before(sizes).alias("at"))
        return F.transform(matches, lambda m: F.struct((m["at"] + F.length(m["gap"])).alias("start"), m["value"].alias("value"), F.right(m["gap"], F.lit(40)).alias("before")))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return let(found, lambda x: F.when(F.size(x.found) > 0, placed(x.found, x.gaps)).otherwise(F.array().cast("array<struct<start:int,value:string,before:string>>")))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``, which are looked through part by part."""

    def overlap(a: Column, b: Column) -> Column:
        return (b.start < a.end) & (a.start < b.end)

    parts = F.transform(chunks(F.array_sort(F.transform(others, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))))), lambda part: F.struct(
        F.get(part, F.lit(0)).start.alias("start"), F.array_max(F.transform(part, lambda s: s.end)).alias("end"), part.alias("spans")
    ))
    return let(parts, lambda p: F.filter(spans, lambda c: ~F.exists(p, lambda part: F.coalesce(overlap(c, part), F.lit(False)) & F.exists(part.spans, lambda b: overlap(c, b)))))


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """What a strict match must fulfil beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: let(F.regexp_replace(p, "^0+(?=[0-9])", ""), lambda d: (F.length(d) <= 3) & (F.left(d, F.lit(3)).cast("int") <= 255)))
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(16, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Spans of one pattern: kind (its place in KINDS), start, end, strict, and the labelers' votes."""

    def span(m: Column) -> Column:
        votes = [
            F.lit(strict),
            m.value.rlike(GAZETTEER[kind]),
            m.before.rlike(rf"(?i)\b(?:{CUES[kind]})\w*\W*(?:\w+\W+)?$"),
            ~m.before.rlike(rf"(?i)\b(?:{COUNTER_CUES})\W*$"),
        ]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            m.start.alias("start"),
            (m.start + F.length(m.value)).alias("end"),
            F.lit(strict).alias("strict"),
            F.concat(*[F.when(v, "1").otherwise("0") for v in votes]).alias("votes"),
        )

    found = pieces(text, pattern)
    return F.transform(F.filter(found, lambda m: holds(kind, m.value)) if strict else found, span)


def candidate_spans(text: Column) -> Column:
    """Strict spans, and the loose ones that overlap none of them. Texts without digits or signs cost one short search."""
    none = F.array().cast("array<struct<kind:int,start:int,end:int,strict:boolean,votes:string>>")
    digits = ~text.rlike("[0-9]")
    gate = {"email": ~text.contains("@"), "phone": digits | ~text.contains("+"), "ip": digits, "card": digits}
    loose_gate = {"email": ~text.rlike(r"(?i)[\[(]at[\])]"), "phone": digits, "id": digits}
    strict = F.concat(*[F.when(gate[k] | text.isNull(), none).otherwise(_spans(text, k, p, True)) for k, p in STRICT.items()])
    loose = F.concat(*[F.when(loose_gate[k] | text.isNull(), none).otherwise(_spans(text, k, p, False)) for k, p in LOOSE.items()])
    return let(
        F.struct(strict.alias("s"), loose.alias("l")),
        lambda x: F.concat(x.s, F.when((F.size(x.l) > 0) & (F.size(x.s) > 0), apart(x.l, x.s)).otherwise(x.l)),
    )


def estimate(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability that spans of each vote pattern are personal data, by expectation-maximisation.

    Labelers err independently, each with its own rate of true and of false
    alarms; they start out as better than chance. One count per pattern is
    added to every rate, so that a labeler which always agrees stays fallible.
    """
    if not counts:
        return {}
    n = len(next(iter(counts)))
    prior, hit, alarm = 0.5, [0.8] * n, [0.3] * n
    share: dict[str, float] = {}
    for _ in range(rounds):
        for v in counts:
            yes = prior * math.prod(h if x == "1" else 1 - h for x, h in zip(v, hit, strict=True))
            no = (1 - prior) * math.prod(a if x == "1" else 1 - a for x, a in zip(v, alarm, strict=True))
            share[v] = yes / (yes + no)
        real = sum(c * share[v] for v, c in counts.items())
        fake = sum(counts.values()) - real
        prior = (real + 1) / (real + fake + 2)
        hit = [(sum(c * share[v] for v, c in counts.items() if v[i] == "1") + 4) / (real + 5) for i in range(n)]
        alarm = [(sum(c * (1 - share[v]) for v, c in counts.items() if v[i] == "1") + 1.5) / (fake + 5) for i in range(n)]
    return share


def train(counts: dict[str, int], share: dict[str, float], steps: int = 2000) -> list[float]:
    """Weights (bias first) of a logistic classifier of votes, fitted to the estimated probabilities."""
    n = len(next(iter(counts), ""))
    total = sum(counts.values()) or 1
    weights = [0.0] * (n + 1)
    for _ in range(steps):
        slope = [1e-4 * w for w in weights]
        for v, c in counts.items():
            x = [1.0, *map(float, v)]
            p = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x, strict=True))))
            for i, f in enumerate(x):
                slope[i] += c / total * (p - share[v]) * f
        weights = [w - 0.5 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def fit(docs: DataFrame) -> list[float]:
    """Train the span classifier on all spans of ``docs`` (text)."""
    rows = docs.select(F.explode(candidate_spans(F.col("text"))).alias("span")).groupBy("span.votes").count().collect()
    counts = {r["votes"]: r["count"] for r in rows}
    return train(counts, estimate(counts))


def find_spans(text: Column, weights: list[float]) -> Column:
    """Spans of personal data by kind and start: kind (place in KINDS), start, end (exclusive), strict. None in null and empty texts."""

    def accepted(s: Column) -> Column:
        score = F.lit(weights[0])
        for i, w in enumerate(weights[1:]):
            score = score + F.substring(s.votes, i + 1, 1).cast("int") * w
        return s.strict | (score > 0)

    return F.array_sort(F.transform(F.filter(candidate_spans(text), accepted), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict"))))


def _listed(spans: Column) -> Column:
    names = F.lit(KINDS)
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = docs.select("doc_id", find_spans(F.col("text"), fit(docs)).alias("spans"))
    rows = rows.withColumn("strict", F.filter("spans", lambda s: s.strict))
    count = lambda kind: F.size(F.filter("strict", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, STRICT), F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def merged(spans: Column) -> Column:
    """The spans in order, overlapping ones joined into one of the first one's kind: start, end, kind."""

    def add(out: Column, s: Column) -> Column:
        last = F.get(out, F.size(out) - 1)
        joined = F.struct(last.start.alias("start"), F.greatest(last.end, s.end).alias("end"), last.kind.alias("kind"))
        return F.when(last.end > s.start, F.concat(F.slice(out, F.lit(1), F.size(out) - 1), F.array(joined))).otherwise(F.array_append(out, F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    # Of spans that start together, the longest comes first.
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), (-s.end).alias("before"), s.end.alias("end"), s.kind.alias("kind"))))
    return F.aggregate(ordered, F.array().cast("array<struct<start:int,end:int,kind:int>>"), add)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in angle brackets; spans that overlap are replaced as one."""
    spans = find_spans(F.col("text"), fit(docs))
    names = F.lit(KINDS)

    def blank(text: Column, found: Column) -> Column:
        # From the last span to the first, so that earlier places stay valid.
        return F.aggregate(
            F.reverse(merged(found)),
            F.struct(text.alias("head"), F.lit("").alias("tail")),
            lambda a, s: F.struct(
                F.left(a["head"], s.start).alias("head"),
                F.concat(F.lit("<"), F.get(names, s.kind), F.lit(">"), F.substring(a["head"], s.end + 1, F.length(a["head"])), a["tail"]).alias("tail"),
            ),
            lambda a: F.concat(a["head"], a["tail"]),
        )

    return docs.withColumn("text", let(spans, lambda s: F.when(F.size(s) > 0, blank(F.col("text"), s)).otherwise(F.col("text"))))
