"""Find and remove personal data, and the words that give it away.

Addresses and numbers are found by pattern. A name that only occurs in documents
with one e-mail address reveals it even when the address is gone. Over the whole
corpus, `disclosure` compares how many documents hold a term and an entity with
how many hold either: pointwise mutual information as a share of the information
that the entity itself carries. Terms at or above a threshold are removed wherever
they stand in documents with the entity.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.rows import map_texts, numbered
from skysift.sinks.parquet import stage
from skysift.sinks.storage import fresh_path

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
#: The part of an e-mail address from the @; the part before it is found by
#: stepping back, so that long runs of letters without an @ cost nothing.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
TERM = re.compile(r"[^\W\d_]{2,}")
#: What tells passages with an entity apart: terms on either side of it, within
#: so many characters.
NEAR, REACH = 4, 80
#: Share of an entity's information that a term may reveal. The share counts for
#: e / (e + SMOOTHING) if e different passages show the entity with the term.
THRESHOLD, SMOOTHING = 0.8, 0.4


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind (email, ip, card, phone), then start."""
    found, free, previous = [], 0, 0
    for m in DOMAIN.finditer(text):
        # Characters before an @ cannot hold another @.
        left = text[max(free, text.rfind("@", previous, m.start()) + 1, previous) : m.start()]
        size = len(left) - len(left.rstrip(LOCAL))
        previous = m.start() + 1
        if size:
            found.append(("email", m.start() - size, m.end()))
            free = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _evidence(text: str, entities) -> tuple[list[dict], list[dict]]:
    """Each entity with its passage (hashes), and each term of the text with its places."""
    if not entities:
        return [], []
    held, places = [], {}
    taken = sorted((start, end) for _, start, end in entities)
    for kind, start, end in entities:
        before = [m[0].lower() for m in TERM.finditer(text, max(0, start - REACH), start)][-NEAR:]
        after = [m[0].lower() for m in TERM.finditer(text, end, end + REACH)][:NEAR]
        entity = xxhash.xxh64_intdigest(text[start:end].lower(), 1) >> 1
        held.append({"entity": entity, "passage": xxhash.xxh64_intdigest(" ".join(before + after), 2) >> 1})
    next_taken = 0
    for m in TERM.finditer(text):
        while next_taken < len(taken) and taken[next_taken][1] <= m.start():
            next_taken += 1
        if next_taken == len(taken) or m.end() <= taken[next_taken][0]:
            places.setdefault(m[0].lower(), []).append({"start": m.start(), "end": m.end()})
    return held, [{"term": t, "places": p} for t, p in places.items()]


def _term_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """How many documents hold each term; the null term stands for all of them."""

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(set(TERM.findall((text.as_py() or "").lower())))
            counts[None] += batch.num_rows
            if len(counts) > 200_000:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    parts = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "term string, n long")
    return parts.groupBy("term").agg(F.sum("n").alias("n_term"))


def _counted(counts: Counter) -> pa.RecordBatch:
    columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["term", "n"])


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data and of the terms that reveal it.

    Returns one row per input row: id, text_key (hash of the text) and spans
    (array of kind, start, end in code points, end exclusive) by kind: email,
    ip, card, phone, then term. A null or empty text has an empty array. A term
    counts as revealing in documents with the entity it reveals, nowhere else;
    copying all documents changes nothing. Null and repeated ids are kept apart
    by their texts.
    """

    def run(texts):
        for text in texts:
            text = text or ""
            entities = find_entities(text)
            yield [dict(zip(("kind", "start", "end"), s)) for s in entities], *_evidence(text, entities)

    span = "array<struct<kind:string,start:int,end:int>>"
    held, terms = "array<struct<entity:long,passage:long>>", "array<struct<term:string,places:array<struct<start:int,end:int>>>>"
    keyed = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"), F.xxhash64(f"`{text_col}`").alias("text_key"))
    found = map_texts(keyed, "_text", f"spans {span}, held {held}, terms {terms}", run, ["_id", "text_key"])
    found = stage(found.withColumn("doc", F.xxhash64("_id")), fresh_path(docs.sparkSession, "personal-data"))
    counts = stage(_term_counts(keyed, "_text"), fresh_path(docs.sparkSession, "personal-data"))  # read twice

    revealing = disclosure(found, counts).groupBy("doc", "text_key").agg(F.array_sort(F.flatten(F.collect_set("places"))).alias("places"))
    of_kind = F.transform("places", lambda p: F.struct(F.lit("term").alias("kind"), p.start.alias("start"), p.end.alias("end")))
    spans = F.concat("spans", F.coalesce(of_kind, F.array().cast(span))).alias("spans")
    return found.drop("held", "terms").join(revealing, ["doc", "text_key"], "left").select(F.col("_id").alias(id_col), "text_key", spans)


def disclosure(found: DataFrame, term_counts: DataFrame) -> DataFrame:
    """The places of terms that reveal an entity of their document.

    With c documents that hold the entity, t the term, b both, and n documents in
    all, the share is log(b * n / (c * t)) / log(n / c): 1 if the term occurs in no
    other document. Only terms rare enough to reach the threshold are paired.
    """
    doc = ["doc", "text_key"]
    n = float(term_counts.where("term is null").agg(F.sum("n_term")).first()[0] or 1)
    held = found.select(*doc, F.inline("held")).distinct()
    often = held.groupBy("entity").agg(F.count_distinct(*doc).alias("c"), F.count_distinct("passage").alias("passages"))
    # One passage never reaches the threshold.
    enough = F.col("passages") / (F.col("passages") + SMOOTHING) >= THRESHOLD
    held = held.join(often.where(enough), "entity").drop("passages")
    # Since b <= c, a share of THRESHOLD needs t <= n^(1 - THRESHOLD) * c^THRESHOLD.
    bound = (n ** (1 - THRESHOLD) * F.max("c") ** THRESHOLD + 1).alias("bound")
    terms = found.where(F.size("held") > 0).join(held.groupBy(*doc).agg(bound), doc).select(*doc, "bound", F.inline("terms"))
    rare = terms.join(term_counts, "term").where(F.col("n_term") <= F.col("bound")).drop("bound").dropDuplicates([*doc, "term"])
    rare = stage(rare, fresh_path(found.sparkSession, "personal-data"))
    pairs = rare.drop("places").join(held, doc)
    share = F.log(F.col("b") * n / (F.col("c") * F.col("n_term"))) / F.log(n / F.col("c"))
    revealing = (
        pairs.groupBy("entity", "term", "c", "n_term")
        .agg(F.count_distinct(*doc).alias("b"), F.count_distinct("passage").alias("e"))
        .where(share * F.col("e") / (F.col("e") + SMOOTHING) >= THRESHOLD)
    )
    told = held.select(*doc, "entity").distinct().join(revealing.select("entity", "term"), "entity").select(*doc, "term").distinct()
    return rare.join(told, [*doc, "term"]).select(*doc, "places")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each span replaced by its kind: [EMAIL]."""
    rows, key, text = numbered(docs, id_col, text_col)
    terms = (
        find(rows, key, text)
        .select(f"`{key}`", "text_key", F.filter("spans", lambda s: s.kind == "term").alias("_terms"))
        .where(F.size("_terms") > 0)
        .toDF("_id", "_text_key", "_terms")
        .dropDuplicates(["_id", "_text_key"])
    )
    same = F.col(f"`{key}`").eqNullSafe(F.col("_id")) & (F.xxhash64(f"`{text}`") == F.col("_text_key"))
    joined = rows.join(terms, same, "left")

    def run(texts, terms):
        for whole, extra in zip(texts, terms):
            if whole is None:
                yield (None,)
                continue
            spans = find_entities(whole) + [("term", s["start"], s["end"]) for s in extra or ()]
            out, at = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in spans):
                if start >= at:
                    out += [whole[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            yield ("".join([*out, whole[at:]]),)

    others = [c for c in rows.columns if c != text]
    clean = map_texts(joined, [text, "_terms"], "_clean string", run, others)
    return clean.withColumnRenamed("_clean", text).select(*rows.columns).toDF(*docs.columns)
