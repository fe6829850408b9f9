"""Main text of web pages, without what their site repeats on every page.

Pages of one host come from a template. For each element path, its occurrence
vector tells how often every page of the host has it. Paths with equal vectors
form a class, and a class is valid if enough pages carry it; valid classes
nest by their paths and make up the template. Text that stands in the same
template slot with the same words on all pages belongs to the template; the
remaining slots hold the pages' own text. Inside them, elements that say what
they are (menus, adverts, forms) are left out.

Vectors are never built: the sum of one hash per page and count is equal for
equal vectors, and a sum needs no group in one place.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.llm.rows import map_texts
from skysift.sinks.storage import fresh_path

#: Pages that must carry a class, at least.
SUPPORT = 3
#: Template slots up to this number are sent to every task; more are joined.
SENT_SLOTS = 200_000

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
LABELS = re.compile(r"""(?i)(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that end by themselves when the next block begins.
OPEN_ENDED = {"p", "li", "dt", "dd"}
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "menu"}
#: Elements whose id names their subject when they stand in an article.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
#: Names in class, id or role of something beside the text.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer form login menu modal nav navbar navigation newsletter notice"
    " popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Parts of a name that say nothing of its subject: comment-list, ad-slot.
HOLDERS = set(
    "area bar block body box container content entry form footer header heading holder inner item items link links list"
    " main outer panel post posts reader readers section site slot strip thread top bottom left right user users wrap wrapper".split()
)
#: What readers wrote, even where an article holds it as a section.
READERS = {"comment", "comments", "disqus"}


def is_beside(name: str, words: set[str] = SIDE_WORDS) -> bool:
    """Whether a name speaks of something beside the text, and of nothing else."""
    parts = set(re.split(r"[-_]+", name)) - {""}
    return not parts.isdisjoint(words) and parts <= words | SIDE_WORDS | HOLDERS


class Block:
    """A run of text between block borders: its slot (a hash of the path), its words, and whether it is
    in an article (2), in one inside a wrapper that seems beside the text (1) or in none (0)."""

    __slots__ = ("path", "parts", "main")

    def __init__(self, path: int, main: int):
        self.path, self.main, self.parts = path, main, []


def read_page(html: str) -> tuple[list[Block], Counter]:
    """Blocks of text in page order, and how often each element path occurs."""
    blocks, paths, unclosed = [Block(0, 0)], Counter(), Counter()
    # Tag, path, left out (2: by an element such as nav, 1: by a mere wrapper), in an article (as in Block).
    stack: list[tuple[str, int, int, int]] = []
    at, size = 0, len(html)

    def state():
        return stack[-1][1:] if stack else (0, 0, 0)

    def add(text):
        if text and not state()[1]:
            blocks[-1].parts.append(text)

    while at < size:
        start = html.find("<", at)
        if start < 0:
            add(html[at:])
            break
        add(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        m = TAG.match(html, start)
        if not m:
            if html.startswith(("<!", "<?", "</"), start):
                end = html.find(">", start)
                at = size if end < 0 else end + 1
            else:
                add("<")
                at = start + 1
            continue
        at, closing, tag, attributes = m.end(), m[1], m[2].lower(), m[3]
        if closing:
            while unclosed[tag]:
                last = stack.pop()[0]
                unclosed[last] -= 1
                if last == tag:
                    break
        elif tag in RAW:
            end = re.compile(f"(?i)</{re.escape(tag)}[^>]*>").search(html, at)
            at = end.end() if end else size
            continue
        elif tag not in VOID:
            if tag not in INLINE:
                while stack and stack[-1][0] in OPEN_ENDED | INLINE and any(s[0] in OPEN_ENDED for s in stack[-8:]):
                    unclosed[stack.pop()[0]] -= 1
            path, out, main = state()
            named = [(x[0].lower(), "".join(x[1:]).lower()) for x in LABELS.findall(attributes)] if attributes else []
            labels = re.findall(r"[a-z]+", " ".join(v for _, v in named)) if named else []
            path = _hash(f"{path}/{tag}.{'.'.join(labels)}")
            if tag in ("article", "main") or any(n == "role" and "main" in v.split() for n, v in named):
                out, main = (0, 1) if out == 1 else (out, main or 2)
            elif tag in LEFT_OUT and tag != "form" or tag == "header" and not main:
                out = 2
            elif tag not in ("html", "body"):
                beside = any(
                    is_beside(w, READERS if n == "id" and main and tag in TITLED else SIDE_WORDS) for n, v in named for w in v.split()
                )
                if tag == "form" or beside:
                    out = out or 1
            stack.append((tag, path, out, main))
            unclosed[tag] += 1
            paths[path] += 1
        if tag not in INLINE:
            path, _, main = state()
            blocks.append(Block(path, main))
    return blocks, paths


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(), 3) >> 2


def _words(block: Block) -> str:
    return " ".join(unescape("".join(block.parts)).split())


def main_text(html: str, template: set[int]) -> str:
    """Text of the article or, without one, of all slots but the template's.

    An article inside a wrapper that seems beside the text counts if no other has text.
    """
    texts = [(b, words) for b in read_page(html)[0] if (words := _words(b))]
    if article := max((b.main for b, _ in texts), default=0):
        return " ".join(words for b, words in texts if b.main == article)
    return " ".join(words for b, words in texts if b.path not in template)


def host_of(url):
    """The host in a URL, in lower case; empty for null or without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def template_slots(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """host (hashed) and slot: where a host repeats the same text on its pages."""

    def run(ids, texts):
        for i, html in zip(ids, texts):
            blocks, paths = read_page(html or "")
            words: dict[int, list[str]] = {}
            for b in blocks:
                if not b.main and b.parts:
                    words.setdefault(b.path, []).append(_words(b))
            yield (
                [
                    {"slot": p, "vector": _hash(f"{i} {n}"), "words": _hash(" ".join(words[p])) if p in words else None}
                    for p, n in paths.items()
                ],
            )

    hosted = pages.select(f"`{id_col}`", f"`{html_col}`", F.xxhash64(host_of(F.col(f"`{url_col}`"))).alias("_host"))
    fields = "slots array<struct<slot:long,vector:long,words:long>>"
    slots = map_texts(hosted, [id_col, html_col], fields, run, ["_host"]).select("_host", F.inline("slots"))
    by_slot = slots.groupBy("_host", "slot").agg(
        F.count("*").alias("pages"),
        F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector"),
        F.count("words").alias("with_words"),
        F.min("words").alias("low"),
        F.max("words").alias("high"),
    )
    alike = Window.partitionBy("_host", "vector")
    return (
        by_slot.where(F.col("pages") >= SUPPORT)
        .withColumn("members", F.count("*").over(alike))
        .where("members > 1 and with_words = pages and low = high")
        .select("_host", "slot")
    )


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """id, url and text of each page; empty for a null or empty page.

    White space inside a block becomes one blank, and blocks are joined by one
    blank in page order. Pages of hosts with few pages have no template and
    keep all slots that do not say they are something else.
    """
    spark, path = pages.sparkSession, fresh_path(pages.sparkSession, "templates")
    template_slots(pages, id_col, url_col, html_col).write.parquet(path)
    slots = spark.read.parquet(path)
    by_host = slots.groupBy("_host").agg(F.collect_list("slot").alias("_slots")).withColumnRenamed("_host", "_of")
    if slots.count() <= SENT_SLOTS:
        by_host = F.broadcast(by_host)
    rows = pages.select(*(F.col(f"`{c}`") for c in (id_col, url_col, html_col)))
    rows = rows.join(by_host, F.xxhash64(host_of(F.col(f"`{url_col}`"))) == F.col("_of"), "left")

    def run(texts, templates):
        return ((main_text(t or "", set(s or ())),) for t, s in zip(texts, templates))

    return map_texts(rows, [html_col, "_slots"], "text string", run, [id_col, url_col])
