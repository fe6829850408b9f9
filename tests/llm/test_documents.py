"""Operators on single documents, on odd rows that the tests make up."""

import hashlib
import math
import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from skysift.llm import bpe, contamination, page_text, personal_data, quality, quality_rules, queries, secret_scan

SCHEMA = "doc_id long, text string, spans string, _hits int, draw int, text_key int, C0 int"
ODD = ["", None, " \n\t", "a", "é漢字 👍🏽 'll  x y", "word " * 20_000, "<|endoftext|> a<|endoftext|>"]


def frame(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "clash", 1, 2, 3, 4) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA).coalesce(1)


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library(spark):
    library = Tokenizer.from_file(path())
    docs = frame(spark, [*ODD, "It's they'll  do\n\n so!!"])
    encoded = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path()), path(), ["doc_id", "n_tokens", "ids"]).collect()}
    counted = {r.doc_id: r for r in bpe.count_tokens(docs, path(), 5).collect()}
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoded[r.doc_id].ids, "<u4").tolist() == ids
        assert encoded[r.doc_id].text == (r.text or "")
        assert (counted[r.doc_id].n_tokens, counted[r.doc_id].over_limit) == (len(ids), len(ids) > 5)
        fits = (r.text or "")[: counted[r.doc_id].budget_chars]
        assert len(library.encode(fits, add_special_tokens=False).ids) <= 5
    assert bpe.encode(docs.where("false"), path()).count() == 0


def test_prefix_counts_equal_encodings_of_the_prefixes():
    library, vocabulary = Tokenizer.from_file(path()), bpe.vocabulary(path())
    for text in ["They'll say  \n\n 'tis 1234!!! <|endoftext|>so", " \t x", "l'été 漢字  "]:
        counts = vocabulary.prefix_counts(text)
        for end in range(len(text) + 1):
            assert counts.at(end) == len(library.encode(text[:end], add_special_tokens=False).ids)


def test_secrets(spark):
    key = "q7RkZ2vB9xLm4TnW8sYd3HfJ"  # made up for this test
    texts = [
        f'x password = "{"ab12" * 4}" y',
        "AKIA" + "Z9" * 8 + " 0123456789abcdef0 0123456789abcde",
        f"see {key} here",
        "a 4d36e96e-e325-11ce-bfc1-08002be10318 and some-long-name-of-a-file or loooooooooooooooooooooooong",
        *ODD,
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan(frame(spark, texts)).collect()}
    assert [s[0] for s in got[0]] == ["assign", "hex"][: len(got[0])] and got[0][0] == ("assign", 2, 30)
    assert got[1] == [("access", 0, 20), ("hex", 21, 38)]
    assert got[2] == [("entropy", 4, 4 + len(key))]
    assert not any(got[i] for i in range(3, len(texts)))


def test_random_letters_are_secrets_and_words_are_not():
    # Keys made up for this test.
    for key in ("qWcRkZpBvXmLtNsYdHfJ", "xkqvjzwpfmbtgrhcdlny", "QZXKVJWPFMBTGRHCDLNYSAOU", "home/user/qWcRkZpBvXmLtNsYdHfJ/file"):
        assert [s[0] for s in secret_scan.find_secrets(f"see {key} here")] == ["entropy"]
    words = "Donaudampfschifffahrtsgesellschaft getUserAccountNameByIdentifier docs/reference/chapter-one-introduction2024 "
    assert not secret_scan.find_secrets(words + "abcdefghijklmnopqrstuvwxyz")
    assert [s[0] for s in secret_scan.find_secrets("no 83749283748291048273")] == ["hex"]


def test_links_and_file_names_are_no_secrets(spark):
    names = ["https://example.com/2024/01/some-article-title-here", "img_20240131_holiday_photo_large", "home/user/project_v2/src/module3/test_files"]
    keys = ["q7RkZ2vB9xLm4TnW8sYd3HfJ", "see img_2024/q7RkZ2vB9xLm4TnW8sYd3HfJ"]  # made up for this test
    got = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan(frame(spark, names + keys)).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["entropy"], 4: ["entropy"]}
    assert secret_scan.scan(frame(spark, names).where("false")).count() == 0


def test_words_of_the_corpus_are_learnt(spark):
    word = "xqzvkwjfphdgbcmxrtnl"  # made up: no language has such words
    assert secret_scan.find_secrets(word)
    docs = frame(spark, [f"{word} and {word.upper()}"] * 30)
    assert not secret_scan.find_secrets(word, secret_scan.learn_pairs(docs))


def test_rulers_with_a_number_end_at_once():
    assert not secret_scan.find_secrets("-" * 40 + "12345")
    secret_scan.find_secrets("-_" * 100_000 + "12345")


def test_span_reports(spark, tmp_path):
    # Addresses, numbers and keys are made up for this test.
    texts = ["10.0.0.1 a@b.example 10.0.0.2", 'token: "abcdef-0123456789abcdef" AKIA' + "Z9" * 8, None]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def digest(spans):
        return hashlib.sha256(spans.encode()).hexdigest()

    got = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert (got[0].n_email, got[0].n_ip, got[0].n_card, got[0].n_phone) == (1, 2, 0, 0)
    assert got[0].spans == "email:9:20,ip:0:8,ip:21:29" and got[0].base_sha256 == digest(got[0].spans)
    assert got[2].spans == "" and got[2].base_sha256 == digest("")
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 1, 1)
    assert got[1].spans == "assign:0:31,hex:15:31,access:33:53" and got[1].base_sha256 == digest(got[1].spans)


def test_window_entropy_equals_a_fresh_count():
    text, n = "abcabcabcabcabcabcabcab0123456789xyzuvwABCDEFG", secret_scan.WINDOW

    def entropy(part):
        return -sum(part.count(c) / n * math.log2(part.count(c) / n) for c in set(part))

    covered = {i for s, e in secret_scan.random_spans(text, 3.5) for i in range(s, e)}
    want = {i for s in range(len(text) - n + 1) if entropy(text[s : s + n]) >= 3.5 for i in range(s, s + n)}
    assert covered == want


def test_terms_that_reveal_an_entity(spark):
    # Invented people and addresses.
    texts = [f"w{'abcdefgh'[i]}x then Zorblatt zb@mail.example wrote of the day q{'abcdefgh'[i]}" for i in range(6)]
    texts += ["then the day wrote of the day"] * 30 + ["call +1 (555) 010-9999 or 4111 1111 1111 1111, 10.0.0.1"]
    docs = frame(spark, [*texts, *ODD])
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal_data.find(docs).collect() if r.spans}
    assert found[0] == [("email", "zb@mail.example"), ("term", "Zorblatt")]
    assert [k for k, _ in found[36]] == ["ip", "card", "phone"] and len(found) == 7
    clean = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert clean[0].text == "wax then [TERM] [EMAIL] wrote of the day qa"
    assert clean[0].text_key == 3 and clean[38].text is None and len(clean) == len(texts) + len(ODD)
    assert personal_data.sanitise(docs.where("false")).count() == 0


def test_disclosure_equals_a_count_of_all_pairs(spark):
    # Invented texts and addresses.
    rnd = random.Random(3)
    common = [f"{a}{b}" for a in ("lo", "ma", "ti", "se") for b in ("ren", "vik", "tol", "dan")]
    texts = []
    for i in range(120):
        words = rnd.choices(common, k=30)
        who = rnd.choice([None, None, ("ann@x.example", "Ostrava"), ("bob@y.example", "Quimper"), ("eve@z.example", rnd.choice(common))])
        if who:
            words.insert(rnd.randrange(30), who[0])
            words.insert(rnd.randrange(30), who[1])  # anywhere in the document
            words.append(who[1])
        texts.append(" ".join(words))
    texts += ["", None, "Quimper alone", "once@only.example Zanzibar"]
    for copies in (1, 7):
        rows = [(i, t, "x") for i, t in enumerate(texts * copies)]
        got = personal_data.find(spark.createDataFrame(rows, "id long, text string, term string").repartition(5), "id").collect()
        found = {r["id"]: {(s.start, s.end) for s in r.spans if s.kind == "term"} for r in got}
        want = plain_disclosure([t or "" for t in texts])
        assert found == {i: want[i % len(texts)] for i in range(len(rows))}
    revealed = {texts[i][a:b] for i, spans in want.items() for a, b in spans}
    assert revealed == {"Ostrava", "Quimper"}


def plain_disclosure(texts):
    """Places of revealing terms in each text, from all pairs of terms and entities."""
    terms = [{m[0].lower() for m in personal_data.TERM.finditer(re.sub(r"\S+@\S+", "@", t))} for t in texts]
    entities = [{w for w in t.split() if "@" in w} for t in texts]
    out = {i: set() for i in range(len(texts))}
    for entity in set().union(*entities):
        with_entity = [i for i, e in enumerate(entities) if entity in e]
        for term in set().union(*(terms[i] for i in with_entity)):
            both = [i for i in with_entity if term in terms[i]]
            n, t = len(texts), sum(term in x for x in terms)
            share = math.log(len(both) * n / (len(with_entity) * t)) / math.log(n / len(with_entity))
            seen = len({texts[i] for i in both})
            if share * seen / (seen + personal_data.SMOOTHING) >= personal_data.THRESHOLD:
                for i in both:
                    out[i] |= {m.span() for m in personal_data.TERM.finditer(texts[i]) if m[0].lower() == term}
    return out


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1 (" * 50_000, "a@b" * 80_000):
        personal_data.find_entities(text)
        secret_scan.find_secrets(text)


def test_benchmark_passages(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven twelve"
    bench = spark.createDataFrame(
        [(7, item), (3, "Short item"), (9, "the the the the the the the the the the the"), (1, None), (None, "x y"), (7, item)],
        "item_id int, text string",
    )
    texts = [
        "zero " + " ".join(item.split()[:10]).upper() + ", eleven x",
        " ".join(item.split()[:9]),
        "a short, ITEM!",
        "the " * 15,
        *ODD,
    ]
    for size in (10**9, 60):  # one pass, then several
        monkeypatch.setattr(contamination, "BLOCK_CHARS", size)
        got = {r.doc_id: (r._n_words, r._hits, r._items) for r in contamination.find(frame(spark, texts), bench).collect()}
        assert got[0] == (13, list(range(1, 12)), ["7"])
        assert got[1] == (9, [], []) and got[2] == (3, [1, 2], ["3"])
        assert got[3] == (15, list(range(15)), ["9"]) and got[5] == (0, [], [])
    assert contamination.drop_contaminated(frame(spark, texts), bench).count() == len(texts) - 3


def test_rules(spark):
    text = "a b c d e f\n\na b c d e f\n a b c d e f"
    counts, _ = quality_rules.statistics(text)
    assert counts == [18, 18, 0, 1, 18]
    words = re.findall("[^ \t-\r]+", "x a b c d e y a b c d e b c d e z")
    assert quality_rules.repeated_window_words([w.encode() for w in words]) == 10
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 0), (2, None)], "doc_id long, quality int")
    docs = frame(spark, [*ODD, text, " ".join(f"w{i}" for i in range(50))])
    trees = quality_rules.train(docs, labels)
    got = {r.doc_id: r for r in quality_rules.judge(docs, trees).collect()}
    assert got[0].base_failed and got[1].base_failed and got[5].base_failed and not got[8].base_failed
    assert not got[7].kept and quality_rules.train(docs.where("false"), labels).leaf.sum() == 0


def test_trees_learn_and_obey_their_constraints():
    rnd = np.random.default_rng(0)
    x = rnd.random((4000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * rnd.standard_normal(4000)) < 0.6).astype(float)
    trees = quality_rules.fit(x[:3000], y[:3000], [-1, 0, 0])
    assert ((trees.score(x[3000:]) > 0) == y[3000:]).mean() > 0.88
    for other in rnd.random((20, 2)):
        line = np.column_stack([np.linspace(0, 1, 200), np.tile(other, (200, 1))])
        assert (np.diff(trees.score(line)) <= 1e-9).all()


def test_importance_resampling(spark):
    good = [f"the cat sat on mat number {i} and saw the dog" for i in range(200)]
    bad = [f"BUY!! NOW!! PILLS{i}!! CHEAP!! CHEAP!! DEAL!! BUY!! NOW!! PILLS{i}!! CHEAP!!" for i in range(200)]
    docs = frame(spark, good + bad + ODD[:5])
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select(docs, labels).where("kept").collect()}
    assert len(kept & set(range(200))) > 195 and not kept & set(range(200, 400))
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == kept
    assert quality.keep_good(docs.where("false"), labels).count() == 0
    values = spark.createDataFrame([(float(v),) for v in [5, 5, 5, -3, 1e9, 0.25, 7]], "v double")
    assert [quality.kth_greatest(values, "v", k) for k in range(1, 8)] == [1e9, 7, 5, 5, 5, 0.25, -3]


def test_toxic_documents_go_however_well_written(spark):
    # Made up for this test: well-written texts, some with an insult.
    texts = [f"the cat sat on mat number {i} and saw the {'stupid' if i % 4 == 0 else 'other'} dog" for i in range(400)]
    docs = frame(spark, texts + ODD[:5])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select(docs, labels).where("kept").collect()}
    held_out = range(200, 400)
    assert not [i for i in held_out if i % 4 == 0 and i in kept]
    assert len([i for i in held_out if i % 4 and i in kept]) > 145
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == kept


def test_names_that_only_contain_a_side_word_keep_their_text():
    def text(html):
        return page_text.main_text(html, set())

    article = "<article>a<section id='related-work'>b</section><h2 id=search>c</h2><section id=notice>d</section></article>"
    assert text(article) == "a b c d"
    for wrapper in ("div class='has-sidebar'", "div class=modal", "form id=page"):
        assert text(f"<{wrapper}>{article}</{wrapper.split()[0]}>") == "a b c d"
    assert text(f"{article}<div class='wide related'><article>teaser</article></div>") == "a b c d"
    assert text("<article>a<div class=comments><article>reply</article></div></article>") == "a"
    assert text("<aside><article>teaser</article></aside><p data-id=search>own</p><div id=search>find</div>") == "own"


def test_reader_comments_and_other_side_text_in_an_article():
    names = ("class=comment-list", "class='user-comments'", "class=cookie-notice", "class=ad-slot", "class=related-posts", "id=comments")
    for name in names:
        assert page_text.main_text(f"<article><p>a</p><section {name}><p>b</p></section><p>c</p></article>", set()) == "a c"
    for name in ("has-sidebar", "related-work", "commentary", "ad-hoc"):
        assert page_text.main_text(f"<article><p>a</p><div class={name}>b</div></article>", set()) == "a b"


def test_deep_pages_are_read_as_any_other():
    deep = "<article>" + "<div>" * 5000 + "<nav>menu" + "<i>" * 300 + "</nav>" + "text" + "</div>" * 5000 + "</article><p>x"
    assert page_text.main_text(deep, set()) == "text"
    blocks, paths = page_text.read_page("<div>" * 300 + "a")
    assert len(paths) == 300 and blocks[-1].path in paths


def test_page_text(spark):
    article = "<div class='menu'>Menu</div><article><h1>T&amp;C</h1><p>one <b>t</b>wo<p>three<br>four<!-- x --><form>f</form></article><footer>end"
    plain = "<html><body><div class=top>Site name</div><div class=body><p>text {}</p></div><div class=low>All rights</div></body></html>"
    rows = [(0, "http://a.example/1", article), (1, None, None), (2, "nonsense", "<"), (3, "http://A.example:80/x", "a < b <x")]
    rows += [(10 + i, f"https://b.example/{i}", plain.format(i)) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert got[0] == "T&C one two three four" and got[1] == "" and got[2] == "<"
    assert [got[10 + i] for i in range(5)] == [f"text {i}" for i in range(5)]
    assert page_text.extract(pages.where("false")).count() == 0
