"""Spelling variants, source divergence and page text against plain restatements on small rows.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from donorscore.llm import page_text, source_divergence, spelling_variants

LOWER = {i: i + 32 for i in range(65, 91)}


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), words[w], len(near[w]), words.get(form.get(w))) for w in words}


def test_variants_match_brute_force(spark):
    random.seed(4)
    # Few letters make many near words, with repeated letters at every place.
    words = {"".join(random.choices("abé", k=random.randint(5, 9))): 3 ** random.randint(1, 6) for _ in range(700)}
    words |= {"chains": 3, "chainz": 7, "chainzz": 15, "chaimzz": 31, "chaimz": 1}
    rows = spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(5)
    assert {tuple(r) for r in spelling_variants.group_variants(rows).collect()} == variants(words)
    assert spelling_variants.group_variants(rows.limit(0)).count() == 0


def test_words_are_counted_with_slips(spark, odd_docs):
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + i, "Élan TROUPER trouper×x naïveté abcdef") for i in range(60)]
    texts.append((None, "trouper"))
    expected = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            expected[word if h % 7 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {r.word: r.n for r in spelling_variants.count_words(docs, slip_every=7).collect()}
    assert found == {w: n for w, n in expected.items() if n >= 3 and len(w) >= 5}


def audit(rows, min_documents, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((x or "" for x in row) for row in rows):
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, found in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(source):
            count = counts[lang, source]
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        distance = lambda p, q: (p - q) ** 2 // (p + q)
        all_shares, own = shares(None), {s: shares(s) for s in found}
        for s in found:
            pairs = [(o, sum(distance(own[s][t], own[o][t]) for t in kept)) for o in found if o != s]
            terms = [(t, distance(own[s][t], all_shares[t])) for t in kept if counts[lang, s][t] and own[s][t] > all_shares[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("bigint")], ids=["hashes", "collisions"])
def test_audit_matches_brute_force(spark, digest):
    random.seed(9)
    vocabulary = [f"{a}{b}" for a in ("Ab", "ab", "é", "xyz", "\U0001f600") for b in "cdefgh"]
    rows = [
        (random.choice(["en", "de", None]), random.choice(["s1", "s2", "s3", "s4", None]), " 7,".join(random.choices(vocabulary[: 5 + i % 26], k=i % 40)))
        for i in range(150)
    ]
    rows += [("en", "silent", None), ("en", "silent", ""), ("fr", "alone", "trop peu"), ("fr", "other", "x")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, source string, text string, n int").repartition(3)
    found = {tuple(r) for r in source_divergence.audit_sources(docs, min_documents=4, top_terms=3, digest=digest).collect()}
    assert found == audit(rows, 4, 3)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


BODY = "<p>First part of the story &amp; more.<p>Second  part,<br>with a\nbreak.</p>"
TEXT = "First part of the story & more.\n\nSecond part, with a break."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text &lt;", "just text <"),
        (f"<body><nav>Menu</nav><article><h1>Title</h1>{BODY}<footer>by me</footer></article><footer>x</footer>", "Title\n\n" + TEXT),
        (f"<header>Site</header><div class='main-text'>{BODY}</div><div id=comments><p>{'I disagree. ' * 50}</div>", TEXT),
        (f"<div class=\"box has-sidebar\"><h1>T</h1><div>{BODY}</div></div><div class=sidebar-2>s</div><form>f<input></form>", "T\n\n" + TEXT),
        (f"<style>p{{}}</style><script>var t='</p>'; if (a<b) {{}}</script><!-- <p>no --><div>{BODY}<div class='ad'>Buy</div></div>", TEXT),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\n\nb\n\nc\n\nd"),
        ("<div><p>a < b and <b>bold<i></p><p>5 > 4</p></div></div></p>", "a < b and bold\n\n5 > 4"),
    ],
)
def test_text_of_single_pages(page, text):
    assert page_text.main_text(page, None) == text


def test_pages_of_a_host_agree_on_the_container(spark):
    layout = "<body><div class='c{}'><h1>Title</h1>{}</div><div class='box'>{}</div></body>"
    chatter = "<p>" + "Readers say a lot about this. " * 40 + "</p>"
    rows = [(i, f"http://Host.example/{i}", layout.format(i, BODY, chatter if i == 0 else "<p>Short.</p>"), "t") for i in range(5)]
    rows += [(5, "http://host.example/5", "<main>Another layout</main>", "t"), (6, None, None, "t"), (7, "http://empty.example", "<nav>x</nav>", "t")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    alone = page_text.main_text(rows[0][2], None)
    assert alone.startswith("Readers say")
    found = page_text.extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert {r.page_id: r.text for r in found.collect()} == {**{i: "Title\n\n" + TEXT for i in range(5)}, 5: "Another layout", 6: "", 7: ""}
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_page_text_keeps_all_articles(spark, sf001):
    """The sample's pages hold their text in one article element, whose paragraphs are all that has to stay."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    words = lambda text: re.sub(r"\s+", " ", text).split()
    plain = {}
    for r in pages.collect():
        inside = re.search(r"<article>(.*?)(</article>|<footer>|$)", r.html or "", re.DOTALL)
        text = re.sub(r"<[^>]*>", " ", inside[1]) if inside else ""
        for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
            text = text.replace(name, char)
        plain[r.page_id] = words(text)
    assert {r.page_id: words(r.text) for r in page_text.extract_main_text(pages).collect()} == plain
