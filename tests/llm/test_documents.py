"""Deduplication, quality and mixing of documents against plain restatements on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorscore.llm import exact_copies, line_rules, near_copies, quality_attention, source_mix
from odd_texts import ODD_TEXTS
from rowcompare import diff_rows, duckdb_connection

GAPS = re.compile("[\x20\x09-\x0d]+")


def words_of(text):
    return [w for w in GAPS.split(text or "") if w]


def test_exact_copies_match_sql(spark, sf001):
    rows = exact_copies.document_copies(spark, sf001)
    assert diff_rows(rows, duckdb_connection(sf001), exact_copies.DOCUMENT_COPIES_SQL) is None


def test_exact_copies_survive_hash_collisions(odd_docs):
    marked = exact_copies.mark_copies(odd_docs, content_hash=lambda text: F.lit("same for all"))
    kept = {r.doc_id: (r.keep_id, r.group_size) for r in marked.collect()}
    first = {}
    for i, text in enumerate(ODD_TEXTS):
        first.setdefault(text or "", i)
    sizes = Counter(text or "" for text in ODD_TEXTS)
    assert kept == {i: (first[text or ""], sizes[text or ""]) for i, text in enumerate(ODD_TEXTS)}


def test_drop_copies_keeps_one_row_with_all_columns(odd_docs):
    stays = exact_copies.drop_copies(odd_docs.union(odd_docs))
    assert stays.columns == odd_docs.columns
    assert sorted(r.doc_id for r in stays.collect()) == [0, 2, 3, 4, 6, 7, 8, 9]
    assert stays.where("doc_id = 0").first().text is None


def measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_measures(spark, odd_docs):
    random.seed(3)
    texts = [" ".join(random.choices("abc", k=n)) for n in range(1, 40)] + ["a b\na b\n \n \nc # <d>"]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    for row in line_rules.text_measures(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(row.text), row.text[:80]


def test_boilerplate_lines_deplete_documents(spark):
    notice = "read our cookie notice and accept all of it before you go on to the page"
    own = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(30)]
    rows = [(i, f"{notice.upper() if i % 2 else notice}\n{own[i]}" if i < 15 else own[i], "a") for i in range(30)]
    rows += [(100 + i, notice, None if i % 2 else "b") for i in range(30)]  # copies of a whole text are not boilerplate
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.kept for r in line_rules.judge_documents(docs).collect()}
    assert [i for i, k in kept.items() if not k] and all(not kept[i] for i in range(15))
    assert all(kept[i] for i in range(15, 30)) and all(kept[100 + i] for i in range(30))
    cleaned = {r.doc_id: r.text for r in line_rules.remove_boilerplate(docs).collect()}
    assert all(cleaned[i] == own[i] for i in range(30)) and cleaned[100] == notice


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    notice = "read our cookie notice and accept all of it before you go on to the page"
    rows = []
    for host, texts in (("small", 30), ("large", 3000)):
        rows += [(f"{host}{i}", (f"{notice}\n" if i < 20 else "") + " ".join(f"w{i}x{k}" for k in range(12)), host) for i in range(texts)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    dropped = {r.doc_id for r in line_rules.judge_documents(docs).where("NOT kept").collect()}
    assert dropped == {f"{host}{i}" for host in ("small", "large") for i in range(20)}


def test_mix_meets_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = source_mix.plan_mix(docs, source_mix.word_count()).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert sorted(rows) == sorted(source_mix.plan_mix(docs.repartition(7), source_mix.word_count()).select(*rows[0].__fields__).collect())
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    # The targets by sharing the excess again and again.
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(size))}
    full, left = set(), 1.5 * sum(size.values())
    while True:
        level = (left - sum(2 * size[s] for s in full)) / sum(weight[s] for s in size if s not in full)
        over = {s for s in size if s not in full and level * weight[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in size:
        assert target[s] == pytest.approx(2 * size[s] if s in full else level * weight[s])
        assert abs(taken[s] - target[s]) <= 1


def test_mixed_documents_repeat_and_keep_columns(odd_docs):
    mixed = source_mix.mix_documents(odd_docs, source_mix.word_count())
    assert mixed.columns == odd_docs.columns
    times = Counter(r.doc_id for r in mixed.collect())
    assert times and max(times.values()) <= 2 and not times.keys() & {0, 1, 2}
    assert source_mix.mix_documents(odd_docs.limit(0), source_mix.word_count()).count() == 0


def near_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize("block", [512, 8])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", block)
    random.seed(5)
    base = [[f"b{b}w{random.randrange(400)}" for _ in range(120)] for b in range(6)]
    texts = list(ODD_TEXTS)
    for b in base:
        for edits in range(14):
            copy = list(b)
            for _ in range(edits // 2):
                copy[random.randrange(len(copy))] = f"new{random.random()}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_copies.near_copies(docs, shingle_words=4).collect()}
    groups, sizes = near_groups(texts, 4, 80)
    assert found == {i: (g, n, g == i) for i, (g, n) in enumerate(zip(groups, sizes, strict=True))}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_near_copies_are_found_among_longer_pages_with_the_same_passage(spark):
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    passage = words("shared", 63)
    texts = [f"{passage} {words(f'long{i}', 30)}" for i in range(400)] + [f"{passage} {words(f'short{i}', 4)}" for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, shingle_words=4).collect()}
    assert found == {i: min(i, 400) for i in range(402)}


def test_texts_compared_keep_pace_with_documents_that_share_a_passage(spark, monkeypatch):
    """Unrelated pages with 70 of 100 shingles in common make one large group, and near copies stand among them."""
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 64)
    compared = []
    count = near_copies._compared
    monkeypatch.setattr(near_copies, "_compared", lambda docs, members, *rest: (compared.append(members.count()), count(docs, members, *rest))[1])
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    passage = words("shared", 73)
    for n in (600, 2400):
        compared.clear()
        texts = [f"{passage} {words(f'own{i}', 30)}" for i in range(n)] + [f"{passage} {words(f'own{i}', 29)} other" for i in range(0, n, 100)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
        found = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, shingle_words=4).collect()}
        assert found == {i: i if i < n else 100 * (i - n) for i in range(len(texts))}
        assert sum(compared) < 2 * len(texts)


def test_blocks_compare_all_pairs():
    random.seed(6)
    sets = [np.unique(np.array([random.randrange(60) for _ in range(40)], dtype=np.uint64)) for _ in range(40)]
    first = near_copies.linked_sets(sets, 50)
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 50 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert first.tolist() == group


def test_quality_scores_tell_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = quality_attention.document_quality(spark, folder).where("held_out")
    labelled = rows.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = labelled[labelled.quality == 1], labelled[labelled.quality == 0]
    assert (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.9


def test_quality_gradients_and_odd_texts(spark, odd_docs):
    documents = [quality_attention.encode_passages(text) for text in ODD_TEXTS]
    labels = np.arange(len(documents)) % 2.0
    model = quality_attention.fit_attention(documents, labels)
    sizes = np.array([len(d) for d in documents])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, p := model.scores(documents), 1 - p)))
    model.weights["score"] *= 0.1
    for name, gradient in model.gradients(np.concatenate(documents), sizes, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-5
        higher = loss()
        model.weights[name][at] -= 2e-5
        assert (higher - loss()) / 2e-5 == pytest.approx(gradient[at], rel=0.02, abs=1e-5), name
        model.weights[name][at] += 1e-5
    scored = quality_attention.score_documents(odd_docs, model).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scored)
    no_labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_attention.fit_quality_model(odd_docs, no_labels).scores(documents[:1])[0] == 0.5


def test_digest_is_of_the_text(spark, odd_docs):
    digests = {r.doc_id: r.text_sha256 for r in exact_copies.mark_copies(odd_docs).collect()}
    assert digests == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD_TEXTS)}
