"""Each stage of the corpus pipeline on its own input, and all of them in a row. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from donorscore.llm.tables import read_table
from donorscore.llm.tokens import tokenizer_path


def some_words(seed, n):
    return [f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids 0 to 59 in three sources: unlike texts, an exact copy of 0, near copies of 1 and 2, an empty and a null text."""
    texts = [" ".join(some_words(i, 60 + i)) for i in range(60)]
    texts[10] = texts[0]
    texts[11] = texts[1] + " end"
    texts[12] = "start " + texts[2]
    texts[13], texts[14] = "", None
    rows = [(i, text, f"s{i % 3}", "en", 0.5, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, score double, predicted int").repartition(5)


def ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_good_documents_stay_with_all_their_columns(spark, sf001):
    given = read_table(spark, sf001, "documents").withColumns({"score": F.lit("own"), "predicted": F.lit(7)})
    kept = corpus_pipeline.keep_good_documents(spark, given, sf001)
    assert kept.columns == given.columns
    assert kept.select("score", "predicted").distinct().collect() == [("own", 7)]
    quality = read_table(spark, sf001, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    right = lambda rows: {r.quality: r["count"] for r in rows.join(quality, "doc_id").groupBy("quality").count().collect()}
    stays, all_rows = right(kept), right(given)
    assert stays[1] >= 0.97 * all_rows[1]
    assert stays.get(0, 0) <= 0.2 * all_rows[0]


def test_one_exact_copy_stays(spark, docs):
    kept = corpus_pipeline.keep_one_exact_copy(spark, docs, "")
    assert kept.columns == docs.columns
    # A null text counts as empty.
    assert [len({0, 10} & set(ids(kept))), len({13, 14} & set(ids(kept))), kept.count()] == [1, 1, 58]


def test_one_near_copy_stays(spark, docs):
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in range(60) if i not in (10, 11, 12)]


def test_sources_are_mixed_with_whole_documents(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = {r.doc_id: tuple(r) for r in docs.collect()}
    taken = mixed.collect()
    assert all(tuple(r) == rows[r.doc_id] for r in taken)
    size = lambda given, source: sum(len((r[1] or "").split()) for r in given if r[2] == source)
    words, sizes = ([size(given, s) for s in ("s0", "s1", "s2")] for given in (taken, rows.values()))
    # 150 % of all words by weights 3, 1, 2; the first source stops at twice its size and the others share the rest.
    total = 1.5 * sum(sizes)
    first = min(total / 2, 2 * sizes[0])
    targets = [first, (total - first) / 3, (total - first) * 2 / 3]
    assert all(abs(w - t) <= 120 for w, t in zip(words, targets, strict=True))
    assert max(Counter(r.doc_id for r in taken).values()) <= 2


def test_every_token_is_packed_once(spark, docs):
    twice = docs.union(docs.where("doc_id = 5"))
    packed = corpus_pipeline.pack_sequences(spark, twice, "").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    lengths = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert Counter((r.doc_id, r.length) for r in packed) == Counter(lengths.items()) + Counter({(5, lengths[5]): 1})
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096


@pytest.mark.parametrize("stage", [stage for name, stage in corpus_pipeline.STAGES if name != "quality classifier"])
def test_stages_take_empty_tables(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0


def test_all_stages_in_a_row(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    given = read_table(spark, sf0001, "documents")
    assert packed.count() > 0
    assert packed.join(given, "doc_id", "left_anti").isEmpty()
