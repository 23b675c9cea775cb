"""Keys that very many rows share are split over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from donorscore.llm import line_rules, warc

NOTICE = "read our cookie notice and accept all of it before you go on to the page"


def plan_after_running(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_docs(spark, tmp_path):
    """Many different texts of one host that carry the same line, and as many copies of one text."""
    own = F.concat_ws(" ", *[F.concat(F.lit(f"w{k}x"), F.col("id")) for k in range(12)])
    text = F.when(F.col("id") % 2 == 0, F.concat(F.lit(f"{NOTICE}\n"), own)).otherwise(F.lit(NOTICE))
    docs = spark.range(0, 12000, 1, 8).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a").alias("source"))
    docs.write.parquet(f"{tmp_path}/docs")
    return spark.read.parquet(f"{tmp_path}/docs")


def test_a_line_of_very_many_texts_is_split(hot_docs, small_skew):
    assert "skew=true" in plan_after_running(line_rules.boilerplate_lines(hot_docs))


def test_a_text_of_very_many_copies_is_split(hot_docs, small_skew):
    judged = line_rules.judge_documents(hot_docs)
    assert "skew=true" in plan_after_running(judged)
    assert judged.where("kept").count() == 0


def test_a_payload_of_very_many_pages_is_split(spark, hot_docs, small_skew):
    # Equal payloads compress well, so few others keep them the largest share of the bytes.
    pages = hot_docs.where("doc_id % 2 = 1 OR doc_id < 200").select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.concat("text", F.lit("." * 99)).alias("html"))
    assert "skew=true" in plan_after_running(warc.mark_revisits(pages))
