"""Spelling variants: words that differ by one character, and the form that each of them varies.

Typing errors and old spellings are rare words next to a frequent one. Every word is given its near
words (one character inserted, deleted or replaced), the most frequent of them as its ``form`` if that
is clearly more frequent, and the ``root`` at the end of the chain of forms.

Near words are found without comparing all with all. One word is cut into two disjoint chunks. An edit
touches one of them, so the other stands unchanged in the other word, in its place or one character
further. Half a word is shared by far too many words in a large vocabulary, so the touched half is cut
in two again by the same rule. What two near words share is then a key of about three quarters of a
word: the shorter word gives its own four keys, the other one the grams at the places from which they
can come. Words that meet in a key are verified by their edit distance.

Null texts have no words. Texts under a null id are read with an empty id. Repeated rows count as often
as they occur. An empty table gives no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table
from donorscore.sources.scratch import written

WORD_RUN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_OCCURRENCES = 3
# A form is at least this many times as frequent as the word that varies it.
FORM_RATIO = 2
# Two chunks, of which the touched one is cut in two again.
PIECES = 4


def lower_ascii(text: Column) -> Column:
    """The text with only A-Z in lower case."""
    # Where every character is one byte, nothing but A-Z changes anyway, and lower() is much faster.
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def with_slips(word: Column, doc_id: Column, every: int) -> Column:
    """The word, or for one in ``every`` pairs of document and word, the word with one character left out.

    The CRC-32 of ``<doc_id>:<word>`` decides, so a rerun leaves out the same characters.
    """
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word))
    place = (h % F.length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.length(word)))
    return F.when(h % every == 0, shorter).otherwise(word)


def count_words(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    min_occurrences: int = MIN_OCCURRENCES,
    slip_every: int = 0,
) -> DataFrame:
    """``word, n``: the words of all texts that are long and frequent enough.

    With ``slip_every``, words are read as ``with_slips`` has them, to measure how well variants are found.
    """
    runs = docs.select(F.col(id_column).alias("doc_id"), F.explode(F.regexp_extract_all(text_column, F.lit(WORD_RUN), F.lit(0))).alias("run"))
    # A shorter run can't become a word by losing a character.
    words = runs.where(F.length("run") >= min_length).select("doc_id", lower_ascii(F.col("run")).alias("word"))
    if slip_every:
        words = words.select(with_slips(F.col("word"), F.col("doc_id"), slip_every).alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_occurrences)


def _keys(word: Column, longer: int) -> Column:
    """What is left of a word without each of its pieces, hashed with the place of the gap.

    The pieces are those of a word that is ``longer`` characters shorter; the gap takes up the difference.
    """
    length = F.length(word) - longer
    keys = []
    for piece in range(PIECES):
        start, end = F.floor(length * piece / PIECES).cast("int"), F.floor(length * (piece + 1) / PIECES).cast("int")
        rest = F.substring(word, end + longer + 1, F.length(word))
        keys.append(F.xxhash64(length, F.lit(piece), F.substring(word, F.lit(1), start), rest))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, n_near_word``: every two words that differ by one character, once in each direction."""
    chunks = words.select("word", "n", F.explode(_keys(F.col("word"), 0)).alias("key"))
    # Words of one length meet in both directions, so one is enough.
    same = chunks.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key", F.lit(True).alias("same_length"))
    longer = words.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(_keys(F.col("word"), 1)).alias("key"), F.lit(False).alias("same_length")
    )
    verified = (~F.col("same_length") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    # A repeated letter at the edge of a piece lets two words meet in two keys.
    pairs = chunks.join(same.union(longer), "key").where(verified).select("word", "n", "near", "near_n").distinct()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows ``word, form``: each step follows twice as many forms as the one before.

    A form is more frequent than its word, so the chains end.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for rows ``word, n``.

    ``form`` is the most frequent near word (of equal ones the smallest) if it is ``form_ratio`` times as
    frequent as the word, else null; ``root`` is where the forms lead, the word itself without a form.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    )
    clear = -F.col("best.minus_n") >= form_ratio * F.col("n")
    judged = written(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(clear, F.col("best.form")).alias("form"), F.when(clear, -F.col("best.minus_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants in all documents, where one word in 97 has lost a character."""
    words = count_words(read_table(spark, source_dir, "documents"), slip_every=97)
    return group_variants(written(words, "words"))
