"""Quality classifier: attention over the passages of a document.

Only whole documents have labels, but junk often fills just a part of one. So a document is scored from
its passages: each passage is encoded as a vector, a gated attention network learns from the document
labels which passages to look at, and the weighted mean of the passage vectors is scored.

A passage is encoded by its form, not its vocabulary: which kinds of characters follow each other, and
how often its words repeat. That carries over to words and languages the labels never showed.

The model is fitted on a bounded sample of labelled documents where the job starts, and applied to the
whole text of every document. Null and empty texts have one empty passage and are scored like the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table

# Labelled documents that the model is fitted on, at most; picked by a hash of the id.
TRAINING_DOCUMENTS = 6000
ACCEPTED_SCORE = 0.3
HELD_OUT_FOLDS = 5
PASSAGE_WORDS = 128
HIDDEN, ATTENTION = 24, 16
STEPS, DOCUMENTS_AT_ONCE, STEP, DECAY = 700, 256, 0.003, 1e-4
CHARACTERS_AT_ONCE = 1_000_000

# Kinds of bytes; all that are not listed share kind 0. Bytes beyond ASCII are letters of their own kind.
_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b" ", b".", b",", b"!?", b"#*%&$",
    b"|", b"<>{}[]=\\^~`", b"/:@_", b"-'\"()", b";+",
)
_KIND = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(_KINDS, 1):
    _KIND[list(_bytes)] = _number
_PAIRS = (len(_KINDS) + 1) ** 2
FEATURES = _PAIRS + 3


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage of the text: shares of character-kind pairs, and word measures."""
    words = (text or "").encode().split()
    passages = [words[i : i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)] or [[]]
    joined = [b" ".join(passage) + b" " for passage in passages]
    sizes = np.fromiter(map(len, joined), dtype=np.int64, count=len(joined))
    kinds = _KIND[np.frombuffer(b"".join(joined), dtype=np.uint8)]
    # The pair at a passage's last space reaches into the next one, which does no harm.
    pairs = kinds * (len(_KINDS) + 1) + np.append(kinds[1:], 0) + np.repeat(np.arange(len(joined)) * _PAIRS, sizes)
    counts = np.bincount(pairs, minlength=len(joined) * _PAIRS).reshape(len(joined), _PAIRS)
    out = np.empty((len(joined), FEATURES), dtype=np.float32)
    out[:, :_PAIRS] = np.sqrt(counts / sizes[:, None])
    n = np.fromiter(map(len, passages), dtype=np.int64, count=len(passages))
    out[:, _PAIRS] = np.fromiter((len(set(p)) for p in passages), dtype=np.int64, count=len(passages)) / np.maximum(n, 1)
    out[:, _PAIRS + 1] = sizes / np.maximum(n, 1) / 10
    out[:, _PAIRS + 2] = n / PASSAGE_WORDS
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score; ``weights`` holds the fitted arrays."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, passages: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        seen, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        rating = (seen * gate) @ w["rate"]
        rating = np.exp(rating - np.repeat(np.maximum.reduceat(rating, starts), sizes))
        attention = rating / np.repeat(np.add.reduceat(rating, starts), sizes)
        document = np.add.reduceat(h * attention[:, None], starts, axis=0)
        score = _sigmoid(document @ w["score"] + w["score_bias"][0])
        return {"x": x, "h": h, "seen": seen, "gate": gate, "attention": attention, "document": document, "score": score}

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for documents given as encoded passages."""
        sizes = np.array([len(d) for d in documents], dtype=np.int64)
        return self._forward(np.concatenate(documents), np.cumsum(sizes) - sizes, sizes)["score"]

    def gradients(self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w, starts = self.weights, np.cumsum(sizes) - sizes
        f = self._forward(passages, starts, sizes)
        miss = (f["score"] - labels) / len(labels)
        to_document = np.repeat(miss[:, None] * w["score"][None, :], sizes, axis=0)
        # Attention sums to one within a document, so only differences to the document's mean count.
        pull = (f["h"] * to_document).sum(axis=1)
        mean_pull = np.repeat(np.add.reduceat(pull * f["attention"], starts), sizes)
        to_rating = f["attention"] * (pull - mean_pull)
        to_seen = to_rating[:, None] * w["rate"] * f["gate"] * (1 - f["seen"] ** 2)
        to_gate = to_rating[:, None] * w["rate"] * f["seen"] * f["gate"] * (1 - f["gate"])
        to_h = to_document * f["attention"][:, None] + to_seen @ w["look"].T + to_gate @ w["gate"].T
        to_encode = to_h * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ to_encode,
            "encode_bias": to_encode.sum(axis=0),
            "look": f["h"].T @ to_seen,
            "gate": f["h"].T @ to_gate,
            "rate": (f["seen"] * f["gate"]).T @ to_rating,
            "score": f["document"].T @ miss,
            "score_bias": np.array([miss.sum()]),
        }


def fit_attention(documents: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> AttentionModel:
    """Fit the model by Adam on documents given as encoded passages, with labels 0 and 1.

    Without any document, every score is one half.
    """
    random = np.random.default_rng(seed)
    passages = np.concatenate(documents) if documents else np.zeros((1, FEATURES), dtype=np.float32)
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    weights = {
        "encode": draw(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN), "look": draw(HIDDEN, ATTENTION), "gate": draw(HIDDEN, ATTENTION),
        "rate": draw(ATTENTION), "score": np.zeros(HIDDEN), "score_bias": np.zeros(1),
    }
    # A feature that hardly varies in the sample must not blow up elsewhere.
    model = AttentionModel(passages.mean(axis=0), passages.std(axis=0) + 0.02, weights)
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    order = np.empty(0, dtype=np.int64)
    for step in range(1, STEPS + 1 if documents else 1):
        if not len(order):
            order = random.permutation(len(documents))
        chosen, order = order[:DOCUMENTS_AT_ONCE], order[DOCUMENTS_AT_ONCE:]
        sizes = np.array([len(documents[i]) for i in chosen])
        for name, g in model.gradients(np.concatenate([documents[i] for i in chosen]), sizes, labels[chosen]).items():
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.999 * second[name] + 0.001 * g * g
            change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            weights[name] -= STEP * (change + DECAY * weights[name])
    return model


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % HELD_OUT_FOLDS == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit on at most ``training_documents`` labelled documents that are not held out."""
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .where(~is_held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(training_documents)
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = [encode_passages(text).astype(np.float16).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "passages": encoded})

    # The sample's size is bounded by the parameter.
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("doc_id").cast("string"), "quality", "text")
        .mapInPandas(encode, "doc_id string, quality double, passages binary")
        .toPandas()
        .sort_values(["doc_id", "quality", "passages"])
    )
    documents = [np.frombuffer(p, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for p in sample["passages"]]
    return fit_attention(documents, sample["quality"].to_numpy())


def score_documents(docs: DataFrame, model: AttentionModel, accepted_score: float = ACCEPTED_SCORE) -> DataFrame:
    """The documents with ``score``, the probability of good quality, and ``predicted`` 0 or 1 added."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        # Texts are scored together up to a total length, so long ones take no more memory than short ones.
        part = texts.fillna("").str.len().to_numpy(dtype=np.int64).cumsum() // CHARACTERS_AT_ONCE
        out = [model.scores([encode_passages(text) for text in some]) for _, some in texts.groupby(part)]
        return pd.Series(np.concatenate(out) if out else np.empty(0))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= accepted_score).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels"))
    return score_documents(docs.select("doc_id", "text"), model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
