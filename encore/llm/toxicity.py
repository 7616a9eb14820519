"""Toxicity by a classifier chain over document labels.

The categories are predicted one after another by linear models on the words
of a text.  Each later model also sees the probabilities of the categories
before it.  To learn how far those can be trusted, it is fitted with
out-of-fold predictions: each labelled text is scored by a model that has not
seen it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import text_slices
from encore.llm.tables import read_table, saved

#: The order of the chain: whether a text is of low quality helps to judge whether it is toxic.
CATEGORIES = ("low_quality", "toxic")
#: The models are fitted to about this many labelled texts and to the words that tell most about a category.
LEARN_TEXTS = 20_000
LEARN_WORDS = 400
MIN_TEXTS = 5
FOLDS = 5
WORD = r"[\p{L}]+"
LETTERS = re.compile(r"[^\W\d_]+")


def fit_logistic(x: np.ndarray, y: np.ndarray, count: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a penalised logistic regression over rows that stand ``count`` times each; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = probability(x[:, :-1], weights)
        slope = x.T @ (count * (p - y)) + ridge * weights
        curve = (x * (count * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray, count: np.ndarray, folds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The chain's models, and for each category the out-of-fold probabilities of the rows."""
    models, seen = [], np.zeros((len(x), 0))
    for y in labels.T:
        known = np.column_stack([x, seen])
        out = np.zeros(len(x))
        for k in range(FOLDS):
            if (folds == k).any():
                out[folds == k] = probability(known[folds == k], fit_logistic(known[folds != k], y[folds != k], count[folds != k]))
        models.append(fit_logistic(known, y, count))
        seen = np.column_stack([seen, out])
    return models, seen


def best_cut(p: np.ndarray, y: np.ndarray, count: np.ndarray) -> float:
    """The probability above which calling a text positive balances precision and recall best (F1)."""
    order = np.argsort(-p)
    right = np.cumsum((count * y)[order])
    score = 2 * right / (np.cumsum(count[order]) + max((count * y).sum(), 1))
    at = int(np.argmax(score))
    after = p[order][at + 1] if at + 1 < len(p) else 0.0
    return float((p[order][at] + after) / 2)


def word_features(texts: list[str | None], places: dict[str, int]) -> np.ndarray:
    """Which of the known words each text contains."""
    x = np.zeros((len(texts), len(places)), np.float32)
    for row, text in enumerate(texts):
        for word in set(LETTERS.findall((text or "").lower())) & places.keys():
            x[row, places[word]] = 1
    return x


def telling_words(sample: DataFrame, categories, words: int) -> list[str]:
    """For each category, the words whose presence changes its share among texts the most."""
    rows = sample.select("count", *categories, F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    counts = saved(rows.groupBy("word").agg(
        F.sum("count").alias("n"), *[F.sum(F.col("count") * F.col(c)).alias(c) for c in categories]).filter(F.col("n") >= MIN_TEXTS), "word-labels")
    shares = sample.agg(*[F.sum(F.col("count") * F.col(c)) / F.sum("count") for c in categories]).first()
    found: set[str] = set()
    for category, share in zip(categories, shares):
        if share:
            gain = (F.col(category) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
            top = counts.orderBy(F.desc(F.abs(gain)), "word").limit(words // len(categories))
            found |= {r[0] for r in top.select("word").collect()}
    return sorted(found)


def fit_toxicity(labelled: DataFrame, categories=CATEGORIES, texts: int = LEARN_TEXTS, words: int = LEARN_WORDS) -> dict:
    """Fit the chain to ``labelled``: text and a 0/1 column for each category, in the chain's order.

    Rows without a text or a label are left out.  Equal texts with equal
    labels are one row that counts more; texts are drawn, and dealt to folds,
    by their hash.
    """
    key = F.xxhash64("text")
    labelled = labelled.filter(F.col("text").isNotNull() & F.forall(F.array(*categories), lambda c: c.isNotNull()))
    parts = max(1, labelled.count() // texts)
    drawn = labelled.filter(F.pmod(key, F.lit(parts)) == 0).groupBy("text", *categories).agg(F.count(F.lit(1)).alias("count"))
    sample = saved(drawn.withColumn("fold", F.pmod(F.shiftright(key, 20), F.lit(FOLDS))), "labelled-texts")
    places = {w: i for i, w in enumerate(telling_words(sample, categories, words))}

    others = [*categories, "count", "fold"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            x = word_features(batch.column("text").to_pylist(), places)
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.flatnonzero(r) for r in x], pa.list_(pa.int64())), *(batch.column(c) for c in others)],
                ["words", *others])

    kinds = {f.name: f.dataType.simpleString() for f in sample.schema}
    found = sample.mapInArrow(run, ", ".join(["words array<bigint>", *(f"{c} {kinds[c]}" for c in others)])).toArrow().to_pylist()
    x = np.zeros((len(found), len(places)))
    for row, r in enumerate(found):
        x[row, r["words"]] = 1
    labels = np.array([[r[c] for c in categories] for r in found], float).reshape(len(found), len(categories))
    count, folds = (np.array([r[c] for r in found], float) for c in ("count", "fold"))
    models, out = fit_chain(x, labels, count, folds)
    return {"places": places, "models": models, "cuts": [best_cut(p, y, count) if len(p) else 1.0 for p, y in zip(out.T, labels.T)]}


def predict_toxicity(docs: DataFrame, model: dict, categories=CATEGORIES) -> DataFrame:
    """doc_id, the probability of each category (``p_...``) and its verdict for each row of ``docs`` (doc_id, text).

    A null or empty text has no words, so it gets the verdict of a text that
    says nothing.  Repeated rows and rows without a doc_id each get a result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            x, columns = word_features(batch.column("text").to_pylist(), model["places"]), []
            for weights in model["models"]:
                p = probability(x, weights)
                x = np.column_stack([x, p])
                columns.append(p)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), *(pa.array(p > cut) for p, cut in zip(columns, model["cuts"]))],
                ["doc_id", *(f"p_{c}" for c in categories), *categories])

    schema = ["doc_id bigint", *(f"p_{c} double" for c in categories), *(f"{c} boolean" for c in categories)]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, ", ".join(schema))


def find_toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the ``labels`` table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return predict_toxicity(docs, fit_toxicity(docs.join(labels, "doc_id")))
