"""Text quality by compression.

Two dictionaries are cut from texts marked good and bad. What a text saves
under the good one compared with the bad one, per byte, is its raw score; a
logistic curve fitted on other labelled texts turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.compression import compressed_sizes, labelled_sample, raw_dictionary, trainable
from waymark.llm.tasks import documents, identified_texts, map_texts
from waymark.tables import table_path

DICTIONARY_BYTES = 256 << 10
SAMPLE_SLOTS = 1024

#: Of the sampled texts, every so-maniest calibrates the score and the others fill the dictionaries.
CALIBRATION_STEP = 4


def _as_it_is(text: str) -> str:
    return text


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the curve from size difference to probability."""

    dictionaries: tuple[bytes, bytes]
    slope: float = 0.0
    intercept: float = 0.0

    def difference(self, text: str | None) -> float:
        """Compressed bytes saved by the good dictionary over the bad one, per byte of text."""
        if not text:
            return 0.0
        bad, good = compressed_sizes(text, self.dictionaries)
        return (bad - good) / len(text.encode("utf-8", "surrogatepass"))

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.intercept, -50, 50))))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one input, by Newton steps with a small ridge."""
    scale = float(x.std()) or 1.0
    inputs = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - ridge @ beta
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + ridge
        step = np.linalg.solve(curve, slope)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]) / scale, float(beta[1])


def train_quality(docs: DataFrame, labels: DataFrame, slots: int = SAMPLE_SLOTS) -> QualityModel:
    """Learn from labelled documents: a bounded sample for dictionaries and curve, all labels for the shares.

    ``docs`` has (``doc_id``, ``text``), ``labels`` (``doc_id``, ``label``) with
    1 for good and 0 for bad; other and null labels are ignored. Without texts
    of both kinds every score is the share of good labels.
    """
    labels = labels.where(F.col("label").isin(0, 1))
    shares = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    sample = {k: v for k, v in labelled_sample(docs, labels, slots).items()}
    filled = [[t for i, t in enumerate(sample.get(k, [])) if i % CALIBRATION_STEP] for k in (0, 1)]
    held = [sample.get(k, [])[::CALIBRATION_STEP] for k in (0, 1)]
    model = QualityModel(tuple(raw_dictionary(t, _as_it_is, DICTIONARY_BYTES) for t in filled))
    prior = float(np.log(shares.get(1, 0) + 1) - np.log(shares.get(0, 0) + 1))
    if not all(filled) or not all(held):
        return QualityModel(model.dictionaries, 0.0, prior)
    total = shares[0] + shares[1]
    x = np.array([model.difference(t) for part in held for t in part])
    y = np.repeat([0.0, 1.0], [len(part) for part in held])
    # The sample has as many texts of either kind; weights restore how often each occurs.
    weight = np.repeat([len(x) * shares[k] / total / len(held[k]) for k in (0, 1)], [len(part) for part in held])
    return QualityModel(model.dictionaries, *fit_curve(x, y, weight))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """Append ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to documents, from whole texts.

    Null and empty texts get the score of a text that fits both dictionaries
    equally. The text is left out unless ``keep_text``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of bounded size

    def judge(texts: list[str | None]) -> dict[str, list]:
        scores = [sent.value.score(t) for t in texts]
        return {"score": scores, "predicted": [int(s >= 0.5) for s in scores]}

    return map_texts(docs, judge, "score double, predicted int", text_column, dropped=() if keep_text else (text_column,))


def folder_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The model learnt from a data folder's labelled documents outside the held-out third."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", F.col("quality").alias("label"))
    return train_quality(identified_texts(documents(spark, folder)), labels.where(trainable()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out third."""
    return score_quality(identified_texts(documents(spark, folder)), folder_quality_model(spark, folder)).select(
        "doc_id", (~trainable()).alias("held_out"), "score", "predicted"
    )
