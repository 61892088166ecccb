"""Language identification by compression: the language whose texts compress a text best wins."""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.compression import compressed_sizes, labelled_sample, raw_dictionary, trainable
from waymark.llm.tasks import documents, identified_texts, map_texts

UNDETERMINED = "und"
DICTIONARY_BYTES = 256 << 10
SAMPLE_SLOTS = 512

#: A lead over the runner-up below this share of the runner-up's size is too narrow to be relied on.
NARROW_MARGIN = 0.005

#: Marks belong to the letters before them: without them words of many scripts would fall apart.
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def _letters(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower())


@dataclass(frozen=True)
class LanguageModel:
    """A dictionary of raw text for each language."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the lead is wide enough to rely on."""
        letters = _letters(text or "")
        if not self.languages or not _LETTER.search(letters):
            return UNDETERMINED, 0.0, False
        sizes = compressed_sizes(letters, self.dictionaries)
        best = min(range(len(sizes)), key=lambda i: (sizes[i], self.languages[i]))
        score = 1 / sum(2.0 ** -min(s - sizes[best], 60) for s in sizes)
        others = [s for i, s in enumerate(sizes) if i != best]
        wide = not others or min(others) - sizes[best] >= NARROW_MARGIN * min(others)
        return self.languages[best], score, wide


def train_languages(docs: DataFrame, labels: DataFrame, slots: int = SAMPLE_SLOTS) -> LanguageModel:
    """Cut one dictionary per language from a bounded sample of labelled texts.

    ``docs`` has (``doc_id``, ``text``), ``labels`` (``doc_id``, ``label``). At
    most ``slots`` texts a language are read; nulls are left out.
    """
    sample = labelled_sample(docs, labels, slots)
    languages = tuple(sorted(sample))
    return LanguageModel(languages, tuple(raw_dictionary(sample[x], _letters, DICTIONARY_BYTES) for x in languages))


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``confident`` to documents, from whole texts.

    A null text and one without any letter are ``und`` with score 0. A narrow
    lead keeps its language but is not ``confident``, so callers can reject it.
    The text itself is left out of the result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one dictionary of bounded size per language

    def predict(texts: list[str | None]) -> dict[str, list]:
        found = [sent.value.predict(t) for t in texts]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found], "confident": [f[2] for f in found]}

    return map_texts(docs, predict, "lang_pred string, score double, confident boolean", text_column, dropped=(text_column,))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third."""
    docs = documents(spark, folder)
    labels = docs.where(trainable()).select("doc_id", F.col("lang").alias("label"))
    texts = identified_texts(docs)
    return identify_language(texts, train_languages(texts, labels)).select(
        "doc_id", (~trainable()).alias("held_out"), "lang_pred", "score", "confident"
    )
