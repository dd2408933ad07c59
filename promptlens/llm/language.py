"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier per bit weighs hashed byte
n-grams of the text and says on which side of that bit the language lies. The
codeword with the least loss over all bits wins, each bit counting by how well
it separates that language, so that single wrong bits are outvoted. A text whose
two best codewords are close is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 13
#: Rows that training reads at most, on average, from each language.
SAMPLE_ROWS = 4000
#: Evidence is taken as if from this many n-grams, so that scores of long texts stay below 1.
EVIDENCE = 60
AMBIGUOUS_MARGIN = 0.1

_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = _FOLD[ord("a"):ord("z") + 1]


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed two- and three-byte sequences of the whole text."""
    b = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    two = b[:-1] | b[1:] << np.uint32(8)
    three = two[:-1] | b[2:] << np.uint32(16)
    hashed = np.concatenate([two + np.uint32(1 << 24), three]) * np.uint32(2654435761)
    return np.bincount(hashed >> np.uint32(32 - FEATURES.bit_length() + 1), minlength=FEATURES)


@dataclass
class LanguageModel:
    """``codes``: languages by bits, 1 or -1. ``weights``: n-grams by bits. ``trust``: as ``codes``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether a second language is almost as likely."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        counts = ngram_counts(text)
        says = counts @ self.weights * min(1.0, EVIDENCE / counts.sum())
        loss = (np.logaddexp(0, -self.codes * says) * self.trust).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        first, second = np.argsort(-share, kind="stable")[:2]
        return self.languages[first], float(share[first]), bool(share[first] - share[second] < AMBIGUOUS_MARGIN)


def codewords(n: int) -> np.ndarray:
    """Rows of a Hadamard matrix: any two differ in half of its columns."""
    matrix = np.ones((1, 1), int)
    while len(matrix) < max(n, 8):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    codes = matrix[:n]
    return codes[:, np.abs(codes.sum(axis=0)) < n]


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch.column(0), batch.column(1)):
            counts = ngram_counts(text.as_py())
            # each text counts as one, however long, so that a few long ones do not decide
            sums[language.as_py()] = sums.get(language.as_py(), 0.0) + counts / counts.sum()
    for language, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used.astype(np.int32)),
                                          pa.array(total[used])], ["language", "feature", "n"])


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         language_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit one classifier per bit on about ``sample_rows`` labelled rows of each language.

    The sample is chosen by a hash of the id, so that reruns agree. Rows without
    text or language teach nothing. What reaches the driver is one row per
    language, and per language and n-gram, whatever the size of the input.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language"),
                           F.xxhash64(id_col).alias("draw")).where("text IS NOT NULL AND language IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_rows / sizes[k]))])
    sample = rows.where((F.pmod("draw", F.lit(1 << 20)) / (1 << 20)) < shares[F.col("language")])
    counts = np.full((len(languages), FEATURES), 1e-3)
    for r in (sample.select("text", "language").mapInArrow(_language_counts, "language string, feature int, n double")
              .groupBy("language", "feature").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[languages.index(r["language"]), r["feature"]] += r["n"]
    likely = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([np.log(likely[side > 0].mean(axis=0) / likely[side < 0].mean(axis=0))
                        for side in codes.T], axis=1) if codes.size else np.zeros((FEATURES, 0))
    apart = np.maximum((likely @ weights) * codes, 1e-6)
    return LanguageModel(languages, codes, weights, apart / apart.mean(axis=1, keepdims=True) if codes.size else apart)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row, from whole texts alone.

    A text that is null, empty or without any letter gets ``und`` with score 0
    and is ambiguous. Repeated rows are answered each, an empty table gives an empty
    result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.bool_())],
                ["id", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, "id long, lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("id", id_col))


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the model and fits no other alike.

    Each row is judged by itself, whatever its id, and keeps all columns. Only the
    text goes to Python, and one boolean comes back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (shared.value.predict(text.as_py()) for text in texts)
            yield pa.array([language != UNKNOWN and not ambiguous for language, _, ambiguous in found], pa.bool_())

    return docs.where(known(F.col(text_col)))
