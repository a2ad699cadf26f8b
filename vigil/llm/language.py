"""Language identification with a string kernel.

Two texts are compared by the character n-grams of one to four characters that both contain
(presence, not counts), divided by the geometric mean of how many each contains. A bounded
sample of labelled texts is the training set, some of it the landmarks of a Nyström map, and one
ridge regression per language is fitted on the mapped texts. Since the kernel is linear in the
n-gram presences, landmarks and regressions fold into one matrix, and a batch of texts is scored
by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.workers import returning_memory

#: N-grams are hashed to this many columns.
COLUMNS = 1 << 16
ORDERS = 4
#: Training texts per language, and how many of all training texts serve as landmarks.
TRAINING_TEXTS = 400
LANDMARKS = 256
RIDGE = 0.1
#: Texts scored by one matrix product.
ROWS = 64
UNDETERMINED = "und"
HASH_SPAN = 1 << 32


def presence(texts: list[str]) -> np.ndarray:
    """A row of 0 and 1 per text: which hashed n-grams it holds. White space and digits separate words."""
    out = np.zeros((len(texts), COLUMNS), dtype=np.float32)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(codes < 65, np.uint32(32), codes)
        keys = np.zeros(len(codes), dtype=np.uint32)
        for order in range(min(ORDERS, len(codes))):
            keys = keys[:len(codes) - order] * np.uint32(0x01000193) + codes[order:]
            row[((keys * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)] = 1
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # hashed n-gram by language

    def score(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language, from 0 to 1 and summing to 1."""
        held = presence(texts)
        raw = held @ self.weights / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
        raised = np.exp(8 * (raw - raw.max(axis=1, keepdims=True)))
        return raised / raised.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn from at most TRAINING_TEXTS texts of each label, chosen by a hash of the text.

    Labels are few. Rows whose text or label is null take no part. Only the n-gram presences travel to the
    driver, eight kilobytes per text however long it is. If no row is left, the model knows no
    language and finds every text undetermined.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence([t])[0] > 0).tobytes() for t in texts], dtype=object)

    rows = docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("text IS NOT NULL AND label IS NOT NULL")
    rows = rows.withColumn("mark", F.pmod(F.xxhash64("text"), F.lit(HASH_SPAN)))
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("mark").alias("n")).collect()
    # The lowest hashes of each label, with a margin for chance; the exact number is cut below.
    chosen = F.lit(False)
    for label, size in sizes:
        chosen |= (F.col("label") == label) & (F.col("mark") <= int(HASH_SPAN * min(1.0, 1.5 * TRAINING_TEXTS / size)))
    sample = rows.where(chosen).select("label", "mark", packed("text").alias("bits")).dropDuplicates(["label", "mark"]).toPandas()
    if sample.empty:
        return LanguageModel([], np.zeros((COLUMNS, 0), dtype=np.float32))
    sample = sample.sort_values(["mark", "label"]).groupby("label").head(TRAINING_TEXTS).reset_index(drop=True)

    def unpacked(part: pd.Series) -> np.ndarray:
        held = np.stack([np.unpackbits(np.frombuffer(b, dtype=np.uint8)) for b in part]).astype(np.float32)
        return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))

    landmarks = unpacked(sample["bits"][:LANDMARKS])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    kernel = [unpacked(sample["bits"][i:i + ROWS]) @ landmarks.T for i in range(0, len(sample), ROWS)]
    mapped = np.concatenate(kernel) @ root
    languages = sorted(sample["label"].unique())
    sign = np.where(sample["label"].to_numpy()[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    per_class = (sign > 0).sum(axis=0)
    weight = (1 / per_class[np.argmax(sign, axis=1)])[:, None] * len(sample) / len(languages)
    left = mapped.T @ (mapped * weight) + RIDGE * np.eye(mapped.shape[1])
    solved = np.linalg.solve(left, mapped.T @ (sign * weight))
    return LanguageModel(languages, landmarks.T @ (root @ solved).astype(np.float32))


def predict(text: str | Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of a text column.

    A text that is null or has no letter is ``und`` with score 0. Ties go to the language that
    sorts first.
    """
    @F.arrow_udf("lang_pred string, score double")
    @returning_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                texts = batch.slice(first, ROWS).to_pylist()
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                lettered = [i for i, t in enumerate(texts) if model.languages and t and (t.isalpha() or any(map(str.isalpha, t)))]
                if lettered:
                    score = model.score([texts[i] for i in lettered])
                    for i, best in zip(lettered, score.argmax(axis=1), strict=True):
                        names[i] = model.languages[best]
                    scores[lettered] = score.max(axis=1)
                yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])
    return run(text)
