"""Language identification with error-correcting output codes.

Each language gets a codeword of bits, far from all others. For each bit, a binary classifier over hashed
byte n-grams learns to tell the languages with a one from those with a zero. A text's language is the one
whose codeword has the least loss under the classifiers' margins, each bit weighted by how well its classifier
separates the training texts. A text that the codewords leave open is marked as ambiguous.

The classifiers are fitted on a bounded sample of labelled documents; predictions use whole texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.shingles import blocks, text_bytes
from reelrank.llm.tables import documents, texts

#: Rows that the classifiers are fitted on, over all languages and of one language at most.
SAMPLE_ROWS = 6000
LANGUAGE_ROWS = 400
FEATURES = 4096
STEPS = 150
UNKNOWN = "und"

# Letters count in lower case, and all other ASCII characters as spaces.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def ngram_shares(column: pa.Array) -> np.ndarray:
    """A row for each text: the square roots of the shares of its hashed byte pairs and triplets."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    for first, last in blocks(offsets):
        own = offsets[first : last + 1]
        letters = np.concatenate([_LETTERS[data[own[0] : own[-1]]], np.full(2, 32, np.uint32)])
        pairs = letters[:-2] | letters[1:-1] << np.uint32(8)
        hashed = [(x * np.uint32(2654435769) >> np.uint32(20)).astype(np.uint16) for x in (pairs, pairs | letters[2:] << np.uint32(16))]
        for row, (start, end) in enumerate(zip((own[:-1] - own[0]).tolist(), (own[1:] - own[0]).tolist(), strict=True), first):
            for size, grams in zip((2, 3), hashed, strict=True):
                if end - start >= size:
                    out[row] += np.bincount(grams[start : end + 1 - size], minlength=FEATURES)
    return np.sqrt(out / np.maximum(1, out.sum(axis=1, keepdims=True)))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: of 200 seeded draws, the one whose closest rows differ most."""
    random, best, widest = np.random.default_rng(7), None, -1
    bits = 8 * math.ceil(math.log2(languages + 1))
    for _ in range(200):
        drawn = np.array([random.permutation(np.arange(languages) % 2) for _ in range(bits)]).T * 2 - 1
        agree = drawn @ drawn.T - 2 * bits * np.eye(languages, dtype=int)
        if (apart := bits - int(agree.max())) > widest:
            best, widest = drawn, apart
    return best.astype(np.float32)


@dataclass
class LanguageCodes:
    """Fitted classifiers: one column of weights for each bit."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def shares(self, features: np.ndarray) -> np.ndarray:
        """For each text, the share of belief in each language; rows sum to 1."""
        margins = features @ self.weights + self.bias
        losses = np.stack([np.logaddexp(0, -margins * word) @ self.trust for word in self.words], axis=1)
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return belief / belief.sum(axis=1, keepdims=True)


def sampled(labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages of `labelled`, in order, and `text` and `lang` of LANGUAGE_ROWS different texts of a language at most.

    The texts are those of the smallest hashes. Rows without a text or language don't count.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    # Copies share a hash, so the share of hashes to keep follows from the number of different texts.
    texts_of = {row.lang: row.texts for row in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    names = sorted(texts_of)
    each = max(1, min(LANGUAGE_ROWS, SAMPLE_ROWS // max(1, len(names))))
    # Hashes below this bound keep about twice the texts wanted, so that few are sorted.
    bound = F.lit(0.0)
    for name in names:
        bound = F.when(F.col("lang") == name, 2 * each / max(1, texts_of[name]) + 1e-3).otherwise(bound)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    hashed = labelled.withColumn("hash", F.pmod(F.xxhash64("text"), F.lit(1 << 30)))
    few = hashed.where(F.col("hash") < bound * (1 << 30)).distinct()
    return names, few.withColumn("place", place).where(F.col("place") <= each).select("text", "lang")


def fit(labelled: DataFrame) -> LanguageCodes:
    """Fit the codes on a sample of `text` and `lang` of `labelled`."""
    names, sample = sampled(labelled)

    def shares(batches):
        for batch in batches:
            rows = ngram_shares(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([row.tobytes() for row in rows], pa.binary())], ["lang", "shares"])

    rows = sorted(sample.mapInArrow(shares, "lang string, shares binary").collect())
    if not rows:
        return LanguageCodes([], np.empty((0, 0)), np.empty((FEATURES, 0)), np.empty(0), np.empty(0))
    features = np.frombuffer(b"".join(row.shares for row in rows), np.float16).astype(np.float32).reshape(-1, FEATURES)
    words = codewords(len(names))
    wanted = words[np.searchsorted(names, [row.lang for row in rows])]
    weights, bias = np.zeros((FEATURES, words.shape[1]), np.float32), np.zeros(words.shape[1], np.float32)
    speed, rate = np.zeros_like(weights), 20.0
    for _ in range(STEPS):
        pull = wanted / (1 + np.exp(np.clip(wanted * (features @ weights + bias), -30, 30))) / len(rows)
        speed = 0.9 * speed + features.T @ pull - 1e-5 * weights
        weights += rate * speed
        bias += rate * pull.sum(axis=0)
    right = ((features @ weights + bias) * wanted > 0).mean(axis=0)
    return LanguageCodes(names, words, weights, bias, np.maximum(0.05, 2 * right - 1).astype(np.float32))


_FOUND = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])


def identified(text: Column, codes: LanguageCodes) -> Column:
    """A struct of `lang_pred`, `score` and `ambiguous` for each whole text.

    `score` is the share of belief in the language. A text is ambiguous if all other languages together
    have as much. A text that is null or has no letter is of language `und`, with score 0.
    """

    @F.arrow_udf(_FOUND)
    def identify(column: pa.Array) -> pa.Array:
        lettered = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_numpy(False)
        names, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        for at in range(0, len(column) if codes.languages else 0, 1000):
            shares = codes.shares(ngram_shares(column.slice(at, 1000)))
            names[at : at + 1000], scores[at : at + 1000] = np.array(codes.languages, object)[shares.argmax(axis=1)], shares.max(axis=1)
        names[~lettered], scores[~lettered] = UNKNOWN, 0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(scores <= 0.5)], _FOUND.names)

    return identify(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: `doc_id`, `held_out`, `lang_pred`, `score` and `ambiguous`.

    A quarter of the documents, chosen by a checksum of their ids, is held out from learning. Rows without an
    id are left out, repeated rows are repeated.
    """
    docs = documents(spark, data_dir).where("doc_id is not null")
    codes = fit(docs.where(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"), identified(F.col("text"), codes).alias("found")).select("doc_id", "held_out", "found.*")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text has a language that the labelled rows teach; all columns stay.

    Texts without letters go, and so do texts that no language explains better than the rest together. If no row has a
    label there is nothing to learn from, and every text with letters stays.
    """
    codes = fit(docs)
    if not codes.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    verdict = identified(F.col("text"), codes)
    return docs.where(~verdict["ambiguous"])
