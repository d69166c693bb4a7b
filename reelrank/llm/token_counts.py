"""Exact token counts at every prefix of a text, for byte-pair vocabularies in SentencePiece format.

A sequence of tokens is the encoding of its text if and only if each two neighbours encode to themselves.
So the encoding of a prefix is that of a shorter prefix and one more token that fits its last one. Going
from left to right, this gives the last token and the count at every prefix of a word. Tokens never reach over
the start of a word, where a space stands, so counts of words add up, and a text can be cut to a budget without
encoding it again.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from reelrank.llm.encoding import vocabulary
from reelrank.llm.merging import NEVER, Remembered, merged
from reelrank.llm.tables import documents, texts

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
REMEMBERED_WORDS = 700_000
TEXTS_AT_ONCE = 200
SPACE = "▁"


class PrefixCounter:
    def __init__(self, model: bytes) -> None:
        pieces = SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.ranks = {pieces.id_to_piece(i): -pieces.get_score(i) for i in usable}
        #: By its last two characters, the lengths that a token can have, the longest first.
        self.lengths: dict[str, list[int]] = {}
        for size in sorted({*map(len, self.ranks)}, reverse=True):
            for ending in {piece[-2:] for piece in self.ranks if len(piece) == size > 1}:
                self.lengths.setdefault(ending, []).append(size)
        self.fits = Remembered(self._fits, REMEMBERED_WORDS)
        self.totals = Remembered(lambda word: self.prefixes(SPACE + word)[-1], REMEMBERED_WORDS)
        self.word, self.last, self.so_far = "", [""], [0]

    def _fits(self, neighbours: tuple[str, str]) -> bool:
        left, right = neighbours
        return merged([*left, *right], lambda pair, never: self.ranks.get(pair[0] + pair[1], never)) == [x for x in neighbours if x]

    def learn(self, words: set[str]) -> None:
        """Count words that are not known yet. In order, each goes on from what it shares with the one before."""
        new = words - self.totals.keys()
        if len(self.totals) + len(new) > REMEMBERED_WORDS:
            self.totals.clear()
            new = words
        for word in sorted(new):
            self.totals[word] = self.prefixes(SPACE + word)[-1]

    def prefixes(self, word: str) -> list[int]:
        """Token counts of the first 0, 1, 2 ... characters of a word with its leading spaces."""
        ranks, fits, lengths, last, counts = self.ranks, self.fits, self.lengths, self.last, self.so_far
        same = 0
        for a, b in zip(word, self.word):
            if a != b:
                break
            same += 1
        del last[same + 1 :], counts[same + 1 :]
        for end in range(same + 1, len(word) + 1):
            for size in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                if size <= end:
                    start = end - size
                    token = word[start:end]
                    if token in ranks and fits[last[start], token]:
                        counts.append(counts[start] + 1)
                        break
            else:  # a single character, which has a token for each byte if the vocabulary lacks it
                token = word[end - 1]
                counts.append(counts[-1] + (1 if token in ranks else len(token.encode())))
            last.append(token)
        self.word = word
        return counts

    def words(self, text: str) -> list[str]:
        """The text's words without the first of their leading spaces; more leading spaces stay."""
        words = text.replace(" ", SPACE).split(SPACE)
        if "" in words:
            # Of several spaces, all belong to the word that follows.
            joined, spaces = [], 0
            for word in words[:-1]:
                spaces = 0 if word and not joined.append(SPACE * spaces + word) else spaces + 1
            words = [*joined, SPACE * spaces + words[-1]]
        return words

    def count(self, text: str, limit: int) -> tuple[int, int]:
        """The text's tokens, and the most leading characters that have no more than `limit` tokens."""
        if not text:
            return 0, 0
        words = self.words(text)
        counts = [self.totals[word] for word in words]
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        sums = list(accumulate(counts))
        at = bisect_right(sums, limit)
        left = limit - (sums[at - 1] if at else 0)
        # Each word counts one space more than it shows, as the text itself gets one in front.
        before = sum(map(len, words[:at])) + at
        within = max(k for k, n in enumerate(self.prefixes(SPACE + words[at])) if n <= left)
        return total, max(0, before + within - 1)

    def counts(self, text: str) -> list[int]:
        """Token counts of the first 0, 1, 2 ... characters of a text."""
        out, total = [], 0
        for word in self.words(text):
            own = self.prefixes(SPACE + word)
            out += [total + n for n in own[1:]]
            total += own[-1]
        return [0, *out[1:]]


@lru_cache(maxsize=2)
def counter(model: bytes) -> PrefixCounter:
    """The PrefixCounter of a tokenizer file, built once in each process."""
    return PrefixCounter(model)

_COUNTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("fitting_chars", T.LongType())])


def token_counts(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """For each document: `doc_id`, `n_bytes`, `n_tokens`, `over_limit` and `fitting_chars`.

    `fitting_chars` is the length of the longest beginning with at most `limit` tokens. Null texts count
    as empty and have no tokens, rows without an id are left out, repeated rows are repeated.
    """

    @F.arrow_udf(_COUNTS)
    def count(column: pa.Array) -> pa.Array:
        own = counter(model)
        found = []
        for at in range(0, len(column), TEXTS_AT_ONCE):
            part = column.slice(at, TEXTS_AT_ONCE).to_pylist()
            own.learn(set().union(*map(own.words, part)))
            found += [own.count(text, limit) for text in part]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], _COUNTS.names)

    counted = texts(docs).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), count("text").alias("counted"))
    return counted.select("doc_id", "n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > limit).alias("over_limit"), "counted.fitting_chars")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents of a data folder."""
    return token_counts(documents(spark, data_dir), vocabulary(VOCABULARY))
