"""Token counts of whole texts, without merging the words that are one token anyway."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Runs without white space that a task remembers, and the longest of them in bytes.
REMEMBERED, LONGEST = 200_000, 64


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens that encode alone as one token, proven by encoding every vocabulary string once."""
    end = tokenizer.model.end_of_word_suffix or ""
    strings = (token.removesuffix(end) for token in tokenizer.get_vocab(with_added_tokens=False))
    return frozenset(s for s in strings if s and len(tokenizer.model.tokenize(s)) == 1)


class TokenCounter(dict):
    """Token counts of byte strings, remembered by string.

    ``spec`` is the JSON text of a BPE tokenizer, ``whole`` its ``whole_tokens``.
    Where the tokenizer drops white space, runs between it are counted apart,
    since no token can reach from one run into the next.
    """

    def __init__(self, spec: str, whole: frozenset[str]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.whole = whole
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.apart = self.pieces(" a \n b") == ["a", "b"] and all(len(s.split()) == 1 for s in special)

    def pieces(self, text: str) -> list[str]:
        """The pre-tokens of a text without special strings."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, run: bytes) -> int:
        text = run.decode()
        found = len(self.special.findall(text))
        for part in self.special.split(text) if found else [text]:
            found += sum(1 if p in self.whole else len(self.tokenizer.model.tokenize(p)) for p in self.pieces(part))
        if len(run) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[run] = found
        return found

    def count(self, text: bytes | None) -> int:
        return sum(map(self.__getitem__, (text or b"").split() if self.apart else [text or b""]))


def token_count(text: Column, model: str) -> Column:
    """The number of tokens of a text column.

    ``model`` is the path of a BPE tokenizer's JSON file on the driver; its
    content travels with the tasks.
    """
    with open(model, encoding="utf-8") as file:
        spec = file.read()
    whole = whole_tokens(Tokenizer.from_str(spec))

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(spec, whole)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return of(text.cast("binary"))


def count_tokens(docs: DataFrame, model: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its bytes in UTF-8, its tokens, and whether these exceed ``limit``.

    Nothing is added at the ends of a text, and strings of special tokens
    inside it count as one token each. Null and empty texts have no bytes and no
    tokens. Repeated rows each get a row; other columns of ``docs`` play no part.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"),
                       token_count(whole, model).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
