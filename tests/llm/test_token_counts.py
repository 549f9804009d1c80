"""Token counts against the tokenizer library itself."""

import os

import pytest
from tokenizers import Tokenizer

from playpulse.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from tests.llm.conftest import frame

# Made-up texts with special strings, odd white space, combining marks and long runs.
TEXTS = [None, "", " \t\n ", "Hello, world! It's 2024 and they'll go", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
         "a\x1cb\x85c\xa0d e\x0bf\x0cg", "é ́x ÀÉ ΑΣ ΑΣ! İstanbul ǅ", "日本語 テキスト 𝄞𝄞 👩‍👩‍👧", "x" * 30_000 + "!" * 999,
         "word " * 20_000, "'s's'S don'T 'll\0 \0", "<|endoftext|>" * 50, "½ Ⅷ ٣٤ १२"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(spark, documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = TEXTS + list(documents.values())
    library = Tokenizer.from_file(path)
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r.doc_id: r for r in count_tokens(frame(spark, texts, n_tokens=-1), path, limit=100).collect()}
    assert [got[k].n_tokens for k in range(len(texts))] == expected
    assert [got[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 100) for r in got.values())


def test_whole_tokens_encode_alone_as_one_token():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = whole_tokens(library)
    assert "the" in whole and len(whole) > 10_000
    assert all(len(library.encode(word, add_special_tokens=False).ids) == 1 for word in list(whole)[:2000] if word.isalpha() and word.isascii())


def test_a_full_memory_changes_no_count(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    counter = TokenCounter(spec, frozenset())
    expected = [counter.count(word) for word in (b"some", b"unusually", b"some")]
    monkeypatch.setattr("playpulse.llm.token_counts.REMEMBERED", 1)
    assert [TokenCounter(spec, frozenset()).count(word) for word in (b"some", b"unusually", b"some")] == expected


def test_repeated_rows_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = frame(spark, ["same words", None])
    assert count_tokens(rows.unionAll(rows), path).count() == 4
    assert count_tokens(rows.limit(0), path).count() == 0
