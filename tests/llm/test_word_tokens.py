import base64
import hashlib
import os
import unicodedata

import pytest
import tiktoken

from rillet.llm import word_tokens
from rillet.llm.word_tokens import decode_ids, document_word_tokens, encode_words

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("block_bytes, kept", [(16 << 20, 1_000_000), (20_000, 50)])
def test_ids_match_tiktoken(spark, odd_docs, odd_texts, encoding, monkeypatch, block_bytes, kept):
    monkeypatch.setattr(word_tokens, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(word_tokens, "KEPT_WORDS", kept)
    found = decode_ids(encode_words(odd_docs)).collect()
    assert len(found) == len(odd_texts)
    for row in found:
        text = odd_texts[row.doc_id // 3] or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_all_kinds_of_characters(spark, encoding):
    """Every character up to U+33FF that this Python knows, beside letters, spaces and quotes."""
    chars = [chr(c) for c in range(0x3400) if unicodedata.category(chr(c)) != "Cn"]
    texts = ["".join(f"a{c}b {c}'s  {c}\n{c}{c} 1" for c in chars[i:i + 512]) for i in range(0, len(chars), 512)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.ids for r in encode_words(df).collect()} == {i: encoding.encode_ordinary(t) for i, t in enumerate(texts)}


def test_repeated_rows_null_ids_and_no_rows(spark, encoding):
    size = len(encoding.encode_ordinary("same text"))
    rows = [(None, "same text"), (None, "same text"), (None, None), ("x", "")]
    df = spark.createDataFrame(rows, "name string, body string")
    found = decode_ids(encode_words(df, "name", "body")).collect()
    assert sorted((r.name or "", len(r.ids), bytes(r.decoded)) for r in found) == [
        ("", 0, b""), ("", size, b"same text"), ("", size, b"same text"), ("x", 0, b"")]
    assert encode_words(df.limit(0), "name", "body").collect() == []
    assert decode_ids(spark.createDataFrame([(None,), ([],)], "ids array<int>")).collect() == [(None, None), ([], b"")]


def test_digests_of_documents(spark, sf, encoding):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    found = document_word_tokens(spark, sf).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
