import hashlib
import os
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillet.llm.piece_counts import PieceCounter, count_pieces, read_pieces
from rillet.llm.tokens import BytePairCodec, read_vocabulary, token_digests


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_digests_match_the_tokenizers_library(odd_docs, odd_texts, tokenizer):
    rows = {r.doc_id: r for r in token_digests(odd_docs).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[3 * i].n_tokens == len(ids)
        assert rows[3 * i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert rows[3 * i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_random_strings_and_ids(tokenizer):
    kit, rng = BytePairCodec(read_vocabulary()), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("aeitnsrhoé l'\n1") for _ in range(rng.randint(1, 40)))
        assert np.frombuffer(kit.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ids = [rng.randrange(50257) for _ in range(rng.randint(0, 6))]     # often not valid UTF-8
        assert kit.decode(np.array(ids, np.uint32)).decode() == tokenizer.decode(ids, skip_special_tokens=False)


def test_every_token_encodes_to_itself(tokenizer):
    kit = BytePairCodec(read_vocabulary())
    for token in list(tokenizer.get_vocab().values())[::11]:
        text = kit.decode(np.array([token], np.uint32)).decode()
        if "\ufffd" not in text:
            assert np.frombuffer(kit.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, odd_docs):
    assert token_digests(odd_docs.limit(0)).collect() == []
    assert count_pieces(odd_docs.limit(0), (("<unk>", 0.0),)).collect() == []


def unigram(pieces, byte_fallback):
    from tokenizers import models, pre_tokenizers

    made = Tokenizer(models.Unigram(list(pieces), unk_id=0, byte_fallback=byte_fallback))
    made.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return made


def test_piece_counts_match_the_unigram_tokenizer(odd_docs, odd_texts):
    pieces = read_pieces()
    exact = unigram(pieces, True)
    rows = {r.doc_id: r.n_tokens for r in count_pieces(odd_docs, pieces).collect()}
    for i, text in enumerate(odd_texts):
        assert rows[3 * i] == len(exact.encode(text or "", add_special_tokens=False).ids), repr(text)[:60]


@pytest.mark.parametrize("seed", range(4))
def test_ties_and_unknown_characters(seed):
    rng = random.Random(seed)
    pieces = {"<unk>": -9.0, "▁": -2.0}
    for _ in range(25):     # few scores, so that many cuts tie
        pieces["".join(rng.choice("▁abc") if not n else rng.choice("abc") for n in range(rng.randint(1, 4)))] = -float(rng.randint(1, 3))
    pieces = tuple(pieces.items())
    exact, counter = unigram(pieces, False), PieceCounter(pieces)
    for _ in range(500):
        text = "".join(rng.choice("aabbcd é") for _ in range(rng.randint(1, 14)))
        assert counter.count(text) == len(exact.encode(text, add_special_tokens=False).ids), text
