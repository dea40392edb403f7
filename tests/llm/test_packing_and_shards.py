import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import ranks
from rillet.llm.packing import TokenEncoder, best_fit, pack_documents
from rillet.llm.shards import balanced_shards
from rillet.llm.tokens import read_vocabulary


def one_by_one(lengths, capacity):
    """Best fit, one piece after the other: the number of sequences."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - length)
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(30))
def test_rounds_fill_as_well_as_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 50, 200])
    lengths = [min(capacity, int(rng.expovariate(6 / capacity)) + 1) for _ in range(rng.randint(1, 500))]
    counts = {x: lengths.count(x) for x in lengths}
    used = defaultdict(list)
    for length in counts:
        own = [p for p in best_fit(counts, capacity) if p.length == length]
        for rank in range(counts[length]):
            p = [p for p in own if p.first <= rank][-1]
            used[p.sequence + (rank - p.first) // p.each].append((p.at + (rank - p.first) % p.each * length, length))
    for parts in used.values():
        end = 0
        for at, length in sorted(parts):
            assert at == end
            end += length
        assert end <= capacity
    assert sorted(used) == list(range(len(used))) and len(used) == one_by_one(lengths, capacity)


@pytest.mark.parametrize("rows_per_block", [1_000_000, 3])
def test_every_token_is_packed_once(odd_docs, odd_texts, monkeypatch, rows_per_block):
    monkeypatch.setattr(ranks, "ROWS_PER_BLOCK", rows_per_block)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(odd_docs).collect()
    pieces, sequences = {(r.doc_id, r.piece): r for r in rows}, defaultdict(list)
    assert len(pieces) == len(rows)
    for i, text in enumerate(odd_texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start, cut = 0, len(ids) % 2048 or 2048
        for piece in range(-(-len(ids) // 2048)):
            row, own = pieces.pop((3 * i, piece)), ids[start:cut]
            assert (row.start, row.length) == (start, len(own))
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
            sequences[row.sequence_id].append((row.offset, row.length))
            start, cut = cut, cut + 2048
    assert not pieces
    for parts in sequences.values():
        assert [a for a, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_encoder_matches_the_tokenizers_library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    kit, rng = TokenEncoder(read_vocabulary()), random.Random(2)
    texts = ["".join(rng.choice(["a", "e", "t", "in", "é", " ", "'s", "\n", "1", "½", "本", "<|endoftext|>"])
                     for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, *("x" + run * 200_000 + "y" for run in (" ", "\n", "a", "!", "é"))]:
        assert np.frombuffer(kit.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_are_even_and_numbered(spark, odd_docs, odd_texts):
    rng = random.Random(3)
    texts = ["hot text " * 30] * 1500 + ["t%d " % i * rng.randint(1, 90) for i in range(3000)] + [None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", F.lit("extra"))
    rows = balanced_shards(df, shards=6).collect()
    load, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and sorted(load) == list(range(6))
    assert max(load.values()) < 1.01 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for t, s in where.items() if t != texts[0])
    assert balanced_shards(odd_docs).count() == len(odd_texts) and balanced_shards(odd_docs.limit(0)).count() == 0
