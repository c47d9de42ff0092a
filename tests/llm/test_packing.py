import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playscope.llm.packing import load_tokenizer, pack_documents, pack_lengths


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_published_tokenizer(vocabulary, plain_tokenizer):
    rng = random.Random(7)
    parts = ["a", "bc", "'s", "'ll", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "9", "²", "!", "é", "é", "中文",
             "😀", "<|endoftext|>", " the", "Straße"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert (load_tokenizer(vocabulary).encode(text, allowed_special="all")
                == plain_tokenizer.encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("histogram", [
    {}, {5: 1}, {600: 1000}, {1: 5000, 3: 20}, {1024: 3, 1: 1}, {700: 40, 324: 39, 1: 2},
    {int(n): int(c) for n, c in zip(range(1, 1025, 7), np.random.default_rng(1).integers(1, 60, 147))}])
def test_packs_hold_every_length_once_without_overlap(histogram):
    used, ranks = [], defaultdict(list)
    for length, first, end, position, stride in pack_lengths(histogram):
        ranks[length] += range(first, end)
        used += [(position + stride * k, length) for k in range(end - first)]
    assert {length: sorted(r) for length, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    used.sort()
    assert all(a + n <= b for (a, n), (b, _) in zip(used, used[1:]))
    total = sum(n * c for n, c in histogram.items())
    sequences = (max((a + n for a, n in used), default=0) + 1023) // 1024
    assert sequences * 1024 - total <= 1024 + 8 * sequences


def test_pieces_join_to_the_documents(docs, vocabulary, plain_tokenizer):
    rows = [(1, None), (2, ""), (2, ""), (None, "a few words"), (3, "long text, " * 3000), (3, "long text, " * 3000),
            *[(k, "word " * (k * 37 % 900)) for k in range(10, 60)]]
    pieces = pack_documents(docs(rows), vocabulary).collect()
    got, want, sequences = defaultdict(list), defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0 and p.offset + p.length <= 1024
        got[p.doc_id].append((p.start, p.length, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        want[doc_id].append([*plain_tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    assert set(got) == set(want)
    for doc_id, documents in want.items():
        spans = [k for start, length, _ in got[doc_id] for k in range(start, start + length)]
        assert sorted(spans) == sorted(k for ids in documents for k in range(len(ids)))
        for p in pieces:
            if p.doc_id == doc_id:
                ids = np.array(documents[0][p.start:p.start + p.length], "<u4").tobytes()
                assert p.ids == ids and p.doc_tokens == len(documents[0]) and zlib.crc32(ids) >= 0
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    assert sorted(sequences) == list(range(len(sequences)))


def test_no_documents(docs, vocabulary):
    assert pack_documents(docs([]), vocabulary).count() == 0
