"""Aligned tokens against a plain version that encodes every text whole."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstats.llm.perfect_hash import PerfectHash
from reelstats.llm.token_ids import tokenizer_file
from reelstats.llm.token_pairs import Aligner, aligned_tokens
from tests.conftest import data_dir
from tests.llm.test_pieces import ODD, random_texts

BYTES, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(texts):
    """For each text the ids of both tokenizers, the spans of bytes they cover, and all pairs that overlap."""
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    letters = Aligner(open(BYTES).read(), open(PIECES, "rb").read())
    for text in texts:
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        held = [letters.a_bytes[i] for i in ids[0]], [letters.b_bytes[i] for i in ids[1]]
        if not text or any(b"".join(part) != (" " + text).encode() for part in held):
            yield None
            continue
        spans = []
        for part in held:
            ends = np.cumsum([len(x) for x in part]).tolist()
            spans.append(list(zip([0] + ends, ends)))
        links = [(x, y) for x, (s, e) in zip(ids[0], spans[0]) for y, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(own, part) if low < e <= high) for own, part in zip(ids, spans))
                  for low, high in zip([0] + common, common)]
        yield len(ids[0]), len(ids[1]), links, groups


@pytest.mark.parametrize("max_pairs", [10**6, 900])
def test_alignment_matches_whole_texts(spark, max_pairs):
    stored = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).select("text").limit(60).collect()
    texts = [t and t[:3000] for t in ODD] + random_texts(300) + [row["text"] and row["text"][:2000] for row in stored]
    texts += ["it's <|endoftext|> I'll, don't.\nNext\n\nline \n x ²., a\x1c b\x85 c", "e.g. this,that;so:on !? ..", "twice", "twice"]
    found = aligned_tokens(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_a string"),
                           BYTES, PIECES, max_pairs=max_pairs).orderBy("doc_id").collect()
    plain, count, best = list(plain_alignment([text or "" for text in texts])), Counter(), defaultdict(int)
    for own in plain:
        count.update(set(own[2]) if own else ())
    for (x, _), docs in count.items():
        best[x] = max(best[x], docs)
    assert len(count) > 900 and len(found) == len(texts)
    for number, (row, own) in enumerate(zip(found, plain)):
        if own is None:
            assert tuple(row) == (number, 0, 0, 0, 0, 0, 0, "")
            continue
        a, b, links, groups = own
        assert tuple(row) == (number, a, b, len(groups), len(links), sum(count[x] == best[x[0]] for x in links),
                              sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()), texts[number]


def test_no_documents(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id bigint, text string"), BYTES, PIECES).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_keys_without_gaps(size):
    keys = np.random.default_rng(size).choice(2**40, size, replace=False)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(size))
