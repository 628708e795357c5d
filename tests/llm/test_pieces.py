"""Encoding with source positions against the SentencePiece library, on odd texts too."""

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelstats.llm.pieces import PieceModel, decode_documents, encode_documents
from reelstats.llm.token_ids import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")
# Made-up texts with odd forms.
ODD = [None, "", " ", "  ", "a", " a  b ", "x\ny\n", "<s> a </s>", "<0x41>", "▁", "a▁b ▁", "ﬁ ① é é 　 ｱ", "日本語 中文",
       "🙂🙃", "\x00\x01", "word " * 30_000, "x" * 70_000, "Ａ b​c", "ȩ́ ½ ㎏"]


def random_texts(count):
    rng = random.Random(5)
    letters = ["a", "b", "the ", " ", "  ", "\n", "é", "é", "ﬁ", "Å", "①", "▁", "　", "ｶﾞ", "日", "🙂", "\t", ".", "​"]
    return ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(count)]


@pytest.fixture(scope="module", params=["identity", "nmt_nfkc", "nmt_nfkc_cf"])
def proto(request):
    """The model with its own rules, and with those of two compiled character maps."""
    model = ModelProto.FromString(open(MODEL, "rb").read())
    if request.param != "identity":
        rules = ModelProto.FromString(SentencePieceNormalizer(rule_name=request.param).serialized_model_proto()).normalizer_spec
        model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


def test_ids_and_positions(proto):
    ours, library = PieceModel(proto), SentencePieceProcessor(model_proto=proto)
    for text in [text or "" for text in ODD] + random_texts(2000):
        ids, starts, ends = ours.encode(text)
        assert ids.tolist() == library.encode(text), repr(text[:50])
        assert ours.decode(ids) == library.decode(ids.tolist())
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and ends.max(initial=0) <= len(text.encode())


def test_pieces_stand_for_their_source():
    ours, text = PieceModel(open(MODEL, "rb").read()), " Łódź  says\n'日本' 🙂 twice twice"
    ids, starts, ends = ours.encode(text)
    data = text.encode()
    assert b"".join(data[a:b] for a, b in zip(starts, ends)) == data
    for number, a, b in list(zip(ids, starts, ends))[1:]:
        assert data[a:b] == ours.pieces[number].replace("▁".encode(), b" ")


def test_documents(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(i, text, 1) for i, text in enumerate(ODD)] + [(None, "a b", 2)] * 2 + [(2**60 + 1, "a b", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(3)
    found = decode_documents(encode_documents(docs, MODEL), MODEL).collect()
    wanted = []
    for key, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        wanted.append((key, ids, library.decode(ids)))
    order = lambda row: (row[0] is not None, row[0] or 0)
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in found), key=order) == sorted(wanted, key=order)
    assert all(len(r["starts"]) == len(r["ends"]) == len(r["ids"]) // 4 for r in found)
    assert encode_documents(docs.limit(0), MODEL).count() == 0
