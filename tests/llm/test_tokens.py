"""Encoding and packing against the public tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm.bpe import SPLIT_PATTERN, TextEncoder, encoding_digests, read_ranks
from cohortlens.llm.packing import BestFit, packed_documents
from cohortlens.llm.queries import vocabulary_file

TEXTS = ["", " ", "a  b", "It's 12 words.\n\n  Then\tmore,, ... end. \n", "aaaa" * 40, "<|endoftext|> é漢字 \0 x", "\n\xa0\u3000漢 't"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))


def test_both_vocabulary_files_agree(ranks):
    assert read_ranks(vocabulary_file("byte_bpe_50k.json")) == ranks


def test_replay_gives_the_ids_of_tiktoken(ranks):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    alphabet = list("aAbthe  \n\t'sd0123.,!\xa0\u3000é漢\0\x1c\x85")
    texts = TEXTS + ["".join(draw.choice(alphabet) for _ in range(draw.randint(0, 60))) for _ in range(5000)]
    for text, ids in zip(texts, TextEncoder(ranks).encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode_ordinary(text), repr(text)


def test_texts_survive_the_round_trip(spark):
    docs = spark.createDataFrame([(n, t) for n, t in enumerate([*TEXTS, None])], "doc_id long, text string")
    got = encoding_digests(docs, vocabulary_file("byte_bpe_50k.tiktoken")).join(docs, "doc_id")
    assert got.where("decoded_sha256 <> sha2(coalesce(text, ''), 256)").count() == 0 and got.count() == len(TEXTS) + 1


def test_pieces_cover_documents_and_fill_sequences(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*TEXTS, None, *(f"word{n} " * (n * 9) for n in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packed_documents(docs, vocabulary_file("byte_bpe_50k.json")).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for n, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for piece, r in enumerate(sorted(by_doc[n], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (piece, at) and r.length <= 1024
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids) and (len(ids) > 1024 or len(by_doc[n]) == 1)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(by_sequence) <= sum(r.length for r in rows) / 1024 + 3


def test_last_stage_writes_whole_sequences(spark):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    texts = ["", "one short text", "many words " * 1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    for n, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == n), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_fullest_sequence_closes_first():
    bins = BestFit(size=10, max_open=2)
    assert [bins.place(n) for n in (6, 7, 8, 2, 4, 3)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6), (3, 0)]
