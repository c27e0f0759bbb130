"""Packed pieces give back every document's ids, exactly once and in order."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from inkwell.llm.encoding import WIDE_SPACES, WordEncoder
from inkwell.llm.packing import SquareSumPacker, pack_documents

TEXTS = [
    "", None, " ", "\n\n", "It's a dog's   life\r\n\tisn't it?  ", "Ünïcödé ñandú ßtraße — “quotes”…", "日本語 と 한국어 и русский", "👩‍👩‍👧 🇫🇷 é",
    "a  b \n\nc  d 　 e\u0085 f", "<|endoftext|> <|endoftext|>x", "a <|endoftext|> b", "it's  <|endoftext|>\n\n<|endoftext|><|endoftext|>  's<|endoftext", "12345 67 ½ ²", "word " * 3000, "x" * 5000, *(f"a{w} {w} b {w}\n c" for w in WIDE_SPACES),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer(tokenizer, small_root, spark):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").select("text").collect()]
    encoder, got = WordEncoder(os.environ["TOKENIZER_DIR"]), []
    for _ in range(2):
        got = [ids[a:b].tolist() for ids, o in encoder.encode(pa.array(texts)) for a, b in zip(o[:-1], o[1:])]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pieces_give_back_documents(spark, tokenizer):
    docs = [(i, t, "en") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "en")]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, length string").repartition(2), size=256, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) > 0 and r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text, _ in docs:
        own = sorted(pieces.pop(doc), key=lambda r: r.start)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [i for r in own for i in r.ids] == expected
        assert {r.doc_tokens for r in own} == {len(expected)}
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
    assert not pieces
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert total <= 256 and total & (total - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_level_choice_is_the_least_sum_of_squares():
    packer, rng = SquareSumPacker(16), np.random.default_rng(0)
    for n in range(600):
        rest = int(rng.integers(1, 16))
        counts = packer.counts.copy()

        def total(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + rest] += level + rest < 16
            return int((after[1:] ** 2).sum())

        allowed = [0] + [h for h in range(1, 17 - rest) if counts[h]]
        assert total(packer.level_for(rest)) == min(map(total, allowed))
        list(packer.add(n, np.zeros(rest, np.uint32)))
