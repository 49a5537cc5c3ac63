"""Tokenizing against the tokenizer itself, and packing against its own rules."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from peakline.llm import packing
from peakline.llm.tokens import PieceEncoder
from peakline.llm.words import texts_of

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")

# Made-up strings with what word splitting could get wrong.
ODD = [
    None, "", "  ", "It's we'll 'tis '''s !'s x'S o'é", "Éa éA ÀÉÎ×÷ß ÿ", "éa ≠b a̸",
    "a<|endoftext|>b <|ENDOFTEXT|>", "x y z\u0085w", "12ab34 %%%x%%% a.b,c", "日本語 text 한국어 🎉🎉 ok",
    "KK İi ΑΣ Σ", "A" * 3000, "don't-stop_me now…", "\x00a\x1fb", "ﬁne ﬂy ½ ²3",
]


def test_pieces_give_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(PATH)
    encoder = PieceEncoder(PATH)
    for texts in (ODD, ODD[::-1], [" ".join(x or "" for x in ODD)]):
        ids, offsets = encoder.encode(texts_of(pa.array(texts, pa.string())))
        got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_best_fit_never_overfills_and_fills_well():
    sizes = np.random.default_rng(1).integers(1, 100, 5000)
    bins = packing.best_fit(sizes, 100)
    filled = np.bincount(bins, sizes)
    assert filled.max() <= 100
    assert len(filled) <= 1.01 * sizes.sum() / 100


@pytest.mark.parametrize("group", [200_000, 15])
def test_documents_are_whole_and_sequences_have_no_gaps(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_ITEMS", group)
    rng = np.random.default_rng(2)
    texts = ODD + [" ".join(["word"] * int(n)) for n in rng.integers(0, 90, 120)]
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, item long")
    rows = packing.pack_documents(table, PATH, length=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(PATH)
    total = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64)))
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == list(range(0, len(ids), 64))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
        total += len(ids)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([size for _, size in places])
        assert [at for at, _ in places] == [0, *ends[:-1].tolist()] and ends[-1] <= 64
    assert len(sequences) <= 1.1 * total / 64 + 1


def test_empty_table(spark):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
