"""Sequences cut from the row of all tokens, against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from peakline.llm import cutting
from peakline.llm.tokens import ByteLevelEncoder
from peakline.llm.words import texts_of

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")

# Made-up strings with what splitting at white space could get wrong.
ODD = [
    None, "", "  ", " a  b\n\nc \n d", "It's we'll 'tis '''s !'s x'S o'é 'sx don't", "a   b é  c　 d \n e", "é cd Ça va",
    "a<|endoftext|>b", "x\u0085 y\x1c z\x0b\x0cw", "12ab34 %%%x%%% a.b,c (d) [e]", "日本語 text 한국어  🎉🎉 ok", "a̸ b",
    "A" * 3000 + " " * 700 + "b", "tabs\t\tand\r\nlines\r\n\r\n  end ", "\x00a\x1fb", "½ ²3 x²", "trailing  ", "a- b -c",
]


def test_pieces_give_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(PATH)
    encoder = ByteLevelEncoder(PATH)
    rng = np.random.default_rng(1)
    marks = list(" \n\t'.,-a1Ésé 日st") + ["  ", "'s", "'re", " the", "\n\n"]
    mixed = ["".join(rng.choice(marks, 30)) for _ in range(3000)]
    for texts in (ODD, ODD[::-1], [" ".join(x or "" for x in ODD)], mixed):
        ids, offsets = encoder.encode(texts_of(pa.array(texts, pa.string())))
        got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize(("total", "ends"), [(0, [0]), (8, [8]), (13, [8, 12, 13]), (7, [0, 4, 6, 7])])
def test_the_rest_is_cut_at_powers_of_two(total, ends):
    assert cutting.sequence_starts(total, 8) == ends


@pytest.mark.parametrize("tasks", [1, 7])
def test_every_token_stands_once_and_no_sequence_is_padded(spark, tasks):
    rng = np.random.default_rng(2)
    texts = ODD + [" ".join(["word"] * int(n)) for n in rng.integers(0, 200, 60)]
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    pieces = cutting.cut_documents(table.repartition(tasks), PATH, length=64, with_ids=True)
    rows = pieces.collect()
    tokenizer = Tokenizer.from_file(PATH)
    total = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
        total += len(ids)
    sequences = {r.sequence_id: r.ids for r in cutting.token_sequences(pieces).collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, sequences.values())) == total
    for number, ids in sequences.items():
        assert len(ids) == 64 if number < total // 64 else len(ids) in (1, 2, 4, 8, 16, 32)
        places = sorted((r.offset, r.ids) for r in rows if r.sequence_id == number)
        assert [x for _, part in places for x in part] == ids
        assert [at for at, _ in places] == [0, *np.cumsum([len(p) for _, p in places])[:-1].tolist()]


def test_empty_table(spark):
    assert cutting.cut_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
