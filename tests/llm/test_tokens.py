"""Token ids and counts against the public libraries, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridlens.llm.bpe import Encoder, WordBpe, with_tokens
from gridlens.llm.tables import slices
from gridlens.llm.token_count import Counter, PieceVocabulary, with_token_count

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [*"abcAZé ÉÀ́ \n\t\x1c\x1f\x85\xa0 ΣσςİŁ漢字😀12½'LL​\x00ẞaaa   ▁▁", "<|endoftext|>", "<|ENDOFTEXT|>", "'re", "the ", "ing", "<s>", "<0x0A>", "   "]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    pick = random.Random(1)
    return ["", *("".join(pick.choices(PARTS, k=pick.randint(0, 50))) for _ in range(3000)), "ab" * 3000, "a" * 5000, " " * 300]


def test_ids_and_decoded_text_equal_the_library(texts):
    library, own = Tokenizer.from_file(WORDS), Encoder(WordBpe.from_file(WORDS))
    ids = own.encode(pa.array(texts))
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == expected
    assert own.decode(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_counts_equal_the_library(texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert Counter(PieceVocabulary(PIECES)).count(pa.array(texts)).to_pylist() == [len(i) for i in library.encode(texts)]


def test_nulls_repeats_empty_tables_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "Hello", "x"), (2, "Hello", "x")], "doc_id long, text string, ids string")
    found = with_token_count(with_tokens(rows, WORDS), PIECES).orderBy("doc_id").collect()
    assert [(r.ids, r.decoded, r.n_tokens) for r in found] == [([], "", 0), ([3306], "hello</w>", 1), ([3306], "hello</w>", 1)]
    assert with_tokens(rows.limit(0), WORDS).count() == 0


def test_slices_hold_every_row_once_and_end_after_a_long_text():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "é" * 4, "d"])
    runs = [(s.start, s.stop) for s in slices(texts, 10)]
    assert runs[0][0] == 0 and runs[-1][1] == len(texts) and all(a[1] == b[0] for a, b in zip(runs, runs[1:]))
    assert len(runs) > 1
    assert [(s.start, s.stop) for s in slices(texts[:0], 10)] == [(0, 0)]
