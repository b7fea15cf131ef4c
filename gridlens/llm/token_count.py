"""Token counts of whole texts under a sentencepiece BPE model, without building the tokens.

A text is cut where no vocabulary piece can reach across; each distinct part is counted once per worker
and remembered. New parts are merged together as ragged numpy arrays: every step finds the lowest-ranked
pair of each part and merges it in all parts at once, until none has a pair left. The surviving symbols
are the tokens; a character outside the vocabulary counts one token for each of its UTF-8 bytes.

Null and empty texts count 0 tokens.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_table

SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max
POSITION_BITS = 32
#: Parts remembered per worker; the memory is emptied when it is full.
REMEMBERED = 700_000
#: Characters of text whose parts are held at a time.
BLOCK_CHARS = 2_000_000


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


class PieceVocabulary:
    """The merges of a sentencepiece BPE model as sorted arrays."""

    def __init__(self, model: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        size = processor.GetPieceSize()
        normal = [i for i in range(size) if not (processor.IsControl(i) or processor.IsUnknown(i) or processor.IsByte(i))]
        if not any(map(processor.IsByte, range(size))) or processor.EncodeAsPieces(" Å  a") != processor.EncodeAsPieces(f"{SPACE}Å{SPACE}{SPACE}a"):
            raise ValueError("unsupported model: expected byte fallback and no text normalization")
        pieces = {processor.IdToPiece(i): i for i in normal}
        rank = {piece: -processor.GetScore(i) for piece, i in pieces.items()}
        order = {value: k for k, value in enumerate(sorted({rank[p] for p in pieces if len(p) > 1}))}
        single = sorted(p for p in pieces if len(p) == 1)
        self.characters, self.character_ids = codes("".join(single)), np.array([pieces[c] for c in single], np.int64)
        splits = [(pieces[p[:k]], pieces[p[k:]], pieces[p], order[rank[p]], p, k) for p in pieces for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        left, right, merged, ranks = (np.array([s[i] for s in splits], np.int64) for i in range(4))
        self.size = size
        by_pair = np.argsort(left * size + right)
        self.pairs, self.merged, self.ranks = (left * size + right)[by_pair], merged[by_pair], ranks[by_pair]
        inside = {a + b for p in pieces for a, b in zip(p, p[1:])}
        self.inside = np.sort(codes("".join(inside)).reshape(-1, 2) @ np.array([1 << 32, 1]))
        #: Ranks after which a better pair may appear beside the merged symbol; such pairs are merged one at a time.
        self.lone = np.zeros(len(order) + 1, bool)
        for _, _, _, r, p, k in splits:
            for part in (p[:k], p[k:]):
                if len(part) > 1 and order[rank[part]] >= r:
                    self.lone[order[rank[part]]] = True
        apart = "".join(c for c in "\n\t\r" if c not in pieces)
        self.part = re.compile(f" *[^ {apart}]+| +|[{apart}]" if apart else " *[^ ]+| +")

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The index of each pair among the merges, -1 where there is none."""
        pair = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, at, -1)

    def count_parts(self, parts: list[str]) -> np.ndarray:
        """The number of tokens of each part; blanks stand for the space mark."""
        char = codes("".join(parts).replace(" ", SPACE))
        part = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        at = np.minimum(np.searchsorted(self.characters, char), len(self.characters) - 1)
        known = self.characters[at] == char
        unknown_bytes = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
        counts = np.bincount(part[~known], unknown_bytes[~known], len(parts)).astype(np.int64)
        symbol = np.where(known, self.character_ids[at], -1)
        pair = (char[:-1] << 32) + char[1:]
        joint = self.inside[np.minimum(np.searchsorted(self.inside, pair), len(self.inside) - 1)] == pair
        row = np.concatenate([[0], np.cumsum((part[1:] != part[:-1]) | ~joint)]) if len(char) else part
        merge = np.append(np.where(row[1:] == row[:-1], self._lookup(symbol[:-1], symbol[1:]), -1), -1)[: len(char)]
        while len(symbol):
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            key = np.where(merge >= 0, (self.ranks[merge] << POSITION_BITS) | np.arange(len(merge)), NO_PAIR)
            best = np.minimum.reduceat(key, starts)
            done = np.repeat(best == NO_PAIR, np.diff(np.append(starts, len(row))))
            if done.any():
                ended = done & (symbol >= 0)
                counts += np.bincount(part[ended], minlength=len(parts))
                symbol, row, part, merge, key = (x[~done] for x in (symbol, row, part, merge, key))
                best = best[best != NO_PAIR]
                if not len(symbol):
                    break
                key = np.where(merge >= 0, (self.ranks[merge] << POSITION_BITS) | np.arange(len(merge)), NO_PAIR)
                starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                best = np.minimum.reduceat(key, starts)
            rank = best >> POSITION_BITS
            single, many = best[self.lone[rank]] & ((1 << POSITION_BITS) - 1), ~self.lone[rank]
            lowest = np.repeat(np.where(many, rank, -1), np.diff(np.append(starts, len(row))))
            equal = np.flatnonzero((merge >= 0) & (key >> POSITION_BITS == lowest))
            # of pairs that overlap, every other one merges, from the left
            first = np.append(True, np.diff(equal) > 1)
            run = np.maximum.accumulate(np.where(first, np.arange(len(equal)), 0)) if len(equal) else equal
            chosen = np.concatenate([single, equal[(np.arange(len(equal)) - run) % 2 == 0]])
            symbol[chosen] = self.merged[merge[chosen]]
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            changed = np.zeros(len(symbol) + 1, bool)
            changed[chosen] = changed[chosen - 1] = True
            changed[np.maximum(chosen - 2, 0)[~keep[chosen - 1]]] = True
            changed = changed[:-1][keep]
            symbol, row, part, merge = symbol[keep], row[keep], part[keep], merge[keep]
            at = np.flatnonzero(changed)
            after = np.minimum(at + 1, len(symbol) - 1)
            merge[at] = np.where((row[at] == row[after]) & (at != after), self._lookup(symbol[at], symbol[after]), -1)
        return counts


class Counter:
    """Counts batches of texts, remembering the parts that it has met."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def count(self, texts: pa.Array) -> pa.Array:
        out, block, size = [], [], 0
        for i, text in enumerate(texts, 1):
            text = text.as_py()
            parts = self.vocabulary.part.findall(" " + text.replace(SPACE, " ")) if text else []
            block.append((parts, list(map(self.known.get, parts))))
            size += len(parts)
            if size < BLOCK_CHARS // 6 and i < len(texts):
                continue
            new = list({p for parts, found in block if None in found for p, n in zip(parts, found, strict=True) if n is None})
            self.known.update(zip(new, self.vocabulary.count_parts(new).tolist(), strict=True))
            for parts, found in block:
                out.append(sum(self.known[p] if n is None else n for p, n in zip(parts, found, strict=True)) if None in found else sum(found))
            if len(self.known) > REMEMBERED:
                self.known = {}
            block, size = [], 0
        return pa.array(out, pa.int64())


def with_token_count(docs: DataFrame, model: str, text: str | Column = "text", count: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each text, in a column that is added or replaced.

    The vocabulary, whose size doesn't depend on the data, is read here and broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Counter(PieceVocabulary(model)))

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return shared.value.count(texts)

    return docs.withColumn(count, count_tokens(text))


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a context of `limit` tokens.

    `model` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return with_token_count(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
