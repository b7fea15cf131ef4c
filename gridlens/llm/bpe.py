"""Byte-pair encoding of whole texts, and decoding of the ids, with a public tokenizer file.

Every text is cut at white space; each distinct chunk is encoded once per worker and remembered.
The merges of new words run in numpy, many words at a time. Each word has a segment tree over the
ranks of its adjacent pairs: the root holds the leftmost pair of lowest rank, and a merge changes
three leaves and their ancestors only, so a word of n bytes takes O(n log n) steps.

Null and empty texts have no tokens. Strings of special tokens inside a text become those tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.tables import read_table, slices

WORD_END = "</w>"
NO_PAIR = np.iinfo(np.int64).max
POSITION_BITS = 32
#: Chunks remembered per worker; the memory is emptied when it is full.
REMEMBERED = 300_000
#: Bytes of text whose ids and decoded text are returned at a time.
SLICE_BYTES = 2_000_000
#: Characters of text whose words are held at a time.
BLOCK_CHARS = 1_000_000
#: Separators that str.split() takes for white space and the tokenizer doesn't.
NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
SPACE_RUN = regex.compile(r"[^\t-\r \x85\p{Z}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = [chr(b) if 33 <= b <= 126 or (161 <= b and b != 173) else "" for b in range(256)]
    spare = iter(range(256, 512))
    return [c or chr(next(spare)) for c in printable]


class WordBpe:
    """A byte-level BPE vocabulary with word-end marks, read from a `tokenizers` JSON file."""

    def __init__(self, definition: dict):
        model, vocab = definition["model"], definition["model"]["vocab"]
        steps = [n["type"] for n in (definition["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] != WORD_END or definition["decoder"]:
            raise ValueError("unsupported tokenizer layout: expected lower-cased words with word-end marks")
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        size = max(*vocab.values(), *self.special.values()) + 1
        self.tokens = [""] * size
        for token, i in chain(vocab.items(), self.special.items()):
            self.tokens[i] = token
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last = np.array([vocab[c + WORD_END] for c in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[m[i]] for m in merges], np.int64) for i in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.size = size
        self.order = np.argsort(left * size + right, kind="stable")
        self.pairs = (left * size + right)[self.order]

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, NO_PAIR where they don't merge; negative symbols never do."""
        pair = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], NO_PAIR)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers. Words of like length share a batch of trees."""
        raw = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        out = [b""] * len(raw)
        leaves = 1 << np.maximum(np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64), 1)
        for size in np.unique(leaves):
            members = np.flatnonzero(leaves == size)
            for block in np.array_split(members, min(len(members), 1 + len(members) * int(size) // 50_000)):
                for i, ids in zip(block.tolist(), self._merge_block([raw[i] for i in block], lengths[block], int(size)), strict=True):
                    out[i] = ids
        return out

    def _merge_block(self, raw: list[bytes], lengths: np.ndarray, leaves: int) -> list[bytes]:
        n, width = len(raw), leaves + 1
        symbols = np.full((n, width), -1, np.int64)
        places = np.arange(width)
        filled = places < lengths[:, None]
        symbols[filled] = self.inner[np.frombuffer(b"".join(raw), np.uint8)]
        some = np.flatnonzero(lengths)
        final = np.fromiter((raw[i][-1] for i in some), np.int64, len(some))
        symbols[some, lengths[some] - 1] = self.last[final]
        following = np.tile(np.minimum(places + 1, leaves), (n, 1))
        before = np.tile(places - 1, (n, 1))
        tree = np.full((n, 2 * leaves), NO_PAIR, np.int64)

        def leaf(word: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self.ranks(symbols[word, at], symbols[word, following[word, at]])
            return np.where(rank == NO_PAIR, NO_PAIR, (rank << POSITION_BITS) | at)

        tree[:, leaves:] = leaf(np.repeat(np.arange(n), leaves), np.tile(places[:-1], n)).reshape(n, leaves)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        active = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(active):
            best = tree[active, 1]
            at = best & ((1 << POSITION_BITS) - 1)
            gone = following[active, at]
            after = following[active, gone]
            symbols[active, at] = self.merged[best >> POSITION_BITS]
            symbols[active, gone] = -1
            following[active, at] = after
            before[active, after] = at
            previous = np.maximum(before[active, at], 0)
            tree[active, leaves + gone] = NO_PAIR
            tree[active, leaves + at] = leaf(active, at)
            tree[active, leaves + previous] = leaf(active, previous)
            word, node = np.tile(active, 3), leaves + np.concatenate([gone, at, previous])
            while node[0] > 1:
                node = node >> 1
                tree[word, node] = np.minimum(tree[word, 2 * node], tree[word, 2 * node + 1])
            active = active[tree[active, 1] != NO_PAIR]
        left = symbols >= 0
        ids, ends = symbols[left].astype(np.int32).tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


class Encoder:
    """Encodes and decodes batches of texts, remembering the chunks and words that it has met.

    Both memories hold the bytes of 32-bit ids, so the ids of a text are one join of what is known.
    """

    def __init__(self, vocabulary: WordBpe):
        self.vocabulary = vocabulary
        self.split_word = regex.compile(vocabulary.pattern)
        self.split_special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self.token_text = pa.array(vocabulary.tokens)
        self._forget()

    def _forget(self) -> None:
        self.chunks: dict[str, bytes] = {}
        self.words = {token: np.int32(i).tobytes() for token, i in self.vocabulary.special.items()}

    def _split(self, chunk: str) -> str:
        """The normalized words of a chunk, and the special tokens between them, separated by blanks."""
        if chunk.isascii() and chunk.isalpha():
            return chunk.lower()
        special, out = self.vocabulary.special, []
        for part in self.split_special.split(chunk) if special and "<" in chunk else [chunk]:
            if part in special:
                out.append(part)
            elif part.isascii():
                out += self.split_word.findall(part.lower())
            else:
                out += self.split_word.findall("".join(map(str.lower, unicodedata.normalize("NFC", part))))
        return " ".join(out)

    def _learn(self, chunks: set[str]) -> None:
        split = {chunk: self._split(chunk) for chunk in chunks}
        new = list(set(" ".join(split.values()).split(" ")) - self.words.keys())
        self.words.update(zip(new, self.vocabulary.encode_words(new), strict=True))
        self.chunks.update((chunk, b"".join(map(self.words.__getitem__, words.split(" ")))) for chunk, words in split.items())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; none for null."""
        ids, block, size = [], [], 0
        for i, text in enumerate(texts, 1):
            text = text.as_py() or ""
            words = SPACE_RUN.findall(text) if any(map(text.__contains__, NOT_SPACE)) else text.split()
            block.append((words, list(map(self.chunks.get, words))))
            size += len(text)
            if size < BLOCK_CHARS and i < len(texts):
                continue
            self._learn({w for words, known in block if None in known for w, k in zip(words, known, strict=True) if k is None})
            for words, known in block:
                if None in known:
                    known = [self.chunks[w] if k is None else k for w, k in zip(words, known, strict=True)]
                ids.append(b"".join(known))
            if len(self.chunks) > REMEMBERED:
                self._forget()
            block, size = [], 0
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of every list of ids, joined by blanks; an empty text for null."""
        ids = pc.fill_null(ids, []) if ids.null_count else ids
        tokens = self.token_text.take(ids.flatten())
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def with_tokens(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """`docs` with the token ids of each text and the text that those ids decode to.

    The two columns come last, and replace columns of their names, which may be `text` itself; all others stay as they
    are. Results return in small batches, so memory doesn't grow with the rows that Spark sends at a time. The
    vocabulary, whose size doesn't depend on the data, is read here and broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(WordBpe.from_file(tokenizer)))
    place = docs.columns.index(text)
    kept = [i for i, name in enumerate(docs.columns) if name.lower() not in (ids.lower(), decoded.lower())]
    added = T.StructType().add(ids, T.ArrayType(T.IntegerType())).add(decoded, T.StringType())
    names = [*(docs.columns[i] for i in kept), ids, decoded]

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column(place), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                found = shared.value.encode(part.column(place))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), found, shared.value.decode(found)], names)

    return docs.mapInArrow(recode, T.StructType([*(docs.schema[i] for i in kept), *added]))


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text that they decode to.

    `tokenizer` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"), path, decoded="text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
