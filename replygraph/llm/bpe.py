"""Byte-level BPE encoding and decoding with a given vocabulary file.

A word is first covered greedily by its longest known pieces. This guess is the exact
encoding if and only if no merge would ever cross a border between two neighbouring
tokens, which is checked for all neighbours of a batch at once with array operations.
Only words that fail the check are merged pair by pair. Encoded words are remembered
within a task process, so frequent words cost one lookup.

Token ids travel as one binary value per text, each id a little-endian unsigned 32-bit
integer; ``token_count`` and ``token_array`` read such values.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from replygraph.sources.tables import read_table

# The split pattern that byte-level BPE vocabularies of this format are made for.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space next to any white space, so that it may not belong to the word behind it.
_SPACES_MEET = sorted({pair for c in map(chr, range(0x3001)) if c.isspace() for pair in (c + " ", " " + c)})
_STOPS = frozenset(".,;:!?")
_ASCII_SPACES_MEET = [pair for pair in _SPACES_MEET if pair.isascii()]
# Words in a task process's memory; when it is full, a new one takes over what is still used.
REMEMBERED_WORDS = 400_000
_GROUP_CHARS = 1_000_000
_WORDS_AT_ONCE = 100_000
_NEVER = 2**31
_LOW_BITS = (1 << 20) - 1
_LONG_WORD = 30
_WORD_END = 256


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Pieces and merges of one vocabulary file, given as its JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        symbols = _byte_of_symbol()
        ids = {piece: i for piece, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: bytes(symbols[c] for c in piece) for piece, i in ids.items()}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.pieces |= {i: content.encode() for content, i in special.items()}
        self.special = {content: np.array([i], "<u4").tobytes() for content, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._grow_tree()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(self.pieces) + 1
        by_id = [self.pieces.get(i, b"") for i in range(self.size)]
        self._piece_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self._piece_size = np.array([len(p) for p in by_id])
        self._piece_start = np.cumsum(self._piece_size) - self._piece_size
        # For each token: the rank of the merge that makes it (-1: a single byte) and its two parts.
        self.made, self.left, self.right = (np.full(self.size, -1, np.int64) for _ in range(3))
        # Ranks of the pairs that merge, and the token that each rank makes.
        self.rank: dict[int, int] = {}
        self.whole = np.array([ids[a + b] for a, b in merges])
        for rank, ((a, b), whole) in enumerate(zip(merges, self.whole)):
            self.rank[ids[a] * self.size + ids[b]] = rank
            self.made[whole], self.left[whole], self.right[whole] = rank, ids[a], ids[b]
        pairs = np.array(list(self.rank), np.int64)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], np.array(list(self.rank.values()), np.int64)[order]
        # Most pairs don't merge, which their low bits nearly always tell without a search.
        self._low_bits = np.zeros(_LOW_BITS + 1, bool)
        self._low_bits[pairs & _LOW_BITS] = True
        whole = np.flatnonzero(self.made >= 0)
        broken = self._crossed(self.left[whole], self.right[whole], inside=True)
        self.unsafe = np.zeros(self.size, bool)
        self.unsafe[whole[broken]] = True
        self.known: dict[str, bytes] = dict(self.special)
        self.before: dict[str, bytes] = {}

    def _grow_tree(self) -> None:
        """Tables of the pieces' prefix tree. Node 0 is none; a node that goes on has a row of next nodes."""
        rows = {b"": 1}
        for piece in self.ids:
            for k in range(1, len(piece)):
                rows.setdefault(piece[:k], len(rows) + 1)
        nodes = [None, *((rows.keys() | self.ids.keys()) - {b""})]
        self._next = np.zeros((len(rows) + 1, _WORD_END + 1), np.int32)
        for node, piece in enumerate(nodes[1:], 1):
            self._next[rows[piece[:-1]], piece[-1]] = node
        self._row = np.array([rows.get(piece, 0) for piece in nodes], np.int32)
        self._piece = np.array([self.ids.get(piece, -1) for piece in nodes], np.int32)
        self._of_byte = np.array([self.ids[bytes([b])] for b in range(256)])

    def _rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ranks of the merges of ``a`` with ``b``, ``_NEVER`` where they don't merge."""
        pair = a * self.size + b
        ranks, maybe = np.full(pair.shape, _NEVER), self._low_bits[pair & _LOW_BITS]
        pair = pair[maybe]
        at = np.minimum(np.searchsorted(self._pairs, pair), self._pairs.size - 1)
        ranks[maybe] = np.where(self._pairs[at] == pair, self._ranks[at], _NEVER)
        return ranks

    def _crossed(self, a: np.ndarray, b: np.ndarray, inside: bool = False) -> np.ndarray:
        """Whether exact merging of ``a``'s and ``b``'s bytes joins something across their border.

        Merges run in rank order, so both tokens are taken apart backwards in time along
        the border. A merge of the two parts that touch there happens if it ranks before
        the merges that used them up; of equal ranks the leftmost runs first. ``inside``
        asks the same about a token's own two parts, before the merge that joins them.
        """
        a, b, crossed = a.copy(), b.copy(), np.zeros(a.size, bool)
        gone_a, gone_b = np.full(a.size, _NEVER), np.full(a.size, _NEVER)
        live, first = np.arange(a.size), inside
        while live.size:
            rank = self._rank_of(a[live], b[live])
            hit = (rank < gone_a[live]) & (rank <= gone_b[live]) & (not first)
            crossed[live[hit]] = True
            live, first = live[~hit], False
            made_a, made_b = self.made[a[live]], self.made[b[live]]
            later_b = made_b >= made_a
            open_ = np.maximum(made_a, made_b) >= 0
            x, y = live[open_ & later_b], live[open_ & ~later_b]
            gone_b[x], b[x] = self.made[b[x]], self.left[b[x]]
            gone_a[y], a[y] = self.made[a[y]], self.right[a[y]]
            live = live[open_]
        return crossed

    def _merged_alike(self, words: list[bytes]) -> list[bytes]:
        """Exact merging of words of one length: each step joins every word's lowest-ranked
        pair, the leftmost of equals, so all rows of the table stay equally long."""
        tokens = self._of_byte[np.frombuffer(b"".join(words), np.uint8)].reshape(len(words), -1)
        # The rank of each token with the one behind it.
        ranks = np.full(tokens.shape, _NEVER)
        ranks[:, :-1] = self._rank_of(tokens[:, :-1], tokens[:, 1:])
        merged, left = [b""] * len(words), np.arange(len(words))
        while left.size:
            at = ranks.argmin(1)
            rank = ranks[np.arange(left.size), at]
            more = rank < _NEVER
            for word, ids in zip(left[~more].tolist(), tokens[~more].astype("<u4")):
                merged[word] = ids.tobytes()
            left, at, rank, row = left[more], at[more], rank[more], np.arange(np.count_nonzero(more))
            stay = np.arange(tokens.shape[1]) != at[:, None] + 1
            tokens, ranks = (table[more][stay].reshape(left.size, stay.shape[1] - 1) for table in (tokens, ranks))
            tokens[row, at] = self.whole[rank]
            ranks[row, at] = _NEVER
            for changed in (at - 1, at):
                r = row[(changed >= 0) & (changed < tokens.shape[1] - 1)]
                c = changed[r]
                ranks[r, c] = self._rank_of(tokens[r, c], tokens[r, c + 1])
        return merged

    def _merged(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Exactly merged words with their packed ids."""
        by_length: dict[int, list[bytes]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        merged = {}
        for length, alike in by_length.items():
            if length > _LONG_WORD:
                merged.update((w, np.array(self._merged_by_queue(w), "<u4").tobytes()) for w in alike)
            else:
                merged.update(zip(alike, self._merged_alike(alike)))
        return merged

    def _merged_by_queue(self, word: bytes) -> list[int]:
        """Exact merging with a queue of pairs, whose time grows little faster than the word."""
        tokens = [self.ids[word[k:k + 1]] for k in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = []

        def offer(k):
            if k >= 0 and after[k] < len(word):
                rank = self.rank.get(tokens[k] * self.size + tokens[after[k]], _NEVER)
                if rank < _NEVER:
                    heapq.heappush(queue, (rank, k, tokens[k], tokens[after[k]]))

        for k in range(len(word)):
            offer(k)
        while queue:
            rank, k, a, b = heapq.heappop(queue)
            other = after[k]
            if tokens[k] != a or other >= len(word) or tokens[other] != b:
                continue
            tokens[k], tokens[other], after[k] = int(self.whole[rank]), -1, after[other]
            if after[k] < len(word):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [t for t in tokens if t >= 0]

    def _longest_pieces(self, words: list[bytes]) -> np.ndarray:
        """The words' tokens by greedy longest match, with -1 behind each word."""
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int16)
        data[np.cumsum([len(w) + 1 for w in words]) - 1] = _WORD_END
        # The longest piece from every position on, found by going down the tree from all at once.
        token, size = np.full(data.size, -1, np.int32), np.ones(data.size, np.int32)
        start, row, length = np.arange(data.size, dtype=np.int32), np.ones(data.size, np.int32), 0
        while start.size:
            node = self._next[row, data[start + length]]
            length += 1
            piece, row = self._piece[node], self._row[node]
            known, open_ = piece >= 0, row > 0
            token[start[known]], size[start[known]] = piece[known], length
            start, row = start[open_], row[open_]
        at, sizes, chosen = 0, size.tolist(), []
        while at < len(sizes):
            chosen.append(at)
            at += sizes[at]
        return token[chosen].astype(np.int64)

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        raw = [w.encode() for w in words]
        tokens = self._longest_pieces(raw)
        ends = np.flatnonzero(tokens < 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        wrong = self.unsafe[tokens] & (tokens >= 0)
        at = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        wrong[at] |= self._crossed(tokens[at], tokens[at + 1])
        failed = np.logical_or.reduceat(wrong, starts).tolist()
        merged = self._merged([word for word, redo in zip(raw, failed) if redo])
        packed = tokens.astype("<u4").tobytes()
        for word, whole, start, end, redo in zip(words, raw, (4 * starts).tolist(), (4 * ends).tolist(), failed):
            self.known[word] = merged[whole] if redo else packed[start:end]

    def _packed(self, texts: list[list[str]]) -> list[bytes]:
        """Packed ids of texts that are already split into units."""
        if new := set().union(*texts).difference(self.known):
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known, self.before = dict(self.special), self.known
                new = set().union(*texts).difference(self.known)
            again = [unit for unit in new if unit in self.before]
            self.known.update((unit, self.before[unit]) for unit in again)
            new.difference_update(again)
            # Letters alone are one word, and a stop behind them is another; only other units need the pattern.
            plain = {unit for unit in new if unit.removeprefix(" ").isalpha()}
            mixed = {unit: [unit[:-1], unit[-1]] if unit[-1:] in _STOPS and unit[:-1].removeprefix(" ").isalpha() else WORDS.findall(unit)
                     for unit in new - plain}
            unknown = list(plain.union(*mixed.values()).difference(self.known))
            for k in range(0, len(unknown), _WORDS_AT_ONCE):
                self._learn(unknown[k:k + _WORDS_AT_ONCE])
            self.known.update([(unit, b"".join(map(self.known.__getitem__, words))) for unit, words in mixed.items()])
        return [b"".join(map(self.known.__getitem__, units)) for units in texts]

    def _units(self, text: str) -> list[str]:
        """Cut a text where words surely part: at single spaces and around special tokens.

        A space joins the word behind it unless other white space is next to it; texts
        with such white space are cut into words by the pattern.
        """
        if any(s in text for s in self.special):
            parts = self.special_pattern.split(text)
            return [u for part in parts for u in ([part] if part in self.special else self._units(part))]
        pairs = _ASCII_SPACES_MEET if text.isascii() else _SPACES_MEET
        if "\0" in text or text[:1] == " " or text[-1:] == " " or any(pair in text for pair in pairs):
            return WORDS.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed token ids of each text, worked off in groups of about a million characters."""
        packed, group, size = [], [], 0
        for text in texts:
            group.append(self._units(text or ""))
            size += len(text or "")
            if size > _GROUP_CHARS:
                packed += self._packed(group)
                group, size = [], 0
        return packed + self._packed(group)

    def decode(self, ids: bytes | None) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(ids or b"", "<u4")
        sizes = self._piece_size[ids]
        ends = np.cumsum(sizes)
        source = np.repeat(self._piece_start[ids] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self._piece_bytes[source].tobytes().decode(errors="replace")


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


class Tokenizer:
    """Column functions for one vocabulary file, which every task gets as a broadcast of a few MB."""

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            self._spec = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text column; null and empty texts have none."""
        spec = self._spec

        @F.arrow_udf(BinaryType())
        def encoded(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(spec.value)
            return pa.array(vocabulary.encode(t.as_py() for t in texts), pa.binary())

        return encoded(text)

    def round_trip(self, text: Column) -> Column:
        """A struct of a text column's packed ``tokens`` and the text they decode to, ``decoded``."""
        spec = self._spec

        @F.arrow_udf("struct<tokens: binary, decoded: string>")
        def both(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(spec.value)
            tokens = vocabulary.encode(t.as_py() for t in texts)
            return pa.StructArray.from_arrays([pa.array(tokens, pa.binary()), pa.array(map(vocabulary.decode, tokens), pa.string())], ["tokens", "decoded"])

        return both(text)

    def decode(self, tokens: Column) -> Column:
        """The text of packed token ids; null becomes the empty text."""
        spec = self._spec

        @F.arrow_udf(StringType())
        def decoded(tokens: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(spec.value)
            return pa.array([vocabulary.decode(t.as_py()) for t in tokens], pa.string())

        return decoded(tokens)


def token_count(tokens: Column) -> Column:
    """How many ids a packed value holds."""
    return (F.octet_length(tokens) / 4).cast("long")


def token_array(tokens: Column) -> Column:
    """Packed ids as an array of integers."""

    @F.arrow_udf(ArrayType(LongType()))
    def unpacked(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(t.as_py() or b"", "<u4").astype(np.int64) for t in packed], pa.list_(pa.int64()))

    return unpacked(tokens)


def encode_documents(docs: DataFrame, vocabulary_file: str, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """``docs`` with the packed ids of its texts in ``tokens_col``; a column of that name is replaced."""
    return docs.withColumn(tokens_col, Tokenizer(docs.sparkSession, vocabulary_file).encode(F.col(text_col)))


def byte_bpe_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text they decode to."""
    tokenizer = Tokenizer(spark, vocabulary_file or byte_bpe_file())
    docs = read_table(spark, data_dir, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("trip"))
    return docs.select("doc_id", token_count(F.col("trip.tokens")).alias("n_tokens"), F.sha2("trip.tokens", 256).alias("ids_sha256"),
                       F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"))
