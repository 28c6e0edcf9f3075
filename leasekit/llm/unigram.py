"""SentencePiece encoding and decoding: the most likely pieces of a text.

A text becomes pieces by the Unigram rule: of all ways to cut it into pieces of
the vocabulary, the one with the highest sum of log scores.  Pieces are looked
up in a double-array trie while a Viterbi search walks over the text.  A
character outside the vocabulary becomes its UTF-8 bytes, spaces become the
marker U+2581, and one space is put before the text, so decoding gives every text
back (a marker character in a text itself comes back as a space).
"""

from __future__ import annotations

import math
import os
import re
from collections import ChainMap
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from leasekit.llm.text import slices

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
SHORT = 40
# Words of up to SHORT bytes that a worker remembers, twice so many at most.
_REMEMBERED_WORDS = 100_000
_SLICE_BYTES = 2 << 20


class DoubleArrayTrie:
    """Keys as paths of bytes through two arrays.

    From state ``s``, byte ``c`` leads to state ``base[s] + c`` if ``check`` of
    that state is ``s``.  ``value`` holds the key's number, or -1.
    """

    def __init__(self, keys: dict[bytes, int]):
        root: dict = {}
        for key, number in keys.items():
            node = root
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = number
        self.base, self.check, self.value = [0] * (1 << 18), [-1] * (1 << 18), [-1] * (1 << 18)
        taken, search_from, todo = bytearray(1 << 18), 1, [(0, root)]
        taken[0] = 1
        while todo:
            state, node = todo.pop()
            self.value[state] = node.pop(-1, -1)
            if not node:
                continue
            codes = sorted(node)
            slot, tries = taken.find(0, search_from + codes[0]), 0
            while any(taken[slot - codes[0] + code] for code in codes):
                slot, tries = taken.find(0, slot + 1), tries + 1
            self.base[state] = shift = slot - codes[0]
            if tries > 200:  # the slots before are nearly full
                search_from = shift
            for code in codes:
                taken[shift + code], self.check[shift + code] = 1, state
                todo.append((shift + code, node[code]))
            if shift + 1024 > len(taken):
                for slots, free in ((taken, 0), (self.base, 0), (self.check, -1), (self.value, -1)):
                    slots.extend([free] * len(slots))


class Unigram:
    """A vocabulary of pieces with log scores; ``byte_ids`` are the pieces of single bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.keys = {piece.encode(): number for piece, (number, _) in pieces.items()}
        self.byte_ids = byte_ids
        size = max([*byte_ids, *(number for number, _ in pieces.values())]) + 1
        self.scores = [0.0] * size
        self.bytes = [b""] * size
        for piece, (number, score) in pieces.items():
            self.scores[number], self.bytes[number] = score, piece.replace(MARKER, " ").encode()
        for byte, number in enumerate(byte_ids):
            self.bytes[number] = bytes([byte])
        self.unknown = min(score for _, score in pieces.values()) - UNKNOWN_PENALTY
        # No piece goes on past a space, so the best cut of a text is that of its words.
        inner = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        lines = any("\n" in piece for piece in pieces)
        stops = any(re.search(r"\w[.,]", piece) for piece in pieces)
        word = r" *[^ \n]+" if stops else r" *[^ \n](?:[^ \n.,]|(?<!\w)[.,])*"
        self.parts = re.compile(r"(?s).+" if inner or lines else rf"{word}| +|\n+")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @cached_property
    def trie(self) -> DoubleArrayTrie:
        """Built when the first text is cut; decoding doesn't need it."""
        return DoubleArrayTrie(self.keys)

    @cached_property
    def arrays(self) -> list[np.ndarray]:
        return [np.array(x) for x in (self.trie.base, self.trie.check, self.trie.value, self.scores, self.byte_ids)]

    def cut(self, text: bytes) -> list[int]:
        """Piece ids of marked UTF-8 text; of equal cuts, the one with the longer last pieces."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        n = len(text)
        best, start, piece = [-math.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0] = at = 0
        while at < n:
            lead = text[at]
            after = at + (1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            here, state, known = best[at], 0, False
            for end in range(at, n):
                step = base[state] + text[end]
                if check[step] != state or not step:
                    break
                state, end = step, end + 1
                if (number := value[state]) >= 0:
                    known |= end == after
                    if (score := here + scores[number]) > best[end]:
                        best[end], start[end], piece[end] = score, at, number
            if not known and here + self.unknown > best[after]:
                best[after], start[after], piece[after] = here + self.unknown, at, -1
            at = after
        ids: list[int] = []
        while n:
            ids += [piece[n]] if piece[n] >= 0 else [self.byte_ids[b] for b in reversed(text[start[n]:n])]
            n = start[n]
        return ids[::-1]

    def cut_short(self, texts: list[bytes]) -> list[bytes]:
        """As ``cut``, for many texts of up to ``SHORT`` bytes at once; ids as packed 32-bit integers.

        The search takes one step for all texts together: from position ``at``
        of each, it follows the trie byte by byte and keeps the best way to every
        end.  Inside a character, and after an unknown one, lie single bytes.
        """
        base, check, value, scores, byte_ids = self.arrays
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.zeros((len(texts), SHORT + 1), np.int64)
        codes[np.arange(SHORT + 1) < sizes[:, None]] = np.frombuffer(b"".join(texts), np.uint8)
        best = np.full(codes.shape, -np.inf)
        best[:, 0] = 0
        start = np.tile(np.arange(-1, SHORT), (len(texts), 1))
        piece = np.roll(byte_ids[codes], 1, axis=1)
        for at in range(sizes.max()):
            rows = np.flatnonzero((sizes > at) & (best[:, at] > -np.inf))
            here, lead = best[rows, at], codes[rows, at]
            after = at + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            unknown = np.ones(len(rows), bool)
            alive, state, end = np.arange(len(rows)), np.zeros(len(rows), np.int64), at
            while len(alive):
                step = base[state] + codes[rows[alive], end]
                on = (check[step] == state) & (step > 0)
                alive, state, end = alive[on], step[on], end + 1
                hit = value[state] >= 0
                found, number = alive[hit], value[state[hit]]
                unknown[found[after[found] == end]] = False
                score = here[found] + scores[number]
                better = score > best[rows[found], end]
                to = rows[found[better]]
                best[to, end], start[to, end], piece[to, end] = score[better], at, number[better]
                on = sizes[rows[alive]] > end
                alive, state = alive[on], state[on]
            to, end, score = rows[unknown], after[unknown], here[unknown] + self.unknown
            better = score > best[to, end]
            to, end = to[better], end[better]
            best[to, end], start[to, end], piece[to, end] = score[better], end - 1, byte_ids[codes[to, end - 1]]
        ids, place, left = np.full((len(texts), SHORT), -1, np.int32), SHORT, sizes.copy()
        while (rows := np.flatnonzero(left)).size:
            place -= 1
            ids[rows, place] = piece[rows, left[rows]]
            left[rows] = start[rows, left[rows]]
        used = ids >= 0
        packed, ends = ids[used].tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none.  Each distinct word is cut once."""
        split = [self.parts.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > _REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        new = {word for words in split for word in words if word not in self.known}
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        new = [word for word in new if word not in self.known]
        marked = [word.replace(" ", MARKER).encode() for word in new]
        short = [i for i, text in enumerate(marked) if len(text) <= SHORT]
        for i in range(0, len(short), 5_000):
            part = short[i:i + 5_000]
            self.known.update(zip([new[k] for k in part], self.cut_short([marked[k] for k in part])))
        long = {word: np.array(self.cut(text), np.int32).tobytes() for word, text in zip(new, marked) if len(text) > SHORT}
        known = ChainMap(self.known, long) if long else self.known
        return [np.frombuffer(b"".join([known[word] for word in words]), np.int32) for words in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of piece ids."""
        found = pc.take(pa.array(self.bytes, pa.binary()), ids.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, found), b"")
        return pc.utf8_slice_codeunits(pc.cast(joined, pa.string()), 1)


@lru_cache(maxsize=2)
def load_model(model: bytes, ranked: bool = False) -> Unigram:
    """The vocabulary of a SentencePiece model file's contents.

    Unigram models hold log scores.  Models of merges hold ranks instead
    (``ranked``); by Zipf's law, the piece of rank r gets the share 1/r.
    """
    source = SentencePieceProcessor(model_proto=model)
    numbers = range(source.get_piece_size())
    plain = [i for i in numbers if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i)
                                        or source.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    scores = {i: -math.log(1 - source.get_score(i)) - total if ranked else source.get_score(i) for i in plain}
    return Unigram({source.id_to_piece(i): (i, scores[i]) for i in plain}, [i for i in numbers if source.is_byte(i)])


def encode_pieces(docs: DataFrame, model: bytes, ranked: bool = False, decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` of every document in ``doc_id, text``; null texts count as empty.

    ``decoded`` adds ``text``, what the ids stand for, in the same pass.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_model(model, ranked)
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            found = vocabulary.encode(batch.column("text").to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))
            more = [vocabulary.decode(ids)] if decoded else []
            yield pa.record_batch([batch.column("doc_id"), ids, *more], ["doc_id", "ids", "text"][:2 + decoded])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, text``: the text that each document's piece ids stand for."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_model(model)
        for batch in batches:
            yield pa.record_batch([*batch.columns, vocabulary.decode(batch.column("ids"))], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def default_model() -> bytes:
    """The contents of the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_pieces(docs, default_model(), ranked=True, decoded=True)
