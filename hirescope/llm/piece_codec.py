"""SentencePiece encoding and decoding with a merge-type prefix table.

In byte-pair encoding, every prefix of a text has one encoding, and so one last
piece. An automaton lists the pieces that end at a position. The right one is the
piece that may follow the last piece of the prefix before it, and two pieces may
be neighbours exactly when encoding their joined text gives the same two back. One
pass from left to right fills the table of last pieces; walking it backwards
recovers the ids.

Pieces never reach across a word start, so texts are encoded word by word. The
tables of all new words of a batch are filled together, one column after the
other, and words are remembered. The result equals the library's own encoding.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from hirescope.llm.columns import id_and_text, map_texts

SPACE = "▁"
# A run of spaces, then the word that takes the last of them.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MAX_REMEMBERED = 100_000
# Characters of new words whose tables are filled together.
BLOCK_CHARS = 60_000
# Characters of texts split into words at a time: as words they take many times that.
HELD_CHARS = 250_000
NEIGHBOUR_SLOTS = 1 << 20


class PieceAutomaton:
    """Finds every piece in a text, as a trie walked from all positions at once."""

    def __init__(self, pieces: dict[str, int]):
        alphabet = sorted({c for p in pieces for c in p})
        self.code = np.zeros(0x110000, np.int32)
        self.code[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        edges: dict[tuple[int, str], int] = {}
        piece_at = [-1]
        for piece, i in pieces.items():
            node = 0
            for c in piece:
                step = edges.get((node, c))
                if step is None:
                    step = edges[node, c] = len(piece_at)
                    piece_at.append(-1)
                node = step
            piece_at[node] = i
        self.piece_at = np.array(piece_at, np.int32)
        keys = np.array([node * self.width + int(self.code[ord(c)]) for node, c in edges], np.int64)
        # Edges lie in a hash table with at most half its slots in use.
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.edge_key = np.full((1 << self.bits) + 64, -1, np.int64)
        self.edge_to = np.zeros((1 << self.bits) + 64, np.int32)
        for key, slot, to in zip(keys.tolist(), self._slot(keys).tolist(), edges.values()):
            while self.edge_key[slot] != -1:
                slot += 1
            self.edge_key[slot], self.edge_to[slot] = key, to

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """The node that each edge leads to, or 0 where there is no such edge."""
        slot = self._slot(keys)
        found = self.edge_key[slot]
        to = np.where(found == keys, self.edge_to[slot], 0)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slot[open_] += 1
            found = self.edge_key[slot[open_]]
            hit = found == keys[open_]
            to[open_[hit]] = self.edge_to[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return to

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece in ``text``."""
        codes = self.code[np.frombuffer((text + "\0").encode("utf-32-le"), np.uint32)].astype(np.int64)
        start = np.flatnonzero(codes)
        node, depth, found = np.zeros(len(start), np.int64), 0, []
        while len(start):
            node = self._follow(node * self.width + codes[start + depth]).astype(np.int64)
            alive = node > 0
            start, node, depth = start[alive], node[alive], depth + 1
            piece = self.piece_at[node]
            ends = piece >= 0
            found.append((start[ends], start[ends] + depth, piece[ends]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


class PieceCodec:
    """Encodes and decodes like the library, from the pieces of a BPE model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        self.pieces = [lib.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(p[3:-1], 16): i for i, p in enumerate(self.pieces) if lib.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        self.ids = {
            p: i
            for i, p in enumerate(self.pieces)
            if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i))
        }
        self.score = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.space_ids = {len(p): i for p, i in self.ids.items() if not p.strip(SPACE)}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the model has pieces that reach across a word start")
        if len({self.score[SPACE * n] for n in self.space_ids if n > 1}) > 1:
            raise ValueError("the model merges runs of spaces by different scores")
        known = "".join(re.escape(p) for p in self.ids if len(p) == 1)
        self.known_run = re.compile(f"([{known}]+)")
        # Pieces that no merge arrives at never occur in an encoding.
        self.automaton = PieceAutomaton(
            {p: i for p, i in self.ids.items() if p.count(SPACE) < 2 and self._merge(p) == [p]}
        )
        self.length = np.array([len(p) for p in self.pieces])
        self.id_text = [f",{i}" for i in range(size)]
        # Words in use, and those that were in use before the last change of the guard.
        self.words: dict[str, tuple[str, int, str]] = {}
        self.older: dict[str, tuple[str, int, str]] = {}
        self.neighbours: dict[int, bool] = {}
        self.pair_key = np.full(NEIGHBOUR_SLOTS, -1, np.int64)
        self.pair_fits = np.zeros(NEIGHBOUR_SLOTS, bool)

    def _merge(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition: join the best pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each right piece may follow the left one."""
        keys = left.astype(np.int64) * len(self.pieces) + right
        slots = (keys * 0x9E3779B1 >> 11) % NEIGHBOUR_SLOTS
        new = keys[self.pair_key[slots] != keys]
        if not len(new):
            return self.pair_fits[slots]
        fits = np.where(self.pair_key[slots] == keys, self.pair_fits[slots], False)
        new, where = np.unique(new, return_inverse=True)
        answers = np.array([self._fit_one(k) for k in new.tolist()])
        fits[self.pair_key[slots] != keys] = answers[where]
        slots = (new * 0x9E3779B1 >> 11) % NEIGHBOUR_SLOTS
        # Of keys that share a slot one is remembered there, with its own answer.
        self.pair_key[slots] = new
        own = self.pair_key[slots] == new
        self.pair_fits[slots[own]] = answers[own]
        return fits

    def _fit_one(self, key: int) -> bool:
        fits = self.neighbours.get(key)
        if fits is None:
            a, b = (self.pieces[i] for i in divmod(key, len(self.pieces)))
            if len(self.neighbours) >= MAX_REMEMBERED:
                self.neighbours.clear()
            fits = self.neighbours[key] = self._merge(a + b) == [a, b]
        return fits

    def _encode_known(self, runs: list[str]) -> list[list[int]]:
        """Ids of texts whose every character is a piece."""
        lengths = np.array([len(r) for r in runs])
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        before, end, piece = self.automaton.matches("\0".join(runs))
        column = end - np.repeat(starts, lengths + 1)[before]
        order = np.argsort(column, kind="stable")
        before, end, piece = before[order], end[order], piece[order]
        cuts = np.searchsorted(column[order], np.arange(1, lengths.max() + 2)).tolist()
        nothing = len(self.pieces)
        last = np.full(ends[-1] + 1, nothing, np.int32)
        for a, b in zip(cuts, cuts[1:]):
            left = last[before[a:b]]
            fits = left == nothing
            inner = np.flatnonzero(~fits)
            fits[inner] = self._fit(left[inner], piece[a:b][inner])
            last[end[a:b][fits]] = piece[a:b][fits]
        used = np.zeros(len(last), bool)
        at, to = ends, starts
        while len(at):
            used[at] = True
            at = at - self.length[last[at]]
            open_ = at > to
            at, to = at[open_], to[open_]
        ids = last[used].tolist()
        counts = np.cumsum(used)[ends].tolist()
        return [ids[a:b] for a, b in zip([0, *counts], counts)]

    def _encode_spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces: all its merges have one score, so the leftmost goes first."""
        sizes: list[int] = []
        for _ in range(count):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.space_ids:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return [self.space_ids[n] for n in sizes]

    def _encode_words(self, words: list[str]) -> Iterable[list[int]]:
        """Ids of each word: a run of spaces, then characters other than spaces."""
        split, runs = [], []
        for word in words:
            body = word.lstrip(SPACE)
            spaces = len(word) - len(body)
            # Every other part is a run of characters that are pieces.
            parts = self.known_run.split(SPACE + body if spaces else body)
            split.append((spaces, parts))
            runs += parts[1::2]
        known = iter(self._encode_known(runs) if runs else ())
        for spaces, parts in split:
            ids: list[int] = []
            for k, part in enumerate(parts):
                ids += next(known) if k % 2 else [self.byte_ids[b] for b in part.encode()]
            if spaces > 1:
                # The word's own space joins the run unless a piece has taken it.
                alone = ids[0] == self.space_ids[1]
                ids[: int(alone)] = self._encode_spaces(spaces - 1 + alone)
            yield ids

    def _learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self._encode_words(words)):
            self.words[word] = "".join([self.id_text[i] for i in ids]), len(ids), self._join(ids)

    def _join(self, ids: list[int]) -> str:
        """The text of ids, with byte pieces put together to characters."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ")
        out, held = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            out += held.decode(errors="replace"), self.pieces[i].replace(SPACE, " ")
            held.clear()
        return "".join(out) + held.decode(errors="replace")

    def encode(self, text: str) -> list[int]:
        return [i for ids in self._encode_words(WORD.findall(self.library.normalize(text))) for i in ids]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before the first word."""
        return self._join(ids).removeprefix(" ")

    def digests(self, texts: Iterable[str]) -> Iterable[tuple[int, str, str]]:
        """Per text: the number of ids, the ids joined by commas, and the text they decode to."""
        held: list[list[str]] = []
        new: dict[str, None] = {}
        size = chars = 0
        for text in texts:
            chars += len(text)
            words = WORD.findall(self.library.normalize(text))
            held.append(words)
            for word in words:
                if word not in self.words and word not in new:
                    if word in self.older:
                        self.words[word] = self.older[word]
                    else:
                        new[word] = None
                        size += len(word)
            if size > BLOCK_CHARS or chars > HELD_CHARS:
                yield from self._digest_words(held, list(new))
                held, new, size, chars = [], {}, 0, 0
        yield from self._digest_words(held, list(new))

    def _digest_words(self, texts: list[list[str]], new: list[str]) -> Iterable[tuple[int, str, str]]:
        if len(self.words) + len(new) > MAX_REMEMBERED:
            self.older, self.words = self.words, {}
            self.words = {w: self.older[w] for words in texts for w in words if w in self.older}
        self._learn(new)
        for words in texts:
            entries = [self.words[w] for w in words]
            ids = "".join([e[0] for e in entries])
            yield sum([e[1] for e in entries]), ids[1:], "".join([e[2] for e in entries]).removeprefix(" ")


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def piece_digests(docs: DataFrame, model: bytes, with_ids: bool = False) -> DataFrame:
    """One row per document with its encoding and what that decodes to.

    ``model`` holds the bytes of a SentencePiece BPE model file. Whole texts are
    encoded without begin and end ids, then decoded. A null text counts as empty
    and has no ids; repeated rows are encoded one by one.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8). ``with_ids`` adds
    ``ids``, the ids themselves.
    """

    def digest(batch: pa.RecordBatch) -> dict:
        found = [
            (
                n,
                hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
                np.fromstring(ids if with_ids else "", np.int32, sep=","),
            )
            for n, ids, text in _codec(model).digests(t.as_py() for t in batch.column("text"))
        ]
        columns = dict(zip(("n_tokens", "ids_sha256", "decoded_sha256", "ids"), zip(*found) if found else [()] * 4))
        return {"doc_id": batch.column("doc_id")} | {c: columns[c] for c in columns if with_ids or c != "ids"}

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(id_and_text(docs), digest, schema + ", ids array<int>" * with_ids)
