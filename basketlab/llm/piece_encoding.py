"""Exact sub-word encoding with a merge-type piece vocabulary, and decoding.

Merging joins, again and again, the two neighbouring symbols whose joined text
is the best-scored piece, leftmost first among equals. The encoder reaches the
same pieces without replaying the merges over a whole text. An Aho-Corasick
automaton gives the longest piece that starts at each position; the encoder
walks forward by these, and accepts a piece after another only if merging the
two texts afresh gives back the same two pieces. Where no piece fits, it steps
back, tries a shorter one and marks the position as failed.

Whether two pieces stay apart shows at their border alone. For every piece it
is known of which two it was merged last, and so which symbols stood at its
edges, one after the other. Merging afresh is followed there, step by step: the
pieces stay apart if no symbol at the border ever joins one across it first.

Blanks are written as a mark that only starts pieces, so no merge crosses the
place before a mark; nor does any cross a line break, which no piece holds.
Words are therefore encoded on their own, and frequent ones are remembered (a
bounded number in each Python worker).
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
WORDS_KEPT = 1_000_000
DECODED = 1 << 20  # ids decoded at once


class PieceModel(dict):
    """A piece vocabulary; as a mapping, it gives a word's ids (as 32-bit integers) and encodes new words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        table = SentencePieceProcessor(model_file=path)
        every = range(table.vocab_size())
        special = [table.is_control(i) or table.is_unknown(i) or table.is_byte(i) for i in every]
        self.ids = {table.id_to_piece(i): i for i in every if not special[i]}
        self.cost = {piece: -table.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [table.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b"" if special[i] else table.id_to_piece(i).replace(BLANK, " ").encode() for i in every]
        for value, i in enumerate(self.bytes):
            self.text[i] = bytes([value])
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.ids):
            raise ValueError("the vocabulary joins words: a piece has a line break, or a blank after other characters")
        self.found = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.found.add_word(piece, (len(piece) - 1, piece))
        self.found.make_automaton()
        self.fits = functools.lru_cache(WORDS_KEPT)(self._stay_apart)
        self.edges = functools.lru_cache(WORDS_KEPT)(self._edges)
        self.shorter = functools.lru_cache(WORDS_KEPT)(self._shorter)
        self.number = functools.lru_cache(WORDS_KEPT)(self._number)
        self.spelled = pa.array(self.text, pa.binary())

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]], bool] | None:
        """The symbols that stood at the piece's start, and those at its end, while it was merged, each with its cost.

        The last value tells whether costs rise, so that the order of merges shows in them. Runs of blanks differ.
        """
        if len(piece) == 1:
            return [(piece, -math.inf)], [(piece, -math.inf)], True
        merges: list[tuple[str, str]] = []
        if self.merge(piece, merges) != [piece]:
            return None
        cost, (left, right) = self.cost[piece], map(self.edges, merges[-1])
        rises = left[2] and right[2] and cost > max(left[0][-1][1], right[1][-1][1])
        return [*left[0], (piece, cost)], [*right[1], (piece, cost)], rises

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined texts gives back the two pieces; at the start of a text, ``left`` is empty."""
        before, after = self.edges(left) if left else None, self.edges(right)
        if before is None or after is None:
            return after is not None and not left
        if not (before[2] and after[2]):
            return self.merge(left + right) == [left, right]
        ends, starts = before[1], after[0]
        i = j = 0
        while True:
            grown = ends[i + 1][1] if i + 1 < len(ends) else math.inf
            follows = starts[j + 1][1] if j + 1 < len(starts) else math.inf
            across = self.cost.get(ends[i][0] + starts[j][0])
            if across is not None and across < grown and across <= follows:  # of equal merges, the leftmost comes first
                return False
            if grown == follows == math.inf:
                return True
            if grown <= follows:
                i += 1
            else:
                j += 1

    def merge(self, text: str, merges: list[tuple[str, str]] | None = None) -> list[str]:
        """The pieces of a text by plain merging: the best-scored pair first, leftmost among equals.

        ``merges`` takes up the pairs in their order.
        """
        part: list[str | None] = list(text)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(part) and (cost := self.cost.get(both := part[i] + part[after[i]])) is not None:
                heapq.heappush(queue, (cost, i, both))

        for i in range(len(part) - 1):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = after[i]
            if part[i] is None or j >= len(part) or part[i] + part[j] != both:
                continue
            if merges is not None:
                merges.append((part[i], part[j]))
            part[i], part[j] = both, None
            after[i] = after[j]
            if after[i] < len(part):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in part if p is not None]

    def _shorter(self, piece: str) -> str | None:
        """The next shorter piece that starts ``piece``; at last its first character, known or not."""
        for n in range(len(piece) - 1, 0, -1):
            if n == 1 or piece[:n] in self.ids:
                return piece[:n]
        return None

    def pieces(self, text: str) -> list[str]:
        """The same pieces as ``merge``, by walking over longest matches and stepping back."""
        longest = list(text)
        for end, (back, piece) in self.found.iter(text):  # of one start, longer pieces come later
            longest[end - back] = piece
        failed = at = 0  # failed: a bit for each position that nothing fits from
        size, fits, shorter = len(text), self.fits, self.shorter
        out, last, piece = [], "", longest[0]
        while True:
            while piece is not None and (not fits(last, piece) or (failed and failed >> (at + len(piece)) & 1)):
                piece = shorter(piece)
            if piece is not None:
                out.append(piece)
                at += len(piece)
                if at == size:
                    return out
                last, piece = piece, longest[at]
            else:
                failed |= 1 << at
                piece = out.pop()
                at -= len(piece)
                last, piece = out[-1] if out else "", shorter(piece)

    def _number(self, piece: str) -> bytes:
        known = self.ids.get(piece)
        return array("i", [self.bytes[b] for b in piece.encode("utf-8", "replace")] if known is None else [known]).tobytes()

    def _numbers(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.number, pieces))

    def __missing__(self, word: str) -> bytes:
        got = self._numbers(self.pieces(word if word[0] == "\n" else BLANK + word))
        if len(self) < WORDS_KEPT and len(word) < 64:
            self[word] = got
        return got

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers; an empty text has none."""
        if not text:
            return b""
        words = text.replace(BLANK, " ").replace("\n", " \n").split(" ")
        if "" not in words:
            return b"".join(map(self.__getitem__, words))
        alone = self._numbers([BLANK])
        out, blanks = [], 0
        for word in words:
            if not word:
                blanks += 1
                continue
            got = self[word]
            if blanks and got.startswith(alone):  # the word leaves its own blank to the ones before
                blanks, got = blanks + 1, got[len(alone):]
            out += [self._numbers(self.merge(BLANK * blanks)), got]
            blanks = 0
        return b"".join([*out, self._numbers(self.merge(BLANK * blanks))])

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The texts of lists from ``encode``: pieces joined, without the blank set before the first word."""
        ends = np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(lists), 0)), dtype=np.int64)
        ids, out, at = lists.flatten(), [], 0
        while at < len(ends):  # as many lists as hold DECODED ids, one at least
            start = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, start + DECODED, "right")))
            joined = self.spelled.take(ids[start:int(ends[to - 1])])
            places = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1) if len(joined) else np.zeros(1, np.int32)
            letters = joined.buffers()[2].to_pybytes() if len(joined) else b""
            cuts = [0, *places[ends[at:to] - start].tolist()]
            out.append(pa.array([letters[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in itertools.pairwise(cuts)],
                                pa.string()))
            at = to
        return pa.concat_arrays(out) if out else pa.array([], pa.string())


@functools.cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, read once in each Python worker."""
    return PieceModel(path)


def encode(docs: DataFrame, model_file: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the ids of every whole text in the array column ``out``; none for a null or empty text.

    ``model_file`` is a path that every executor can read.
    """

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        model = piece_model(model_file)
        parts = [model.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
        return pa.ListArray.from_arrays(pa.array(ends), ids)

    return docs.withColumn(out, run(F.col(text)))


def decode(ids: Column, model_file: str) -> Column:
    """The text that an array column of ids stands for."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        return piece_model(model_file).decode(lists)

    return run(ids)
