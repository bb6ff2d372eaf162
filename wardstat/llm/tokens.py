"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them.

Texts fall into words, numbers and punctuation with their leading spaces, which
no piece crosses.  The
words that a batch brings for the first time are written one after the other
into one text, whose suffix array is searched for every piece of the vocabulary:
the suffixes that start with a piece lie side by side.  Each occurrence is an
edge from the place where the piece starts to the place where it ends.

Edges are relaxed in order of place.  Byte-pair merging gives every beginning of
a word one segmentation, and it depends on neighbouring pieces alone: a place is
reached by the one piece that merging would leave standing beside the last piece
of the place where it starts.  The result equals the merge procedure's.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from wardstat.llm.common import carried, limit_batches

SPACE = "▁"
# Ways to split a text, the finest first; a vocabulary takes the first one that cuts none of its pieces.
SPLITS = (
    re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[^\w{SPACE}]|[_¹²³])+|\d+)|{SPACE}+"),
    re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+"),
)
START, UNREACHED = -1, -2
SLOT_BITS = 20
SCATTER = np.uint64(0x9E3779B97F4A7C15)
# Words whose pieces a task remembers.
REMEMBERED = 1 << 18
# Characters of text that are split and indexed together, but for a longer single text.
INDEXED = 1 << 18


class Vocabulary:
    """Pieces of a model with their merge order."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        silent = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.written = pa.array([b"" if i in silent else values.get(i) or self.pieces[i].encode() for i in ids], pa.binary())

        # Only pieces that merging can produce may appear: characters, and what two last parts make.
        last_parts = {p: self.merged(p, 2) for p in self.ids}
        self.made = [p for p, parts in last_parts.items() if len(parts) <= 2]
        # Merging goes by falling score, so a piece's score tells when it comes about; characters are there first.
        self.time = np.full(len(self.pieces), np.inf)
        self.head, self.tail = np.arange(len(self.pieces)), np.arange(len(self.pieces))
        for piece in self.made:
            if len(piece) > 1:
                i = self.ids[piece]
                self.time[i] = self.scores[piece]
                self.head[i], self.tail[i] = (self.ids[part] for part in last_parts[piece])
        joins = sorted(
            (self.ids[p[:cut]] * len(self.pieces) + self.ids[p[cut:]], self.scores[p])
            for p in self.ids for cut in range(1, len(p)) if p[:cut] in self.ids and p[cut:] in self.ids
        )
        self.joins, self.join_scores = np.array([pair for pair, _ in joins]), np.array([score for _, score in joins])
        self.asked = np.full(1 << SLOT_BITS, -1, dtype=np.int64)
        self.answers = np.zeros(1 << SLOT_BITS, dtype=bool)

    def merged(self, text: str, least: int = 1) -> list[str]:
        """Merge neighbours, the best-scored and leftmost pair first, until none is a piece or ``least`` parts are left."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while len(parts) > least and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in (at - 1, at):
                if 0 <= i < len(scores):
                    scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def all_beside(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two pieces standing side by side.

        Answers are kept in a table of fixed size; one that was overwritten is
        worked out again.
        """
        pairs = left * len(self.pieces) + right
        slots = (pairs.astype(np.uint64) * SCATTER >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        answers = self.answers[slots]
        open_pairs = np.flatnonzero(self.asked[slots] != pairs)
        if len(open_pairs):
            fresh, back = np.unique(pairs[open_pairs], return_inverse=True)
            answers[open_pairs] = self.beside(*np.divmod(fresh, len(self.pieces)))[back]
            self.asked[slots[open_pairs]], self.answers[slots[open_pairs]] = pairs[open_pairs], answers[open_pairs]
        return answers

    def beside(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same, worked out by undoing the merges of both pieces, the latest first.

        The pieces would not stand if two parts that touched at some time were a
        better pair than what either of them was merged into next.
        """
        stands = np.ones(len(left), dtype=bool)
        left_next, right_next = np.full((2, len(left)), -np.inf)
        while True:
            pairs = left * len(self.pieces) + right
            places = np.minimum(np.searchsorted(self.joins, pairs), len(self.joins) - 1)
            score = np.where(self.joins[places] == pairs, self.join_scores[places], -np.inf)
            # Of equal pairs the leftmost is merged first.
            stands &= (score <= left_next) | (score < right_next)
            left_time, right_time = self.time[left], self.time[right]
            if np.isinf(np.minimum(left_time, right_time)).all():
                return stands
            undone = left_time < right_time
            left_next, right_next = np.where(undone, left_time, left_next), np.where(undone, right_next, right_time)
            left, right = np.where(undone, self.tail[left], left), np.where(undone, right, self.head[right])


class Encoder:
    """Encodes batches of texts, remembering the words already met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        made = vocabulary.made
        self.split = next(split for split in SPLITS if all(split.fullmatch(p) for p in made))
        # Numbers of the characters that pieces hold, by code point; 0 for all others.
        characters = sorted({ord(c) for p in made for c in p})
        self.codes = np.zeros(sys.maxunicode + 1, dtype=">u2")
        self.codes[characters] = np.arange(1, len(characters) + 1)
        # Characters compared of each suffix: as many as the longest piece has, in fours.
        self.width = -(-max(map(len, made)) // 4) * 4
        self.sizes = np.array([len(p) for p in made])
        self.piece_ids = np.array([vocabulary.ids[p] for p in made])
        rows = self.numbers("".join(p.ljust(self.width, "\0") for p in made)).reshape(-1, self.width)
        self.lows, self.highs = (self.keys(np.where(rows, rows, fill).astype(">u2")) for fill in (0, 0xFFFF))
        # Piece ids of each word as packed 32-bit integers, which take little room and join fast.
        self.known: dict[str, bytes] = {}

    def numbers(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")]

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of character numbers as byte strings that compare like them."""
        return rows.view(f"S{2 * self.width}").ravel()

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every occurrence of every piece."""
        codes = np.concatenate([self.numbers(text), np.zeros(self.width, dtype=">u2")]).astype(">u2")
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.width)[: len(text)]
        # Four characters at a time make a number that sorts like them.
        whole = np.ascontiguousarray(suffixes)
        order = np.lexsort(whole.view(">u8").astype(np.uint64).T[::-1])
        ranked = self.keys(whole)[order]
        first = np.searchsorted(ranked, self.lows)
        counts = np.searchsorted(ranked, self.highs, side="right") - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        starts, found = order[places], np.repeat(np.arange(len(counts)), counts)
        return starts, starts + self.sizes[found], self.piece_ids[found]

    def learn(self, words: list[str]) -> None:
        """Find the pieces of words not met before.

        Places of all words are relaxed together, first those at the start of
        each word, then those one character further, and so on.
        """
        sizes = np.array([len(word) + 1 for word in words])
        begins = np.cumsum(sizes) - sizes
        finals = begins + sizes - 1
        # A character that no piece holds keeps words apart.
        text = "\0".join([*words, ""])
        starts, ends, pieces = self.edges(text)
        foreign = self.numbers(text) == 0
        foreign[finals] = False
        # A character in no piece is an edge of its own, written as bytes; any piece may follow.
        lone = np.flatnonzero(foreign)
        starts, ends = np.concatenate([starts, lone]), np.concatenate([ends, lone + 1])
        pieces = np.concatenate([pieces, np.full(len(lone), START)])

        offsets = starts - np.repeat(begins, sizes)[starts]
        # Places in words are small numbers, which sort faster in few bytes.
        order = np.argsort(offsets.astype(np.min_scalar_type(int(sizes.max()))), kind="stable")
        starts, ends, pieces = starts[order], ends[order], pieces[order]
        last = np.full(len(text) + 1, UNREACHED)
        last[begins] = START
        origin = np.zeros(len(text) + 1, dtype=np.int64)
        cuts = np.flatnonzero(np.diff(offsets[order])) + 1
        for low, high in zip([0, *cuts], [*cuts, len(order)]):
            before, piece = last[starts[low:high]], pieces[low:high]
            fits = (before == START) | (piece == START)
            asked = np.flatnonzero((before != UNREACHED) & ~fits)
            fits[asked] = self.vocabulary.all_beside(before[asked], piece[asked])
            fits &= before != UNREACHED
            reached = ends[low:high][fits]
            last[reached], origin[reached] = piece[fits], starts[low:high][fits]

        # Walk back from the ends of all words together.
        found: list[list[int]] = [[] for _ in words]
        active, at = np.arange(len(words)), finals
        while len(active):
            for word, piece, start in zip(active.tolist(), last[at].tolist(), origin[at].tolist()):
                found[word] += [piece] if piece != START else reversed(self.spelled(text[start]))
            at = origin[at]
            left = at > begins[active]
            active, at = active[left], at[left]
        for word, backwards in zip(words, found):
            self.known[word] = array("i", backwards[::-1]).tobytes()

    def spelled(self, character: str) -> list[int]:
        """A character as byte pieces, or as the unknown piece if the model has none."""
        spelling = self.vocabulary.bytes
        return [spelling[b] for b in character.encode("utf-8", "replace")] if spelling else [self.vocabulary.unknown]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Piece ids of every text in turn; none for a null or empty one.

        Texts are split a few at a time, as their words take many times their room.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text or "")
            if size > INDEXED:
                yield from self.encode_together(waiting)
                waiting, size = [], 0
        yield from self.encode_together(waiting)

    def encode_together(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.split.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if fresh := {w for words in split for w in words if w not in self.known}:
            self.learn(list(fresh))
        for words in split:
            yield np.frombuffer(b"".join([self.known[word] for word in words]), dtype=np.int32)


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The text behind every list of piece ids; control pieces are silent, a null list is the empty text."""
    parts = pa.ListArray.from_arrays(ids.offsets, vocabulary.written.take(ids.values))
    texts = (data.decode("utf-8", "replace") for data in pc.binary_join(parts, b"").to_pylist())
    return pa.array([text.replace(SPACE, " ").removeprefix(" ") for text in texts], pa.string())


def decoded(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The text behind every array of piece ids."""
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file))

    @F.arrow_udf("string")
    def apply(rows: pa.Array) -> pa.Array:
        return decode(vocabulary.value, rows)

    return apply(ids)


def encode_texts(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` and ``n_tokens`` to every row.

    A null or empty text has no tokens.  Decoding gives the text back, except
    that the character U+2581, which stands for a space in pieces, comes back as
    one.  Repeated rows get equal tokens; an empty table gives an empty result.
    Input columns named like an added one are replaced.
    """
    limit_batches(df.sparkSession)
    # Kept by each worker process, with what it has learnt, from task to task.
    encoder = df.sparkSession.sparkContext.broadcast(Encoder(Vocabulary(model_file)))
    others = carried(df, ["tokens", "n_tokens"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Small parts keep the memory for words and tokens far below that of a batch.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = list(encoder.value.encode(t.as_py() for t in part.column(text)))
                sizes = np.array([len(ids) for ids in found], dtype=np.int32)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), ids, pa.array(sizes)], [*others, "tokens", "n_tokens"]
                )

    schema = StructType([*(df.schema[c] for c in others), *_added_fields()])
    return df.mapInArrow(apply, schema)


def _added_fields() -> list[StructField]:
    return [StructField("tokens", ArrayType(IntegerType())), StructField("n_tokens", IntegerType())]
