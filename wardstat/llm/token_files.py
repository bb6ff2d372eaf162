"""Binary files of token ids with document boundaries in near-minimal space.

A file holds a run of documents in ascending order of their keys::

    TOKS | version, width of an id | number of documents, of those with a null key, of ids, first key | place in order
    ids, little-endian, one after the other
    key minus first key of every document with a key   (Elias-Fano)
    end of every document in the ids                   (Elias-Fano)

Files are written by Spark's text writer, so they may lie in any store that Spark
reaches; it adds one line feed at the end of a file.  Ids are stored in two bytes
where the vocabulary allows.  Elias-Fano splits each of n rising values below u
into low bits, stored as they are, and high bits, stored as gaps in unary: about
2 + log2(u / n) bits a value.  Samples of every 256th value lead to any value
without reading the others.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from wardstat.llm.common import limit_batches, stored

MAGIC = b"TOKS"
HEAD = struct.Struct("<4sBBQQQqQ")
RISING_HEAD = struct.Struct("<QBQ")
SAMPLED = 256
FILE_IDS = 2 << 20
REMEMBERED = 400_000
# How byte-level tokenizers split a text into words, for texts in the common alphabets.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏЀ-ҁҊ-ӿ"
UNCOMMON = re.compile("[^\\x00-\u024f\u0400-\u0481\u048a-\u04ff\u2010-\u2027\u20ac]")
NUMBERS = "0-9²³¹¼-¾"
SPACES = r"\t-\r\x85\xa0 "
WORDS = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
# They write a byte without a visible Latin-1 character as the next letter from U+0100 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}


class Rising:
    """A rising sequence of whole numbers from 0 on in Elias-Fano form, read where it lies."""

    def __init__(self, data: bytes, at: int = 0):
        self.count, self.low, size = RISING_HEAD.unpack_from(data, at)
        at += RISING_HEAD.size
        samples = -(-self.count // SAMPLED)
        self.samples = np.frombuffer(data, dtype="<u4", count=samples, offset=at)
        at += 4 * samples
        low_bytes = -(-self.count * self.low // 8)
        self.lower = np.frombuffer(data, dtype=np.uint8, count=low_bytes, offset=at)
        self.upper = np.frombuffer(data, dtype=np.uint8, count=size, offset=at + low_bytes)
        self.end = at + low_bytes + size

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Bytes of a rising array."""
        count = len(values)
        low = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        ones = (values >> low) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=bool)
        bits[ones] = True
        lower = (values[:, None] >> np.arange(low)) & 1
        upper = np.packbits(bits, bitorder="little").tobytes()
        return b"".join([
            RISING_HEAD.pack(count, low, len(upper)),
            ones[::SAMPLED].astype("<u4").tobytes(),
            np.packbits(lower.astype(bool).ravel(), bitorder="little").tobytes(),
            upper,
        ])

    def _joined(self, ones: np.ndarray, first: int) -> np.ndarray:
        """Values number ``first`` and following from the places of their upper bits."""
        bits = np.arange(first * self.low, (first + len(ones)) * self.low)
        lower = ((self.lower[bits // 8] >> (bits % 8).astype(np.uint8)) & 1).reshape(len(ones), self.low).astype(np.int64)
        return ((ones - first - np.arange(len(ones))) << self.low) + (lower << np.arange(self.low)).sum(axis=1, dtype=np.int64)

    def __getitem__(self, i: int) -> int:
        """Value number ``i``, found from the sample before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLED])
        end = int(self.samples[i // SAMPLED + 1]) if i // SAMPLED + 1 < len(self.samples) else 8 * len(self.upper)
        bits = np.unpackbits(self.upper[start // 8 : end // 8 + 1], bitorder="little")[start % 8 :]
        return int(self._joined(np.flatnonzero(bits)[i % SAMPLED :][:1] + start, i)[0])

    def all(self) -> np.ndarray:
        """Every value."""
        return self._joined(np.flatnonzero(np.unpackbits(self.upper, bitorder="little")), 0)


def pack_file(keys: list[int | None], ids: list[np.ndarray], place: int, width: int) -> bytes:
    """One file; null keys come first, the others rise."""
    nulls = sum(key is None for key in keys)
    own = np.array(keys[nulls:], dtype=np.int64)
    first = int(own[0]) if len(own) else 0
    total = np.concatenate(ids)
    return b"".join([
        HEAD.pack(MAGIC, 1, width, len(keys), nulls, len(total), first, place),
        total.astype(f"<u{width}").tobytes(),
        Rising.encode(own - first),
        Rising.encode(np.cumsum([len(x) for x in ids])),
    ])


class TokenFile:
    """One file, opened for reading."""

    def __init__(self, data: bytes):
        magic, version, width, self.count, self.nulls, size, self.first, self.place = HEAD.unpack_from(data)
        if magic != MAGIC or version != 1:
            raise ValueError("this is no file of token ids")
        self.ids = np.frombuffer(data, dtype=f"<u{width}", count=size, offset=HEAD.size)
        self._keys = Rising(data, HEAD.size + size * width)
        self.ends = Rising(data, self._keys.end)

    def keys(self) -> list[int | None]:
        return [None] * self.nulls + (self._keys.all() + self.first).tolist()

    def document(self, i: int) -> np.ndarray:
        """The ids of document number ``i``, without decoding the other boundaries."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]


class Words(dict):
    """Ids of the words met of late; others are encoded when they are asked for."""

    def __init__(self, model: models.Model):
        self.model = model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            written = word.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        self[word] = ids
        return ids

    def age(self) -> None:
        """Forget what wasn't used since the last time."""
        self.older = dict(self)
        self.clear()


class TextEncoder:
    """A tokenizer that encodes each different word once.

    Byte-level tokenizers split a text by a fixed pattern and never join two
    words, so the ids of a text are those of its words, one after the other.
    Texts with characters outside the common alphabets, and all texts of other
    tokenizers, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        self.tokenizer: Tokenizer | None = None

    def __getstate__(self) -> dict:
        return {"json": self.json, "tokenizer": None}

    def _open(self) -> None:
        # Tasks share the machine's cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(self.json)
        self.known = Words(self.tokenizer.model)
        parts = json.loads(self.json)
        split = parts["pre_tokenizer"] or {}
        self.by_words = (
            parts["normalizer"] is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
        )
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if self.tokenizer is None:
            self._open()
        if not self.by_words or UNCOMMON.search(text) or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if len(self.known) > REMEMBERED:
            self.known.age()
        return np.frombuffer(b"".join(map(self.known.__getitem__, WORDS.findall(text))), dtype=np.uint32)


def write_token_files(
    df: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Encode every text and write all ids in ascending order of ``key`` to the new folder ``path``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Documents with a null key come first, those that share a key stand in any
    order.  An empty table writes no ids.  No special tokens are added.
    """
    spark = df.sparkSession
    limit_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    width = 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                for text in part.column(1):
                    ids.append(np.append(encoder.value(text.as_py()), np.uint32(end_id)))
                    size += len(ids[-1])
                keys += part.column(0).to_pylist()
                if size > FILE_IDS:
                    yield pa.record_batch([pa.array([pack_file(keys, ids, place, width)], pa.binary())], ["file"])
                    place, keys, ids, size = place + 1, [], [], 0
        if keys:
            yield pa.record_batch([pa.array([pack_file(keys, ids, place, width)], pa.binary())], ["file"])

    rows = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(apply, "file binary").select(F.col("file").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files below ``path``: (key, start, n_tokens, ids_crc32, ids).

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    ``ids`` is null without ``with_ids``.
    """
    schema = "key long, place long, before long, n_tokens long, ids_crc32 long, ids array<int>"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                ends = file.ends.all()
                starts = np.concatenate(([0], ends[:-1]))
                wide = file.ids.astype("<u4")
                crcs = [zlib.crc32(wide[a:b].data) for a, b in zip(starts, ends)]
                offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(wide.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.keys(), pa.int64()), pa.array(np.full(file.count, file.place)), pa.array(starts),
                     pa.array(ends - starts), pa.array(crcs, pa.int64()),
                     ids if with_ids else pa.nulls(file.count, pa.list_(pa.int32()))],
                    ["key", "place", "before", "n_tokens", "ids_crc32", "ids"],
                )

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > HEAD.size)
    read = stored(files.select("content").mapInArrow(apply, schema), "tokens")
    # One pair of numbers for each file of millions of ids reaches the driver.
    sizes = sorted(tuple(r) for r in read.groupBy("place").agg(F.sum("n_tokens")).collect())
    shift, total = [], 0
    for place, size in sizes:
        shift.append((place, total))
        total += size
    starts = spark.createDataFrame(shift, "place long, _shift long")
    return read.join(starts, "place").select("key", (F.col("before") + F.col("_shift")).alias("start"), "n_tokens", "ids_crc32", "ids")
