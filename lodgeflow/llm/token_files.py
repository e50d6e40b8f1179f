"""Token files: the ids of whole documents, compressed one by one, in ascending document order.

A shard is one file::

    magic (8 bytes) | dictionary hash (8) | frames ... | index | index length (8) | magic (8)

Each frame is one document's ids (16-bit if the vocabulary allows, else 32-bit,
little-endian), compressed with a zstandard dictionary that all shards share.
The index lists document ids, frame offsets and token counts, so one short
document can be read without touching the others, and the hash tells which
dictionary its frames need.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import documents, stored
from lodgeflow.session import work_dir

MAGIC = b"LFTOKEN1"
END_ID = 1
NO_ID = -2**63
DICTIONARY_TEXTS = 500      # texts whose ids train the shared dictionary
DICTIONARY_BYTES = 1 << 16
CACHED_WORDS = 800_000      # per worker; a full cache starts anew
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,;:!?*#$%&|<>()]*)")


class WordTokens(dict):
    """Ids of blank-separated words as the tokenizer gives them, remembered from text to text.

    The vocabulary's rules never look beyond a blank, and letters and the symbols after them are
    split before merging, so a text's ids are those of its words, joined.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(vocabulary)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the vocabulary writes the bytes of the accented lower-case letters.
        self.accented = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0xDF, 0x100) if chr(n).isalpha()}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:
            # Normalising and splitting leave lower-case letters as they are, so merging is all there is to do.
            merged = self.tokenizer.model.tokenize(word.lower().translate(self.accented))
            ids = self._packed([token.id for token in merged])
        else:
            ids = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) + END_ID.to_bytes(self.width, "little")


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The worker's tokenizer, kept from task to task with the words it has met."""
    return WordTokens(vocabulary)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; samples too few to train on are its content as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def dictionary_hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def write_shard(path: str, dictionary: bytes, rows: Iterator[tuple[int, bytes]], width: int) -> tuple[int, int, int]:
    """Writes (doc_id, ids) rows as one file; returns the first id, the documents and the tokens."""
    system, name = file_system(path)
    press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    index, at = [], 16
    with system.open_output_stream(name) as out:
        out.write(MAGIC + dictionary_hash(dictionary))
        for doc_id, ids in rows:
            frame = press.compress(ids)
            out.write(frame)
            index.append((doc_id, at, len(ids) // width))
            at += len(frame)
        table = np.array(index, "<i8").reshape(-1, 3)
        packed = zstandard.compress(table.tobytes())
        out.write(packed + struct.pack("<q", len(packed)) + MAGIC)
    return int(table[0, 0]), len(table), int(table[:, 2].sum())


class TokenShard:
    """Reads documents of one shard, all or single ones."""

    def __init__(self, path: str, dictionary: bytes):
        system, name = file_system(path)
        self.file = system.open_input_file(name)
        if self.file.read_at(16, 0) != MAGIC + dictionary_hash(dictionary):
            raise ValueError(f"{path} needs another dictionary or is no token file")
        size = self.file.size()
        length, = struct.unpack("<q", self.file.read_at(8, size - 16))
        self.end = size - 16 - length
        self.index = np.frombuffer(zstandard.decompress(self.file.read_at(length, self.end)), "<i8").reshape(-1, 3)
        self.press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def read(self, row: int) -> np.ndarray:
        """The ids of the document in this row of the index."""
        _, at, n = self.index[row]
        end = self.index[row + 1, 1] if row + 1 < len(self.index) else self.end
        data = self.press.decompress(self.file.read_at(int(end - at), int(at)))
        return np.frombuffer(data, f"<u{len(data) // int(n)}").astype("<u4")

    def document(self, doc_id: int) -> np.ndarray:
        """The ids of one document, found by its id."""
        row = int(np.searchsorted(self.index[:, 0], doc_id))
        if row == len(self.index) or self.index[row, 0] != doc_id:
            raise KeyError(doc_id)
        return self.read(row)


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str) -> tuple[DataFrame, bytes]:
    """Writes all documents as token files under folder; returns the shards, in order, and the dictionary.

    A repeated task writes a file of its own, and only files of finished tasks are listed, so a lost
    executor leaves no half shard in the result. A null text counts as empty: its ids are the end id.
    Repeated ids each keep their document. Documents without an id come first, as ``NO_ID``.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    share = DICTIONARY_TEXTS / max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text").collect()
    dictionary = train_dictionary([word_tokens(vocabulary).encode(row.text or "") for row in chosen])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary)
        rows = ((i.as_py(), tokens.encode(t.as_py() or "")) for batch in batches
                for i, t in zip(batch["doc_id"], batch["text"]))
        first = next(rows, None)
        if first is None:
            return
        path = f"{folder}/shard-{uuid.uuid4().hex}.tokens"
        found = write_shard(path, dictionary, (row for part in ([first], rows) for row in part), tokens.width)
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "first_id", "n_docs", "n_tokens"), (path, *found)))])

    system, name = file_system(folder)
    system.create_dir(name)
    shards = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "path string, first_id long, n_docs long, n_tokens long")
    shards = stored(spark, shards, "token-shards")
    # One row per file, so the running total is a small window.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), dictionary


def read_token_files(shards: DataFrame, dictionary: bytes) -> DataFrame:
    """Per document of the shards: doc_id, start, n_tokens and the checksum of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["path"], dictionary)
                counts = shard.index[:, 2]
                sums = [zlib.crc32(shard.read(i).tobytes()) for i in range(len(counts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (shard.index[:, 0], row["start"] + np.cumsum(counts) - counts,
                                                       counts, sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("path", "start").repartition(max(1, shards.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the whole documents table as token files and lists what they hold, read back from them."""
    return read_token_files(*write_token_files(documents(spark, root), default_vocabulary(), work_dir(spark, "tokens")))
