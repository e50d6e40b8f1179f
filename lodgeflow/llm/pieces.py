"""SentencePiece encoding and decoding with a streaming lattice search.

The search goes through a text once, character by character. For every boundary
it keeps the one piece that may end there, with a pointer back to where that
piece starts. Only boundaries within the longest piece's reach can be built on,
so as soon as the paths back from all of them meet in one boundary, everything
before it is final and is committed. Memory therefore depends on the longest
piece, not on the text.

Which pieces may follow each other depends on the model. For merge models (BPE)
a path is the model's own segmentation exactly if each piece and each pair of
neighbours segments into itself, and only one piece per boundary satisfies
that. For unigram models the best sum of scores decides.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.storage import documents

SPACE = "▁"
CACHED_WORDS = 800_000      # per worker; a full cache starts anew


class PieceModel:
    """The vocabulary of a SentencePiece model: pieces, scores and how they combine."""

    def __init__(self, proto: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = SentencePieceProcessor(model_proto=proto)
        spec = sentencepiece_model_pb2.ModelProto.FromString(proto)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models without character normalisation and with a dummy prefix are supported")
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_byte(i) or model.is_unknown(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids if i not in special}
        self.unknown = model.unk_id()
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(model.is_byte, ids)) else None
        self.longest = max(map(len, self.ids), default=1)
        self.bytes = [b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                      else b" \xe2\x81\x87 " if model.is_unknown(i)
                      else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        # No piece reaches over a space into the next word, nor over a line end if no piece has one.
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            self.parts = re.compile(r".+", re.S)
        elif any("\n" in piece for piece in self.ids):
            self.parts = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        else:
            self.parts = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.starts = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        self.lowest = min(self.scores.values(), default=0.0) - 10
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self._fits: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Repeatedly joins the neighbours that form the best-scored piece, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces stand side by side as they are."""
        key = (left, right)
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) > CACHED_WORDS:
                self._fits.clear()
            whole = self.merged(right) == [right]
            known = self._fits[key] = whole and (not left or self.merged(left + right) == [left, right])
        return known

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of a text in order; characters outside the vocabulary come singly."""
        ids, longest, starts, fits, merges = self.ids, self.longest, self.starts, self._fits, self.merges
        back: dict[int, tuple[int, str, float]] = {0: (0, "", 0.0)}
        done, size = 0, len(text)

        def path(at: int) -> list[str]:
            found = []
            while at > done:
                at, piece, _ = back[at]
                found.append(piece)
            return found[::-1]

        for start in range(size):
            # Every boundary can be reached, at the latest by single characters.
            _, left, score = back[start]
            for end in range(start + 1, min(start + longest, size) + 1):
                piece = text[start:end]
                if merges:
                    if end not in back and (piece in ids or end == start + 1):
                        known = fits.get((left, piece))
                        if self.fits(left, piece) if known is None else known:
                            back[end] = (start, piece, 0.0)
                elif piece in ids or end == start + 1:
                    total = score + self.scores.get(piece, self.lowest)
                    if end not in back or total > back[end][2]:
                        back[end] = (start, piece, total)
                if piece not in starts:
                    break
            if start - done >= 4 * longest:
                live = {at for at in back if at > start}
                while len(live) > 1:
                    last = max(live)
                    live.remove(last)
                    live.add(max(back[last][0], done))
                meet = live.pop()
                if meet > done:
                    yield from path(meet)
                    back = {at: state for at, state in back.items() if at >= min(meet, start + 1)}
                    done = meet
        yield from path(size)

    def encoded(self, text: str) -> list[int]:
        """Ids of a piece of text in which spaces are already marked."""
        out: list[int] = []
        for piece in self.segments(text):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in piece.encode()]
            else:
                out.append(self.unknown)
        return out


class PieceCodec(dict):
    """Encodes and decodes texts; remembers the ids of word-like parts, which the search never joins."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self._with_mark(part) if part[-1] in ".," and len(part) > 2 else None
        if ids is None:
            ids = array("i", self.model.encoded(part)).tobytes()
        self[part] = ids
        return ids

    def _with_mark(self, part: str) -> bytes | None:
        """Ids of a word and its full stop or comma, if the mark stands as a piece of its own."""
        model, word, mark = self.model, self[part[:-1]], part[-1]
        last = model.pieces.get(int.from_bytes(word[-4:], sys.byteorder))
        if model.merges and last and mark in model.ids and model.fits(last, mark):
            return word + model.ids[mark].to_bytes(4, sys.byteorder)
        return None

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, self.model.parts.findall(SPACE + text.replace(" ", SPACE)))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.model.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def codec(proto: bytes) -> PieceCodec:
    """The worker's codec, kept from task to task with the parts it has met."""
    return PieceCodec(PieceModel(proto))


def with_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id, piece ids, their number and the text decoded from them.

    A null or empty text has no ids and decodes to an empty text; long texts are encoded whole. Other
    columns of docs are ignored.
    """
    with open(model_path, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(proto)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [own.encode(value.as_py() or "") for value in part["text"]]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), lists, pa.array(np.diff(ends).astype(np.int64)),
                     pa.array([own.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "n_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_ids long, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of the whole documents table."""
    return with_pieces(documents(spark, root), default_model())
