"""SentencePiece encoding that keeps the source bytes of every piece.

The text is normalised by the longest matching prefix in the model's compiled
character map, and every normalised byte remembers where it came from.  Piece
lengths then project to byte spans of the original text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.common import by_batch, table

_SPACE = "▁"


class CharacterMap:
    """The model's compiled character map: a double-array trie from prefixes to replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist() if blob else []
        self.values = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix at a place."""
        found, node = None, 0
        if self.units:
            node ^= self._offset(self.units[0])
        for end in range(at, len(data) if self.units else at):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.values[start : self.values.index(b"\0", start)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class OffsetEncoder:
    """Encode as the sentencepiece library does, and tell each piece's source bytes."""

    def __init__(self, model_file: str | None = None, model: bytes | None = None):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        if model is None:
            with open(model_file, "rb") as f:
                model = f.read()
        self.library = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        byte = ModelProto.SentencePiece.BYTE
        # Bytes of normalised text that each piece covers.
        self.lengths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])
        # Without a character map only blanks change, from one byte to three.
        self.plain = (
            not self.rules.precompiled_charsmap
            and self.rules.add_dummy_prefix
            and self.rules.escape_whitespaces
            and not self.rules.remove_extra_whitespaces
        )

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them (and the end) its place in the source."""
        data, out, source = text.encode(), bytearray(), []
        space = _SPACE.encode() if self.rules.escape_whitespaces else b" "

        def put(new: bytes, at: int) -> None:
            out.extend(new)
            source.extend([at] * len(new))

        at, blank = 0, self.rules.remove_extra_whitespaces
        if data and self.rules.add_dummy_prefix:
            put(space, 0)
        while at < len(data):
            first = data[at]
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            length, new = self.map.longest(data, at) or (width, data[at : at + width])
            for char in new.decode("utf-8", "replace"):
                if char == " ":
                    if not (self.rules.remove_extra_whitespaces and blank):
                        put(space, at)
                    blank = True
                else:
                    put(char.encode(), at)
                    blank = False
            at += length
        if self.rules.remove_extra_whitespaces:
            while out.endswith(space):
                del out[-len(space) :], source[-len(space) :]
        return bytes(out), np.array([*source, len(data)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of whole texts, without begin and end."""
        return [np.array(self.library.encode(text), "<u4") for text in texts]

    def spans(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Start and end byte in the source for every piece; added blanks cover nothing."""
        ends = np.cumsum(self.lengths[ids])
        if self.plain:
            data = np.frombuffer(text.encode(), np.uint8)
            source = np.repeat(np.arange(len(data)), np.where(data == 32, 3, 1))
            source = np.concatenate([[0, 0, 0], source, [len(data)]])
        else:
            source = self.normalise(text)[1]
        places = source[np.minimum(ends, len(source) - 1)]
        return np.stack([np.concatenate([[0], places[:-1]]), places], 1) if len(ids) else np.empty((0, 2), int)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def encode_documents(docs: DataFrame, model_file: str, *keep: str) -> DataFrame:
    """``keep`` columns, ``ids`` and ``ends`` of every whole text.

    ``ids`` has begin and end.  ``ends`` has the source byte where each piece ends; it starts
    where the one before ends, so the pieces cover the text.  Null texts are empty.  Repeated
    rows get equal results.
    """

    def encoded(encoder: OffsetEncoder, texts: list[str]) -> dict:
        ids, ends = [], []
        for text, found in zip(texts, encoder.encode(texts), strict=True):
            ids.append(with_ends(encoder, found))
            ends.append(np.concatenate([[0], encoder.spans(text, found)[:, 1], [len(text.encode())]]))
        return {"ids": _lists(ids), "ends": _lists(ends)}

    return _with_encoder(docs, model_file, encoded, "ids array<int>, ends array<int>", keep)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(np.int32))


def with_ends(encoder: OffsetEncoder, ids: np.ndarray) -> np.ndarray:
    return np.concatenate([[encoder.library.bos_id()], ids, [encoder.library.eos_id()]]).astype("<u4")


def _with_encoder(docs: DataFrame, model_file: str, function, schema: str, keep: Sequence[str]) -> DataFrame:
    """Run ``function`` with an encoder that each task builds from the broadcast model file."""
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of fixed size
    encoders: list[OffsetEncoder] = []

    def run(texts: list[str | None]) -> dict:
        if not encoders:
            encoders.append(OffsetEncoder(model=shared.value))
        return function(encoders[0], [t or "" for t in texts])

    return by_batch(docs, run, schema, ["text"], keep)


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens``, digests of the ids and of the decoded text, and the source bytes the pieces cover.

    A compact proof of :func:`encode_documents` for whole corpora; the same rules hold.
    """

    def digests(encoder: OffsetEncoder, texts: list[str]) -> dict:
        out: dict = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "covered_bytes": []}
        for text, found in zip(texts, encoder.encode(texts), strict=True):
            ids, spans = with_ends(encoder, found), encoder.spans(text, found)
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            out["covered_bytes"].append(int((spans[:, 1] - spans[:, 0]).sum()))
        return out

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    return _with_encoder(docs, model_file, digests, schema, ["doc_id"])


def pieces_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the encoded and decoded text of every document; the model lies in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(table(spark, tables_dir, "documents"), model)
