"""Byte-level BPE encoding and decoding through a SentencePiece model.

The model is written straight from a rank file (one base64 token and its rank
per line).  SentencePiece works on characters, so each byte is stood for by
one letter, U+0100 plus the byte; a token's piece is its bytes so mapped, and
its score is its negative rank, which makes SentencePiece merge in rank order.
Normalisation is switched off.  A text is split by ``PATTERN`` and each match
is encoded by itself.

Token ids travel packed: a binary value of little-endian unsigned 32-bit
integers, the layout of token shard files.  Null and empty texts have no
tokens (an empty value), and decode to an empty value.  Encoding then decoding
returns a text's UTF-8 bytes unchanged.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from quotaflow.llm.words import slices

#: How texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: White space as Unicode defines it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Longer pieces of text in which PATTERN finds the same matches as in the whole.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_LETTERS = {byte: 0x100 + byte for byte in range(256)}
CACHED_CHUNKS = 200_000
#: Bytes of text or tokens converted together.
GROUP_BYTES = 1 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks; by default from the folder in the environment variable TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """The SentencePiece BPE model whose piece ids are the ranks (which must run from 0 without gaps)."""
    model = model_pb2.ModelProto()
    for rank, token in enumerate(sorted(ranks, key=ranks.__getitem__)):
        if ranks[token] != rank:
            raise ValueError(f"no token has rank {rank}")
        model.pieces.add(piece=_as_letters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def _as_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_LETTERS)


class Codec:
    """Encodes texts and decodes ids, remembering the packed ids of chunks met before."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        size = self.pieces.get_piece_size() - 1
        self.tokens = np.empty(size, object)
        self.tokens[:] = [bytes(ord(letter) - 0x100 for letter in self.pieces.id_to_piece(i)) for i in range(size)]

    def _learn(self, chunks: set[str]) -> None:
        # a chunk of letters after one space at most is a match by itself
        mixed = {chunk: self.split(chunk) for chunk in chunks if not chunk[chunk[0] == " " :].isalpha()}
        parts = list(chunks.difference(mixed).union(*mixed.values()).difference(self.known))
        for part, ids in zip(parts, self.pieces.encode([_as_letters(part.encode()) for part in parts], num_threads=1), strict=True):
            self.known[part] = array("I", ids).tobytes()
        for chunk, found in mixed.items():
            self.known[chunk] = b"".join([self.known[part] for part in found])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        chunks = [_CHUNK.findall(text or "") for text in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        self._learn(set(chain.from_iterable(chunks)).difference(self.known))
        for found in chunks:
            yield b"".join(map(self.known.__getitem__, found))

    def decode(self, values: Iterable[bytes | None]) -> Iterator[bytes]:
        for ids in values:
            yield b"".join(self.tokens[np.frombuffer(ids or b"", "<u4")])


def _convert(table: DataFrame, model: bytes, column: str, into: str, method: Callable[[Codec, list], Iterator[bytes]]) -> DataFrame:
    schema = StructType([*table.schema.fields, StructField(into, BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in slices(batches, column, GROUP_BYTES):
            values = batch.column(column).to_pylist()
            yield batch.append_column(into, pa.array(list(method(codec, values)), pa.binary()))

    return table.mapInArrow(convert, schema)


def encode(texts: DataFrame, model: bytes, column: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the packed token ids of a text column; all other columns stay."""
    return _convert(texts, model, column, into, Codec.encode)


def decode(tokens: DataFrame, model: bytes, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; all other columns stay."""
    return _convert(tokens, model, column, into, Codec.decode)
