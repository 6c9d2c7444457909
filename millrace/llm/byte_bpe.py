"""Byte-level BPE, run by a sentencepiece model that is written straight from a rank file.

Every byte is mapped to a character of its own, so a token becomes a piece of such characters.
A piece scores minus its rank, and normalisation is the identity. Sentencepiece then merges the
best-scoring pair first, the leftmost among equals, which is exactly the order of the ranks.
"""

import base64
import struct
import sys
from collections.abc import Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.batches import to_list_array, map_texts, to_struct_array

# The published pattern that cuts a text into the pre-tokens of the 50,000-rank vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task forgets the pre-tokens that it has encoded once they take about this much memory.
CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 160

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes are moved to U+0100 and up, where no character is white space or a control.
_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTE = {character: byte for byte, character in _TO_PIECE.items()}


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The tokens of a file in which each line is a token in base64 and its rank."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_PIECE)


def _encode_varint(number: int) -> bytes:
    groups = bytearray()
    while number > 0x7F:
        groups.append(number & 0x7F | 0x80)
        number >>= 7
    return bytes([*groups, number])


def _encode_proto_field(number: int, value: int | float | bytes) -> bytes:
    """One field in the protocol buffer wire format."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """A serialised ``ModelProto`` in which each token's id is its rank.

    Sentencepiece insists on an unknown piece. It comes last and is never produced.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps or repeats")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    # Field numbers and enumeration values of sentencepiece_model.proto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        _encode_proto_field(piece, _token_to_piece(token).encode())
        + _encode_proto_field(score, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    entries.append(
        _encode_proto_field(piece, b"<unk>") + _encode_proto_field(piece_type, unknown)
    )
    switched_off = (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    identity = _encode_proto_field(name, b"identity") + b"".join(
        _encode_proto_field(option, 0) for option in switched_off
    )
    return (
        b"".join(_encode_proto_field(pieces, entry) for entry in entries)
        + _encode_proto_field(trainer_spec, _encode_proto_field(model_type, bpe))
        + _encode_proto_field(normalizer_spec, identity)
    )


def _find_chars_unknown_to_arrow() -> frozenset[str]:
    """Letters and digits that ``regex`` knows from a later Unicode version than Arrow does.

    Arrow's version is that of tiktoken, which splits these as symbols.
    """
    everything = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    known = pa.array(regex.findall(r"[\p{L}\p{N}]", everything))
    return frozenset(known.filter(pc.invert(pc.utf8_is_printable(known))).to_pylist())


class _Codec:
    """What a task needs to encode and decode. The model is loaded on first use."""

    def __init__(self, model: bytes, pattern: str):
        self._model = model
        self._pattern = regex.compile(pattern)
        self._recent = _find_chars_unknown_to_arrow()
        self._packed: dict[str, bytes] = {}
        self._cached_bytes = 0

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [piece.translate(_TO_BYTE).encode("latin-1") for piece in pieces]
        )

    def pack(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if self._cached_bytes > CACHE_BYTES:
            self._packed, self._cached_bytes = {}, 0
        split = [self._pre_tokens(text) for text in texts.to_pylist()]
        self._learn(list(set(chain.from_iterable(split)).difference(self._packed)))
        return [
            b"".join(map(self._packed.__getitem__, pre_tokens)) for pre_tokens in split
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten()
        is_token = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_token, flat, None))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, lengths), b"")

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or self._recent.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            "\ufffd" if letter in self._recent else letter for letter in text
        )
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _learn(self, pre_tokens: list[str]) -> None:
        """A pre-token that is a token stays whole, even if no order of merges leads to it."""
        if not pre_tokens:
            return
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged = self._processor.encode(pieces, num_threads=1)
        unknown = self._processor.unk_id()
        for pre_token, whole, ids in zip(
            pre_tokens, self._processor.piece_to_id(pieces), merged
        ):
            ids = ids if whole == unknown else [whole]
            self._packed[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
            self._cached_bytes += (
                _ENTRY_BYTES + len(pre_token) + _TOKEN_ID_DTYPE.itemsize * len(ids)
            )


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE).astype(np.int32)
    return to_list_array(
        ids, [len(text) // _TOKEN_ID_DTYPE.itemsize for text in packed]
    )


class ByteTokenizer:
    """Encodes and decodes columns. It has no special tokens, so their strings are plain text.

    Texts of any length are encoded whole, and a null text is empty. Each row stands alone, so
    repeated rows and other columns have no effect.

    Args:
        ranks: every token with its rank, as from ``read_ranks``.
        pattern: matches each pre-token, without capturing groups. No token spans two matches.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._codec = _Codec(build_sentencepiece_model(ranks), pattern)

    def encode(self, text: Column | str) -> Column:
        """The token ids of each text."""
        return map_texts(
            text, lambda texts: _unpack_token_ids(self._codec.pack(texts)), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """The bytes that lists of ids stand for. Null lists are empty; an unknown id gives null."""

        def decoded(lists: pa.Array) -> pa.Array:
            return self._codec.decode(lists)

        return F.arrow_udf(decoded, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A struct of the ids, ``packed`` as a trainer reads them, and the bytes ``decoded`` from
        those. Packed ids are little-endian unsigned 32-bit integers.
        """

        def both(texts: pa.Array) -> pa.Array:
            packed = self._codec.pack(texts)
            decoded = self._codec.decode(_unpack_token_ids(packed))
            return to_struct_array(
                packed=pa.array(packed, pa.binary()), decoded=decoded
            )

        return map_texts(text, both, "packed binary, decoded binary")
