"""SentencePiece BPE encoding and decoding, with the same token ids as the reference library."""

import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import sentencepiece_model_pb2

from cartscore.llm.frames import sanitise_text, with_kernel_columns
from cartscore.llm.merge_table import MergeTable
from cartscore.llm.ragged import concat_rows, lengths_to_offsets, pack, row_sums, unpack
from cartscore.llm.token_ids import TOKEN_ID_DTYPE
from cartscore.llm.words import WordMemo

# Represents a space in model files. It is also treated as a space in input text.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A model's normal pieces, with literal spaces, and the decoded bytes of each token id."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    leading_space: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a model file, rejecting unsupported features that would change the token ids."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    _validate_bpe_model(model)
    ids = {}
    ranks = {}
    byte_ids = [0] * 256
    surfaces = []
    for token_id, entry in enumerate(model.pieces):
        if entry.type == entry.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], ranks[piece] = token_id, -entry.score
            surfaces.append(piece.encode())
        elif entry.type == entry.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = token_id
            surfaces.append(bytes([byte]))
        else:
            is_unknown = entry.type == entry.UNKNOWN
            surfaces.append(
                model.trainer_spec.unk_surface.encode() if is_unknown else b""
            )
    special_ids = model.trainer_spec.bos_id, model.trainer_spec.eos_id
    leading_space = model.normalizer_spec.add_dummy_prefix
    return PieceModel(ids, ranks, byte_ids, surfaces, *special_ids, leading_space)


def _validate_bpe_model(model: sentencepiece_model_pb2.ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    charsmap = (
        normalizer.precompiled_charsmap or model.denormalizer_spec.precompiled_charsmap
    )
    checks = {
        "is not of the merge type": trainer.model_type != trainer.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "has no begin or end id": min(trainer.bos_id, trainer.eos_id) < 0,
        "rewrites texts": charsmap or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
        "has pieces that span words": any(
            SPACE_MARK in entry.piece.lstrip(SPACE_MARK) for entry in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"The model can't be used: it {', and '.join(errors)}.")


class _Encoder:
    """Encodes texts word by word, which is safe because no piece has a space after a non-space."""

    def __init__(self, model: PieceModel) -> None:
        self._table = MergeTable(model.ranks)
        self._memo = WordMemo.one_by_one(self._encode)
        self._pieces = {
            piece: _packed(token_id) for piece, token_id in model.ids.items()
        }
        self._bytes = [_packed(token_id) for token_id in model.byte_ids]
        self._begin = _packed(model.begin_id)
        self._end = _packed(model.end_id)
        self._prefix = " " if model.leading_space else ""

    def _encode(self, word: str) -> bytes:
        get_packed_id = self._pieces.get
        return b"".join(
            [
                get_packed_id(token) or self._spelt(token)
                for token in self._table.split(word)
            ]
        )

    def _spelt(self, character: str) -> bytes:
        return b"".join(self._bytes[byte] for byte in character.encode())

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(normalised, ""), "", self._prefix)
        content, offsets = unpack(pc.binary_join_element_wise(prefixes, normalised, ""))
        is_space = content == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(content, word_offsets).view(pa.string())
        ids = concat_rows(
            self._memo.look_up(words), np.searchsorted(word_offsets, offsets)
        )
        return pc.binary_join_element_wise(self._begin, ids, self._end, b"")


def _packed(token_id: int) -> bytes:
    return token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")


class _Decoder:
    """Decodes all rows in one vectorised lookup, then repairs individual rows where needed."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])
        self._is_fragment = np.zeros(len(model.surfaces), bool)
        self._is_fragment[model.byte_ids[128:]] = True
        self._loses_space = np.zeros(len(model.surfaces), bool)
        space_prefixed_ids = [
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        ]
        self._loses_space[space_prefixed_ids] = model.leading_space

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack(packed_ids, TOKEN_ID_DTYPE)
        texts = concat_rows(self._surfaces.take(ids), offsets).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(row_sums(self._is_fragment[ids], offsets)):
            texts[row] = self._mended(ids[offsets[row] : offsets[row + 1]])

        is_visible = self._is_visible[ids]
        visible_counts = row_sums(is_visible, offsets)
        non_empty_rows = np.flatnonzero(visible_counts)
        first_visible_ids = ids[is_visible][
            lengths_to_offsets(visible_counts)[non_empty_rows]
        ]
        for row in non_empty_rows[self._loses_space[first_visible_ids]]:
            texts[row] = texts[row][1:]
        return pa.array(texts, pa.binary()).view(pa.string())

    def _mended(self, ids: np.ndarray) -> bytes:
        """Decode ids, replacing each invalid UTF-8 byte. Characters can't span a BOS or EOS id."""
        run_offsets = np.flatnonzero(
            np.concatenate([[True], ~self._is_visible[ids[1:]], [True]])
        )
        runs = concat_rows(self._surfaces.take(ids), run_offsets).to_pylist()
        text = "".join(run.decode(errors="surrogateescape") for run in runs)
        return _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text).encode()


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an `ids` column with each full text's packed token ids, wrapped in the BOS and EOS ids.

    With `round_trip`, the same pass also decodes the ids into a `decoded` column. A null text is
    treated as empty and yields only BOS and EOS. All rows are kept, and existing columns with these
    names are replaced.
    """
    encode, decode = _Encoder(model), _Decoder(model)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        ids = encode(texts)
        return [ids, decode(ids)] if round_trip else [ids]

    schema = "ids binary, decoded string" if round_trip else "ids binary"
    return with_kernel_columns(documents, sanitise_text(text), kernel, schema)


def decode_pieces(
    documents: DataFrame, model: PieceModel, ids: str = "ids"
) -> DataFrame:
    """Decode packed ids into a `decoded` column, empty for nulls. Out-of-range ids raise an error."""
    decode = _Decoder(model)
    packed_ids = coalesce(ids, lit(b""))
    return with_kernel_columns(
        documents, packed_ids, lambda chunk: [decode(chunk)], "decoded string"
    )
