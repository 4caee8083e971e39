"""Test MergeTable against naive BPE, and encoding and decoding against the sentencepiece library."""

import hashlib
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cartscore.llm.merge_table import MergeTable
from cartscore.llm.queries import PIECE_MODEL, piece_digests
from cartscore.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from cartscore.llm.token_ids import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    collect_sorted,
    random_texts,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        resolve_tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(text, ranks):
    symbols = list(text)
    while candidates := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(8))
def test_merge_table_matches_reference_bpe_with_random_and_tied_ranks(seed):
    rng = random.Random(seed)
    ranks = {piece: rng.randrange(6) for piece in random_texts("aab", 40, 5, seed)}
    table = MergeTable(ranks)
    for text in random_texts("aaabbc", 200, 30, seed):
        assert table.split(text) == reference_bpe_merge(text, ranks)


def test_round_trip_matches_sentencepiece_on_edge_case_and_random_texts(
    spark, model, library
):
    alphabet = [*"    aet.=-\n▁é漢🙂", *random.Random(1).sample(sorted(model.ids), 30)]
    texts = (
        EDGE_CASE_TEXTS
        + random_texts(alphabet, 500, 40)
        + [" " * n + "a" for n in range(70)]
    )
    input_df = make_documents(spark, texts).withColumns(
        {"ids": lit(1), "decoded": lit(2)}
    )
    actual = collect_sorted(encode_pieces(input_df, model, round_trip=True))
    for row, text in zip(actual, texts, strict=True):
        ids = library.encode(text or "")
        assert (row["ids"], row["decoded"]) == (packed(ids), library.decode(ids))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    byte_ids = [model.byte_ids[byte] for byte in "é€🙂 A▁".encode() + b"\xed\xa0\xff"]
    piece_ids = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids["  "],
        model.ids[" a"],
        model.ids["in"],
    ]
    sequences = [
        rng.choices(piece_ids + byte_ids, k=rng.randrange(8)) for _ in range(3000)
    ]
    input_df = frame(
        spark, enumerate([*map(packed, sequences), None]), "doc_id bigint, ids binary"
    )
    actual = [row["decoded"] for row in collect_sorted(decode_pieces(input_df, model))]
    assert actual == [library.decode(ids) if ids else "" for ids in [*sequences, None]]


def test_empty_input_returns_empty_result(spark, model):
    assert decode_pieces(
        encode_pieces(make_documents(spark, []), model), model
    ).isEmpty()


def test_rejects_non_bpe_model(tmp_path):
    model_proto = sentencepiece_model_pb2.ModelProto()
    model_proto.ParseFromString(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="not of the merge type"):
        load_piece_model(str(tmp_path / "other.model"))


def test_sample_digests_match_sentencepiece(spark, tiny_dir, library):
    actual = collect_sorted(piece_digests(spark, tiny_dir))
    for row, document in zip(
        actual, read_sample_rows(tiny_dir, "documents"), strict=True
    ):
        ids = library.encode(document["text"])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(packed(ids)).hexdigest()
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        )
