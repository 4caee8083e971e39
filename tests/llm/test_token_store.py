"""Test Huffman codes against exhaustive search, and token stores against the tokenizers library."""

import random
import struct
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc_nulls_last, lit
from tokenizers import Tokenizer

from cartscore.llm.huffman import HuffmanCode, limited_code_lengths
from cartscore.llm.queries import WORD_TOKENIZER, stored_token_digests
from cartscore.llm.ragged import lengths_to_offsets
from cartscore.llm.token_ids import unpack_token_ids, tokenize, resolve_tokenizer_path
from cartscore.llm.token_store import read_token_store, write_token_store
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    collect_sorted,
    random_texts,
    read_sample_rows,
)

PACKED_SCHEMA = "doc_id bigint, ids binary"


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


@pytest.mark.parametrize("most_bits", [3, 4])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [1, 10, 100, 1000, 9999, 7], [4] * 5]
)
def test_code_lengths_are_optimal_within_length_limit(counts, most_bits):
    lengths = limited_code_lengths(np.array(counts), most_bits)
    candidates = product(range(1, most_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, bits) for bits in candidates if sum(0.5**n for n in bits) <= 1
    )
    assert (np.dot(counts, lengths), sum(0.5**lengths)) == (min_cost, 1)
    assert lengths.max() <= most_bits


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([2, 0, 1, 3, 3], np.uint8), block_size=2)
    payload, _, checkpoints = code.encode(np.array([4, 2, 0, 3]), np.array([0, 4]))
    assert payload.tolist() == [0b111_0_10_11, 0b0_0000000]
    assert checkpoints.tolist() == [0, 4]
    assert code.decode(
        payload, np.array([0, 2]), checkpoints[1:], np.array([2])
    ).tolist() == [0, 3]


@pytest.mark.parametrize("most_bits", [6, 24])
def test_codes_up_to_max_length_round_trip(most_bits):
    code = HuffmanCode(
        limited_code_lengths(2 ** np.arange(40), most_bits), block_size=7
    )
    sizes = np.array([0, 1, 7, 8, 0, 500, 14, 0])
    symbols = np.random.default_rng(1).integers(0, 40, sizes.sum())
    assert code.lengths.max() == most_bits
    assert (
        code.decode(*code.encode(symbols, lengths_to_offsets(sizes)), sizes).tolist()
        == symbols.tolist()
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    alphabet = [*"aBJ's1.,!Σ \n\u030c\u0338=", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = EDGE_CASE_TEXTS + random_texts(alphabet, 2000, 10)
    input_df = make_documents(spark, texts).withColumn("ids", lit(3))
    actual = collect_sorted(
        unpack_token_ids(tokenize(input_df, resolve_tokenizer_path(name), end_id=1))
    )
    assert [row["ids"] for row in actual] == encode_with_reference_tokenizer(
        name, texts
    )


def test_store_files_are_sorted_by_doc_id_with_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, pack_token_ids(rng.choices(range(900), k=doc_id % 40)))
        for doc_id in range(-50, 200)
    ]
    rows += [(2**62, pack_token_ids([5, 6]))] * 2 + [
        (2**62 + 1, None),
        (None, pack_token_ids([7])),
    ]
    input_df = frame(spark, rng.sample(rows, len(rows)), PACKED_SCHEMA).withColumn(
        "shard", lit("x")
    )
    write_token_store(input_df, str(tmp_path), block_size=16, shards=4)

    starts = accumulate((len(ids or b"") // 4 for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, ids or b"") for (doc_id, ids), start in zip(rows, starts)
    ]
    actual_df = read_token_store(spark, str(tmp_path)).orderBy(
        asc_nulls_last("doc_id"), "start"
    )
    assert [tuple(row) for row in actual_df.collect()] == expected
    files = sorted(tmp_path.glob("documents/*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (len(files), stored_doc_ids) == (4, [doc_id for doc_id, _ in rows])
    assert (
        sorted(read_token_store(spark, str(tmp_path), (3, 4)).collect())
        == expected[53:55]
    )


@pytest.mark.parametrize("rows", [[], [(1, b"")], [(1, pack_token_ids([9] * 300))]])
def test_store_round_trips_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_token_store(
        frame(spark, rows, PACKED_SCHEMA), str(tmp_path), shards=2 - len(rows)
    )
    assert (
        read_token_store(spark, str(tmp_path)).select("doc_id", "ids").collect() == rows
    )


def test_rejects_token_ids_exceeding_bit_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="more than 8 bits"):
        write_token_store(
            frame(spark, [(1, pack_token_ids([256]))], PACKED_SCHEMA),
            str(tmp_path),
            most_bits=8,
        )


def test_sample_documents_round_trip(spark, tiny_dir):
    sequences = encode_with_reference_tokenizer(
        WORD_TOKENIZER, [row["text"] for row in read_sample_rows(tiny_dir, "documents")]
    )
    starts = accumulate(map(len, sequences), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for ids, start in zip(sequences, starts)
    ]
    actual = collect_sorted(stored_token_digests(spark, tiny_dir))
    assert [
        (row["start"], row["n_tokens"], row["ids_crc32"]) for row in actual
    ] == expected
