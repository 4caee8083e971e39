"""Test WordPiece token counts against naive greedy matching and the tokenizers library."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from cartscore.llm.queries import PIECE_MODEL, word_piece_counts
from cartscore.llm.sentence_pieces import load_piece_model
from cartscore.llm.token_counts import (
    WordPieceMatcher,
    to_wordpiece_vocabulary,
    count_tokens,
)
from cartscore.llm.token_ids import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    random_texts,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return to_wordpiece_vocabulary(
        load_piece_model(resolve_tokenizer_path(PIECE_MODEL)).ids
    )


def library_token_counts(vocabulary, texts):
    piece_to_id = {
        piece: token_id
        for token_id, piece in enumerate(dict.fromkeys(["[UNK]", *vocabulary]))
    }
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = (tokenizer.encode(text or "") for text in texts)
    return [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]


def counts(df):
    return [
        (row["n_words"], row["n_tokens"], row["n_unknown"])
        for row in collect_sorted(df)
    ]


def greedy_token_count(word, vocabulary):
    count = 0
    while word:
        prefix = "##" if count else ""
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not match_ends:
            return None
        word, count = word[match_ends[-1] :], count + 1
    return count


@pytest.mark.parametrize("seed", range(8))
def test_matcher_counts_equal_greedy_reference(seed):
    pieces = {*random_texts("abc", 25, 5, seed)}
    pieces |= {"##" + piece for piece in random_texts("abc", 40, 4, seed + 100)}
    matcher = WordPieceMatcher(pieces)
    for word in filter(None, random_texts("abc", 400, 10, seed)):
        assert matcher.count(word) == greedy_token_count(word, pieces)


def test_handles_edge_case_texts_and_column_collisions(spark, vocabulary):
    texts = EDGE_CASE_TEXTS[:-2]
    input_df = make_documents(spark, texts).withColumn("n_tokens", lit("old"))
    assert counts(count_tokens(input_df, vocabulary)) == library_token_counts(
        vocabulary, texts
    )


def test_handles_long_words_long_texts_and_empty_input(spark):
    input_df = make_documents(spark, ["x" * 300_001, "xxx. " * 1_000_000])
    expected = [(1, 150_001, 0), (2_000_000, 3_000_000, 1_000_000)]
    assert counts(count_tokens(input_df, ["x", "##xx"])) == expected
    assert count_tokens(make_documents(spark, []), []).isEmpty()


def test_sample_document_counts_match_reference_tokenizer(spark, tiny_dir, vocabulary):
    texts = [row["text"] for row in read_sample_rows(tiny_dir, "documents")]
    assert counts(word_piece_counts(spark, tiny_dir)) == library_token_counts(
        vocabulary, texts
    )
