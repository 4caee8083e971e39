"""Queries that run each corpus operator on its full table with the production parameters."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cartscore.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
)
from cartscore.llm.corpus import is_held_out, read_corpus_table
from cartscore.llm.decontamination import find_contamination
from cartscore.llm.digests import digest_parts
from cartscore.llm.frames import materialise
from cartscore.llm.language_id import fit_language_models, identify_languages
from cartscore.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from cartscore.llm.quality import fit_quality_model, score_quality
from cartscore.llm.sentence_pieces import encode_pieces, load_piece_model
from cartscore.llm.token_counts import to_wordpiece_vocabulary, count_tokens
from cartscore.llm.token_ids import id_count, tokenize, resolve_tokenizer_path
from cartscore.llm.token_store import read_token_store, write_token_store
from cartscore.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from cartscore.llm.vector_search import quantise, top_inner_products
from cartscore.sources.folders import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.3
TURNS_PER_PART = 1024
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on the matched pages."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "allow_probability"
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store, returning offsets, counts and checksums."""
    documents = read_corpus_table(spark, data_dir, "documents")
    store_path = scratch_folder(spark, "token-store")
    write_token_store(
        tokenize(documents, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1),
        store_path,
    )
    return read_token_store(spark, store_path).select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality with a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_quality(documents, fit_quality_model(documents, labels))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(documents, model, round_trip=True).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, SimilarityConfig(4, Fraction(85, 100)))


def chat_digests(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations for training, parse them back, and summarise their turns and loss mask.

    Long conversations are split into parts, but counts and digests cover the whole conversation.
    """
    formatted = format_conversations(turns, template, turns_per_part=turns_per_part)
    materialised = materialise(formatted, "conversations")
    parsed = materialised.withColumns(
        {
            "turns": template.parse("formatted"),
            "learned": array_join(extract_loss_texts(), ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    counts = {
        "n_turns": size("turns").cast("bigint"),
        "loss_chars": length("learned").cast("bigint"),
        "formatted_chars": length("formatted").cast("bigint"),
    }
    digest_inputs = {
        "turns_sha256": array_join(lines, ""),
        "loss_sha256": col("learned"),
    }
    digests = {name: sha2(text, 256) for name, text in digest_inputs.items()}
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    single_part = (
        parsed.filter("parts = 1").withColumns(counts | digests).select(*columns)
    )
    if materialised.filter("parts > 1").isEmpty():
        return single_part
    multi_part = parsed.filter("parts > 1").withColumns(counts | digest_inputs)
    return single_part.unionByName(
        digest_parts(multi_part, "conv_id", "part", [*digest_inputs], [*counts])
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens, using the SentencePiece vocabulary."""
    vocabulary = to_wordpiece_vocabulary(
        load_piece_model(resolve_tokenizer_path(PIECE_MODEL)).ids
    )
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return token_counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, and which items it matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the ten others with the highest inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_models(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
