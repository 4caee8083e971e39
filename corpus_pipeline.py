"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns regardless of name, and empty input produces empty output. Texts are
never truncated, and null text is treated as empty. Rows with a null ID are still evaluated, but
are excluded from model training and duplicate matching. Identical rows are treated identically
until deduplication keeps one of them.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from cartscore.llm.corpus import is_held_out, read_corpus_table
from cartscore.llm.decontamination import decontaminate
from cartscore.llm.frames import unnest_other_columns, nest_other_columns, materialise
from cartscore.llm.language_id import fit_language_models, identify_languages
from cartscore.llm.near_duplicates import drop_near_duplicates
from cartscore.llm.quality import fit_quality_model, score_quality
from cartscore.llm.queries import MIN_QUALITY_SCORE, PIECE_MODEL
from cartscore.llm.sentence_pieces import encode_pieces, load_piece_model
from cartscore.llm.token_ids import id_count, resolve_tokenizer_path
from cartscore.session import build_session

MIN_LANGUAGE_PROBABILITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a low nearest-neighbour quality score or contain no words.

    If there are no labels, all documents are kept.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    scored_df = score_quality(
        nest_other_columns(docs), fit_quality_model(docs, labels_df)
    )
    return unnest_other_columns(scored_df.filter(col("score") >= MIN_QUALITY_SCORE))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or don't confidently match any corpus language.

    Language models are trained on the `lang` labels; unlabelled documents are scored like any
    other. If no model can be trained, all documents are kept.
    """
    models = fit_language_models(docs.filter(~is_held_out()))
    if not models.languages:
        return docs
    predictions_df = identify_languages(nest_other_columns(docs), models)
    return unnest_other_columns(
        predictions_df.filter(col("score") >= MIN_LANGUAGE_PROBABILITY)
    )


def keep_first_of_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matching spans from the rest."""
    nested_df = nest_other_columns(docs).withColumn(
        "bytes_before", octet_length("text")
    )
    cleaned_df = decontaminate(nested_df, read_corpus_table(spark, sf_dir, "benchmark"))
    is_modified = octet_length("text") != col("bytes_before")
    n_chars = when(is_modified, length("text")).otherwise(col("rest.n_chars"))
    return unnest_other_columns(
        cleaned_df.withColumn("rest", col("rest").withField("n_chars", n_chars))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids`, as little-endian unsigned 32-bit integers."""
    encoded_df = encode_pieces(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    )
    return encoded_df.select(
        "doc_id", "lang", "source", id_count("ids").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_first_of_duplicates),
    ("decontamination", remove_benchmark_text),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet table for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
