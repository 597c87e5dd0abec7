"""Corpus preprocessing pipeline: language ID, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns, including extra columns with any name. Texts are
never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from seatrack.llm import bpe
from seatrack.llm.exact_dedup import drop_exact_duplicates
from seatrack.llm.language_id import identify_languages, train_language_model
from seatrack.llm.mixing import mix_sources, resample_documents, cyclic_weights
from seatrack.llm.near_dedup import drop_near_duplicates
from seatrack.llm.queries import (
    DIGESTS_SCHEMA,
    ENCODING_RANKS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    token_digests,
    tokenizer_file,
)
from seatrack.sources.scratch import ScratchFolder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and set ``lang`` to its prediction.

    Documents whose text is null, contains no letters or is ambiguous are dropped. If there are no labels,
    all documents are dropped. Duplicate rows get the same result.
    """
    nested_docs = docs.selectExpr("struct(*) AS document", "text")
    preds = identify_languages(
        nested_docs, train_language_model(docs), keep=["document"]
    ).filter("NOT ambiguous")
    return preds.select(
        preds["document"].withField("lang", preds["lang_pred"]).alias("row")
    ).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id or no words are always kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source, including null, meets its weight. Empty texts are dropped."""
    return resample_documents(docs, mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids (none for null text), with digests of the ids and the decoded text."""
    return bpe.round_trip(
        docs,
        tokenizer_file(ENCODING_RANKS),
        lambda ids, decoded: [*token_digests(ids, decoded), ids],
        f"{DIGESTS_SCHEMA}, token_ids ARRAY<INT>",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output = ScratchFolder(spark)
        # Clean up the stage's intermediate tables as soon as its result is written.
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(str(output))
        output.remove_later()
        docs = spark.read.schema(result.schema).parquet(str(output))
    return docs
