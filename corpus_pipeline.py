"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the output of the previous stage, and the corpus data directory.
Every stage except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from radiocov.llm.exact_dedup import mark_duplicates
from radiocov.llm.jaccard import drop_near_duplicates
from radiocov.llm.mixing import mix_sources, restore_mix_order
from radiocov.llm.pieces import encode_pieces
from radiocov.llm.queries import TOXIC_FROM, load_default_vocabulary, toxicity_model
from radiocov.llm.tables import read_corpus_table
from radiocov.llm.toxicity import score_toxicity
from radiocov.sources.scratch import Scratch, job_scratch, get_result_scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
"""Columns passed between stages. All are nullable, and any other columns are dropped."""


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``data_dir``.

    Null and empty texts have no terms, and long texts are scored without truncation. Duplicate rows
    are either all kept or all dropped. Empty input returns no rows.
    """
    scored = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), toxicity_model(spark, data_dir)
    )
    return scored.filter(col("toxicity") < TOXIC_FROM).select(DOCUMENT_COLUMNS)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id.

    Null text is treated as empty, and long texts are compared without truncation. Duplicate rows
    are reduced to one. Empty input returns no rows.
    """
    return (
        mark_duplicates(docs.select(DOCUMENT_COLUMNS))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_jaccard_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all rows without words.

    Long texts are compared without truncation. Duplicate rows that contain words are reduced to
    one. Empty input returns no rows.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def resample_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Null is treated as a separate source. Long texts are never truncated, and duplicate rows are
    either all kept or all dropped. Empty input returns no rows.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with sampled piece ids, without truncation. Null text gives null ids.

    Each copy of a row is a separate epoch and is segmented independently. Sort by ``progress``,
    ``source`` and ``draw`` to get the training order. Empty input returns no rows.
    """
    doc_epochs = restore_mix_order(docs.select(DOCUMENT_COLUMNS))
    return encode_pieces(
        doc_epochs, load_default_vocabulary(), key_cols=["doc_id", "epoch"]
    ).drop("text")


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_jaccard_duplicates),
    ("source_mixing", resample_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result in ``spark.checkpoint.dir``.

    A stage's input is freed as soon as its own result is stored.
    """

    def run_stages(stages: list, output_scratch: Scratch) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, data_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with job_scratch(spark) as scratch:
            return output_scratch.keep(
                stage(spark, run_stages(upstream_stages, scratch), data_dir)
            )

    return run_stages(STAGES, get_result_scratch(spark))
