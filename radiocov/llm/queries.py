"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, lit, sha2

from radiocov.functions.sql import literal, named_exprs
from radiocov.llm.collocations import top_collocations
from radiocov.llm.exact_dedup import fold_case, mark_duplicates
from radiocov.llm.frames import join_stored
from radiocov.llm.jaccard import find_jaccard_clusters
from radiocov.llm.mixing import mix_sources
from radiocov.llm.passages import drop_repeated_passages
from radiocov.llm.pieces import Vocabulary, encode_pieces, load_vocabulary
from radiocov.llm.quality import score_quality, train_quality
from radiocov.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from radiocov.llm.tables import read_corpus_table
from radiocov.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from radiocov.llm.warc import read_archive, read_index, write_archive
from radiocov.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from radiocov.sources.scratch import new_scratch_path

TOXIC_FROM = 0.3
"""Set below 0.5 because keeping a toxic document is worse than dropping a clean one."""

GOOD_FROM = 0.5

# Embeddings are quantised to integer steps of 1/64, with a large positive zero-point offset.
_STEPS_PER_UNIT = 64
_ZERO_STEP = 1_000_000
_MAX_STEPS = float(1 << 62)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, score: str, held_out: Column, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score).alias("score"),
        (col(score) >= threshold).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model, holding out a quarter of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    return train_toxicity(_read_documents(spark, data_dir), labels)


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 32,000-piece vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return load_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` of training."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored_df, "toxicity", _in_fold(2, 4), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the third that was ``held_out`` of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_quality(docs, model), "quality", held_out, GOOD_FROM
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a match count per regex pattern.

    A pattern's span covers the whole match, so an assignment's span starts at the keyword.
    """

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
        for kind in SECRET_PATTERNS
    }
    pattern_spans = format_spans("filter(secrets, s -> s.kind != 'literal')")
    return scan_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *named_exprs(
            **count_exprs,
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its case-folded text."""
    digest = sha2(fold_case(col("text")), 256).alias("text_sha256")
    marked_df = mark_duplicates(_read_documents(spark, data_dir))
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over 3-word shingles."""
    return find_jaccard_clusters(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that occurs in an earlier one."""
    deduplicated_df = drop_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "removed_words", "repeats", "source_ids", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mix with nearly balanced sources."""
    return mix_sources(_read_documents(spark, data_dir)).drop("text", "lang", "n_chars")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled piece ids and whether they decode back to its text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir), load_default_vocabulary()
    )
    return encoded_df.select("doc_id", "n_pieces", "lossless", "piece_ids")


def _quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Quantise the valid vectors to integer arrays ``x`` and compute their exact ``deviation``.

    The deviation is the squared distance from the mean times the squared vector count, or null on
    64-bit overflow. Missing elements count as 0, and quantised values are clipped to +/- 2**62.
    """
    limit = literal(_MAX_STEPS)
    quantise_expr = (
        f"floor(least(greatest({_STEPS_PER_UNIT} * entry, -{limit}), {limit}))"
    )
    vectors = embeddings.filter(is_valid_vector(col("embedding"))).select(
        "vec_id", *named_exprs(steps=f"transform(embedding, entry -> {quantise_expr})")
    )
    by_dimension = vectors.selectExpr("posexplode(steps) AS (dimension, step)").groupBy(
        "dimension"
    )
    sums = sorted(by_dimension.agg(expr("sum(1BD * step)")).collect())
    count = vectors.count()
    # Subtract the integer part of the mean first so intermediate products do not overflow early.
    means = lit([[*divmod(int(total), count)] for _, total in sums]).cast(
        "array<array<bigint>>"
    )
    diff_expr = f"try_subtract(try_multiply({count}L, try_subtract(coalesce(s, 0), m[0])), m[1])"
    sum_squares_expr = "(total, gap) -> try_add(total, try_multiply(gap, gap))"
    return vectors.withColumn("means", means).select(
        "vec_id",
        *named_exprs(
            x=f"zip_with(steps, means, (s, m) -> coalesce(s, 0) + {_ZERO_STEP})",
            deviation=f"aggregate(zip_with(steps, means, (s, m) -> {diff_expr}), 0L, {sum_squares_expr})",
        ),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 32 whitened components of each valid vector, with the covariance error."""
    vectors = _quantise_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    model = fit_whitening(vectors, components=32, vector_col="x")
    whitened_df = whiten(vectors, model, vector_col="x")
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.selectExpr(
        "*", "posexplode(whitened) AS (position, value)"
    ).select(
        "vec_id",
        *named_exprs(component="position + 1", n=f"{model.count}L"),
        "deviation",
        col("value").alias("whitened"),
        get(explained, "position").alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases seen at least 100 times."""
    return top_collocations(_read_documents(spark, data_dir)).select(
        *named_exprs(lang="group"),
        "rank",
        "phrase",
        *named_exprs(a="count", l="left_count", r="right_count", n="total"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through a new WARC archive, resolving revisit records to original pages."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records_df = read_archive(spark, archive_dir).drop("payload")
    index_df = read_index(spark, archive_dir).selectExpr(
        "record_id AS refers_to", "page_id AS original"
    )
    return join_stored(
        records_df, index_df, ["refers_to"], "left", spread_by=["record_id"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        *named_exprs(refers_to="original"),
    )
