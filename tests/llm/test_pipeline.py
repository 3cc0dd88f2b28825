"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from radiocov.llm.pieces import decode_pieces
from radiocov.llm.queries import load_default_vocabulary
from radiocov.llm.tables import TABLE_SCHEMAS, read_corpus_table
from radiocov.sources.scratch import materialize
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, generate_random_words


def _write_tables(spark, output_dir, **tables) -> str:
    for name, records in tables.items():
        df = spark.createDataFrame(records, TABLE_SCHEMAS[name]).coalesce(2)
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output for clean, edge-case, toxic and duplicate documents."""
    rng = random.Random(1)
    texts = {doc_id: generate_random_words(rng, 120) for doc_id in range(100, 260)}
    # A made-up insult marks the toxic documents.
    texts |= {
        doc_id: [*generate_random_words(rng, 120), "blorp"]
        for doc_id in range(300, 340)
    }
    texts |= {
        400: [word.upper() for word in texts[100]],
        401: replace_random_words(rng, texts[101], 2),
    }
    corpus = [
        (i, " ".join(words), "en", "ab"[i % 4 == 0], 0) for i, words in texts.items()
    ]
    corpus += [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    labels = [
        (doc_id, 1, int(doc_id >= 300)) for doc_id in texts if 120 <= doc_id < 330
    ]
    corpus_dir = _write_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents=corpus, labels=labels
    )

    docs = read_corpus_table(spark, corpus_dir, "documents")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        conflicting_df = docs.selectExpr(
            "*", "1 AS toxicity", "false AS kept", "2 AS epoch", "3 AS doc"
        )
        results[name] = docs = materialize(stage(spark, conflicting_df, corpus_dir))
    return results


def _dropped_doc_ids(before_df, after_df) -> list:
    return rows(
        (
            Counter(rows(before_df, "doc_id")) - Counter(rows(after_df, "doc_id"))
        ).elements()
    )


def test_each_filter_drops_only_expected_documents(stages):
    assert _dropped_doc_ids(stages["input"], stages["toxicity"]) == [
        (i,) for i in range(300, 340)
    ]
    assert _dropped_doc_ids(stages["toxicity"], stages["exact_dedup"]) == [
        (None,),
        (1,),
        (4,),
        (100,),
    ]
    assert _dropped_doc_ids(stages["exact_dedup"], stages["jaccard_join"]) == [(401,)]


def test_intermediate_stages_preserve_documents_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes


def test_mix_upsamples_small_source_and_is_encoded_losslessly(stages):
    deduplicated_df = stages["jaccard_join"]
    mixed_df = stages["source_mixing"]
    assert (
        mixed_df.filter("source = 'b'").count()
        > 1.5 * deduplicated_df.filter("source = 'b'").count()
    )
    decoded_df = decode_pieces(stages["sentencepiece"], load_default_vocabulary())
    assert rows(decoded_df, "doc_id", "decoded") == rows(mixed_df, "doc_id", "text")


def test_upsampled_rows_have_unique_training_order_and_segmentation(stages):
    upsampled_df = stages["sentencepiece"].filter("source = 'b'")
    distinct_exprs = "count(DISTINCT progress, draw)", "count(DISTINCT piece_ids)"
    [(row_count, *distinct_counts, epochs)] = rows(
        upsampled_df, "count(*)", *distinct_exprs, "max(epoch) + 1"
    )
    assert distinct_counts == [row_count, row_count] and epochs == 2


def test_handles_empty_input(spark, tmp_path):
    corpus_dir = _write_tables(spark, tmp_path, documents=[], labels=[])
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
