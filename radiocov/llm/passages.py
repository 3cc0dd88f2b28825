"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute the compact windows of every distinct text under several hash functions.
2. Match each window to earlier windows with the same signature.
3. Use an interval join to keep the ranges where matches from enough hash functions overlap in both
   documents.
4. Verify the passages in those ranges by the exact Jaccard similarity of their shingles.

A passage needs only one source, so step 2 never generates all pairs. Initially, each window is
matched only to the earliest window with its signature, which resolves most duplicates. However,
that window may come from a text that shares only a phrase, or from a less similar variant. Steps 2
to 4 are therefore repeated for open (unresolved) passages against a growing number of candidate
sources, until all have been checked. Shingle counts in the shared regions determine exactly which
documents are candidates.
"""

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    make_valid_utf8,
    shiftrightunsigned,
    when,
)

from radiocov.functions.sql import named_exprs
from radiocov.llm.arrays import to_binary_array, split_words
from radiocov.llm.frames import (
    id_column,
    join_stored,
    row_key,
    string_column,
    unwrap_columns,
    with_arrow_columns,
    with_key_aggregates,
    replace_text,
    wrap_columns,
)
from radiocov.llm.open_passages import (
    PROBES_SCHEMA,
    REGIONS_SCHEMA,
    SPAN_SCHEMA,
    find_probes,
    find_regions,
)
from radiocov.llm.passage_matching import (
    PassageSearchConfig,
    find_duplicate_words,
    find_true_runs,
)
from radiocov.llm.repeated_windows import pack_windows, find_repeated_windows
from radiocov.partitioning import salted_join, get_shuffle_partitions
from radiocov.sources.scratch import (
    Scratch,
    eager_shuffle_cleanup,
    materialize,
    temporary_scratch,
)

_UNNAMED = 1 << 62
_WHOLE_TEXT = (1 << 31) - 1
_TOKEN_BYTES = 4
# Documents checked per shingle in the first probe round, and the growth factor per round.
_FIRST_REACH, _REACH_GROWTH = 8, 24
_SOURCES_AT_ONCE = 256
# Intermediate results contain text, which the default codec compresses poorly.
_CODEC = "zstd"
_EXAMINED_PARTS = 2

_CUTS = f"cuts array<struct<{SPAN_SCHEMA}, source: bigint>>"
_REST = "rest string, removed_words bigint, repeats array<struct<start: bigint, end: bigint>>"


def _filter_by_keys(rows: DataFrame, keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the rows whose key appears in ``keys``, using a semi join."""
    distinct_keys = scratch.keep(keys.distinct())
    return join_stored(
        rows, distinct_keys, keys.columns, "left_semi", spread_by=["row"]
    )


def _find_shared_windows(
    texts: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the windows whose signature occurs in several documents, and the exact duplicate texts.

    Each window carries its signature's ``count`` and ``origin``, the earliest window that has it.
    """
    identity_exprs = named_exprs(
        content="unhex(sha2(text, 256))", serial="monotonically_increasing_id()"
    )
    with temporary_scratch(texts.sparkSession, _CODEC) as temp_scratch:
        fingerprints = temp_scratch.keep(
            with_arrow_columns(
                texts, partial(pack_windows, search), "windows binary", "text"
            )
            .filter("length(windows) > 0")
            .select("doc", "row", "windows", *identity_exprs)
        )
        originals = fingerprints.groupBy("content").agg(
            *named_exprs(count="count(*)", first="min(struct(doc, serial))")
        )
        originals = temp_scratch.keep(originals.filter("count > 1"))
        copies = join_stored(
            fingerprints.drop("windows"), originals, ["content"], spread_by=["serial"]
        )
        copies = scratch.keep(copies.filter("serial != first.serial").drop("content"))

        copy_ids = copies.select("serial")
        deduplicated = join_stored(
            fingerprints, copy_ids, ["serial"], "left_anti", spread_by=["row"]
        )
        windows = with_key_aggregates(
            temp_scratch.keep(find_repeated_windows(deduplicated)),
            "signature",
            temp_scratch,
            sample_by="row",
            count="count(*)",
            origin="min(struct(doc, row, start, stop))",
            latest="max(doc)",
        )
        shared = scratch.keep(windows.filter("origin.doc < latest").drop("latest"))
    return shared, copies.selectExpr("doc", "row", "first.doc AS source")


def _deduplicate_rows(
    texts: DataFrame, copies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Deduplicate rows by id and text, shuffling only the rows that have duplicates."""
    duplicate_keys, metrics = scratch.keep_and_measure(
        copies.filter("source = doc").select("row").distinct(), count="count(*)"
    )
    if not metrics["count"]:
        return texts
    unique_rows, duplicate_rows = (
        join_stored(texts, duplicate_keys, ["row"], how, spread_by=["doc"])
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["row"]))


def _overlaps(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Run the interval join on windows that each carry their matched ``origin``.

    For each document pair, return the passages covered by enough matches: ``start`` to ``stop`` in
    the later document, and ``spans`` in the source. The depth of a sweep line over the window
    endpoints is an upper bound on the number of hash functions that agree at that position.
    """
    endpoints = (
        "true, start, 1, true, stop, -1, false, origin.start, 1, false, origin.stop, -1"
    )
    pair_cols = ("row", "source_row", "source")
    window_spec = "PARTITION BY row, source_row, is_own ORDER BY start, step DESC"
    return (
        matches.withColumns(
            {"source_row": col("origin.row"), "source": col("origin.doc")}
        )
        .repartition("row", "source_row")
        .selectExpr(*pair_cols, f"stack(4, {endpoints}) AS (is_own, start, step)")
        .select(
            "*",
            *named_exprs(
                depth=f"sum(step) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .filter(f"depth = {search.votes} - IF(step = 1, 0, 1)")
        .select("*", *named_exprs(stop=f"lead(start) OVER ({window_spec})"))
        .filter("step = 1 AND stop > start")
        .groupBy(*pair_cols)
        .agg(
            *named_exprs(
                start="min(start) FILTER (WHERE is_own)",
                stop="max(stop) FILTER (WHERE is_own)",
                spans="collect_list(struct(start, stop)) FILTER (WHERE NOT is_own)",
            )
        )
        .filter("start IS NOT NULL AND size(spans) > 0")
    )


def _verify_candidates(
    search: PassageSearchConfig,
    flat_tokens: np.ndarray,
    bounds: np.ndarray,
    candidates: pa.ListArray,
) -> list:
    """Return each text's cuts. A source is recorded only if it cuts a word no earlier source did."""
    all_cuts, margin = [], search.shingle_words - 1
    for tokens, text_candidates in zip(
        np.split(flat_tokens.astype(np.uint32), bounds[1:-1]), candidates.tolist()
    ):
        is_cut = np.zeros(len(tokens) + margin, bool)
        cuts = []
        for source, start, stop, blobs in (
            candidate.values() for candidate in text_candidates or ()
        ):
            span_tokens = tokens[start : stop + search.width - 1]
            already_cut = is_cut[start : start + len(span_tokens) + margin]
            if already_cut.all():
                continue
            is_duplicate = find_duplicate_words(
                search,
                span_tokens,
                [np.frombuffer(b, np.uint32) for b in blobs],
                already_cut,
            )
            if (is_duplicate & ~already_cut).any():
                already_cut |= is_duplicate
                cuts += (
                    (*span, source)
                    for span in (find_true_runs(is_duplicate) + start).tolist()
                )
        all_cuts.append(cuts)
    return all_cuts


def _build_candidates(
    overlaps: DataFrame,
    texts: DataFrame,
    search: PassageSearchConfig,
    max_sources: int,
    scratch: Scratch,
) -> DataFrame:
    """Build size-bounded lists of ``candidates`` per ``row``, with their source token slices.

    Earlier stages shuffle only positions. Each source is tokenised once here.
    """

    def tokenise(texts: pa.Array) -> list:
        tokens, bounds = search.tokens(texts)
        return [to_binary_array(tokens.astype(np.uint32), bounds)]

    size_expr = f"{_TOKEN_BYTES} * (span.stop - span.start + {search.width - 1})"
    slices_expr = f"transform(spans, span -> substr(tokens, {_TOKEN_BYTES} * span.start + 1, {size_expr}))"
    candidates_expr = (
        f"sort_array(collect_list(struct(source, start, stop, {slices_expr})))"
    )
    sources = _filter_by_keys(texts, overlaps.selectExpr("source_row AS row"), scratch)
    sources = with_arrow_columns(
        sources.select("row", "text"), tokenise, "tokens binary", "text"
    )
    sources = sources.selectExpr("row AS source_row", "tokens")
    bucket_exprs = named_exprs(
        lot=f"pmod(source_row, {max_sources // _SOURCES_AT_ONCE + 1})"
    )
    return (
        salted_join(overlaps, sources, ["source_row"], spread_by=["row"])
        .groupBy("row", *(bucket_exprs if max_sources >= _SOURCES_AT_ONCE else ()))
        .agg(*named_exprs(candidates=candidates_expr))
    )


def _run_initial_search(
    texts: DataFrame, shared: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the texts where enough shared ``windows`` overlap, and their first ``cuts`` and regions.

    Texts are joined to candidates in batches, so only one batch's shuffle is on disk at a time.
    """

    def find_cuts_and_regions(
        texts: pa.Array, candidates: pa.ListArray, windows: pa.ListArray
    ) -> tuple:
        tokens = search.tokens(texts)
        cuts = _verify_candidates(search, *tokens, candidates)
        return cuts, *find_regions(search, *tokens, windows, cuts)

    overlap_expr = f"transform(windows, (w, i) -> get(windows, i + {search.votes - 1}).start < w.stop)"
    window_expr = "struct(start, stop, signature, origin.doc < doc AS is_later, count > 2 AS is_crowded)"
    with temporary_scratch(texts.sparkSession, _CODEC) as temp_scratch:
        row_windows = shared.groupBy("row").agg(
            *named_exprs(windows=f"sort_array(collect_list({window_expr}))")
        )
        row_windows = temp_scratch.keep(
            row_windows.filter(f"array_contains({overlap_expr}, true)")
        )
        overlaps = temp_scratch.keep(
            _overlaps(shared.filter("origin.doc < doc"), search)
        )
        matched_keys = row_windows.select("row").union(overlaps.select("source_row"))
        matched_texts = scratch.keep(_filter_by_keys(texts, matched_keys, temp_scratch))
        candidates = temp_scratch.keep(
            _build_candidates(overlaps, matched_texts, search, 1, temp_scratch)
        )

        input_cols = ("text", "candidates", "windows")
        regions = []
        for batch in range(_EXAMINED_PARTS):
            batch_filter = f"pmod(row, {_EXAMINED_PARTS}) = {batch}"
            joined = (
                matched_texts.filter(batch_filter)
                .join(row_windows.filter(batch_filter), "row")
                .join(candidates.filter(batch_filter), "row", "left")
            )
            verified = with_arrow_columns(
                joined, find_cuts_and_regions, f"{_CUTS}, {REGIONS_SCHEMA}", *input_cols
            )
            verified = verified.withColumn(
                "windows", expr("IF(size(open) > 0, windows, NULL)")
            )
            regions.append(scratch.keep(verified.drop("text", "candidates")))
    return matched_texts, reduce(lambda acc, df: acc.union(df), regions)


def _earliest_docs_per_shingle(postings: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` earliest documents for each shingle key (``mark``).

    A salted first pass keeps a frequent shingle from skewing a single task.
    """

    def top_n(rows: DataFrame, partition_by: str) -> DataFrame:
        rank = expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY doc, row)"
        )
        return rows.withColumn("place", rank).filter(f"place <= {count}")

    return top_n(
        top_n(postings, f"mark, pmod(row, {get_shuffle_partitions(postings)})"), "mark"
    )


def _find_probe_matches(
    pending: DataFrame,
    postings: DataFrame,
    shared: DataFrame,
    max_sources: int,
    scratch: Scratch,
) -> DataFrame:
    """Match each probe's windows against the first ``max_sources`` documents with its shingle."""
    windows_expr = (
        "filter(windows, w -> w.is_later AND w.start < stop AND start < w.stop)"
    )
    probes = pending.selectExpr("doc", "row", "windows", "inline(probes)")
    probes = probes.select("doc", "row", "mark", *named_exprs(windows=windows_expr))
    sources = _earliest_docs_per_shingle(
        _filter_by_keys(postings, probes.select("mark"), scratch), max_sources
    )
    sources = scratch.keep(
        sources.selectExpr("mark", "doc AS source", "row AS source_row")
    )
    probe_windows = scratch.keep(
        salted_join(probes, sources, ["mark"], spread_by=["row"])
        .filter("source < doc")
        .selectExpr("row", "source_row", "inline(windows)")
        .distinct()
    )
    source_windows = _filter_by_keys(
        shared, sources.selectExpr("source_row AS row"), scratch
    ).selectExpr(
        "row AS source_row", "signature", "struct(doc, row, start, stop) AS origin"
    )
    return salted_join(
        probe_windows, source_windows, ["source_row", "signature"], spread_by=["row"]
    )


def _verify_probe_matches(
    matches: DataFrame,
    texts: DataFrame,
    search: PassageSearchConfig,
    max_sources: int,
    scratch: Scratch,
) -> DataFrame:
    def verify(texts: pa.Array, candidates: pa.ListArray) -> list:
        return [_verify_candidates(search, *search.tokens(texts), candidates)]

    overlaps = scratch.keep(_overlaps(matches, search))
    probe_texts = _filter_by_keys(
        texts.select("row", "text"), overlaps.select("row"), scratch
    )
    joined = _build_candidates(overlaps, texts, search, max_sources, scratch).join(
        probe_texts, "row"
    )
    verified = with_arrow_columns(joined, verify, _CUTS, "text", "candidates")
    return verified.selectExpr("row", "inline(cuts)")


def _all_cuts(
    texts: DataFrame,
    regions: DataFrame,
    shared: DataFrame,
    search: PassageSearchConfig,
    scratch: Scratch,
) -> DataFrame:
    """Run probe rounds until every passage is cut or checked against all its candidate sources."""
    cuts = regions.selectExpr("row", "inline(cuts)")
    postings = regions.selectExpr("doc", "row", "inline(marks)")
    aggregates = {"holders": "count(*)", "earliest": "min(doc)", "least": "min(fewest)"}
    shingle_stats = scratch.keep(
        with_key_aggregates(postings, "mark", scratch, sample_by="row", **aggregates)
        .filter("is_asked AND earliest < doc")
        .groupBy("row")
        .agg(*named_exprs(known="collect_list(struct(mark, holders, least))"))
    )
    pending = regions.filter("size(open) > 0").join(shingle_stats, "row")
    max_sources = _FIRST_REACH
    pending = pending.drop("cuts", "marks")
    while True:
        cuts_by_row = cuts.groupBy("row").agg(
            *named_exprs(done="collect_set(struct(start, stop))")
        )
        input_cols = "tokens", "places", "open", "known", "done"
        probed = with_arrow_columns(
            pending.join(cuts_by_row, "row", "left"),
            partial(find_probes, search, max_sources),
            PROBES_SCHEMA,
            *input_cols,
        )
        pending, metrics = scratch.keep_and_measure(
            probed.filter("size(probes) > 0").drop("done"),
            probing="count(*)",
            remaining="count_if(size(open) > 0)",
        )
        if metrics["probing"]:
            with temporary_scratch(shared.sparkSession, _CODEC) as temp_scratch:
                matches = _find_probe_matches(
                    pending, postings, shared, max_sources, temp_scratch
                )
                new_cuts = _verify_probe_matches(
                    matches, texts, search, max_sources, temp_scratch
                )
                cuts = cuts.union(scratch.keep(new_cuts))
        if not metrics["remaining"]:
            return cuts
        pending = pending.filter("size(open) > 0").drop("probes")
        max_sources = max_sources * _REACH_GROWTH


def _find_repeated_passages(
    texts: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    """For each ``row`` with duplicates, return the word ``runs`` to remove and their ``sources``."""
    shared, copies = _find_shared_windows(texts, search, scratch)
    deduplicated = _deduplicate_rows(texts, copies, scratch)
    matched_texts, regions = _run_initial_search(deduplicated, shared, search, scratch)
    full_text_cuts = copies.filter("source < doc").selectExpr(
        "row", "0", str(_WHOLE_TEXT), "source"
    )
    return (
        _all_cuts(matched_texts, regions, shared, search, scratch)
        .union(full_text_cuts)
        .groupBy("row")
        .agg(
            *named_exprs(
                runs="collect_set(struct(start, stop))",
                sources=f"sort_array(collect_set(IF(source < {_UNNAMED}, source, NULL)))",
            )
        )
    )


def _remove_word_runs(texts: pa.Array, all_runs: pa.ListArray) -> tuple:
    """Return each row's remaining text, removed word count and removed spans in code points."""
    words = split_words(texts)
    remaining_texts = [None] * len(texts)
    removed_counts = [0] * len(texts)
    removed_spans = [[]] * len(texts)
    for row in np.flatnonzero(all_runs.is_valid()):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        is_removed = np.zeros(word_slice.stop - word_slice.start, bool)
        for first, stop in zip(
            *(field.to_pylist() for field in all_runs[row].values.flatten())
        ):
            is_removed[first:stop] = True
        starts = words.starts[word_slice] - words.text_bounds[row]
        first, stop = find_true_runs(is_removed).T
        byte_offsets = np.column_stack(
            (starts[first], (starts + words.lengths[word_slice])[stop - 1])
        ).ravel()

        data = texts[row].as_buffer().to_pybytes()
        chunks = [
            data[low:high].decode()
            for low, high in pairwise((0, *byte_offsets, len(data)))
        ]
        char_offsets = np.cumsum([len(chunk) for chunk in chunks[:-1]])
        remaining_texts[row], removed_counts[row] = (
            "".join(chunks[::2]),
            is_removed.sum(),
        )
        removed_spans[row] = list(
            zip(char_offsets[::2], char_offsets[1::2], strict=True)
        )
    return remaining_texts, removed_counts, removed_spans


def drop_repeated_passages(
    docs: DataFrame,
    search: PassageSearchConfig = PassageSearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each full text the passages that already occur in a document with a smaller id.

    All rows are preserved. Adds ``removed_words``, ``repeats`` (code point spans in the original
    text) and ``source_ids`` (earlier documents containing those passages). Words are split on ASCII
    whitespace and compared after ASCII lowercasing. All exact duplicates are found, as is every
    near-duplicate that shares ``votes`` min-hashes with its source passage, regardless of which
    other texts have those min-hashes.

    Null, empty and short texts are unchanged, and repetition within a single text is not removed.
    Rows with the same id are not compared with each other, and rows with a null id are ordered
    last. An empty input returns no rows.
    """
    row = row_key(id_col, text_col)
    sort_key = coalesce(id_column(id_col), shiftrightunsigned(row, 2) + _UNNAMED)
    text = make_valid_utf8(string_column(text_col))
    texts = docs.select(sort_key.alias("doc"), row.alias("row"), text.alias("text"))
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), temporary_scratch(spark, _CODEC) as scratch:
        duplicates = materialize(_find_repeated_passages(texts, search, scratch))

    joined = join_stored(
        wrap_columns(docs, row=row, text=text),
        duplicates,
        ["row"],
        "left",
        spread_by=["row"],
    )
    affected_text = when(col("runs").isNotNull(), col("text"))
    cleaned = with_arrow_columns(
        joined, _remove_word_runs, _REST, affected_text, "runs"
    ).withColumns(
        {"text": coalesce("rest", "text"), "source_ids": coalesce("sources", array())}
    )
    return unwrap_columns(
        replace_text(cleaned, text_col), "removed_words", "repeats", "source_ids"
    )
