"""Frequent phrases by SON partitioning (Savasere, Omiecinski and Navathe, 1995), and their scores.

If the occurrences of a phrase are dealt out to ``k`` shards, a frequent phrase has at least a
``k``-th of the support in one of them. So each shard is mined completely at that lowered support,
the locally frequent phrases are united, and a second pass counts all of them exactly.

Support is an absolute number here. With a shard for every task of a large corpus it would fall to
1, and every phrase would be a candidate. So a shard is a part of the text *and* a range of first
two words: the ranges grow in number with the corpus, while each phrase stays within a few parts. A
range that holds a very common pair is cut into as many parts as it needs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, url_encode

from radiocov.functions.sql import named_exprs, record
from radiocov.llm.arrays import run_offsets
from radiocov.llm.frames import join_stored, iter_slices, string_column
from radiocov.llm.phrase_windows import Segments, Shard
from radiocov.partitioning import get_default_parallelism, get_shuffle_partitions
from radiocov.sources.scratch import materialize, temporary_scratch

UNKNOWN_GROUP = "und"

_SLICE_BYTES = 4 << 20
_SHARD_BYTES, _SAMPLE_BYTES = 32 << 20, 1 << 17
_MIN_PARTS, _MAX_RANGES = 4, 1 << 22
# Beyond this, sending the candidates of all parts to each costs more than a support of 1 does.
_MAX_RECOUNTED_PARTS = 16

_SHARD = ("lead_range", "part")
_BLOCK = "lead_range bigint, part bigint, parts bigint, windows bigint, block binary"
_COUNTS = pa.schema(
    {"lead_range": "int64", "parts": "int64", "phrase": "binary", "count": "int64"}
)
_COUNTS_DDL = "lead_range bigint, parts bigint, phrase binary, count bigint"


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Phrases have 2 to ``max_words`` words, and occur at least ``min_count`` times.

    A phrase is only a fragment if a longer one has ``fragment_percent`` of its occurrences or more.
    """

    max_words: int = 5
    min_count: int = 100
    fragment_percent: int = 100

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a phrase needs two words and one occurrence")

    def local_support(self, parts: int) -> int:
        return math.ceil(self.min_count / parts) if parts <= _MAX_RECOUNTED_PARTS else 1


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segments]:
    for batch in batches:
        for part in iter_slices(batch["text"], _SLICE_BYTES):
            yield Segments(batch["text"][part], batch["tag"][part])


def _collect_word_stats(texts: DataFrame, search: PhraseSearchConfig) -> DataFrame:
    """The exact ``count`` of every word, and a sample of each ``lead`` to size shards by."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["phrase", "lead", "count"]
        for pieces in _iter_segments(batches):
            (words, counts), windows = pieces.word_counts(), pieces.windows(
                search.max_words
            )
            no_leads = pa.nulls(len(words), pa.int64())
            yield pa.record_batch([words.cast(pa.binary()), no_leads, counts], names)
            draws = np.diff(windows.size.cumsum() // _SAMPLE_BYTES, prepend=0)
            leads = (windows.lead[draws > 0] >> 1).view(np.int64)
            no_words = pa.nulls(len(leads), pa.binary())
            yield pa.record_batch(
                [no_words, leads, draws[draws > 0] * _SAMPLE_BYTES], names
            )

    counted = texts.mapInArrow(take, "phrase binary, lead bigint, count bigint")
    return counted.groupBy("phrase", "lead").agg(*named_exprs(count="sum(count)"))


def _plan_range_splits(sample: DataFrame, window_bytes: int) -> np.ndarray:
    """How many parts each range of leads is cut into. An ordinary shard is half full."""
    shards = max(2 * window_bytes / _SHARD_BYTES, get_default_parallelism(sample))
    parts = np.full(
        min(math.ceil(shards / _MIN_PARTS), _MAX_RANGES), _MIN_PARTS, np.uint32
    )
    crowded = (
        sample.groupBy(*named_exprs(lead_range=f"lead % {len(parts)}"))
        .agg(*named_exprs(parts=f"ceil(sum(count) / {_SHARD_BYTES})"))
        .filter(f"parts > {_MIN_PARTS}")
        .toArrow()
    )
    parts[crowded["lead_range"].to_numpy()] = crowded["parts"].to_numpy()
    return parts


def _sharded(
    texts: DataFrame, search: PhraseSearchConfig, parts: np.ndarray
) -> DataFrame:
    """All windows, in a compressed ``block`` for each slice of the texts and each shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for pieces in _iter_segments(batches):
            windows = pieces.windows(search.max_words)
            lead_ranges = (windows.lead >> 1) % len(parts)
            shards = (lead_ranges << 32 | windows.lot % parts[lead_ranges]).view(
                np.int64
            )
            order = shards.argsort()
            first, runs = windows.first[order], run_offsets(shards[order])
            data, bounds = pieces.spell(first, windows.words[order])
            weights = pieces.weight[first]
            blocks = [
                compress(
                    weights[low:high].tobytes()
                    + data[bounds[low] : bounds[high]].tobytes()
                )
                for low, high in pairwise(runs)
            ]
            lead_range, part = np.divmod(shards[order[runs[:-1]]], 1 << 32)
            columns = [
                lead_range,
                part,
                parts[lead_range].astype(np.int64),
                np.diff(runs),
            ]
            yield pa.record_batch(
                [*columns, pa.array(blocks, pa.binary())],
                [*_SHARD, "parts", "windows", "block"],
            )

    tasks = max(int(parts.sum()) // 2, get_shuffle_partitions(texts))
    return texts.mapInArrow(deal, _BLOCK).repartition(tasks, *_SHARD)


def _count_shard_phrases(
    blocks: pa.Table, support: int, among: pa.Array | None = None
) -> pa.Table:
    """The phrases that reach a support in one shard."""
    decompress = zstandard.ZstdDecompressor().decompress
    weights = []
    lines = []
    for count, block in zip(
        blocks["windows"].to_pylist(), blocks["block"], strict=True
    ):
        content = decompress(block.as_buffer())
        weights.append(np.frombuffer(content, np.uint32, count))
        lines.append(np.frombuffer(content, np.uint8, offset=weights[-1].nbytes))
    found = Shard(np.concatenate(lines), np.concatenate(weights)).phrases(
        support, among
    )
    phrases, counts = map(pa.chunked_array, zip(*found, strict=True))
    shard = [
        pa.repeat(blocks[name][0], len(counts)) for name in ("lead_range", "parts")
    ]
    return pa.table([*shard, phrases, counts], schema=_COUNTS)


def _mine_frequent_phrases(shards: DataFrame, search: PhraseSearchConfig) -> DataFrame:
    """Both passes, which read the same shuffle: each frequent ``phrase`` with its ``count``."""

    def support_in(blocks: pa.Table) -> int:
        return search.local_support(blocks["parts"][0].as_py())

    def mine(blocks: pa.Table) -> pa.Table:
        # At a support of 1 all phrases are candidates, and no shard needs to be told so.
        support = support_in(blocks)
        return (
            _count_shard_phrases(blocks, support)
            if support > 1
            else _COUNTS.empty_table()
        )

    def recount(blocks: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(blocks):
            return _COUNTS.empty_table()
        among = candidates["phrase"].cast(pa.large_binary()).combine_chunks()
        return _count_shard_phrases(
            blocks, 1, among if support_in(blocks) > 1 else None
        )

    mined = shards.groupBy(*_SHARD).applyInArrow(mine, _COUNTS_DDL)
    candidates = mined.drop("count").distinct()
    handed_out = candidates.select(
        "lead_range", *named_exprs(part="explode(sequence(0L, parts - 1))"), "phrase"
    )
    return (
        shards.groupBy(*_SHARD)
        .cogroup(handed_out.groupBy(*_SHARD))
        .applyInArrow(recount, _COUNTS_DDL)
        .groupBy("phrase")
        .agg(*named_exprs(count="sum(count)"))
        .filter(f"count >= {search.min_count}")
    )


def _split_group_tag(counts: DataFrame) -> DataFrame:
    tag = "substring_index(string(phrase), ' ', 1)"
    return counts.select(
        *named_exprs(
            group=f"url_decode({tag})",
            phrase=f"string(substr(phrase, length({tag}) + 2))",
        ),
        "count",
    )


def find_frequent_phrases(
    docs: DataFrame,
    search: PhraseSearchConfig = PhraseSearchConfig(),
    *,
    group_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The exact ``count`` of every frequent ``phrase`` and single word in each ``group``.

    The empty phrase counts all words of its group. Whole texts are read with A to Z in lower case,
    cut into pieces at ``.,;:!?`` and line breaks, and those into words at spaces and tabs.
    Overlapping occurrences and repeated rows all count. Null and empty texts have no words, a null
    group is ``und``, and an empty table gives no rows.
    """
    tag = url_encode(coalesce(string_column(group_col), lit(UNKNOWN_GROUP)))
    texts = docs.select(tag.alias("tag"), string_column(text_col).alias("text"))
    with temporary_scratch(docs.sparkSession) as scratch:
        census, seen = scratch.keep_and_measure(
            _collect_word_stats(texts, search),
            window_bytes="coalesce(sum(IF(lead IS NULL, 0, count)), 0)",
        )
        parts = _plan_range_splits(census.filter("lead IS NOT NULL"), **seen)
        words = _split_group_tag(census.filter("lead IS NULL"))
        return materialize(
            _split_group_tag(
                _mine_frequent_phrases(_sharded(texts, search, parts), search)
            )
            .union(words.filter(f"count >= {search.min_count}"))
            .union(
                words.groupBy("group").agg(
                    *named_exprs(phrase="''", count="sum(count)")
                )
            )
        )


def _drop_fragments(counts: DataFrame, search: PhraseSearchConfig) -> DataFrame:
    """The phrases that are no fragments.

    Between a phrase and any longer one lies an extension by one word that is at least as frequent,
    so only those need looking at.
    """
    phrases = counts.select("*", *named_exprs(words="size(split(phrase, ' '))")).filter(
        "words > 1"
    )
    shortened = "substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)"
    extended = (
        phrases.filter("words > 2")
        .select("group", "count", *named_exprs(phrase=f"explode(array({shortened}))"))
        .groupBy("group", "phrase")
        .agg(*named_exprs(longer="max(count)"))
    )
    return phrases.join(extended, ["group", "phrase"], "left").filter(
        f"longer IS NULL OR 100BD * longer < {search.fragment_percent}BD * count"
    )


def score_collocations(
    counts: DataFrame, search: PhraseSearchConfig = PhraseSearchConfig()
) -> DataFrame:
    """Score the phrases of :func:`frequent_phrases` that are no fragments, at their weakest cut.

    ``score`` is how much more often a phrase occurs than its two parts would meet by chance, in
    thousandths and rounded down: ``1000 * count * total / (left_count * right_count)``, in exact
    arithmetic. Among cuts of equal score the first counts.
    """

    def with_count(rows: DataFrame, name: str, of: str) -> DataFrame:
        known = counts.selectExpr("group", "phrase AS wanted", f"count AS {name}")
        asking = rows.select("*", *named_exprs(wanted=of))
        return join_stored(
            asking, known, ["group", "wanted"], spread_by=["phrase"]
        ).drop("wanted")

    cuts = _drop_fragments(counts, search).select(
        "*", *named_exprs(cut="explode(sequence(1, words - 1))")
    )
    cuts = with_count(cuts, "left_count", "substring_index(phrase, ' ', cut)")
    cuts = with_count(cuts, "right_count", "substring_index(phrase, ' ', cut - words)")
    cuts = with_count(cuts, "total", "''")
    score = "(1000BD * count * total) DIV (1BD * left_count * right_count)"
    weakest = record(
        score=score, cut="cut", left_count="left_count", right_count="right_count"
    )
    return (
        cuts.groupBy("group", "phrase", "count", "total")
        .agg(*named_exprs(weakest=f"min({weakest})"))
        .selectExpr("* EXCEPT (weakest)", "weakest.*")
    )


def top_collocations(
    docs: DataFrame,
    search: PhraseSearchConfig = PhraseSearchConfig(),
    *,
    top: int = 2000,
    group_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` scored phrases of each group, with their ``rank`` from 1.

    Ties go to the more frequent phrase, and then by bytes. Texts are read as in
    :func:`frequent_phrases`, and a group without a frequent phrase gives no row.
    """

    def best(rows: DataFrame, within: str) -> DataFrame:
        order = f"PARTITION BY {within} ORDER BY score DESC, count DESC, phrase"
        rank = expr(f"bigint(row_number() OVER ({order}))")
        return rows.withColumn("rank", rank).filter(f"rank <= {top}")

    counts = find_frequent_phrases(docs, search, group_col=group_col, text_col=text_col)
    heats = f"group, pmod(hash(phrase), {get_shuffle_partitions(docs)})"
    return best(best(score_collocations(counts, search), heats), "group")
