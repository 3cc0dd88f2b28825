"""Temperature-based mixing of sources within a token budget.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 keeps the
natural distribution and 0 makes it uniform. The exponent is found by bisection. Each source's
documents are then hashed into blocks, and every epoch visits the blocks in a new order until the
source's quota is reached. Cumulative sums are computed in two levels, within ranges of blocks and
then across ranges, so sources of any size are supported.

Everything runs in the JVM, and only token counts are shuffled to build the sampling plan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from radiocov.functions.sql import literal, named_exprs
from radiocov.llm.frames import (
    column,
    join_stored,
    row_key,
    string_column,
    unwrap_columns,
    wrap_columns,
)
from radiocov.sources.scratch import materialize, temporary_scratch

_HALVINGS_PER_JOB, _BISECTION_JOBS = 7, 4
_RANGE_BITS = 14


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    The source distribution is flattened until its entropy is ``target_entropy`` times that of a
    uniform distribution, or until the smallest source is repeated ``max_epochs`` times, whichever
    comes first. The mix has at most ``budget_tokens`` tokens, which defaults to the corpus size and
    is capped at ``max_epochs`` times that size. ``block_tokens`` sets the interleaving granularity.
    """

    target_entropy: float = 0.999
    max_epochs: float = 2.0
    budget_tokens: int | None = None
    block_tokens: int = 100_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if self.max_epochs <= 0 or self.block_tokens <= 0:
            raise ValueError("max_epochs and block_tokens must be positive")


def count_tokens(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, plus one end-of-document token."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint") + 1


def _bisect_exponent(
    sources: DataFrame, mixture: MixtureConfig, budget: float
) -> tuple[float, float]:
    """Return the exponent and its normaliser, the sum of the source sizes raised to that exponent.

    Entropy and repetition both decrease as the exponent grows. Each job evaluates every midpoint
    that the next few bisection steps could need, so the sources stay in Spark and few jobs are run.
    """
    steps = 1 << _HALVINGS_PER_JOB
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        exponent = f"{literal(low)} + step * {literal((high - low) / steps)}"
        trials = (
            sources.selectExpr(
                "source_tokens AS size", f"explode(sequence(0, {steps})) AS step"
            )
            .select(
                "size", *named_exprs(exponent=exponent, mass=f"pow(size, {exponent})")
            )
            .groupBy("exponent")
            .agg(
                *named_exprs(
                    total="sum(mass)",
                    entropy="ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass)",
                    wanted=f"{literal(float(mixture.target_entropy))} * ln(count(*))",
                    epochs=f"{literal(budget)} * max(mass / size) / sum(mass)",
                )
            )
        )
        trials = sorted(trials.collect())
        low_idx, high_idx = 0, steps
        while high_idx - low_idx > 1:
            mid_idx = (low_idx + high_idx) // 2
            trial = trials[mid_idx]
            if trial.entropy >= trial.wanted or trial.epochs > mixture.max_epochs:
                low_idx = mid_idx
            else:
                high_idx = mid_idx
        low = trials[low_idx].exponent
        high = trials[high_idx].exponent
    return high, trials[high_idx].total


def _compute_quotas(
    sources: DataFrame, total_tokens: int | None, mixture: MixtureConfig
) -> DataFrame:
    """Add each source's ``weight``, token ``quota`` and number of ``blocks``."""
    exponent, normaliser, budget = 1.0, 1.0, 0.0
    if total_tokens:
        requested_tokens = (
            total_tokens if mixture.budget_tokens is None else mixture.budget_tokens
        )
        budget = float(min(requested_tokens, mixture.max_epochs * total_tokens))
        exponent, normaliser = _bisect_exponent(sources, mixture, budget)
    weight = f"pow(source_tokens, {literal(exponent)}) / {literal(normaliser)}"
    # The epsilon stops floating-point error from flooring a whole-number quota down by one token.
    share = f"{weight} * {literal(budget * (1 + 1e-14))}"
    return sources.select(
        "*",
        *named_exprs(
            weight=weight,
            quota=f"floor(least({share}, {literal(float(mixture.max_epochs))} * source_tokens))",
            blocks=f"ceil(source_tokens / {mixture.block_tokens})",
        ),
    )


def _assign_blocks(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    joined = join_stored(rows, quotas, ["source"], "left", spread_by=["lot"])
    return joined.withColumn("block", pmod("lot", "blocks"))


def _with_cumulative_tokens(blocks: DataFrame, seed: int) -> DataFrame:
    """Permute each epoch's blocks and add ``spent``, the source's cumulative tokens before each block."""
    hashed = blocks.select(
        "*", *named_exprs(turn=f"xxhash64({seed}, source, epoch, block)")
    )
    hashed = hashed.select(
        "*", *named_exprs(stretch=f"shiftright(turn, {64 - _RANGE_BITS})")
    )
    range_keys = ["source", "epoch", "stretch"]
    range_offset = (
        "sum(sum(size)) OVER (PARTITION BY source ORDER BY epoch, stretch) - sum(size)"
    )
    local_offset = f"sum(size) OVER (PARTITION BY {', '.join(range_keys)} ORDER BY turn, block) - size"
    offsets = hashed.groupBy(range_keys).agg(*named_exprs(before=range_offset))
    return hashed.join(offsets, range_keys).select(
        *blocks.columns, *named_exprs(spent=f"before + {local_offset}")
    )


def _select_blocks_within_quota(token_counts: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's blocks that start within the quota, with the remaining quota as ``room``."""
    blocks = (
        token_counts.filter("quota > 0")
        .groupBy("source", "block", "source_tokens", "quota")
        .agg(*named_exprs(size="sum(n_tokens)"))
        .select(
            "*",
            *named_exprs(
                epoch="explode(sequence(0, int((quota - 1) DIV source_tokens)))"
            ),
        )
    )
    return (
        _with_cumulative_tokens(blocks, seed)
        .filter("spent < quota")
        .select(
            "source",
            "block",
            "epoch",
            "size",
            *named_exprs(room="quota - spent"),
            "spent",
            "quota",
        )
    )


def _find_last_block_cutoffs(
    token_counts: DataFrame, epoch_blocks: DataFrame
) -> DataFrame:
    """Find the ``last_draw`` cutoff for each source's last block, if it only partly fits the quota."""
    partial_blocks = epoch_blocks.filter("room < size").select(
        "source", "block", "epoch", "room"
    )
    return (
        join_stored(
            token_counts, partial_blocks, ["source", "block"], spread_by=["lot"]
        )
        .groupBy(
            "source",
            "block",
            "epoch",
            "room",
            *named_exprs(draw="xxhash64(lot, epoch)"),
        )
        .agg(*named_exprs(size="sum(n_tokens)"))
        .select(
            "*",
            *named_exprs(taken="sum(size) OVER (PARTITION BY source ORDER BY draw)"),
        )
        .filter("taken <= room")
        .groupBy("source", "block", "epoch")
        .agg(*named_exprs(last_draw="max(draw)"))
    )


def _with_sampling_columns(
    docs: DataFrame,
    seed: int,
    source_col: str,
    tokens_col: str | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    token_count = (
        column(tokens_col) if tokens_col else count_tokens(string_column(text_col))
    )
    return wrap_columns(
        docs,
        source=struct(string_column(source_col).alias("name")),
        lot=xxhash64(lit(seed), row_key(id_col, text_col)),
        n_tokens=greatest(token_count.cast("bigint"), lit(1)),
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    source_col: str = "source",
    tokens_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the mix, with one row each time a document is sampled and a zero-based ``epoch``.

    Rows also get ``n_tokens`` and their source's ``weight``. Sorting by ``progress``, source and
    ``draw`` gives a training order that interleaves the sources evenly. No source exceeds its quota
    or falls short by a whole document, and its documents' sample counts differ by at most one.

    Token counts come from ``tokens_col`` or :func:`count_tokens`; a null or empty document counts
    as one token. A null source is treated as a separate source. Duplicate rows are all counted, and
    are included or excluded together. Empty input returns no rows. The result is deterministic for
    the same rows and seed.
    """
    rows = _with_sampling_columns(
        docs, mixture.seed, source_col, tokens_col, id_col, text_col
    )
    with temporary_scratch(docs.sparkSession) as scratch:
        token_counts = scratch.keep(rows.drop("doc"))
        sources, metrics = scratch.keep_and_measure(
            token_counts.groupBy("source").agg(
                *named_exprs(source_tokens="sum(n_tokens)")
            ),
            total="sum(source_tokens)",
        )
        quotas = materialize(_compute_quotas(sources, metrics["total"], mixture))
        token_counts = _assign_blocks(token_counts, quotas)
        epoch_blocks = scratch.keep(
            _select_blocks_within_quota(token_counts, mixture.seed)
        )
        epoch_struct = "struct(epoch, spent / quota AS progress, room >= size AS is_whole, last_draw)"
        plan = materialize(
            epoch_blocks.join(
                _find_last_block_cutoffs(token_counts, epoch_blocks),
                ["source", "block", "epoch"],
                "left",
            )
            .groupBy("source", "block")
            .agg(*named_exprs(visits=f"collect_list({epoch_struct})"))
        )
    sampled = (
        join_stored(
            _assign_blocks(rows, quotas),
            plan,
            ["source", "block"],
            "left",
            spread_by=["lot"],
        )
        .selectExpr("doc", "lot", "n_tokens", "weight", "inline(visits)")
        .withColumn("draw", xxhash64("lot", "epoch"))
        .filter("is_whole OR draw <= last_draw")
    )
    return unwrap_columns(sampled, "n_tokens", "weight", "epoch", "progress", "draw")


def restore_mix_order(
    mixed_docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    source_col: str = "source",
    tokens_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Recompute ``epoch``, ``progress`` and ``draw`` for a mix that was stored as plain documents.

    Duplicates of a row are assigned consecutive epochs. The documents in the mix are hashed into
    blocks and ordered as in :func:`mix_sources`, with the same null handling. No rows are dropped,
    and empty input returns no rows.
    """
    rows = _with_sampling_columns(
        mixed_docs, mixture.seed, source_col, tokens_col, id_col, text_col
    )
    epoch_expr = "row_number() OVER (PARTITION BY source, lot ORDER BY lot) - 1"
    rows = rows.select("*", *named_exprs(epoch=epoch_expr)).withColumn(
        "draw", xxhash64("lot", "epoch")
    )
    with temporary_scratch(mixed_docs.sparkSession) as scratch:
        token_counts = scratch.keep(rows.drop("doc"))
        num_blocks = f"ceil(sum(IF(epoch = 0, n_tokens, 0)) / {mixture.block_tokens})"
        agg_exprs = named_exprs(quota="sum(n_tokens)", blocks=num_blocks)
        quotas = materialize(token_counts.groupBy("source").agg(*agg_exprs))
        block_keys = ["source", "block", "epoch"]
        epoch_blocks = _assign_blocks(token_counts, quotas).groupBy(
            *block_keys, "quota"
        )
        epoch_blocks = _with_cumulative_tokens(
            epoch_blocks.agg(*named_exprs(size="sum(n_tokens)")), mixture.seed
        )
        plan = materialize(
            epoch_blocks.select(*block_keys, *named_exprs(progress="spent / quota"))
        )
    ordered = join_stored(
        _assign_blocks(rows, quotas), plan, block_keys, "left", spread_by=["lot"]
    )
    return unwrap_columns(ordered, "epoch", "progress", "draw")
