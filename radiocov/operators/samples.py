"""Flatten the sections of parsed reports into one row per sample.

A sample is the first primary object for a key (connection, timestamp, cell) within a report. Its
first value row provides the serving fields, and every value row provides one neighbour entry. Later
objects with the same key in secondary sections overwrite the serving fields they contain.

Objects are first grouped into *runs*: all objects with the same key, in document order. A small
report fits in one row, so its runs are built by an array sort with no shuffle. The objects of a
large report are split across rows in the ``loose`` column and grouped by a shuffle on report and
key, which Spark can spill to disk and distribute across executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from radiocov.functions.sql import (
    let,
    literal,
    named_exprs,
    is_in,
    find_positions,
    record,
    run_length,
)
from radiocov.functions.text import NIL, parse_integer
from radiocov.partitioning import join_dimension
from radiocov.schemas import (
    NEIGHBOUR_COLUMNS,
    NEIGHBOUR_FIELDS,
    SERVING_COLUMNS,
    SERVING_FIELDS,
)
from radiocov.sources.archives import DOCUMENT_KEYS
from radiocov.sources.scratch import get_result_scratch

_CONTENT_COLUMNS = ("totals", "sections")
_IS_PRIMARY = "object -> object.layout.is_primary"


def _field_indices_sql(fields: Sequence[str]) -> str:
    """Return SQL for each field's zero-based index in the current section, or -1 if absent."""
    index_exprs = (
        f"int(array_position(section.names, {literal(name)})) - 1" for name in fields
    )
    return f"array({', '.join(index_exprs)})"


def _group_runs_within_rows(parsed: DataFrame, layout_expr: str) -> DataFrame:
    """Return one row per ``run`` that contains a primary object, numbered by ``sample_no``.

    Objects without values are dropped. The rest carry their section's ``layout``. Nothing is
    deduplicated here, so ``stands_for`` is always 1.
    """
    object_struct = record(
        key="object.key",
        object_no="object.object_no",
        layout="layout",
        rows="object.rows",
        stands_for="1L",
    )
    objects_by_section = f"""zip_with(sections, transform(sections, section -> {layout_expr}),
        (section, layout) -> transform(section.objects, object -> {object_struct}))"""
    run_expr = f"slice(objects, start + 1, {run_length('objects', 'starts', 'run_no')})"
    runs_expr = let(
        f"filter(transform(starts, (start, run_no) -> {run_expr}), run -> exists(run, {_IS_PRIMARY}))",
        objects=f"sort_array(filter(flatten({objects_by_section}), object -> size(object.rows) > 0))",
        starts=find_positions("objects", "i = 0 OR item.key != objects[i - 1].key"),
    )
    return parsed.selectExpr(
        "*", f"posexplode_outer({runs_expr}) AS (sample_no, run)"
    ).drop(*_CONTENT_COLUMNS)


def _group_runs_by_shuffle(chunks: DataFrame, layout_expr: str) -> DataFrame:
    """Group ``loose`` objects into runs, keeping only the reports accepted by their final chunk.

    Objects are deduplicated by key within each section, keeping the first in a primary section and
    the last otherwise. ``stands_for`` holds the original count, so a run stays short however many
    duplicates its key has.
    """
    report_keys = (
        name for name in ("report_id", *DOCUMENT_KEYS) if name in chunks.columns
    )
    chunks = chunks.select("*", struct(*report_keys).alias("report"))
    precedence = "IF(layout.is_primary, -object_no, object_no)"
    runs = (
        chunks.selectExpr("report", "loose AS section")
        .selectExpr(
            "report", "section.objects", f"explode(array({layout_expr})) AS layout"
        )
        .selectExpr("report", "layout", "inline(objects)")
        .filter("size(rows) > 0")
        .repartition("report", "key")
        .groupBy("report", "key", "layout.section_no")
        .agg(
            *named_exprs(
                one=f"max_by(struct(object_no, layout, rows), {precedence})",
                count="count(*)",
            )
        )
        .groupBy("report", "key")
        .agg(
            *named_exprs(
                run="sort_array(collect_list(struct(key, one.*, count AS stands_for)))"
            )
        )
        .filter(f"exists(run, {_IS_PRIMARY})")
    )
    final_chunks = chunks.filter("piece_no = 0").drop("piece_no")
    accepted_runs = join_dimension(
        runs, final_chunks, ["report"], spread_by=["key"]
    ).drop("report", "key")
    return accepted_runs.select("*", *named_exprs(piece_no="1", sample_no="0"))


def _decode_samples(
    parsed: DataFrame,
    decode: Callable[[DataFrame, list[str]], DataFrame],
    **places: str,
) -> DataFrame:
    """Group objects into runs and apply ``decode`` to them.

    ``decode`` receives a DataFrame with each ``sample``, its ``primaries`` and its ``later``
    updates, plus the list of columns to pass through. Each object's layout holds ``is_primary`` and
    the field index expressions in ``places``. Unless the caller has dropped the ``loose`` column,
    the result is materialized together with the loose objects. This avoids parsing the reports
    twice, since large ones can only be identified by parsing.
    """
    layout_expr = record(
        section_no="section.section_no", is_primary="section.is_primary", **places
    )
    passthrough_columns = [
        name for name in parsed.columns if name not in _CONTENT_COLUMNS
    ]
    is_update = "NOT object.layout.is_primary AND object.object_no > sample.object_no"

    def decode_runs(runs: DataFrame) -> DataFrame:
        return decode(
            runs.selectExpr("*", f"filter(run, {_IS_PRIMARY}) AS primaries")
            .selectExpr("*", "primaries[0] AS sample")
            .selectExpr("*", f"filter(run, object -> {is_update}) AS later"),
            passthrough_columns,
        )

    result = decode_runs(_group_runs_within_rows(parsed, layout_expr))
    if "loose" not in passthrough_columns:
        return result
    scratch = get_result_scratch(parsed.sparkSession)
    materialized_df, metrics = scratch.keep_and_measure(result, loose="count(loose)")
    result = materialized_df.filter("piece_no = 0")
    if metrics["loose"]:
        chunks = materialized_df.filter("loose IS NOT NULL").select(passthrough_columns)
        result = result.union(
            scratch.keep(decode_runs(_group_runs_by_shuffle(chunks, layout_expr)))
        )
    return result.drop("loose")


def _object_count_sql(objects: str) -> str:
    return f"aggregate({objects}, 0L, (total, object) -> total + object.stands_for)"


def _serving_overrides_sql() -> str:
    """Return SQL for each serving field's raw value in the last update that sets it, else null."""
    update_values = let(
        "transform(update.layout.serving, at -> get(values, at))",
        values="split(element_at(update.rows, -1), ' ')",
    )
    return f"""aggregate(later, CAST(array() AS array<string>),
        (known, update) -> zip_with({update_values}, known, (new, old) -> coalesce(new, old)))"""


def _neighbour_entries_sql(fields: Sequence[str]) -> str:
    entry_struct = record(
        **{
            name.lower(): parse_integer(f"get(values, neighbour_at[{index}])")
            for index, name in enumerate(fields)
        }
    )
    return f"transform(value_rows, values -> {entry_struct})"


def explode_samples(
    parsed: DataFrame,
    neighbour_fields: Sequence[str] = NEIGHBOUR_FIELDS,
    **extra_columns: str,
) -> DataFrame:
    """Explode ``sections`` into one materialized row per sample, adding any ``extra_columns``.

    Every report has one row with ``piece_no`` 0 and ``sample_no`` 0 (null if that row has no
    sample), so a single pass accounts for all reports. ``object_no`` is the sample's position among
    all objects in its report, ``repeats`` counts the duplicate primary objects that were dropped,
    and ``updates`` counts the secondary objects applied to it. Only the neighbour fields listed in
    ``neighbour_fields`` are decoded.
    """
    serving_exprs = {
        name.lower(): f"coalesce(get(overrides, {index}), get(value_rows[0], serving_at[{index}]))"
        for index, name in enumerate(SERVING_FIELDS)
    }

    def decode(samples: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        return (
            samples.select(
                *passthrough_columns,
                "sample_no",
                *named_exprs(
                    object_no="sample.object_no",
                    eci=parse_integer("sample.key.cell", "bigint"),
                    ue_id=parse_integer("sample.key.ue", "bigint"),
                    ts="try_cast(sample.key.stamp AS timestamp_ntz)",
                    repeats=f"{_object_count_sql('primaries')} - 1",
                    updates=_object_count_sql("later"),
                    value_rows="transform(sample.rows, row -> split(row, ' '))",
                    serving_at="sample.layout.serving",
                    neighbour_at="sample.layout.neighbour",
                    overrides=_serving_overrides_sql(),
                ),
            )
            .select(
                "*",
                *named_exprs(
                    **serving_exprs, neighbours=_neighbour_entries_sql(neighbour_fields)
                ),
            )
            .withColumns({name: expr(parse_integer(name)) for name in serving_exprs})
            .drop("value_rows", "serving_at", "neighbour_at", "overrides")
            .select("*", *named_exprs(**extra_columns))
        )

    field_indices = {
        "serving": _field_indices_sql(SERVING_FIELDS),
        "neighbour": _field_indices_sql(neighbour_fields),
    }
    return _decode_samples(parsed, decode, **field_indices)


def assemble_samples(parsed: DataFrame) -> DataFrame:
    """Return the samples from all valid reports."""
    samples = explode_samples(parsed).filter("sample_no IS NOT NULL")
    return samples.drop("status", "piece_no", "sample_no")


def extract_extra_serving_fields(parsed: DataFrame) -> DataFrame:
    """Return one row per sample and non-standard field, regardless of vendor naming.

    These fields are updated in the same way as the standard serving fields. ``raw_value`` is the
    final string value (null if missing), ``code`` is that value parsed as an integer, and
    ``section_no`` is the section it came from.
    """
    is_standard = is_in("lower(name)", (*SERVING_COLUMNS, *NEIGHBOUR_COLUMNS))
    extra_fields = f"""transform(filter(array_distinct(section.names), name -> NOT {is_standard}),
        name -> struct(name, int(array_position(section.names, name)) - 1 AS at))"""

    def field_values_sql(object_expr: str, row_position: int) -> str:
        field_struct = record(
            field_name="extra.name",
            raw_value=f"nullif(get(values, extra.at), '{NIL}')",
            section_no=f"{object_expr}.layout.section_no",
        )
        values = f"split(element_at({object_expr}.rows, {row_position}), ' ')"
        return let(
            f"transform({object_expr}.layout.extras, extra -> {field_struct})",
            values=values,
        )

    update_values = (
        f"transform(reverse(later), update -> {field_values_sql('update', -1)})"
    )
    latest_values = let(
        "filter(newest_first, (setting, i) -> array_position(names, setting.field_name) = i + 1)",
        newest_first=f"concat(flatten({update_values}), {field_values_sql('sample', 1)})",
        names="newest_first.field_name",
    )

    def decode(samples: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        return samples.selectExpr(
            *passthrough_columns, "sample.object_no", f"inline_outer({latest_values})"
        )

    return (
        _decode_samples(parsed, decode, extras=extra_fields)
        .filter("field_name IS NOT NULL")
        .drop("status", "piece_no")
        .select("*", *named_exprs(code=parse_integer("raw_value", "bigint")))
    )
