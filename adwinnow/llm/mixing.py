"""Mix data sources using sampling weights that vary over the course of training.

Training progress is a position from 0 to 1. A source's schedule lists its weights at evenly spaced
positions, with linear interpolation in between; a single value is a constant weight. The area under
the schedule determines the source's share of the budget, and the area up to a position gives its
cumulative demand in words. Each source's documents are read in a seeded order that repeats every
epoch. A document is assigned the position at which cumulative demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from adwinnow.llm.texts import row_hash, text_or_empty, extract_words
from adwinnow.operators.ordering import with_running_sums
from adwinnow.sources.workspace import materialize

Source = str | None
Schedule = Sequence[float]

MAX_SOURCES = 100_000

_PHASE_TYPE = pa.struct(
    dict.fromkeys(["start", "before", "rate", "slope"], pa.float64())
)
_DEMAND_TYPE = pa.struct(
    {
        "demanded": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "phases": pa.list_(_PHASE_TYPE),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings.

    ``budget`` is the target size of the mix as a multiple of the corpus word count.
    ``max_epochs`` limits how many times each source is read.
    """

    schedules: Mapping[Source, Schedule]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if any(
            not schedule or min(schedule) < 0 for schedule in self.schedules.values()
        ):
            raise ValueError(
                "a schedule needs at least one weight, and none below zero"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's word count (``size``) and the ``positions`` at which it is sampled.

    ``steps`` holds the corresponding 1-based indices in the training order. The result also has
    ``doc_id``, ``source``, and the source's ``source_size`` and ``target``. Documents are never
    split, so a source misses its target by at most half a document. Null is a separate source.
    Sources without a schedule and texts without words are never sampled. Duplicate rows count as
    separate documents, and ties in position are broken by source.
    """
    ordered_df = with_running_sums(
        _explode_positions(docs, config), [], _training_order(), {"step": lit(1)}
    )
    step = when(isnotnull("position"), col("step"))
    return (
        ordered_df.groupBy("doc_id", "source", "size", "source_size", "target", "turn")
        .agg(
            sort_array(collect_list("position")).alias("positions"),
            sort_array(collect_list(step)).alias("steps"),
        )
        .drop("turn")
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, position: str | None = None
) -> DataFrame:
    """Return the documents globally sorted in training order, one row per ``plan_mix`` step.

    ``position`` optionally names an output column for the training position. If it is omitted, the
    columns are unchanged.
    """
    samples_df = _explode_positions(docs, config).filter("position IS NOT NULL")
    keyed_df = docs.select(_row_key(), struct("*").alias("row")).dropDuplicates(["key"])
    ordered_df = keyed_df.join(samples_df.hint("shuffle_hash"), "key").orderBy(
        *_training_order()
    )
    if position:
        ordered_df = ordered_df.withColumn(
            "row", col("row").withField(position, col("position"))
        )
    return ordered_df.select("row.*")


def assign_schedules(
    docs: DataFrame, schedules: Sequence[Schedule]
) -> dict[Source, Schedule]:
    """Assign schedules round-robin to the sources, sorted by code point with null last."""
    sources = [source for source, _ in _collect_source_totals(docs, count("*"))]
    sources.sort(key=lambda source: (source is None, source))
    return dict(zip(sources, cycle(schedules)))


def allocate_source_budgets(
    source_sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, float]:
    """Split the budget by schedule area, redistributing any source's shortfall to the others."""
    areas = {
        source: _schedule_area(config.schedules.get(source, [0]))
        for source in source_sizes
    }
    remaining_words = config.budget * sum(source_sizes.values())
    remaining_area = sum(sorted(areas.values()))
    active_sources = [source for source in source_sizes if areas[source]]
    active_sources.sort(
        key=lambda source: (source_sizes[source] / areas[source], repr(source))
    )
    targets = dict.fromkeys(source_sizes, 0.0)
    for source in active_sources:
        share = remaining_words * areas[source] / remaining_area
        targets[source] = float(min(share, config.max_epochs * source_sizes[source]))
        remaining_words -= targets[source]
        remaining_area -= areas[source]
    return targets


def _explode_positions(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and ``position``, with a null position if it is never sampled.

    ``turn`` is the document's rank in the seeded order of its source.
    """
    word_count = size(extract_words(text_or_empty())).cast("long").alias("size")
    sizes_df = materialize(docs.select(_row_key(), "doc_id", "source", word_count))
    sort_keys = [xxhash64("key", lit(config.seed)), "key"]
    sum_exprs = {"turn": lit(1), "through": col("size")}
    ranked_df = with_running_sums(sizes_df, ["source"], sort_keys, sum_exprs)

    source_sizes = dict(_collect_source_totals(sizes_df, F.sum("size")))
    demand_rows = [
        (
            source,
            source_sizes[source],
            target,
            _build_phases(config.schedules.get(source, [0]), target),
        )
        for source, target in allocate_source_budgets(source_sizes, config).items()
    ]
    demand_table = pa.Table.from_struct_array(pa.array(demand_rows, _DEMAND_TYPE))
    demand_df = broadcast(docs.sparkSession.createDataFrame(demand_table))
    midpoints = transform(
        sequence(lit(0), lit(config.max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("through") - col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    return ranked_df.join(demand_df, expr("source <=> demanded")).select(
        *("key", "doc_id", "source", "turn", "size", "source_size", "target"),
        explode_outer(transform(sampled_midpoints, _solve_position)).alias("position"),
    )


def _training_order() -> list[Column]:
    return [asc_nulls_last(name) for name in ("position", "source", "turn")]


def _linear_segments(schedule: Schedule) -> list[tuple[float, float]]:
    return list(pairwise(schedule)) or [(schedule[0], schedule[0])]


def _schedule_area(schedule: Schedule) -> float:
    return fmean(
        (start_weight + end_weight) / 2
        for start_weight, end_weight in _linear_segments(schedule)
    )


def _build_phases(schedule: Schedule, target: float) -> list[tuple[float, ...]]:
    """Return each segment's start position and the cumulative demand, rate and slope there."""
    if not target:
        return []
    segments = _linear_segments(schedule)
    scale = target / _schedule_area(schedule)
    phases, cumulative_words = [], 0.0
    for index, (start_weight, end_weight) in enumerate(segments):
        slope = scale * (end_weight - start_weight) * len(segments)
        phases.append(
            (index / len(segments), cumulative_words, scale * start_weight, slope)
        )
        cumulative_words += scale * (start_weight + end_weight) / 2 / len(segments)
    return phases


def _solve_position(words: Column) -> Column:
    """Solve ``before + rate * t + slope * t^2 / 2 = words`` in a form that handles zero slope."""
    phase = element_at(F.filter("phases", lambda phase: phase["before"] < words), -1)
    remaining_words = words - phase["before"]
    rate = phase["rate"]
    final_rate = sqrt(
        greatest(rate * rate + 2 * phase["slope"] * remaining_words, lit(0.0))
    )
    return phase["start"] + 2 * remaining_words / (rate + final_rate)


def _row_key() -> Column:
    """Build a string join key.

    Joining on a stored struct would require a cast and shuffle the documents again.
    """
    return concat_ws(":", "doc_id", xxhash64(row_hash(), "source")).alias("key")


def _collect_source_totals(df: DataFrame, agg_expr: Column) -> list[tuple[Source, int]]:
    totals = df.groupBy("source").agg(agg_expr).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"over {MAX_SOURCES} sources; group them before giving them schedules"
        )
    return totals
