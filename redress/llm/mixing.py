"""Mix sources according to target weights, allowing documents to belong to multiple sources.

Word counts are aggregated by *pattern*, the set of sources a document belongs to. A min-cost flow
allocates each pattern's words to source quotas while minimising repetition. Each pattern then
contributes full passes over its documents, plus a seeded sample for the remainder.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from redress.functions.core import to_fraction, is_true
from redress.llm.quota_flow import capped_targets, min_cost_max_flow
from redress.llm.tables import store, text_or_empty, unnest_columns, nest_columns
from redress.operators.numbering import with_running_totals
from redress.operators.partitioning import (
    collect_bounded,
    skew_aware_join,
    repartition_if_small,
)
from redress.sources.workspace import checkpoint

Weights = Mapping[str | None, float]

# The flow problem is solved on the driver, using one word count per pattern.
MAX_PATTERNS = 1_000_000
BORDER_DOCUMENTS = 32

_WORD = r"[^\x20\x09-\x0D]+"
_PLAN = pa.struct(
    {
        "sources": pa.list_(pa.string()),
        "source_sizes": pa.list_(pa.int64()),
        "targets": pa.list_(pa.float64()),
        "n_rows": pa.int64(),
        "capacity": pa.int64(),
        "flow": pa.int64(),
        "flow_ends": pa.list_(pa.int64()),
    }
)


def cycling_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the repeating weights 1, 2, 3, 1, 2, 3, ... to the sources in order."""
    return {source: position % 3 + 1 for position, source in enumerate(sources)}


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping (missing sources have weight 0) or a function that builds one
    from the sources sorted by code point, nulls last. The target word count is ``share`` times that
    of the corpus, and each document appears at most ``max_repeats`` times.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights] = cycling_weights
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 42


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(_WORD)).cast("long")


def plan_mix(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row's ``key``, word count (``size``) and number of ``copies`` in the mix.

    ``source`` holds a name or an array of names. The output also includes the sorted ``sources``,
    their ``source_sizes`` and ``targets``, and the source each copy is ``credited`` to. A source with
    no overlap is within half a document of its target; overlapping sources fall short only if no
    flow can satisfy all targets. A null name is a valid source, while a null or empty array means
    no sources and zero copies. Null or blank text has size 0 and is never selected. Duplicate rows
    and rows with null keys are treated as regular documents. Other columns are ignored. Empty input
    produces empty output.
    """
    selected = _select_documents(docs, config, key, text, source)

    def assign_source(copy_index: Column) -> Column:
        midpoint = (
            F.col("running_size")
            - F.ceil(F.col("size") / 2)
            + copy_index * F.col("capacity")
        )
        preceding_ends = F.filter(
            "flow_ends", lambda end: end <= F.least(midpoint, F.col("flow") - 1)
        )
        return F.col("sources")[F.size(preceding_ends)]

    credited = F.transform(
        F.array_repeat(F.lit(0), "copies"),
        lambda _, copy_index: assign_source(copy_index),
    )
    return selected.select(
        F.col("key").alias(key),
        *("size", "copies", "sources", "source_sizes", "targets"),
        credited.alias("credited"),
    )


def mix(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row unchanged, repeated as many times as ``plan_mix`` specifies.

    Rows with the same key, text and sources are indistinguishable, so each gets their rounded mean
    copy count. Copy counts come from a row's sampling hash and one rule per pattern, which avoids
    shuffling the text.
    """
    rules = checkpoint(
        _to_sampling_rules(_select_documents(docs, config, key, text, source))
    )
    nonblank_docs = docs.filter(docs[text].rlike(_WORD))
    rows = nest_columns(
        nonblank_docs,
        sources=_normalize_sources(docs, source),
        lot=_sampling_hash(docs, config, key, text, source),
    )
    has_extra_copy = is_true(F.col("lot") < F.col("first_open")) | F.array_contains(
        "fill", F.col("lot")
    )
    # The first condition short-circuits the word count for most rows.
    has_extra_copy |= is_true(
        F.col("lot") < F.array_max(F.map_values("last_lots"))
    ) & is_true(
        F.col("lot") < F.try_element_at("last_lots", word_count(F.col("row")[text]))
    )
    copies = F.array_repeat(F.lit(0), F.col("passes") + has_extra_copy.cast("int"))
    return unnest_columns(
        skew_aware_join(rows, rules, ["sources"], "n_rows").select(
            "row", F.explode(copies)
        )
    )


def _to_sampling_rules(selected: DataFrame) -> DataFrame:
    """Aggregate per-document copy counts into one sampling rule per pattern.

    Each document gets ``passes`` copies, plus one if its sampling hash (``lot``) is below
    ``first_open``, listed in ``fill``, or below the ``last_lots`` threshold for its size.
    """
    is_threshold = F.col("lot") == F.try_element_at("top_up", F.col("size"))["lot"]
    passes = F.expr("flow div capacity").cast("int").alias("passes")
    by_hash = selected.filter(F.col("size") > 0).groupBy(
        "sources", "n_rows", passes, "lot"
    )
    hash_stats = by_hash.agg(
        F.round(F.avg("copies")).alias("copies"),
        F.bool_or(F.array_contains("open", F.col("serial"))).alias("is_open"),
        F.max(F.when(is_threshold, F.col("size"))).alias("last_of"),
    )
    has_threshold = F.col("last_of").isNotNull()
    is_in_fill = (F.col("is_open") | has_threshold) & (
        F.col("copies") > F.col("passes")
    )
    thresholds_by_size = F.collect_list(
        F.when(has_threshold, F.struct("last_of", "lot"))
    )
    boundary_hash = F.when(F.col("is_open"), F.col("lot"))
    return hash_stats.groupBy("sources", "n_rows", "passes").agg(
        F.min(boundary_hash).alias("first_open"),
        F.collect_list(F.when(is_in_fill, F.col("lot"))).alias("fill"),
        F.map_from_entries(thresholds_by_size).alias("last_lots"),
    )


def _normalize_sources(docs: DataFrame, source: str) -> Column:
    is_array = isinstance(docs.select(source).schema[0].dataType, ArrayType)
    names = (docs[source] if is_array else F.array(docs[source])).cast("array<string>")
    return F.array_sort(F.array_distinct(F.coalesce(names, F.array())))


def _sampling_hash(
    docs: DataFrame, config: MixConfig, key: str, text: str, source: str
) -> Column:
    return F.xxhash64(
        F.lit(config.seed), docs[key], docs[text], _normalize_sources(docs, source)
    )


def _select_documents(
    docs: DataFrame, config: MixConfig, key: str, text: str, source: str
) -> DataFrame:
    """Join each document to its pattern's plan and compute ``running_size`` and ``copies``."""
    projected = repartition_if_small(docs.select(key, text, source))
    doc_sizes = projected.select(
        projected[key].alias("key"),
        _sampling_hash(projected, config, key, text, source).alias("lot"),
        word_count(projected[text]).alias("size"),
        _normalize_sources(projected, source).alias("sources"),
        F.monotonically_increasing_id().alias("serial"),
    )
    doc_sizes = store(doc_sizes, "document-sizes")
    flagged = doc_sizes.withColumn("places", (F.col("size") > 0).cast("int"))
    with_totals = with_running_totals(
        flagged, ["sources"], ["lot", "serial"], ["size", "places"]
    )
    planned = skew_aware_join(
        checkpoint(with_totals),
        _plan_patterns(doc_sizes, config),
        ["sources"],
        "n_rows",
    )

    # Fill the final partial pass in sampling hash order. Documents near the cutoff are selected
    # greedily, largest first, to approach the target without splitting a document. Any shortfall is
    # then topped up from all unselected documents.
    remainder = F.zeroifnull(F.try_mod("flow", "capacity"))
    end_offset = F.col("running_size")
    remaining_budget = remainder - (end_offset - F.col("size"))
    n_before_cutoff = F.count_if((end_offset <= remainder) & (F.col("size") > 0)).alias(
        "n_whole"
    )
    by_pattern = planned.filter(remainder > 0).groupBy(
        "sources", F.col("n_rows").alias("n_members")
    )
    is_near_cutoff = (
        F.abs(F.col("running_places") - F.col("n_whole") - 0.5) < BORDER_DOCUMENTS / 2
    )
    boundaries = (
        skew_aware_join(
            planned,
            checkpoint(by_pattern.agg(n_before_cutoff)),
            ["sources"],
            "n_members",
        )
        .filter(is_near_cutoff & (F.col("size") > 0))
        .groupBy("sources", "n_members")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("size", end_offset, "serial")), False
            ).alias("border"),
            F.max(remaining_budget).alias("room"),
        )
        .select(
            "sources", "n_members", F.col("border.serial").alias("open"), _best_fill()
        )
        .select("sources", "n_members", "open", "best.*")
    )
    boundaries = _with_top_up(planned, checkpoint(boundaries), end_offset <= remainder)
    is_top_up = is_true(
        F.struct("lot", "serial") <= F.try_element_at("top_up", F.col("size"))
    )
    has_extra_copy = _is_selected("fill", end_offset <= remainder) | is_top_up
    copies = F.when(
        F.col("size") > 0, F.expr("flow div capacity") + has_extra_copy.cast("int")
    )
    with_boundaries = skew_aware_join(
        planned, boundaries, ["sources"], "n_members", "left"
    )
    return with_boundaries.withColumn("copies", F.zeroifnull(copies).cast("int"))


def _is_selected(selected_col: str, is_before_cutoff: Column) -> Column:
    is_boundary = F.array_contains("open", F.col("serial"))
    return F.when(
        is_boundary, F.array_contains(selected_col, F.col("serial"))
    ).otherwise(is_before_cutoff)


def _with_top_up(
    planned: DataFrame, boundaries: DataFrame, is_before_cutoff: Column
) -> DataFrame:
    """Fill each pattern's shortfall from unselected documents when that reduces the error.

    ``top_up`` maps each document size to an inclusive (``lot``, ``serial``) selection threshold.
    """
    candidates = (
        skew_aware_join(
            planned, boundaries.filter("miss > 0"), ["sources"], "n_members"
        )
        .filter(
            F.col("size").between(1, 2 * F.col("gap"))
            & ~_is_selected("fitting", is_before_cutoff)
        )
        .select("sources", "gap", "miss", "size", "lot", "serial", "places")
    )
    quotas = checkpoint(
        candidates.groupBy("sources", "gap", "miss", "size")
        .agg(F.count("*").alias("n"))
        .groupBy("sources", "gap", "miss")
        .agg(F.sort_array(F.collect_list(F.struct("size", "n")), False).alias("stock"))
        .select("sources", F.inline(_top_up_quotas()))
        .groupBy("sources", "size", "n")
        .agg(F.sum("quota").alias("quota"))
    )
    passthrough_cols = "sources", "n_members", "open"
    if quotas.isEmpty():
        null_map = F.lit(None).cast("map<long, struct<lot: long, serial: long>>")
        return boundaries.select(*passthrough_cols, "fill", null_map.alias("top_up"))

    with_quotas = skew_aware_join(candidates, quotas, ["sources", "size"], "n")
    threshold_entry = F.struct("size", F.struct("lot", "serial"))
    top_ups = (
        with_running_totals(
            with_quotas, ["sources", "size"], ["lot", "serial"], ["places"]
        )
        .filter("running_places = quota")
        .groupBy("sources")
        .agg(F.map_from_entries(F.collect_list(threshold_entry)).alias("top_up"))
    )
    fill = (
        F.when(F.col("top_up").isNull(), F.col("fill"))
        .otherwise(F.col("fitting"))
        .alias("fill")
    )
    return checkpoint(
        boundaries.join(top_ups, "sources", "left").select(
            *passthrough_cols, fill, "top_up"
        )
    )


def _top_up_quotas() -> Column:
    """Return per-size quotas from ``stock`` to fill ``gap``, or null unless the error is below ``miss``."""

    def make_state(
        remaining_budget: Column, allocations: Column, smallest_available: Column
    ) -> Column:
        return F.struct(
            remaining_budget.alias("room"),
            allocations.alias("drawn"),
            smallest_available.alias("left"),
        )

    def allocate(acc: Column, size_group: Column, quota: Column) -> Column:
        entry = F.struct(
            size_group["size"].alias("size"),
            size_group["n"].alias("n"),
            quota.alias("quota"),
        )
        return make_state(
            acc["room"] - F.zeroifnull(quota * size_group["size"]),
            F.when(quota > 0, F.array_append(acc["drawn"], entry)).otherwise(
                acc["drawn"]
            ),
            F.when(quota < size_group["n"], size_group).otherwise(acc["left"]),
        )

    def allocate_greedily(acc: Column, size_group: Column) -> Column:
        return allocate(
            acc,
            size_group,
            F.least(size_group["n"], F.floor(acc["room"] / size_group["size"])),
        )

    def finalize(acc: Column) -> Column:
        should_round_up = is_true(acc["left"]["size"] <= 2 * acc["room"])
        rounded = allocate(acc, acc["left"], should_round_up.cast("long"))
        return F.when(F.abs(rounded["room"]) < F.col("miss"), rounded["drawn"])

    empty_allocations = F.array().cast(
        "array<struct<size: long, n: long, quota: long>>"
    )
    initial_state = make_state(
        F.col("gap"), empty_allocations, F.lit(None).cast("struct<size: long, n: long>")
    )
    return F.aggregate("stock", initial_state, allocate_greedily, finalize)


def _best_fill() -> Column:
    """Greedily select ``border`` documents within the word budget in ``room``.

    ``fitting`` lists the selected documents and ``gap`` is the unused budget. ``fill`` adds one more
    document unless that increases the error, and ``miss`` is its absolute error in words.
    """

    def make_state(remaining_budget: Column, selected: Column) -> Column:
        return F.struct(remaining_budget.alias("room"), selected.alias("taken"))

    def add_if_fits(acc: Column, document: Column, budget_factor: int = 1) -> Column:
        remaining_budget = acc["room"]
        selected = acc["taken"]
        next_state = make_state(
            remaining_budget - document["size"],
            F.array_append(selected, document["serial"]),
        )
        return F.when(
            document["size"] <= budget_factor * remaining_budget, next_state
        ).otherwise(acc)

    def finalize(acc: Column) -> Column:
        unselected = F.filter(
            "border", lambda doc: ~F.array_contains(acc["taken"], doc["serial"])
        )
        rounded = add_if_fits(
            acc, F.try_element_at(unselected, F.lit(-1)), budget_factor=2
        )
        return F.struct(
            acc["taken"].alias("fitting"),
            acc["room"].alias("gap"),
            rounded["taken"].alias("fill"),
            F.abs(rounded["room"]).alias("miss"),
        )

    initial_state = make_state(F.col("room"), F.array().cast("array<long>"))
    return F.aggregate(
        "border", initial_state, lambda acc, doc: add_if_fits(acc, doc), finalize
    ).alias("best")


def _plan_patterns(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each pattern's word ``capacity``, allocated ``flow`` and per-source end offsets."""

    def source_sort_key(source: str | None) -> tuple[bool, str]:
        return source is None, source or ""

    totals = doc_sizes.groupBy("sources").agg(F.sum("size"), F.count("*"))
    patterns = collect_bounded(totals, MAX_PATTERNS, "combinations of sources")
    patterns.sort(
        key=lambda row: [source_sort_key(source) for source in row["sources"]]
    )
    capacities = {tuple(sources): n_words for sources, n_words, _ in patterns}
    source_sizes = Counter()
    for pattern, n_words in capacities.items():
        source_sizes.update(dict.fromkeys(pattern, n_words))

    weights = config.weights
    if callable(weights):
        weights = weights(sorted(source_sizes, key=source_sort_key))
    budget = round(to_fraction(config.share) * sum(capacities.values()))
    targets = capped_targets(source_sizes, weights, budget, config.max_repeats)
    quotas = {source: round(target) for source, target in targets.items()}
    allocations = min_cost_max_flow(capacities, quotas, config.max_repeats)

    plans = []
    for sources, n_words, n_rows in patterns:
        flows = [allocations[source].get(tuple(sources), 0) for source in sources]
        source_stats = [source_sizes[s] for s in sources], [
            float(targets[s]) for s in sources
        ]
        plans.append(
            (
                sources,
                *source_stats,
                n_rows,
                n_words,
                sum(flows),
                list(accumulate(flows)),
            )
        )
    # Unlike a list, an Arrow table is read without starting a second pool of Python workers.
    table = pa.Table.from_struct_array(pa.array(plans, _PLAN))
    return checkpoint(doc_sizes.sparkSession.createDataFrame(table))
