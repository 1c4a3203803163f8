"""Exact edit-similarity self-join that connects all texts meeting a similarity threshold.

Texts are bucketed by length into cells of bounded size, and each pair of cells with compatible
lengths is compared once. Texts are shuffled once and cells are stored compressed. Text pairs are
never emitted or shuffled, but the cost is quadratic in the number of texts of similar length.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.core import to_fraction
from redress.kernels.memory import release_unused_memory
from redress.llm.kernels.arrays import run_bounds, rebatch_by_key
from redress.llm.kernels.edit_bounds import cluster_by_edit_distance
from redress.llm.kernels.memory import releasing
from redress.sources.workspace import checkpoint

CELL_ITEMS = 65_536
CELL_CHARACTERS = 11 << 20
_PARTITION_CHARACTERS = 16 << 20
_BAND_RATIO = 1.06
_CELL_SCHEMA = "cell long, shortest long, longest long, members binary"


def build_similarity_edges(texts_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``item``-to-``root`` edges with the same connected components as all matching pairs.

    ``texts_df`` has one non-empty ``form`` per ``item`` and may contain duplicate rows. Two forms
    match if ``1 - edits / longer length`` is at least ``min_similarity``.
    """
    max_edit_ratio = 1 - to_fraction(min_similarity)

    def find_edges(cell_pair: tuple[pa.BinaryScalar, ...]) -> pa.RecordBatch:
        cell_items, cell_texts = zip(
            *(
                _deserialize_cell(payload.as_buffer())
                for payload in cell_pair
                if payload.is_valid
            )
        )
        release_unused_memory()
        items = np.concatenate(cell_items)
        roots = cluster_by_edit_distance(
            np.concatenate(cell_texts).tolist(), len(cell_items[0]), max_edit_ratio
        )
        edges = pa.record_batch({"item": items, "root": items[roots]})
        return edges.filter(roots != np.arange(len(items)))

    @releasing
    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(find_edges, zip(*batch.columns))

    cells_df = _build_cells(texts_df)
    # Allow one extra character for floating-point rounding in the product.
    lengths_compatible = F.least("a.longest", "b.longest") + 1 >= (
        F.greatest("a.shortest", "b.shortest") * min_similarity
    )
    left_cell = F.col("a.cell")
    right_cell = F.col("b.cell")
    right_df = cells_df.hint("shuffle_replicate_nl").alias("b")
    cell_pairs_df = cells_df.alias("a").join(
        right_df, (left_cell <= right_cell) & lengths_compatible
    )
    payloads_df = cell_pairs_df.select(
        "a.members", F.when(left_cell != right_cell, F.col("b.members")).alias("others")
    )
    return payloads_df.mapInArrow(compare_cells, "item long, root long")


def _build_cells(texts_df: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``shortest``/``longest`` lengths and serialized ``members``."""
    length = F.length("form")
    banded_df = texts_df.select(
        "item", "form", F.floor(F.log(_BAND_RATIO, length)).alias("band")
    )
    lengths_df = banded_df.select("item", "band", length.alias("length")).distinct()
    n_cells = F.ceil(
        F.greatest(F.count("*") / CELL_ITEMS, F.sum("length") / CELL_CHARACTERS)
    )
    bands_df = checkpoint(
        lengths_df.groupBy("band").agg(
            n_cells.alias("n_cells"), F.sum("length").alias("characters")
        )
    )
    total_chars = bands_df.agg(F.sum("characters")).first()[0] or 0

    # The self-join runs one task per pair of partitions, hence the square root.
    min_partitions = math.isqrt(
        8 * texts_df.sparkSession.sparkContext.defaultParallelism
    )
    return checkpoint(
        banded_df.join(F.broadcast(bands_df), "band")
        .select(
            "item", "form", F.xxhash64("band", F.pmod("item", "n_cells")).alias("cell")
        )
        .repartition(
            max(min_partitions, total_chars // _PARTITION_CHARACTERS + 1), "cell"
        )
        .sortWithinPartitions("cell", "item")
        .mapInArrow(releasing(_serialize_cells), _CELL_SCHEMA)
    )


def _serialize_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each cell's distinct items into one row. Input must be sorted by cell and item."""

    def deduplicate(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.take(run_bounds(rows["item"].to_numpy())[:-1])

    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in rebatch_by_key(map(deduplicate, batches), "cell"):
        for start, stop in pairwise(run_bounds(batch["cell"].to_numpy()).tolist()):
            members = deduplicate(batch[start:stop]).drop_columns("cell")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, members.schema, options=options) as writer:
                writer.write(members)
            lengths = pc.min_max(pc.utf8_length(members["form"])).as_py()
            yield pa.record_batch(
                {
                    "cell": [batch["cell"][start].as_py()],
                    "shortest": [lengths["min"]],
                    "longest": [lengths["max"]],
                    "members": [sink.getvalue().to_pybytes()],
                }
            )


def _deserialize_cell(payload: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a cell into its ``item`` and ``form`` arrays."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    members = pa.ipc.open_stream(payload, options=options).read_next_batch()
    return members["item"].to_numpy().copy(), members["form"].to_numpy(
        zero_copy_only=False
    )
