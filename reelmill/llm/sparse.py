"""Block multiplication for sparse binary matrices whose rows are lists of column ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.batches import find_runs, expand_ranges

_PANEL_COLUMNS = 512
# A dense multiplication handles about this many cells in the time that one sparse update takes.
_DENSE_ADVANTAGE = 256


class _CscBlock:
    """A matrix block in compressed sparse column (CSC) format."""

    def __init__(self, block: pa.ListArray):
        column_ids = block.flatten().to_numpy()
        order = np.argsort(column_ids)
        self.height = len(block)
        self.rows = pc.list_parent_indices(block).to_numpy()[order]
        self.starts, self.counts = find_runs(column_ids[order])
        self.ids = column_ids[order[self.starts]]

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[expand_ranges(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return panel


def _iter_panels(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(left), _PANEL_COLUMNS):
        yield left[start : start + _PANEL_COLUMNS], right[
            start : start + _PANEL_COLUMNS
        ]


def overlap_counts(left_rows: pa.ListArray, right_rows: pa.ListArray) -> np.ndarray:
    """Count the ids shared by each pair of left and right rows. Ids must be unique within a row.

    Counts accumulate over panels of columns, using dense matrix multiplication for frequent
    columns and sparse per-cell updates for the rest.
    """
    left = _CscBlock(left_rows)
    right = _CscBlock(right_rows)
    overlaps = np.zeros((left.height, right.height), np.int64)
    _, left_indices, right_indices = np.intersect1d(
        left.ids, right.ids, True, return_indices=True
    )
    is_dense = (
        left.counts[left_indices] * right.counts[right_indices] * _DENSE_ADVANTAGE
        > overlaps.size
    )
    for left_cols, right_cols in _iter_panels(
        left_indices[is_dense], right_indices[is_dense]
    ):
        overlaps += (left.dense(left_cols) @ right.dense(right_cols).T).astype(np.int64)
    for left_cols, right_cols in _iter_panels(
        left_indices[~is_dense], right_indices[~is_dense]
    ):
        matched_cols = np.repeat(right_cols, left.counts[left_cols])
        flat_indices = np.repeat(
            left.rows_of(left_cols), right.counts[matched_cols]
        ) * right.height + right.rows_of(matched_cols)
        np.add.at(overlaps.reshape(-1), flat_indices, 1)
    return overlaps


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[sources] != labels[targets]).any():
        sources = sources[labels_differ]
        targets = targets[labels_differ]
        endpoint_labels = labels[sources], labels[targets]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
