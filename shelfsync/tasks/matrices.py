"""Co-occurrence counting by matrix multiplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUPS_PER_PRODUCT = 8_192


def count_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ``members`` lists that contain both ``a`` and ``b``, for each pair ``a <= b``.

    Counts are aggregated over the whole task, and each pair is emitted once.
    """
    members = np.empty(0, np.int64)
    cooccurrence = np.zeros((0, 0), np.int64)
    for batch in batches:
        for start in range(0, len(batch), GROUPS_PER_PRODUCT):
            groups = batch["members"].slice(start, GROUPS_PER_PRODUCT)
            flat_members = groups.flatten().to_numpy()
            if len(new_members := np.setdiff1d(flat_members, members)):
                insert_indices = members.searchsorted(new_members)
                members = np.insert(members, insert_indices, new_members)
                cooccurrence = np.insert(
                    np.insert(cooccurrence, insert_indices, 0, axis=0),
                    insert_indices,
                    0,
                    axis=1,
                )
            row_indices = np.repeat(
                np.arange(len(groups)), groups.value_lengths().to_numpy()
            )
            incidence = np.zeros((len(groups), len(members)), np.float32)
            incidence[row_indices, members.searchsorted(flat_members)] = 1
            cooccurrence += (incidence.T @ incidence).astype(np.int64)
    a, b = np.nonzero(np.triu(cooccurrence))
    yield pa.record_batch(
        {"a": members[a], "b": members[b], "shared": cooccurrence[a, b]}
    )
