"""Find the LSH band buckets that contain more than one line.

Each line has many buckets and nearly all are singletons, so entries are shuffled as packed binary payloads instead of
individual rows. Each payload (the ``parcel`` column) holds one batch's entries for one slot, a logical partition
derived from the bucket key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridelens.llm.arrays import is_run_start
from ridelens.llm.minhash import LineRules, compute_band_keys
from ridelens.llm.words import to_binary_array

# A Python worker buffers roughly one slot at a time, which is a small fraction of a shuffle partition.
_SLOTS_PER_PARTITION = 16
_MIN_SLOTS = 4096


def find_candidate_buckets(lines_df: DataFrame, rules: LineRules) -> DataFrame:
    """Return distinct ``(bucket, line)`` pairs for buckets with at least two distinct lines.

    ``lines_df`` must contain ``wording`` and its hash, ``line``. Each batch routes at most two lines per bucket to the
    bucket's home slot, which is enough to detect a collision there. The remaining lines are partitioned by line hash
    and always kept, so large buckets don't cause skew. Routing therefore depends on batch contents, so a retried task
    must receive its lines in the same order.
    """
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot_mask = (
        1 << (max(_SLOTS_PER_PARTITION * num_partitions, _MIN_SLOTS) - 1).bit_length()
    ) - 1

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_hashes, first_indices = np.unique(
                batch["line"].to_numpy(), return_index=True
            )
            band_keys = compute_band_keys(
                batch["wording"].take(first_indices), rules
            ).ravel()
            order = np.argsort(band_keys)
            bucket = band_keys.take(order)
            line = line_hashes.take(order // rules.bands)
            slot = (
                np.concatenate(
                    [
                        bucket[:2],
                        np.where(bucket[2:] == bucket[:-2], line[2:], bucket[2:]),
                    ]
                )
                & slot_mask
            )
            order = np.argsort(
                slot.astype(np.min_scalar_type(slot_mask)), kind="stable"
            )
            slot = slot.take(order)
            entries = np.column_stack([bucket.take(order), line.take(order)]).ravel()
            starts = np.flatnonzero(is_run_start(slot))
            payloads = to_binary_array(entries, 2 * np.append(starts, len(slot))).cast(
                pa.binary()
            )
            yield pa.record_batch([slot[starts], payloads], ["slot", "parcel"])

    def filter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_slot(batches):
            entries = np.frombuffer(
                b"".join(table["parcel"].to_pylist()), np.int64
            ).reshape(-1, 2)
            slot = np.repeat(
                table["slot"].to_numpy(),
                pc.binary_length(table["parcel"]).to_numpy() // 16,
            )
            in_home_slot = entries[:, 0] & slot_mask == slot
            for bucket, line in (
                entries[~in_home_slot].T,
                _drop_singleton_buckets(entries.compress(in_home_slot, axis=0)),
            ):
                yield pa.record_batch([bucket, line], ["bucket", "line"])

    df = lines_df.select("line", "wording").mapInArrow(
        pack_entries, "slot long, parcel binary"
    )
    return (
        df.repartition("slot")
        .sortWithinPartitions("slot")
        .mapInArrow(filter_entries, "bucket long, line long")
        .distinct()
    )


def _rebatch_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by slot so that no slot is split across output tables."""
    buffered = []
    for batch in batches:
        slots = batch["slot"].to_numpy()
        last_slot_start = int(np.searchsorted(slots, slots[-1]))
        if last_slot_start or (buffered and buffered[0]["slot"][0].as_py() != slots[0]):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_slot_start)])
            buffered = []
        buffered.append(batch.slice(last_slot_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _drop_singleton_buckets(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bucket, line = entries.take(np.argsort(entries[:, 0]), axis=0).T
    is_bucket_start = is_run_start(bucket)
    bucket_index = np.cumsum(is_bucket_start)
    has_multiple_lines = np.zeros(len(bucket) + 1, bool)
    has_multiple_lines[bucket_index[is_run_start(line) & ~is_bucket_start]] = True
    return (
        bucket[has_multiple_lines[bucket_index]],
        line[has_multiple_lines[bucket_index]],
    )
