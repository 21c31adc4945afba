"""Find the elements each set shares with other sets, and how many sets contain each one.

Sets arrive in batches of bounded size, identified by ``lot``. Each batch emits one partial count
per distinct element and is cogrouped with the totals of its shared elements only. Set keys are
therefore never shuffled with individual elements, and even an element that occurs in a third of all
sets produces just one row per batch, which limits skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navmill.llm.arrays import list_array, lengths_to_segment_ids


def _count_elements_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_id in batch["lot"].unique():
            all_elements = (
                batch["elements"].filter(pc.equal(batch["lot"], batch_id)).flatten()
            )
            elements, counts = np.unique(all_elements.to_numpy(), return_counts=True)
            batch_ids = pa.repeat(batch_id, len(elements))
            yield pa.record_batch(
                {"element": elements, "lot": batch_ids, "holders": counts}
            )


def _attach_shared_elements(sets: pa.Table, answers: pa.Table) -> pa.Table:
    elements = sets["elements"].combine_chunks()
    match_indices = pc.index_in(elements.flatten(), answers["element"].combine_chunks())
    is_shared = match_indices.is_valid().to_numpy(zero_copy_only=False)
    shared = elements.flatten().to_numpy()[is_shared]
    frequencies = answers["holders"].take(match_indices.drop_null()).to_numpy()
    lengths = elements.value_lengths().to_numpy()
    set_indices = lengths_to_segment_ids(lengths)[is_shared]
    order = np.lexsort([frequencies, set_indices])
    counts = np.bincount(set_indices, minlength=len(elements))
    return pa.table(
        {
            "key": sets["key"],
            "size": sets["size"],
            "private": lengths - counts,
            "shared": list_array(shared[order], counts),
            "holders": list_array(frequencies[order], counts),
        }
    )


def find_shared_elements(sets: DataFrame) -> DataFrame:
    """Find the elements of each set that also occur in another set.

    ``sets`` should be materialized, with columns ``key``, ``size``, sorted ``elements`` and
    ``lot``. Returns ``key``, ``size``, ``private`` (the number of elements unique to the set),
    ``shared`` (the other elements, sorted by ascending frequency and then by value) and ``holders``
    (the number of sets containing each shared element).
    """
    shared_counts = (
        sets.select("lot", "elements")
        .mapInArrow(_count_elements_per_batch, "element long, lot long, holders long")
        .withColumn("holders", F.sum("holders").over(Window.partitionBy("element")))
        .filter("holders > 1")
    )
    sets_by_batch = sets.select("lot", "key", "size", "elements").groupBy("lot")
    schema = (
        "key long, size long, private long, shared array<long>, holders array<long>"
    )
    return sets_by_batch.cogroup(shared_counts.groupBy("lot")).applyInArrow(
        _attach_shared_elements, schema
    )
