import numpy as np
import pytest

from shelfcast.llm.shared_items import SharedItemStore


@pytest.mark.parametrize("supported", [True, False])
def test_tasks_read_all_items_in_order_on_any_file_system(
    spark, monkeypatch, supported
):
    if not supported:
        monkeypatch.setattr(
            spark.sparkContext, "getCheckpointDir", lambda: "unknown://store/shared"
        )
    items = [np.arange(100_000).reshape(2, -1).T, np.arange(3)]
    store = SharedItemStore(spark, items)
    for actual in (
        spark.sparkContext.range(2, numSlices=2).map(lambda _: list(store)).collect()
    ):
        np.testing.assert_equal(actual, items)
    store.discard()


def test_loaded_arrays_are_cache_line_aligned_and_preserve_memory_layout(spark):
    arrays = [
        np.arange(16 * length, dtype=np.float32).reshape(-1, 16).T
        for length in range(1000, 1008)
    ]
    edge_cases = {
        "empty": np.empty((0, 3)),
        "strided": np.arange(10)[::2],
        "fixed": np.frombuffer(b"abc", np.uint8),
    }
    store = SharedItemStore(spark, [arrays, edge_cases, "plain"])
    actual = list(store)
    store.discard()
    np.testing.assert_equal(actual, [arrays, edge_cases, "plain"])
    assert all(
        array.ctypes.data % 64 == 0 and array.flags.f_contiguous for array in actual[0]
    )
