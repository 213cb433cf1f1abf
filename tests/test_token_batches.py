from __future__ import annotations

import numpy as np
import pyarrow as pa

from newsloom.operators.word_bags import WordBags
from newsloom.session import create_small_dataframe


def test_bag_vectorization_processes_large_batch_in_slices(spark, monkeypatch):
    bags = WordBags(
        create_small_dataframe(
            spark, [("goal", 0), ("vote", 1)], "term string, bag_id long"
        ),
        2,
        100,
    )
    corpus = create_small_dataframe(spark, [], "id long, tokens array<string>")
    map_funcs = []
    monkeypatch.setattr(
        type(corpus),
        "mapInArrow",
        lambda df, func, schema: map_funcs.append(func) or df,
    )
    bags.vectors(corpus, "id")
    tokens = pa.array(["goal", "vote", "other", "goal"]).take(np.arange(600_000) % 4)
    batch = pa.record_batch(
        {
            "id": range(600),
            "tokens": pa.ListArray.from_arrays(np.arange(601) * 1000, tokens),
        }
    )

    output_batches = list(map_funcs[0](iter([batch])))
    assert max(map(len, output_batches)) * 1000 <= 2**18
    actual = pa.Table.from_batches(output_batches).drop_columns("leftover").to_pylist()
    assert actual == [
        {"id": n, "feature_indices": [0, 1], "feature_values": [500, 250]}
        for n in range(600)
    ]
