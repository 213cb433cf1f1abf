from __future__ import annotations

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from newsloom.llm import queries
from newsloom.llm.perfect_hash import PerfectHash
from newsloom.llm.token_store import TokenStore, write_token_store
from newsloom.llm.tokenizer import Encoder, tokenizer_file
from newsloom.session import create_small_dataframe
from tests.llm.corpora import edge_case_rows, make_documents, generate_text
from tests.tables import flaky, collect_rows

FRAGMENTS = [
    *"aBéß×1 \n\t.,'s<|ΣЖ漢\u0301\xa0\u2003\x85\x00",
    "  ",
    "'ll",
    "the",
    " abcdefghijklmn",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    chunked_encoder = Encoder(tokenizer_file(name), end_id=7)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        ids, bounds = chunked_encoder.encode(
            pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
        )
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected

    assert_encodings_match()


def test_encodes_full_text_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"a": 0, " ": 1, "s": 2, "s ": 3, "s a": 4}
    Tokenizer(models.BPE(vocabulary, [("s", " "), ("s ", "a")])).save(
        str(tmp_path / "merging.json")
    )
    ids, _ = Encoder(str(tmp_path / "merging.json"), end_id=70_000).encode(
        pa.array([b"s a"])
    )
    assert ids.tolist() == [4, 70_000]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(n_keys):
    keys = np.arange(n_keys) * 2**40 - 7
    perfect_hash = PerfectHash.of(np.tile(keys, 2))
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) <= 4 * n_keys + 512


def test_rows_round_trip_by_key_through_sorted_raw_shards(
    spark, tmp_path, encoder, plain_ids
):
    rows = (
        [(n * 3, generate_text(n, n % 30)) for n in range(300)]
        + [(7, "the same row")] * 450
        + edge_case_rows()
    )
    documents = make_documents(spark, rows)
    write_token_store(
        flaky(documents), str(tmp_path / "a store"), encoder, shard_tokens=1000
    )
    store = TokenStore.open(spark, str(tmp_path / "a store"))
    stored_rows = sorted(store.read(documents).collect(), key=lambda row: row.start)

    def sort_key(doc_id, ids):
        return doc_id is not None, doc_id or 0, ids

    expected = sorted(sort_key(doc_id, plain_ids(text)) for doc_id, text, *_ in rows)
    assert sorted(sort_key(row.doc_id, row.ids) for row in stored_rows) == expected
    assert [row.doc_id or 0 for row in stored_rows] == [
        doc_id for _, doc_id, _ in expected
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in stored_rows[:-1]),
    ]
    shard_names = [
        name
        for _, name in collect_rows(
            spark.read.parquet(f"{store.folder}/shard_list"), "start", "name"
        )
    ]
    shards = [
        np.fromfile(tmp_path / "a store" / "shards" / f"{name}.ids", "<u2")
        for name in shard_names
    ]
    assert len(shards) > 5
    assert np.concatenate(shards).astype("<u4").tobytes() == b"".join(
        row.ids for row in stored_rows
    )

    matched_df = store.read(spark.range(10, 20_000).toDF("doc_id"))
    assert {row.doc_id for row in matched_df.collect()} == {
        row[0] for row in rows if (row[0] or 0) >= 10
    }
    with pytest.raises(FileExistsError):
        write_token_store(documents, store.folder, encoder)


@pytest.mark.parametrize(
    "rows", [[], [("b", "second"), ("a", "first")]], ids=["empty", "two"]
)
def test_store_supports_string_keys_and_empty_input(
    spark, tmp_path, encoder, plain_ids, rows
):
    store = write_token_store(
        create_small_dataframe(spark, rows, "doc_id string, text string"),
        str(tmp_path),
        encoder,
    )
    actual_df = store.read(
        create_small_dataframe(spark, [("a",), ("b",), ("c",)], "doc_id string")
    )
    assert collect_rows(actual_df, "doc_id", "ids") == sorted(
        (key, plain_ids(text)) for key, text in rows
    )


def test_query_checksums_match_reference_tokenizer(spark, tiny_data, plain_ids):
    expected, start = [], 0
    for doc_id, text in collect_rows(
        queries.load_table(spark, tiny_data, "documents"), "doc_id", "text"
    ):
        expected.append(
            (doc_id, start, len(plain_ids(text)) // 4, zlib.crc32(plain_ids(text)))
        )
        start += expected[-1][2]
    assert collect_rows(queries.token_store(spark, tiny_data)) == expected
