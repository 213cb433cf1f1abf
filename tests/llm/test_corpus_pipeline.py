from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from newsloom.llm.tokenizer import tokenizer_file
from newsloom.session import create_small_dataframe
from tests.llm.corpora import edge_case_rows, make_documents, generate_text


def run_pipeline(spark, data_dir, document_rows, benchmark_rows):
    make_documents(spark, document_rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path):
    original = generate_text(1, 200)
    benchmark_text = generate_text(2, 20)
    unique_text = generate_text(3, 200)
    clean = [
        (1, original),
        (2, generate_text(4, 80, "de"), "de", "b"),
        (3, generate_text(5, 80, "de"), None, None),
    ]
    dirty = [
        (4, original.upper()),
        (5, f"{unique_text} {generate_text(1, 60)}"),
        (6, f"{generate_text(6, 90)} {benchmark_text}"),
    ]
    edge_cases = [row for row in edge_case_rows() if row[0] not in (906, -5)]
    segments = run_pipeline(
        spark, tmp_path, clean + dirty + edge_cases, [(1, benchmark_text)]
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    actual = Counter()
    for doc_id, text, *_ in {
        *clean,
        (5, unique_text),
        *(row for row in edge_cases if any(map(str.isalpha, row[1] or ""))),
    }:
        expected[doc_id] += len(tokenizer.encode(text, add_special_tokens=False)) + 1
    for segment in segments:
        actual[segment.doc_id] += segment.length
    assert actual == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).count() == 0
