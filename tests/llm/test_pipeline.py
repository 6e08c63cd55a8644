"""End-to-end pipeline tests on synthetic documents, with a test case injected for each stage."""

from collections import Counter

import corpus_pipeline
from tariffloom.llm.queries import read_table
from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    document,
    replace_words,
    make_junk_text,
    plain_ids,
    make_prose,
    with_conflicting_columns,
    write_corpus,
)

PASSAGE = make_prose(500, 60)
CLEAN_DOCUMENTS = [
    document(n, make_prose(n, 150), ("books", "web")[n % 2]) for n in range(40)
]
JUNK_DOCUMENTS = [document(100 + n, make_junk_text(n, 150)) for n in range(20)]
INJECTED_DOCUMENTS = [
    document(200, CLEAN_DOCUMENTS[3]["text"]),
    document(201, replace_words(CLEAN_DOCUMENTS[4]["text"], 30, 90)),
    document(202, f"{make_prose(202, 100)} {PASSAGE}"),
    document(203, f"{PASSAGE} {make_prose(203, 100)}"),
    document(204, PASSAGE),
    document(205, make_junk_text(205, 80)),
]


def run_pipeline_stages(
    spark, docs_df, corpus_dir: str, output_dir: str
) -> dict[str, list[dict]]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{output_dir}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes or name == "packing"
        results[name] = collect_rows(docs_df)
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    labels = [
        {"doc_id": row["doc_id"], "quality": int(row in CLEAN_DOCUMENTS)}
        for row in CLEAN_DOCUMENTS + JUNK_DOCUMENTS
    ]
    corpus_dir = write_corpus(
        tmp_path, CLEAN_DOCUMENTS + JUNK_DOCUMENTS + INJECTED_DOCUMENTS, labels, []
    )
    results = run_pipeline_stages(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir, out
    )

    assert collect_by_key(results["quality"], "doc_id") == collect_by_key(
        CLEAN_DOCUMENTS + INJECTED_DOCUMENTS[:5], "doc_id"
    )
    assert collect_by_key(results["near_dedup"], "doc_id") == collect_by_key(
        CLEAN_DOCUMENTS + INJECTED_DOCUMENTS[2:5], "doc_id"
    )
    remaining = [
        *CLEAN_DOCUMENTS,
        INJECTED_DOCUMENTS[2],
        document(203, make_prose(203, 100)),
    ]
    assert collect_by_key(results["substring_dedup"], "doc_id") == collect_by_key(
        remaining, "doc_id"
    )

    copy_counts = Counter(row["doc_id"] for row in results["mixing"])
    assert {
        copy_counts[row["doc_id"]] for row in remaining if row["source"] == "books"
    } == {2}
    assert {
        copy_counts[row["doc_id"]] for row in remaining if row["source"] == "web"
    } <= {1, 2}
    token_count = sum(
        len(plain_ids("byte_bpe_50k.json", row["text"], 0)) for row in results["mixing"]
    )
    assert sum(row["n_tokens"] for row in results["packing"]) == token_count
    assert {
        doc_id for row in results["packing"] for doc_id in row["doc_ids"]
    } == copy_counts.keys()


def test_edge_case_rows_and_conflicting_columns_pass_through_all_stages(
    spark, odd_corpus, out
):
    docs_df = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    results = run_pipeline_stages(spark, docs_df, odd_corpus, out)
    assert {None, 1, 2, 3, 8} <= {row["doc_id"] for row in results["substring_dedup"]}
    assert {row[name] for row in results["mixing"] for name in CONFLICTING_COLUMNS} == {
        "theirs"
    }


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
