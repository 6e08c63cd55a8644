"""Tests that extra input columns do not affect operator results, even when their names conflict."""

import pytest

from tariffloom.llm import queries
from tariffloom.llm.approximate_search import build_index, search_index
from tariffloom.llm.exact_search import exact_top_k
from tariffloom.llm.language import fit_language_model, identify_language
from tariffloom.llm.licenses import scan_licenses
from tariffloom.llm.mixing import explode_copies, plan_mix
from tariffloom.llm.near_dedup import drop_near_duplicates
from tariffloom.llm.packing import pack_sequences
from tariffloom.llm.quality import fit_quality_model, score_quality
from tariffloom.llm.substring_dedup import remove_repeated_passages
from tariffloom.llm.token_files import read_token_files, write_token_files
from tariffloom.session import new_run_folder
from tests.builders import frame
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import LABEL_SCHEMA, EDGE_CASE_LABELS, with_conflicting_columns


def stored_tokens(docs):
    spark = docs.sparkSession
    output_dir = new_run_folder(spark, "tokens")
    write_token_files(docs, queries.load_packing_encoder(spark), output_dir)
    return read_token_files(spark, output_dir)


def quality(docs):
    labels = with_conflicting_columns(
        frame(docs.sparkSession, EDGE_CASE_LABELS, LABEL_SCHEMA)
    )
    return score_quality(docs, fit_quality_model(docs, labels))


OPERATORS = {
    "licenses": ("documents", scan_licenses),
    "passages": ("documents", remove_repeated_passages),
    "near copies": ("documents", drop_near_duplicates),
    "mixing": ("documents", lambda docs: explode_copies(plan_mix(docs, [1, 2]))),
    "quality": ("documents", quality),
    "language": (
        "documents",
        lambda docs: identify_language(docs, fit_language_model(docs)),
    ),
    "tokens": ("documents", stored_tokens),
    "packing": (
        "documents",
        lambda docs: pack_sequences(
            docs, queries.load_packing_encoder(docs.sparkSession)
        ),
    ),
    "exact search": ("embeddings", lambda df: exact_top_k(df, df)),
    "forest search": ("embeddings", lambda df: search_index(df, build_index(df))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_are_overwritten_or_passed_through(spark, odd_corpus, name):
    table, operator = OPERATORS[name]
    df = queries.read_table(spark, odd_corpus, table)
    expected = collect_rows(operator(df))
    actual = collect_rows(operator(with_conflicting_columns(df)))
    assert_same_rows(
        [{key: row.pop(key) for key in expected[0]} for row in actual], expected
    )
    assert {value for row in actual for value in row.values()} <= {"theirs"}
