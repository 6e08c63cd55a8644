"""Test exact and approximate nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tariffloom.llm import queries
from tariffloom.llm.approximate_search import build_index, search_index
from tariffloom.llm.exact_search import exact_top_k
from tariffloom.llm.projection_forest import build_forest
from tests.compare import assert_matches_sql, collect_tuples
from tests.llm.corpus import stored, vectors


def brute_force_neighbours(matrix: np.ndarray, k: int, every: int = 20) -> list[tuple]:
    neighbours = []
    for query in range(0, len(matrix), every):
        scores = (matrix * matrix[query]).sum(axis=1)
        ranked_ids = [row for row in np.argsort(-scores, kind="stable") if row != query]
        neighbours += [
            (query, rank, row, scores[row])
            for rank, row in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_exact_search_matches_reference_sql(spark, corpus):
    result_df = queries.exact_neighbours(spark, corpus)
    assert_matches_sql(result_df, queries.EXACT_NEIGHBOURS_SQL, corpus)


@pytest.mark.parametrize(("lists", "k"), [(1, 5), (3, 5), (9, 250)])
def test_exact_search_handles_any_list_count_and_tied_or_negative_cutoffs(
    spark, lists, k
):
    matrix = np.random.default_rng(lists).integers(-2, 3, (300, 7))
    vectors_df = vectors(spark, matrix.astype(float))
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 4 = 0"),
        vectors_df,
        k,
        1,
        lists,
        values_per_block=448,
    )
    assert collect_tuples(result_df) == brute_force_neighbours(matrix, k, every=4)


def test_exact_search_preserves_precision_and_raises_on_overflow(spark):
    vectors_df = vectors(spark, [[2.0**30 + 1, 1.0], [2.0**30 + 3], []])
    score = (2**30 + 1) * (2**30 + 3)
    result_df = exact_top_k(vectors_df.filter("vec_id = 0"), vectors_df, scale=1)
    assert collect_tuples(result_df) == [(0, 1, 1, score), (0, 2, 2, 0)]
    with pytest.raises(Exception, match="64 bits"):
        exact_top_k(vectors_df, vectors_df, scale=64)


def test_approximate_search_meets_recall_target_with_exact_scores(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    rows = sorted(stored(corpus_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    actual = collect_tuples(queries.approximate_neighbours(spark, corpus_dir))
    expected = brute_force_neighbours(matrix, 20)

    assert recall(actual, expected) >= 0.93
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    dot_products = [matrix[query] @ matrix[row] for query, _, row, _ in actual]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-12)


def test_saved_multi_shard_index_handles_unnormalised_vectors(spark, out):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3_000, 12)) * rng.lognormal(size=(3_000, 1))
    matrix[::3] = matrix[1]
    vectors_df = vectors(spark, matrix)
    build_index(vectors_df, k=10, values_per_shard=4_000).write.parquet(f"{out}/index")

    index_df = spark.read.parquet(f"{out}/index")
    result_df = search_index(
        vectors_df.filter("vec_id % 20 = 0"), index_df, k=10, values_per_block=5_000
    )
    assert index_df.count() == 9
    assert recall(collect_tuples(result_df), brute_force_neighbours(matrix, 10)) >= 0.93


def test_each_tree_indexes_all_rows_and_clustered_data_needs_few_leaves():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(101, 32)), 40, axis=0)
    matrix += 0.2 * rng.normal(size=matrix.shape)
    forest = build_forest(np.arange(len(matrix)), matrix, 8, 32, rng).tuned(
        10, 0.96, rng
    )
    assert all(
        len(np.unique(tree)) == len(matrix) for tree in np.split(forest.leaves, 8)
    )
    assert forest.effort * 32 < 0.15 * len(matrix)


def test_approximate_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(
    spark, odd_corpus
):
    neighbours = collect_tuples(queries.approximate_neighbours(spark, odd_corpus))
    assert {row[0] for row in neighbours} == {-20, 0, 60, 100, 120}
    assert not {row[2] for row in neighbours} & {None, 1, 2, 3, 20, 40}
    assert len({row[::2] for row in neighbours}) == len(neighbours) == 5 * 20
    tied_ids = [row[2] for row in neighbours if row[0] == 60 and 41 <= row[2] <= 70]
    assert tied_ids == list(range(41, 41 + len(tied_ids))) != []


@pytest.mark.parametrize("count", [0, 1, 3])
def test_both_searches_return_all_candidates_when_fewer_than_k(spark, count):
    vectors_df = vectors(spark, [[1.0, float(n)] for n in range(count)])
    assert search_index(vectors_df, build_index(vectors_df)).count() == count * (
        count - 1
    )
    assert exact_top_k(vectors_df, vectors_df).count() == count * (count - 1)
