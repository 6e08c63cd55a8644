"""Tests for near-duplicate grouping against reference SQL and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tariffloom.llm import mixed_buckets, queries
from tariffloom.llm.components import connected_components
from tariffloom.llm.minhash import MinHash
from tariffloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_matches_sql, collect_tuples
from tests.llm.corpus import document, make_documents_df, replace_words, make_prose


def expected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_components(texts: list[str]) -> dict:
    word_lists = [text.split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in word_lists
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return expected_components(range(len(texts)), edges)


def collect_components(spark, texts, **options) -> dict:
    groups = find_near_duplicate_groups(make_documents_df(spark, texts), **options)
    return dict(collect_tuples(groups, "doc_id", "component_id"))


def test_query_matches_reference_sql(spark, corpus):
    result = queries.near_duplicates(spark, corpus)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_GROUPS_SQL, corpus)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    first = make_prose(1, 200).split()
    second = make_prose(2, 200).split()
    shingle_counts = [
        (first, 90),
        (first, 120),
        (first, 160),
        (second, 89),
        (second, 120),
    ]
    texts = [" ".join(words[: count + 4]) for words, count in shingle_counts]
    assert collect_components(spark, texts) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4}


def test_large_buckets_match_brute_force(spark, spread_out):
    rng = random.Random(4)
    original = make_prose(1, 110)
    boilerplate = make_prose(2, 60)
    variants = [
        replace_words(
            original,
            *rng.sample(range(0, 110, 4), rng.randrange(1, 7)),
            mark="xy"[n % 2],
        )
        for n in range(160)
    ]
    pages = [
        f"{boilerplate} {make_prose(10 + n // 2, rng.randrange(4, 50))}"
        for n in range(120)
    ]
    expected = brute_force_components(variants + pages)
    assert (
        collect_components(spark, variants + pages, shingles_per_block=2_000)
        == expected
    )
    assert 20 < len(set(expected.values())) < 200


def test_documents_sharing_only_boilerplate_skip_block_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        mixed_buckets, "_tiles", lambda *_: pytest.fail("Blocks were compared.")
    )
    pages = [f"{make_prose(0, 70)} {make_prose(n, 30)}" for n in range(1, 151)]
    assert collect_components(spark, pages) == {n: n for n in range(150)}


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = make_prose(1, 100)
    rows = [
        *(document(2, text, source) for source in ("b", "a", "a")),
        document(3, replace_words(text, 50)),
        document(None, text),
        document(None, make_prose(2, 9)),
        document(4, make_prose(3, 50)),
        document(4, make_prose(3, 50).upper()),
        *[document(5, None)] * 2,
        document(6, ""),
    ]
    deduplicated = collect_tuples(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "source"
    )
    assert deduplicated == [(None, "web"), (2, "a"), (4, "web"), (5, "web"), (6, "web")]


def test_signature_and_band_collision_rates_match_theory():
    minhash = MinHash()
    signature_match_rates = []
    band_collisions = []
    for seed in range(300):
        pair = pa.array([make_prose(seed, 64), make_prose(seed, 84)])
        shingles, offsets = minhash.shingle_sets(pair)
        signature_match_rates.append(
            np.mean(np.equal(*minhash.signatures(shingles, offsets[:-1])))
        )
        band_collisions.append(
            np.sum(np.equal(*minhash.band_keys(pair).field("buckets").to_pylist()))
        )
    assert np.mean(signature_match_rates) == pytest.approx(0.75, abs=0.01)
    assert np.std(signature_match_rates) == pytest.approx(
        (0.75 * 0.25 / 160) ** 0.5, rel=0.15
    )
    assert np.mean(band_collisions) == pytest.approx(40 * 0.75**4, rel=0.05)
    assert min(band_collisions) > 0 and minhash.miss_chance() < 1e-6


@pytest.mark.parametrize("edges_per_task", [40, 1_000])
def test_chain_and_star_components_are_independent_of_partitioning(
    spark, edges_per_task
):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(100, 160)),
        (7, 7),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert collect_tuples(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
