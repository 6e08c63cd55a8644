"""Tests for source mixing against worked examples and an iterative reference implementation."""

import random
from collections import Counter

import pytest

from tariffloom.llm import frames, queries
from tariffloom.llm.mixing import explode_copies, plan_mix, compute_source_rates
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import document, make_documents_df, make_prose, stored


def expected_targets(sizes: dict, budget: float, max_rate: float) -> dict:
    """Compute targets with weights 3, 1, 2, iteratively redistributing capped sources' excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        unit_share = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if unit_share * weights[source] > max_rate * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: unit_share * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_rate * sizes[source]
            del weights[source]
    return targets


def make_sized_documents(spark, sizes: dict):
    return make_documents_df(
        spark, [document(1, "w " * size, source) for source, size in sizes.items()]
    )


def test_query_assigns_source_target_to_every_document(spark, corpus):
    docs_with_sizes = [
        (row, len((row["text"] or "").encode().split())) for row in stored(corpus)
    ]
    sizes = Counter()
    for row, size in docs_with_sizes:
        sizes[row["source"]] += size
    targets = expected_targets(sizes, 1.5, 2.0)

    mix = collect_tuples(queries.source_mix(spark, corpus))
    expected = [
        (r["doc_id"], size, sizes[r["source"]], targets[r["source"]])
        for r, size in docs_with_sizes
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    for _, size, source_size, target, sampled_size in mix:
        min_copies = target // max(source_size, 1)
        assert sampled_size in (min_copies * size, min(min_copies + 1, 2) * size)


@pytest.mark.parametrize("budget", [0.3, 1.5, 5.0])
def test_targets_match_iterative_redistribution(spark, spread_out, budget):
    rng = random.Random(8)
    sizes = {
        name: int(2 ** rng.uniform(-1, 9)) for name in [None, "", *"aZéβ📶Ａbcdefgh"]
    }
    rates = compute_source_rates(
        make_sized_documents(spark, sizes), (3, 1, 2), budget, max_rate=2.0
    )
    assert dict(collect_tuples(rates, "source", "target")) == pytest.approx(
        expected_targets(sizes, budget, 2.0)
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_sized_documents(spark, {"books": 10, "web": 100, "spam": 50, None: 40})
    rates = compute_source_rates(
        docs, {"books": 2, "web": 1, None: 1}, budget=0.5, max_rate=4
    )
    assert collect_tuples(rates, "source", "target", "rate") == [
        (None, 30.0, 0.75),
        ("books", 40.0, 4.0),
        ("spam", 0.0, 0.0),
        ("web", 30.0, 0.3),
    ]


def test_copies_match_sampling_rate_and_are_deterministic_per_seed(spark, monkeypatch):
    def collect_copies(parts: int, seed: int) -> list[tuple]:
        docs = make_documents_df(spark, [make_prose(n, 5) for n in range(2_000)], parts)
        return collect_tuples(
            explode_copies(plan_mix(docs, [1], budget=2.3, seed=seed)), "doc_id", "copy"
        )

    baseline = collect_copies(parts=1, seed=0)
    copy_counts = Counter(copy for _, copy in baseline)
    assert copy_counts == {1: 2_000, 2: 2_000, 3: pytest.approx(600, abs=65)}
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_copies(parts=5, seed=0) == baseline != collect_copies(parts=1, seed=1)
    )
