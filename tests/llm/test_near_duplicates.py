import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from gridtally.llm.components import connected_components
from gridtally.llm.near_duplicates import ShingleJoin, drop_near_duplicates
from gridtally.llm.set_join import SetSimilarityJoin
from gridtally.sources.generated import from_rows
from tests.comparing import collect_sorted_rows
from tests.llm import corpora


def brute_force_links(sets, min_percent):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]


def brute_force_groups(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b, *_ in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def collect_groups(components_df):
    rows = components_df.collect()
    return {
        frozenset(node for node, node_label in rows if node_label == label)
        for _, label in rows
    }


def make_near_duplicate_sets():
    """Generate sets of varying size from a small vocabulary, mostly near-duplicates."""
    rng, sets = random.Random(0), []
    for size in [1, 1, 2, 3, 4, 5, 6, 8, 11, 15, 16, 17, 30, 70]:
        sets.append(frozenset(rng.sample(range(2 * size + 5), size)))
    while len(sets) < 400:
        base_set = rng.choice(sets)
        sets.append(
            base_set ^ set(rng.choices(range(2 * len(base_set) + 5), k=2)) or base_set
        )
    return dict(enumerate(rng.sample(sets, len(sets))))


def make_sets_df(spark, sets):
    def hash_token(token):
        return xxhash.xxh64_intdigest(str(token).encode()) - 2**63

    rows = [(set_id, list(map(hash_token, tokens))) for set_id, tokens in sets.items()]
    return from_rows(spark, rows, "set_id bigint, tokens array<bigint>")


@pytest.mark.parametrize(
    ("min_percent", "heavy_from"),
    [(80, 0), (80, 16), (50, 1_000), (90, None), (100, 4)],
)
def test_links_match_brute_force_across_thresholds(
    spark, monkeypatch, min_percent, heavy_from
):
    monkeypatch.setattr("gridtally.llm.set_join.LIST_BLOCK", 5)
    sets = make_near_duplicate_sets()
    join = SetSimilarityJoin(make_sets_df(spark, sets), min_percent, heavy_from)
    assert collect_sorted_rows(join.links()) == brute_force_links(sets, min_percent)


def test_components_match_brute_force_when_skipping_connected_pairs(spark):
    sets = make_near_duplicate_sets()
    components_df = SetSimilarityJoin(
        make_sets_df(spark, sets), 80, heavy_from=16
    ).components()
    assert collect_groups(components_df) == brute_force_groups(
        sets, brute_force_links(sets, 80)
    )


def test_heavy_threshold_separates_small_common_token_sets_from_large_sets(spark):
    rng = random.Random(0)
    sets = {n: rng.sample(range(60), 6) for n in range(3_000)}
    sets |= {
        -n: range(1_000 * (n // 2) + n % 2, 1_000 * (n // 2) + 500)
        for n in range(2, 22)
    }
    assert 6 < SetSimilarityJoin(make_sets_df(spark, sets), 80).heavy_from <= 499


def test_connected_components_of_long_chain_and_large_star_graphs(spark, monkeypatch):
    monkeypatch.setattr("gridtally.llm.components.LINKS_IN_MEMORY", 40)
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((leaf, 450) for leaf in range(300, 600))]
    components_df = connected_components(
        from_rows(spark, rng.sample(edges, len(edges)), "a long, b long")
    )
    assert collect_groups(components_df) == {
        frozenset(range(200)),
        frozenset(range(300, 600)),
    }


@pytest.fixture(scope="module")
def odd_join(spark):
    words = corpora.make_random_text(9, 200).split()
    # Jaccard similarities of 80/100 and 64/80 meet the threshold; 51/64 falls just below it.
    chain = [
        (20 + n, " ".join(words[: size + 4]))
        for n, size in enumerate([100, 80, 64, 51])
    ]
    docs = corpora.documents(spark, corpora.make_edge_case_documents() + chain)
    return ShingleJoin(corpora.with_clashing_columns(docs))


def test_groups_edge_case_documents(odd_join):
    assert Counter(collect_sorted_rows(odd_join.groups())) == Counter(
        [(1, 0, 1, 1), (2, 0, 2, 1), (3, 0, 3, 1), (None, 0, None, 1)]
        + [(4, 56, 4, 3), (4, 56, 4, 3), (5, 56, 4, 3)]
        + [(6, 56, 6, 2), (None, 56, 6, 2), (6, 66, 6, 1)]
        + [(-7, 1, -7, 2), (8, 1, -7, 2), (9, 1, 9, 1), (2**62, 40_066, 2**62, 1)]
        + [(20, 100, 20, 3), (21, 80, 20, 3), (22, 64, 20, 3), (23, 51, 23, 1)]
    )


def test_links_connect_equivalence_classes_of_identical_sets(odd_join):
    assert collect_sorted_rows(odd_join.links()) == [
        (20, 21, 80, 100),
        (21, 22, 64, 80),
    ]
    duplicates_df = odd_join.classes().where("NOT doc_id <=> class_id")
    assert collect_sorted_rows(duplicates_df) == [(None, 6), (5, 4), (8, -7)]


def test_keeps_one_representative_per_group(odd_join):
    deduplicated_df = odd_join.representatives()
    corpora.assert_preserves_clashing_columns(deduplicated_df)
    ids = [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ]
    assert ids == [None, -7, 1, 2, 3, 4, 6, 6, 9, 20, 23, 2**62]


def test_empty_table(spark):
    assert drop_near_duplicates(corpora.documents(spark, [])).collect() == []


def test_deduplicates_hot_key_rows_with_salted_join(spark, without_broadcasts):
    repeated_text = corpora.make_random_text(1, 12)
    unique_text = corpora.make_random_text(2, 12)
    rows = [(1, repeated_text)] * 8_000 + [
        (2, f"{repeated_text} more"),
        (3, unique_text),
    ]
    deduplicated_df = ShingleJoin(corpora.documents(spark, rows)).representatives()
    assert "_salt" in corpora.get_executed_plan(deduplicated_df)
    assert sorted(deduplicated_df.collect()) == [(1, repeated_text), (3, unique_text)]
