import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import documents, read_sample_rows, table
from tests.support import values
from tillhouse.llm import crowds, groups
from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.lsh_forest import LSHForestConfig, search, compute_minhash_signatures
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.queries import near_duplicates


def compute_expected_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_near_duplicates(texts, shingle_size):
    """Compute the expected rows by comparing every pair of documents that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = compute_expected_components(shingle_sets, edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in shingle_sets.items()
    ]


def test_sample_matches_brute_force_comparison(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = brute_force_near_duplicates(texts, 4)
    assert values(near_duplicates(spark, sample_dir)) == expected
    assert sum(not row[-1] for row in expected) > 20


def test_handles_threshold_boundary_transitive_matches_and_extreme_lengths(spark, draw):
    words = draw.words(129)
    other_words = draw.words(104)
    long_text = draw.text(60_000)
    texts = [" ".join(words[:count]) for count in (84, 129, 104)]
    texts += [
        " ".join(other_words),
        " ".join(other_words[:83]),
        long_text,
        draw.edited(long_text, 100),
    ]
    texts += [
        "Hi  there",
        "hi\nTHERE",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        None,
        "",
        " \t",
        "a " * 50,
    ]
    docs = documents(spark, texts)
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 5)
    assert [row[2] for row in expected[:11]] == [0, 0, 0, 3, 4, 5, 5, 7, 7, 9, 10]
    assert values(find_near_duplicates(docs)) == expected
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [row[0] for row in expected if row[-1]]


@pytest.mark.usefixtures("without_broadcasts")
def test_finds_all_near_threshold_matches_in_large_buckets(spark, draw, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_DOCUMENTS", 30)
    original = draw.text(100)
    dense_base = draw.text(100)
    notice = draw.text(60)
    # Most of these variants are connected only through the original, or not at all.
    texts = [draw.edited(original, draw.choice([2, 2, 3])) for _ in range(200)] + [
        original
    ]
    texts += [f"{dense_base} {draw.text(1)}" for _ in range(60)] + [dense_base] * 60
    texts += [f"{notice} {draw.text(12)}" for _ in range(80)]
    assert (
        90
        < len(
            {row[2] for row in brute_force_near_duplicates(dict(enumerate(texts)), 5)}
        )
        < 160
    )
    # This original is not in the corpus, so its variants match only if their edits overlap.
    omitted_original = draw.text(120)
    texts += [draw.edited(omitted_original, 2) for _ in range(150)]
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 5)
    assert values(find_near_duplicates(documents(spark, texts))) == expected


def test_candidate_count_grows_linearly_with_cluster_size(spark, draw):
    original = draw.text(200)
    docs = documents(spark, [f"{original} {draw.text(1)}" for _ in range(2_000)])
    candidates, _ = search(
        compute_minhash_signatures(
            select_id_and_text(docs, "doc_id", "text"), LSHForestConfig()
        ),
        LSHForestConfig(),
    )
    assert 1_999 <= candidates.count() < 3 * 2_000


def test_clusters_variants_of_one_original_without_all_pairs_comparison(
    spark, draw, monkeypatch
):
    tile_row_counts, build_tiles = [], crowds._tiles
    monkeypatch.setattr(
        crowds,
        "_tiles",
        lambda df: tile_row_counts.append(build_tiles(df).count()) or build_tiles(df),
    )
    original = draw.text(100)
    texts = [draw.edited(original, 2 + n % 2) for n in range(600)]
    texts.insert(300, original)
    result = find_near_duplicates(documents(spark, texts))
    assert values(result) == brute_force_near_duplicates(
        dict(enumerate(texts)), 5
    ) and not any(tile_row_counts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = table(
        spark, "documents", [(None, "a b"), (7, "a b"), (7, "a b"), (9, "A b")]
    )
    assert values(find_near_duplicates(docs)) == [
        (None, 1, None, True),
        (7, 1, 7, True),
        (7, 1, 7, True),
        (9, 1, 7, False),
    ]
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_components_are_complete_when_edges_are_contracted_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "_LINKS_PER_TASK", 50)
    edges = np.random.default_rng(1).integers(-150, 150, (200, 2)).tolist()
    result = groups.find_connected_components(
        spark.createDataFrame(edges, "id long, other long")
    )
    component_ids = compute_expected_components(range(-150, 150), edges)
    assert values(result) == [
        (n, root) for n, root in component_ids.items() if n != root
    ]
