"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ackline.llm import jobs, near_duplicates, parity
from ackline.llm.components import find_component_roots
from ackline.llm.near_duplicates import (
    keep_one_per_component,
    find_near_duplicate_components,
    find_similar_pairs,
)
from ackline.llm.parity import ShingleSets, sketch_blocks
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    apply_random_edits,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    collect_tuples,
    split_on_whitespace,
)


def shingles(text, width=5):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {hash(tuple(words[start : start + width])) for start in starts}


def reference_links(texts, width=5, percent=80):
    shingle_sets = [shingles(text, width) for text in texts]
    for i, j in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if min_size and 100 * min_size >= percent * max_size:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                yield i, j, overlap / (min_size + max_size - overlap)


def reference_components(rows):
    components = [{i} for i in range(len(rows))]
    for i, j, _ in reference_links([text for _, text in rows]):
        if components[i] is not components[j]:
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    for (doc_id, text), component in zip(rows, components):
        ids = {rows[member][0] for member in component} - {None}
        yield doc_id, len(shingles(text)), min(ids, default=None)


def generate_near_duplicates(seed, n_clusters=40):
    """Generate chains and clusters of variable-length texts with similarities around the threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(n_clusters):
        cluster = [generate_text(rng, int(2 ** rng.uniform(1, 9.5)), vocabulary=300)]
        for _ in range(rng.randrange(14)):
            parent = rng.choice(cluster)
            n_words = len(parent.split())
            extended = f"{parent} {generate_text(rng, rng.randrange(n_words // 3 + 2))}"
            edited = apply_random_edits(rng, parent, rng.randrange(n_words // 30 + 2))
            cluster.append(rng.choice([extended, edited]))
        texts += cluster
    rng.shuffle(texts)
    return texts


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = generate_near_duplicates(1, 10)
    sketches = ShingleSets.of_texts(pa.array(texts), 5).folded_sketches()
    for (i, a), (j, b) in combinations(enumerate(map(shingles, texts)), 2):
        distance = np.bitwise_count(sketches[i] ^ sketches[j]).sum()
        assert len(a ^ b) // 4 <= distance <= len(a ^ b)


@pytest.mark.parametrize(
    ("percent", "min_blocks", "surplus"), [(80, 64, 1.2), (80, 4, 0.9), (55, 64, 1.2)]
)
def test_similar_sets_share_a_prefix_block(monkeypatch, percent, min_blocks, surplus):
    monkeypatch.setattr(parity, "MIN_BLOCKS", min_blocks)
    monkeypatch.setattr(parity, "BLOCK_SURPLUS", surplus)
    texts = generate_near_duplicates(2, 80)
    keys, set_indices, required_matches = sketch_blocks(
        ShingleSets.of_texts(pa.array(texts), 5), percent
    )
    sketches = defaultdict(list)
    for key, set_index, n_required in zip(
        keys.tolist(), set_indices.tolist(), required_matches.tolist()
    ):
        sketches[set_index, n_required].append(key)
    prefixes = defaultdict(set)
    for (set_index, n_required), blocks in sketches.items():
        prefixes[set_index].update(sorted(blocks)[: len(blocks) - n_required + 1])
    assert all(
        prefixes[i] & prefixes[j] for i, j, _ in reference_links(texts, percent=percent)
    )


def test_finds_component_roots_for_long_path_star_and_self_loop(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(300, 400)]]
    edges += [(500, 500), (300, 999)]
    roots_df = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 300) for n in (*range(301, 400), 999)
    ]
    assert_same_rows(collect_tuples(roots_df), expected)


@pytest.mark.parametrize("tile_shingles", [near_duplicates.TILE_SHINGLES, 700])
def test_components_match_reference_for_clusters_and_edge_cases(
    spark, monkeypatch, tile_shingles
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(tile_shingles)
    base_text = generate_text(rng, 150)
    texts = generate_near_duplicates(tile_shingles) + [
        apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(200)
    ]
    texts += [
        "a b c d e f g h",
        "A B C D E F G H I",
        "a b c d e f g",
        "two words",
        "TWO  words",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    components_df = find_near_duplicate_components(create_documents_df(spark, rows))
    assert_same_rows(collect_tuples(components_df), reference_components(rows))


def test_similar_pairs_link_only_representatives(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 1500)
    texts = generate_near_duplicates(4, 25)
    shingle_sets = [shingles(text, 3) for text in texts]
    pairs_df, membership_df = find_similar_pairs(
        create_documents_df(spark, enumerate(texts)), width=3, percent=70
    )
    representative_ids = [
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    ]
    expected_pairs = [
        pair
        for pair in reference_links(texts, 3, 70)
        if set(pair[:2]) <= set(representative_ids)
    ]
    assert_same_rows(collect_tuples(pairs_df), expected_pairs)
    assert_same_rows(collect_tuples(membership_df), enumerate(representative_ids))


def test_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(5), 100)
    rows = [(None, text), (7, f"{text} more"), (3, text), (3, text), (3, "other")]
    rows += [(4, ""), (5, None), (None, None), (None, "no id")]
    docs_df = create_documents_df(spark, rows + rows[-3:])
    deduplicated_df = keep_one_per_component(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect_tuples(deduplicated_df, "doc_id", "text"), rows[3:])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_table_and_blank_texts(spark, rows):
    components_df = find_near_duplicate_components(create_documents_df(spark, rows))
    assert_same_rows(collect_tuples(components_df), reference_components(rows))


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(collect_tuples(jobs.near_duplicates(spark, sample_dir)), expected)
