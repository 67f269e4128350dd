"""Tests for SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random

import pytest
import xxhash

from logweir.llm import queries
from logweir.llm.components import TASK_LINKS_SETTING, connected_components
from logweir.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from logweir.llm.workspace import workspace
from logweir.session import create_local_df, settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    find_connected_components,
    make_docs_df_from_texts,
    generate_text,
    sort_rows,
    add_typos,
    write_table,
)
from tests.support.results import collect_sorted_tuples

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None, width: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width, 0) + 1)
        ]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


@pytest.mark.usefixtures("crowded")
def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        " \n",
        "one",
        "One  TWO\tthree",
        "one two three",
        "a b c d",
        "a b c d e",
        "É a",
        "é a",
        "x y",
    ]
    texts += [
        add_typos(generate_text(seed % 3, 150), seed % 4, seed) for seed in range(200)
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = find_connected_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 4
    )
    actual_df = queries.simhash_duplicates(
        spark, write_table(make_docs_df_from_texts(spark, texts), tmp_path, "documents")
    )
    assert collect_sorted_tuples(
        actual_df, "doc_id", "fingerprint", "component_id", "group_size"
    ) == [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_id,
            component_ids.count(component_id),
        )
        for doc_id, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_hamming_link_components_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    nodes = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        nodes.append(((rng.choice(nodes) + 2**63) ^ flip_mask) - 2**63)
    nodes = sorted(set(nodes))
    nodes_df = create_local_df(spark, [(node,) for node in nodes], "node long")
    links = {
        frozenset(link)
        for link in collect_sorted_tuples(
            find_hamming_links(nodes_df, len(nodes), max_distance), "one", "other"
        )
    }
    assert find_connected_components(
        nodes, lambda *pair: frozenset(pair) in links
    ) == find_connected_components(
        nodes, lambda left, right: hamming_distance(left, right) <= max_distance
    )


@pytest.mark.parametrize("task_links", [20, 1_000_000])
def test_finds_connected_components_of_chain_star_and_pair(spark, task_links):
    chain = random.Random(1).sample(range(200), 200)
    links = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-5, -6),
        (-6, -5),
    ]
    with settings(spark, {TASK_LINKS_SETTING: task_links}), workspace(
        spark, "test"
    ) as ws:
        assignments = collect_sorted_tuples(
            connected_components(create_local_df(spark, links, "a long, b long"), ws),
            "node",
            "component",
        )
    groups = sorted(
        [node for node, node_component in assignments if node_component == component]
        for component in {component for _, component in assignments}
    )
    assert groups == [[-6, -5], list(range(200)), list(range(1000, 1300))]


def test_groups_edge_case_rows_and_keeps_one_row_per_group(odd_documents, no_documents):
    actual = collect_sorted_tuples(
        near_duplicate_groups(odd_documents), "doc_id", "fingerprint", "component_id"
    )
    expected = [
        (doc_id, reference_simhash(text), doc_id if (text or "").strip() else 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (doc_id, fingerprint & UINT64_MASK, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_rows(expected)

    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    non_blank_rows = {
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if (text or "").strip()
    }
    assert sort_rows(collect_sorted_tuples(deduped_df, "doc_id", "text")) == sort_rows(
        [(1, None), *non_blank_rows]
    )
    assert drop_near_duplicates(no_documents).isEmpty()
