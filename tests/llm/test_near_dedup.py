import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import pyarrow as pa
import pytest

from hearthledger.llm import near_dedup, overlap_join
from hearthledger.llm.components import update_components, connected_components
from hearthledger.llm.lsh_forest import ForestConfig, candidate_links, search_forest
from hearthledger.llm.near_dedup import find_near_duplicates
from hearthledger.sources.scratch import create_local_df, materialize
from tests.comparing import rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    edge_case_rows,
    random_text,
    spaced_words,
)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in clean_rows(rows):
        words = spaced_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    labels = reference_connected_components(shingles, edges)
    return [
        (i, len(shingles[i]), labels[i], labels[i] == i)
        for i, _ in sorted(clean_rows(rows))
    ]


def test_matches_reference_on_pairs_chains_and_edge_cases(spark):
    tokens = [f"n{i}" for i in range(400)]
    rows = [
        *(
            (i, apply_random_edits(random_text(i // 2, 120), i, i % 4))
            for i in range(120)
        ),
        *((200 + i, " ".join(tokens[8 * i : 8 * i + 100])) for i in range(30)),
        *[(300, "a b c d e f g h"), (301, "A b c d e f g"), (302, "a b c d e f")],
        *[
            (310, "two words"),
            (311, "Two\nwords"),
            (312, "two words more"),
            (-313, "two words"),
        ],
        *edge_case_rows(),
    ]
    assert rows_of(
        find_near_duplicates(create_documents_df(spark, rows), 4)
    ) == reference_near_dedup(rows, 4)


def test_large_cluster_near_similarity_threshold_matches_reference(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    base_text = random_text("base", 150)
    boilerplate = random_text("boilerplate", 80)
    rows = [
        *((i, apply_random_edits(base_text, i, i % 6)) for i in range(400)),
        *(
            (
                i,
                f"{boilerplate} {apply_random_edits(random_text(i // 2, 40), i, i % 3)}",
            )
            for i in range(400, 800)
        ),
    ]
    assert rows_of(
        find_near_duplicates(create_documents_df(spark, rows), block_size=32)
    ) == reference_near_dedup(rows, 5)


def make_site_page(site, page_id, num_unique_words):
    """Build a synthetic page from a 40-word site template followed by words unique to the page."""
    template = (f"site{site}x{i}" for i in range(40))
    return " ".join([*template, *(f"p{page_id}x{i}" for i in range(num_unique_words))])


def test_finds_short_duplicates_among_many_longer_pages_with_same_template(spark):
    # Each pair shares 40 of its 50 words, but every shared prefix also matches many longer pages.
    pairs = [(50_314, 50_315), (51_332, 51_333)]
    rows = [
        *((i, make_site_page(i % 2, i, 18)) for i in range(40_000)),
        *(
            (i, make_site_page(site, i, 5))
            for site, pair in enumerate(pairs)
            for i in pair
        ),
    ]
    result_df = find_near_duplicates(create_documents_df(spark, rows), shingle_words=1)
    assert rows_of(result_df.filter("NOT kept"), "component_id", "doc_id") == pairs


@pytest.mark.parametrize("size", [2, 64, 65])
def test_candidates_stay_connected_with_more_partitions_than_entries(
    spark, configure, size
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(size + 1))
    # Synthetic signatures that differ in the first hash of every tree except one.
    rows = [(i, 100, bytes(8) + (bytes([i]) + bytes(7)) * 31) for i in range(size)]
    signatures_df = create_local_df(
        spark, rows, "doc_id long, n_shingles long, signature binary"
    )
    neighbours_df = materialize(search_forest(signatures_df, ForestConfig(0.8)))
    assert rows_of(neighbours_df, "doc_id", "crowded") == [
        (i, size > 64) for i in range(size)
    ]
    labels = reference_connected_components(
        range(size), rows_of(candidate_links(neighbours_df))
    )
    assert size > 64 or set(labels.values()) == {0}


@pytest.fixture
def work(monkeypatch):
    """Count the LSH forest's candidate edges and the posting pairs checked by the exact search."""
    counts = Counter()
    original_links = near_dedup.candidate_links
    original_confirmed = overlap_join._confirmed

    def candidate_links_spy(neighbours_df):
        counts["links"] += original_links(neighbours_df).count()
        return original_links(neighbours_df)

    def confirmed_spy(candidates_df, *args):
        counts["pairs"] += candidates_df.count()
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "candidate_links", candidate_links_spy)
    monkeypatch.setattr(overlap_join, "_confirmed", confirmed_spy)
    return counts


def make_teaser_pages(num_pages):
    """Build synthetic pages with a shared template and four teasers, each used on about 32 pages."""
    rng = random.Random(num_pages)
    template = random_text("template", 120)
    teasers = [random_text(f"teaser{i}", 15) for i in range(num_pages // 8)]
    pages = [[template, *rng.sample(teasers, 4)] for _ in range(num_pages)]
    pages += [[*page[:4], rng.choice(teasers)] for page in pages[::100]]
    return list(enumerate(map(" ".join, pages)))


def test_candidate_pairs_scale_linearly_with_recurring_teasers(spark, work):
    rows = make_teaser_pages(1000)
    expected = reference_near_dedup(rows, 5)
    assert rows_of(find_near_duplicates(create_documents_df(spark, rows))) == expected
    assert sum(not is_kept for *_, is_kept in expected) > 5
    baseline_pair_count = work.pop("pairs")
    find_near_duplicates(create_documents_df(spark, make_teaser_pages(4000)))
    assert work["pairs"] < 5 * baseline_pair_count


def test_duplicates_connected_only_through_original_need_few_candidates(spark, work):
    original = [f"w{i}" for i in range(200)]

    def make_near_duplicate(seed):
        edit_positions = random.Random(seed).sample(range(5, 195, 5), 4)
        return " ".join(
            f"e{seed}x{i}" if i in edit_positions else w for i, w in enumerate(original)
        )

    rows = [
        *((i, make_near_duplicate(i)) for i in range(2500)),
        (2500, " ".join(original)),
    ]
    assert rows_of(
        find_near_duplicates(create_documents_df(spark, rows)).filter("kept"), "doc_id"
    ) == [(0,)]
    assert work["links"] < 2 * len(rows) and work["pairs"] < 6 * len(rows)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_exact_search_alone_finds_all_components_for_any_base_set(spark, threshold):
    rng = random.Random(1)
    shingler = partial(near_dedup.shingle_sets, words=1)
    shingles, member_rows = {}, []
    for doc_id in range(600):
        topic, group_id = doc_id % 20, doc_id % 60
        words = [f"t{topic}x{i}" for i in range(8 + 2 * topic)]
        sample_rate = float(threshold) - rng.random() / 4
        shingles[doc_id] = {
            words[0],
            *(word for word in words if rng.random() < sample_rate),
        }
        base_shingles = next(
            shingler(pa.array([" ".join(words[: group_id // 20 * 12])]))
        ).tobytes()
        for within in (False, True):
            member_rows.append(
                (
                    doc_id,
                    within,
                    group_id,
                    doc_id,
                    " ".join(shingles[doc_id]),
                    base_shingles,
                )
            )
    margins = {
        (a, b): len(shingles[a] & shingles[b])
        - threshold * len(shingles[a] | shingles[b])
        for a, b in combinations(shingles, 2)
        if (a - b) % 20 == 0
    }
    expected = reference_connected_components(
        shingles, [pair for pair, margin in margins.items() if margin >= 0]
    )
    assert 0 in margins.values() and 100 < len(set(expected.values())) < 550

    members_df = create_local_df(
        spark, member_rows, f"{overlap_join.ID_SCHEMA}, text string, base binary"
    )
    empty_components_df = create_local_df(spark, [], "node long, component long")
    labels = dict(
        overlap_join.complete_components(
            empty_components_df, members_df, shingler, threshold
        ).collect()
    )
    assert {doc_id: labels.get(doc_id, doc_id) for doc_id in shingles} == expected


def test_update_merges_components_when_new_edges_share_one_node(spark):
    components_df = create_local_df(
        spark, [(i, i // 2 * 2) for i in range(400)], "node long, component long"
    )
    edges_df = create_local_df(
        spark, [(i, 999) for i in range(1, 300, 2)], "node long, other long"
    )
    expected = [(i, 0 if i < 300 else i // 2 * 2) for i in range(400)]
    assert rows_of(update_components(components_df, edges_df)) == [*expected, (999, 0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "alone in the corpus")]]
)
def test_handles_input_without_duplicates(spark, rows):
    assert rows_of(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == reference_near_dedup(rows, 5)


@pytest.mark.parametrize("copies", [1, 2])
def test_connected_components_of_paths_stars_and_random_graphs(spark, copies):
    rng = random.Random(0)
    edges = [
        *((i, i + 1) for i in range(500)),
        *((1999, i) for i in range(1000, 1999)),
        *((rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(500)),
        (5000, 5000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, edges * copies, "node long, other long")
    )
    assert rows_of(components_df) == sorted(expected.items())
