import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bookwarden.llm import jaccard_join, jobs
from bookwarden.llm.jaccard_join import drop_near_duplicates, similarity_groups
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, to_sorted_lines


def brute_force_clusters(texts, threshold=Fraction(3, 4), width=5):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((components[i], components[j]))
            components = (
                components
                if low == high
                else [low if label == high else label for label in components]
            )
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


def generate_near_duplicates(rng, vocabulary, num_words, num_variants):
    """Generate texts that are each a small edit of an earlier one, to cover a wide range of similarities."""
    versions = [rng.choices(vocabulary, k=num_words)]
    for _ in range(num_variants):
        words = list(rng.choice(versions))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = rng.choices(
            vocabulary, k=rng.randrange(3)
        )
        versions.append(words)
    return [" ".join(words) for words in versions]


@pytest.mark.parametrize(
    ("threshold", "width", "tile_size"), [(0.75, 5, 1_000), (0.5, 1, 7)]
)
def test_link_counts_and_components_match_brute_force(
    documents, threshold, width, tile_size
):
    rng, texts = random.Random(width), list(EDGE_CASE_TEXTS) * 2
    for vocab_size, num_words, num_variants in [
        (500, 150, 120),
        (500, 40, 80),
        (30, 12, 80),
        (3, 9, 40),
        (2, 3, 20),
    ]:
        texts += generate_near_duplicates(
            rng, [f"w{i}" for i in range(vocab_size)], num_words, num_variants
        )
    texts += [text.upper().replace(" ", "\t ") for text in texts[-150::10]]
    rng.shuffle(texts)
    clusters_df = similarity_groups(documents(texts), threshold, width, tile_size)
    assert sorted(to_multiset(clusters_df).elements()) == brute_force_clusters(
        texts, Fraction(threshold), width
    )


def test_sample_clusters_match_brute_force(spark, sample_book, sample_texts):
    assert sorted(
        to_multiset(jobs.near_duplicate_groups(spark, sample_book))
    ) == brute_force_clusters(sample_texts)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(documents, monkeypatch):
    captured_inputs = []
    original_tile_links = jaccard_join.tile_links
    monkeypatch.setattr(
        jaccard_join,
        "tile_links",
        lambda *args: captured_inputs.append(args[0]) or original_tile_links(*args),
    )
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(2_000)
    ]
    assert to_multiset(
        similarity_groups(documents(texts)).select("component_id", "n_links")
    ) == {(0, 1_999): 2_000}
    assert captured_inputs[0].isEmpty()


@pytest.mark.usefixtures("large_table_plans")
def test_keeps_one_row_per_cluster_with_inclusive_threshold(documents):
    rows = [
        (5, "a b c d e f g"),
        (
            4,
            "A B C D E F G h",
        ),  # Shares 3 of 4 shingles with the row above, exactly the threshold
        (6, "b c d e f g x y"),
        (7, "repeated row"),
        (7, "repeated row"),
        (7, "another text under the same id"),
        (None, "repeated row"),
        (None, "without an id"),
        (8, None),
        (9, ""),
    ]
    ids, texts = zip(*rows)
    deduplicated_df = drop_near_duplicates(
        documents(texts, ids).withColumns({"id": F.lit("i"), "row": F.lit("r")})
    )
    assert to_sorted_lines(deduplicated_df) == [
        "4|A B C D E F G h|i|r",
        "6|b c d e f g x y|i|r",
        "7|another text under the same id|i|r",
        "7|repeated row|i|r",
        "8||i|r",
        "9||i|r",
        "|without an id|i|r",
    ]


def test_handles_null_ids_and_empty_input(documents):
    docs = documents(["a", "a", "b", None], [None, 3, None, None]).withColumn(
        "size", F.lit(0)
    )
    assert to_sorted_lines(similarity_groups(docs)) == [
        "3|1|3|1",
        "|0||0",
        "|1|3|1",
        "|1||0",
    ]
    assert similarity_groups(documents([])).isEmpty()
