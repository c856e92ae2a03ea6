import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookwarden.llm import fingerprints
from bookwarden.llm.fingerprints import (
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from bookwarden.sources.book import create_literal_df
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, get_physical_plan


def compute_similarities(spark, pairs):
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def test_fingerprints_match_iff_terms_in_idf_range_match(documents):
    rng = random.Random(0)
    mid_idf_terms = ["ant", "Bee", "cat", "DOG", "élan"]
    texts = [
        f"the {', '.join(rng.choices(mid_idf_terms, k=3))}. rare{i}" for i in range(120)
    ]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freq = Counter(term for terms in term_sets for term in terms)
    filtered_sets = [
        frozenset(term for term in terms if 0.2 <= math.log(120 / doc_freq[term]) <= 3)
        for terms in term_sets
    ]
    lexicon = build_lexicon(documents(texts), (0.2, 3))
    fp_by_id = dict(to_multiset(fingerprint(documents(texts), lexicon)).keys())
    assert lexicon.count() == 5
    assert (
        len(set(fp_by_id.values()))
        == len(set(filtered_sets))
        == len({(fp_by_id[i], terms) for i, terms in enumerate(filtered_sets)})
    )


def test_truncated_text_is_more_similar_than_unrelated_text(
    spark, documents, sample_texts
):
    lexicon = build_lexicon(documents(sample_texts))
    truncated_texts = [text[: len(text) * 9 // 10] for text in sample_texts]
    result_df = fingerprint(documents(sample_texts + truncated_texts), lexicon)
    fp_by_id = dict(to_multiset(result_df).keys())
    num_docs = len(sample_texts)
    truncated_scores = compute_similarities(
        spark, [(fp_by_id[i], fp_by_id[i + num_docs]) for i in range(num_docs)]
    )
    unrelated_scores = compute_similarities(
        spark, [(fp_by_id[i], fp_by_id[(i + 1) % num_docs]) for i in range(num_docs)]
    )
    assert (
        sum(
            truncated > unrelated
            for truncated, unrelated in zip(truncated_scores, unrelated_scores)
        )
        > 0.97 * num_docs
    )
    assert sum(unrelated_scores) < 0.02 * num_docs
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


@pytest.mark.parametrize("group_size", [100, 400], ids=["a third", "two thirds"])
def test_near_duplicates_remain_similar_when_they_skew_the_corpus(
    spark, documents, sample_texts, group_size
):
    # Synthetic near duplicates: changed case and spacing, an appended word, or an ending taken from another text.
    original = sample_texts[0]
    unrelated = sample_texts[1:201]
    reformatted = original.title().replace(" ", "  ")
    edit_length = len(original) // 4
    extended = [f"{original} {other.split()[0]}" for other in unrelated[:40]]
    edited = [original[:-edit_length] + other[:edit_length] for other in unrelated[:20]]
    near_duplicates = [reformatted, *extended, *edited]
    texts = [
        *[original] * (group_size - len(near_duplicates)),
        *near_duplicates,
        *unrelated,
    ]
    docs = documents(texts)
    skewed_fps, baseline_fps = (
        {
            texts[doc_id]: fp
            for doc_id, fp in to_multiset(fingerprint(docs, build_lexicon(corpus)))
        }
        for corpus in (docs, documents([original, *unrelated]))
    )

    def compare_to_original(fp_by_text, candidates):
        return compute_similarities(
            spark, [(fp_by_text[original], fp_by_text[text]) for text in candidates]
        )

    assert skewed_fps[reformatted] == skewed_fps[original]
    assert min(compare_to_original(skewed_fps, extended)) > 0.7
    assert compare_to_original(skewed_fps, edited) == pytest.approx(
        compare_to_original(baseline_fps, edited), abs=0.1
    )
    assert sum(compare_to_original(skewed_fps, unrelated)) < 0.02 * len(unrelated)


def test_similarity_is_fraction_of_non_empty_hashes_that_match(spark):
    assert compute_similarities(
        spark, [("A.1..2.", "A.1..2."), ("A.1..2.", "B.1...3"), ("A....", "B....")]
    ) == [1.0, 0.25, 0.0]


@pytest.mark.usefixtures("large_table_plans")
def test_edge_case_fingerprints_match_with_and_without_lexicon_broadcast(
    documents, monkeypatch
):
    docs = documents(
        [*EDGE_CASE_TEXTS, "x", "x"], [*range(len(EDGE_CASE_TEXTS)), None, None]
    ).withColumn("_term", F.lit(0))
    lexicon = build_lexicon(docs)
    fp_rows = to_multiset(fingerprint(docs, lexicon))
    fp_by_id = dict(fp_rows.keys())
    assert fp_rows.total() == len(EDGE_CASE_TEXTS) + 1
    assert fp_by_id[0] == fp_by_id[1] != fp_by_id[2]
    assert fp_by_id[None] == fp_by_id[EDGE_CASE_TEXTS.index("x")]
    monkeypatch.setattr(fingerprints, "_MOST_BROADCAST_TERMS", 0)
    assert to_multiset(fingerprint(docs, lexicon)) == fp_rows


def test_empty_input_returns_no_fingerprints(documents):
    assert fingerprint(documents([]), build_lexicon(documents([]))).isEmpty()
