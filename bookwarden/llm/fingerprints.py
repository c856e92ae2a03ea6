"""I-Match fingerprints with randomized lexicons (Chowdhury et al., 2002; Kołcz et al., 2004), without Python UDFs.

The *lexicon* contains the terms within an inverse document frequency (IDF) range, which excludes both very common terms
and rare, noisy ones. A text's distinct lexicon terms are sorted and hashed, once for the full lexicon and once for each
of several random subsets. An edit only changes the hashes of the subsets that contain an affected term. Subsets are
grouped into levels, each sampling a quarter as many terms as the previous one, so that a text of any length has some
subsets containing only a few of its terms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.tables import stored
from bookwarden.operators.joins import lookup_join

# Covers document frequencies from 1/2 down to 1/10,000. A text whose duplicates make up a third of the corpus
# therefore keeps every term that appears in at most a quarter of the other documents.
DEFAULT_IDF_BAND = (math.log(2), math.log(10_000))

_MIN_LEXICON_FRACTION = 1 / 3
_LEVELS = 5
_SUBSET_BITS = 3
_MOST_BROADCAST_TERMS = 2_000_000


def _terms(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = DEFAULT_IDF_BAND,
    text: str = "text",
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` = ln(documents / documents with the term) for terms within ``idf_band``.

    Each row counts as one document. Regardless of corpus size, the lexicon has at most ``exp(max idf)`` times as many
    terms as an average document.
    """
    terms_df = docs.select(
        F.explode(
            F.array_distinct(
                F.transform(_terms(F.col(text)), lambda term: F.xxhash64(term))
            )
        )
    )
    idf = F.ln(F.lit(docs.count()) / F.count("*")).alias("idf")
    return stored(
        terms_df.toDF("term")
        .groupBy("term")
        .agg(idf)
        .filter(F.col("idf").between(*idf_band))
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each text: dot-separated hex hashes, left blank for empty subsets.

    Identical texts have identical fingerprints. If the lexicon covers less than a third of a text's distinct terms (for
    example, when its near-duplicates dominate the corpus), all of its terms are hashed, because the few lexicon terms
    may be just the edits. A text with no terms is hashed as a raw string, and null text is treated as empty.

    Rows are deduplicated on keys and text, null keys are treated as regular values, and other columns are ignored.
    Input that is already partitioned by one of the keys is not shuffled again.
    """
    full_text = F.coalesce(F.col(text), F.lit(""))
    term_hashes = F.array_distinct(
        F.transform(_terms(full_text), lambda term: F.xxhash64(term))
    )
    terms_df = docs.select(
        *keys, F.xxhash64(full_text).alias("_whole"), term_hashes.alias("_terms")
    )
    terms_df = terms_df.select(
        *keys, "_whole", F.explode_outer("_terms").alias("_term")
    )
    lookup_df = lexicon.select(
        F.col("term").alias("_term"), F.lit(True).alias("_is_known")
    )
    if lexicon.count() <= _MOST_BROADCAST_TERMS:
        joined_df = terms_df.join(F.broadcast(lookup_df), "_term", "left")
    else:
        joined_df = lookup_join(terms_df, lookup_df, "_term")
    seeded_hash = F.when(F.col("_term").isNotNull(), F.xxhash64(F.lit(seed), "_term"))
    hashes_df = joined_df.groupBy(*keys, "_whole").agg(
        F.collect_set(F.when(F.col("_is_known"), seeded_hash)).alias("_known"),
        F.collect_set(F.when(F.col("_is_known").isNull(), seeded_hash)).alias(
            "_others"
        ),
    )
    is_covered = F.size("_known") >= _MIN_LEXICON_FRACTION * (
        F.size("_known") + F.size("_others")
    )
    selected_hashes = F.when(is_covered, F.col("_known")).otherwise(
        F.concat("_known", "_others")
    )
    selected_df = hashes_df.select(
        *keys, "_whole", F.sort_array(selected_hashes).alias("_draws")
    )
    doc_hash = F.when(F.size("_draws") > 0, F.xxhash64("_draws")).otherwise(
        F.col("_whole")
    )
    return selected_df.select(
        *keys,
        F.concat_ws(".", F.hex(doc_hash), _subset_hashes(F.col("_draws"))).alias(
            "fingerprint"
        ),
    )


def _subset_hashes(term_hashes: Column) -> Column:
    """Hash each subset of terms. A term's seeded hash determines its levels (low bits) and subsets (high bits)."""
    num_subsets = 2**_SUBSET_BITS

    def sample_terms(level_mask: Column) -> Column:
        return F.filter(term_hashes, lambda h: h.bitwiseAND(level_mask) == 0)

    def split_into_subsets(sampled: Column, level: Column) -> Column:
        def get_subset_id(term_hash: Column) -> Column:
            return F.call_function(
                "shiftright", term_hash, 32 + _SUBSET_BITS * level
            ).bitwiseAND(num_subsets - 1)

        subset_ids = F.lit(list(range(num_subsets)))
        return F.transform(
            subset_ids,
            lambda subset_id: F.filter(
                sampled, lambda h: get_subset_id(h) == subset_id
            ),
        )

    def hash_subset(subset: Column) -> Column:
        return F.when(
            F.size(subset) > 0, F.hex(F.shiftrightunsigned(F.xxhash64(subset), 32))
        ).otherwise("")

    levels = F.transform(
        F.lit([4**level - 1 for level in range(_LEVELS)]), sample_terms
    )
    return F.transform(F.flatten(F.transform(levels, split_into_subsets)), hash_subset)


def fingerprint_similarity(col: Column, other: Column) -> Column:
    """Return the fraction of matching hashes, ignoring subsets that are empty in both fingerprints.

    The result is 1 for identical texts and close to 0 for unrelated ones.
    """
    matches = F.zip_with(
        F.split(col, r"\."),
        F.split(other, r"\."),
        lambda a, b: F.when((a != "") | (b != ""), (a == b).cast("double")),
    )
    return F.aggregate(
        F.array_compact(matches),
        F.struct(F.lit(0.0).alias("equal"), F.lit(0).alias("all")),
        lambda acc, x: F.struct(
            (acc["equal"] + x).alias("equal"), (acc["all"] + 1).alias("all")
        ),
        lambda acc: acc["equal"] / acc["all"],
    )
