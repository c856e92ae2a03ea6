"""An exact Jaccard self-join on word shingles using set-relation skipping (Wang et al., VLDB 2017).

:mod:`bookwarden.llm.prefix_index` implements *index-level skipping*; this module implements *answer-level skipping*.
Sets that share a selective prefix shingle are delta-encoded against a *pivot*, and those at a similar distance from it
form a *family*. For each candidate pair of families, only the pivots are intersected. Jaccard distance satisfies the
triangle inequality, which usually accepts or prunes all their pairs at once, so cost is linear in the number of
near-duplicates. Otherwise, each pair's overlap is derived from the pivot overlap and the deltas, in tiles of bounded
size. Set pairs are never materialised as rows: a tile emits a link count and one connectivity-preserving link per set.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.overlaps import tile_links
from bookwarden.llm.prefix_index import candidate_families
from bookwarden.llm.shingles import contenders, set_identity
from bookwarden.llm.tables import stored, exclude_keys
from bookwarden.operators.graphs import connected_components
from bookwarden.operators.joins import lookup_join

# A family id is its pivot id with the distance bucket index in the low bits.
_RING_MASK = 31
_SHINGLES_PER_SET = 250
_EPSILON = 1e-9
_SIDES = ("left", "right")


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    tile_size: int = 1_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group similar documents, returning ``key``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two rows are linked if their sets of ``shingle_size``-word
    shingles have a Jaccard similarity of at least ``threshold``. ``n_links`` is the number of other rows linked to a
    row, and ``component_id`` is the minimum key in its connected component.

    A text shorter than ``shingle_size`` words has one shingle; a null or blank text has no shingles or links. Duplicate
    rows and keys are treated as separate rows. Rows with null keys are included, but ``component_id`` is null only if
    every key in the component is null. Other columns are ignored. ``tile_size`` limits how many sets a task compares at
    once and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    rows = docs.select(
        key, F.octet_length(text), set_identity(text, shingle_size)
    ).toDF("key", "bytes", "of")
    rows = stored(rows.select("key", "bytes", "of.*"))
    by_set = rows.filter("size > 0").groupBy("set_key")
    set_stats = stored(
        by_set.agg(F.count("*").alias("copies"), F.min("key").alias("least"))
    )
    text_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    links = _find_similarity_links(
        stored(contenders(docs, text, text_bytes, shingle_size, exact_threshold)),
        set_stats,
        exact_threshold,
        tile_size,
    )
    return lookup_join(rows, _assign_components(set_stats, links), "set_key").select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum key in each group from :func:`similarity_groups`, preserving all columns.

    Null keys sort last. Ties between rows with the same key and text are broken by their JSON representation, and
    different texts with the same key are evaluated separately. Texts without words are not grouped and are kept.
    """
    row_id = F.struct(
        F.col(key).isNull().alias("no_key"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text"),
    )
    rows = docs.select(row_id.alias("id"), F.struct("*").alias("row"))
    groups = similarity_groups(
        rows.withColumn("text", F.col("row")[text]), threshold, shingle_size, key="id"
    )
    keep_flags = groups.groupBy("id").agg(
        F.expr("bool_or(id = component_id) AS stays"), F.count("*").alias("n")
    )
    duplicate_ids = stored(
        keep_flags.filter("NOT stays OR n > 1").select("id", "stays")
    )
    deduplicated = exclude_keys(rows, duplicate_ids, "id")
    tied_ids = duplicate_ids.filter("stays")
    if not tied_ids.isEmpty():
        tied_rows = lookup_join(rows, tied_ids, "id", "left_semi")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("id").agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def _assign_components(set_stats: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for every set that has duplicates or links."""
    components = connected_components(
        links.select("set_key", "partner")
    ).withColumnRenamed("node", "set_key")
    link_counts = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    joined = set_stats.join(link_counts, "set_key", "left").join(
        components, "set_key", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    component = F.coalesce("component", "set_key").alias("component")
    linked_sets = stored(
        joined.filter(n_links > 0).select(
            "set_key", "least", component, n_links.alias("n_links")
        )
    )
    component_ids = linked_sets.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    return lookup_join(linked_sets, component_ids, "component").select(
        "set_key", "component_id", "n_links"
    )


def _find_similarity_links(
    sets: DataFrame, set_stats: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return ``(set_key, partner, links)`` rows: connectivity-preserving edges with link counts to sum per set."""
    pivots, members = _assign_pivots(sets, set_stats, threshold)
    weight = 1 + (F.size("lost") + F.size("gained")) / _SHINGLES_PER_SET
    families = stored(
        members.groupBy("family").agg(
            F.max("distance").alias("radius"),
            F.sum("copies").alias("rows"),
            F.count("*").alias("sets"),
            F.min("set_key").alias("leader"),
            F.ceil(F.sum(F.ceil(weight)) / tile_size).alias("slices"),
        )
    )
    self_pairs = families.filter("sets > 1").select(
        F.col("family").alias("left"), F.col("family").alias("right")
    )
    pairs = stored(
        candidate_families(members, threshold, tile_size).unionByName(self_pairs)
    )
    pairs = _compare_pivots(pairs, families, pivots, float(1 - threshold))
    inferred_links = _whole_family_links(pairs.filter("all_linked"), members)
    verified_links = tile_links(
        _build_tiles(pairs.filter("NOT all_linked"), members, families, pivots),
        threshold,
    )
    return stored(inferred_links.unionByName(verified_links))


def _jaccard_distance(overlap: Column, left_size: Column, right_size: Column) -> Column:
    return 1 - overlap / (left_size + right_size - overlap)


def _assign_pivots(
    sets: DataFrame, set_stats: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the pivots, and one row per set with its family, prefix and deltas from its pivot.

    A pivot is the longest suffix of common shingles among its sets. For near-duplicates, this is the original set.
    """
    sets = sets.withColumn(
        "pivot_id", F.col("shared")[F.col("anchor_at")].bitwiseAND(~_RING_MASK)
    )
    suffix = F.slice("shared", F.col("anchor_at") + 1, F.size("shared"))
    longest_suffix = F.max_by(
        suffix, F.struct(F.size("shared") - F.col("anchor_at"), "set_key")
    )
    pivots = stored(sets.groupBy("pivot_id").agg(longest_suffix.alias("pivot")))
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
    deltas = lookup_join(sets, pivots, "pivot_id", "inner").select(
        "set_key",
        "size",
        "pivot_id",
        F.size("pivot").alias("pivot_size"),
        F.array_except("pivot", "shared").alias("lost"),
        F.array_except("shared", "pivot").alias("gained"),
        F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int")).alias(
            "prefix"
        ),
        (F.col("size") - F.size("shared")).alias("prefix_start"),
    )
    distance = _jaccard_distance(
        F.col("pivot_size") - F.size("lost"), F.col("size"), F.col("pivot_size")
    )
    members = deltas.dropDuplicates(["set_key"]).join(
        set_stats.select("set_key", "copies"), "set_key"
    )
    members = members.withColumns(
        {
            "distance": distance,
            "family": F.col("pivot_id") + F.floor(distance * _RING_MASK),
        }
    )
    return pivots, stored(members.drop("pivot_id", "pivot_size"))


def _with_pivots(pairs: DataFrame, pivots: DataFrame) -> DataFrame:
    """Add ``left_pivot`` and ``right_pivot`` to materialised family pairs."""
    keyed = joined = pairs.withColumns(
        {f"{side}_id": F.col(side).bitwiseAND(~_RING_MASK) for side in _SIDES}
    )
    for side in _SIDES:
        joined = lookup_join(
            joined,
            pivots.toDF(f"{side}_id", f"{side}_pivot"),
            f"{side}_id",
            "inner",
            keys_from=keyed,
        )
    return joined.drop("left_id", "right_id")


def _compare_pivots(
    pairs: DataFrame, families: DataFrame, pivots: DataFrame, max_distance: float
) -> DataFrame:
    """Prune family pairs that are too far apart to have any links, and flag those that are ``all_linked``."""
    overlap = F.size(F.array_intersect("left_pivot", "right_pivot"))
    pivot_distance = _jaccard_distance(
        overlap, F.size("left_pivot"), F.size("right_pivot")
    )
    pair_distances = _with_pivots(pairs, pivots).select(
        "left", "right", pivot_distance.alias("apart")
    )
    for side in _SIDES:
        family_stats = families.select(
            F.col("family").alias(side), F.struct("*").alias(f"{side}_family")
        )
        pair_distances = lookup_join(
            pair_distances, family_stats, side, "inner", keys_from=pairs
        )
    margin = F.col("left_family.radius") + F.col("right_family.radius") + _EPSILON
    candidates = pair_distances.filter(F.col("apart") - margin <= max_distance)
    return stored(
        candidates.withColumn("all_linked", F.col("apart") + margin <= max_distance)
    )


def _whole_family_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    directed_pairs = pairs.select("left_family", "right_family").union(
        pairs.filter("left != right").select("right_family", "left_family")
    )
    family_links = directed_pairs.groupBy("left_family.family").agg(
        F.sum("right_family.rows").alias("partners"),
        F.bool_or(F.col("left_family.family") == F.col("right_family.family")).alias(
            "includes_itself"
        ),
        F.min("left_family.leader").alias("partner"),
    )
    link_count = F.col("partners") - F.when(
        F.col("includes_itself"), F.col("copies")
    ).otherwise(0)
    member_links = lookup_join(
        members.select("family", "set_key", "copies"), family_links, "family", "inner"
    )
    leader_edges = pairs.select("left_family.leader", "right_family.leader", F.lit(0))
    return member_links.select("set_key", "partner", link_count.alias("links")).union(
        leader_edges
    )


def _build_tiles(
    pairs: DataFrame, members: DataFrame, families: DataFrame, pivots: DataFrame
) -> DataFrame:
    """Return one row per pair of slices in each family pair, with the pivot and sets of both sides."""
    family_ids = pairs.select(F.explode(F.array("left", "right")).alias("family"))
    slice_counts = families.join(family_ids.distinct(), "family").select(
        "family", "slices"
    )
    slices = (
        lookup_join(members.drop("prefix"), slice_counts, "family", "inner")
        .groupBy("family", F.pmod(F.xxhash64("set_key"), "slices"))
        .agg(F.collect_list(F.struct("set_key", "size", "copies", "lost", "gained")))
    )
    tiles = _with_pivots(pairs, pivots)
    for side in _SIDES:
        tiles = tiles.withColumn(
            f"{side}_no",
            F.explode(F.sequence(F.lit(0), F.col(f"{side}_family.slices") - 1)),
        )
    tiles = tiles.filter("left != right OR left_no <= right_no")
    for side in _SIDES:
        tiles = tiles.join(
            slices.toDF(side, f"{side}_no", f"{side}_sets"), [side, f"{side}_no"]
        )
    tiles = tiles.repartition("left", "left_no", "right", "right_no")
    return tiles.select("left_pivot", "left_sets", "right_pivot", "right_sets")
