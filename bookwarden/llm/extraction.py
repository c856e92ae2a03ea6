"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

Pages are parsed map-side, so only their visible blocks are shuffled. The token streams of a host's pages are
concatenated, a suffix array finds long substrings shared by distinct pages, and the blocks they cover are treated as
boilerplate. Repetition alone cannot handle single-page hosts, user comments or a sentence quoted in two articles, so
markup is also used: elements marked up as boilerplate are dropped, and repeated prose within a page's unique content is
kept unless it appears on nearly all of the host's pages.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.batches import apply_text_udf, to_string_list
from bookwarden.llm.host_repeats import (
    SHARD_KEY,
    RepeatConfig,
    TokenStream,
    count_repeats,
)
from bookwarden.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    Block,
    serialize_blocks,
    parse_blocks,
    deserialize_blocks,
)
from bookwarden.llm.tables import stored
from bookwarden.operators.joins import lookup_join

DEFAULT_REPEAT_CONFIG = RepeatConfig()

# Repetition levels of a block's text within its host. Level 1 is text that is repeated but not part of the template.
_UNIQUE, _TEMPLATE = 0, 2

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_SHARD_BYTES = 24_000_000
_MAX_NOTICE_LENGTH = 400


def extract_main_text(
    pages: DataFrame,
    repeats: RepeatConfig = DEFAULT_REPEAT_CONFIG,
    shard_pages: int = 1_000,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the ``key``, ``url`` and main ``text`` of each row, with one content block per line in page order.

    To bound task size, large hosts are hash-partitioned into shards of about ``shard_pages`` pages, or fewer if the
    pages are very long. Repeats are still counted across the whole host, so sharding does not affect the result.

    Null or empty HTML produces empty text. Pages with no parsable host are grouped as one host. Duplicate rows are
    preserved, but pages with identical blocks are counted once. Other columns are ignored.
    """

    def parse_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                serialize_blocks(parse_blocks(document))
                for document in to_string_list(documents)
            ],
            pa.binary(),
        )

    def extract_host(host_rows: pa.Table) -> pa.Table:
        return _extract_shard_texts(host_rows, repeats)

    def extract_shard(shard_rows: pa.Table, host_counts: pa.Table) -> pa.Table:
        return _extract_shard_texts(shard_rows, repeats, host_counts)

    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))
    df = pages.select(key, url, host, html).toDF("key", "url", "host", "html")
    blocks = apply_text_udf(parse_batch, "binary", "html").alias("blocks")
    output_schema = (
        f"key {pages.schema[key].dataType.simpleString()}, url string, text string"
    )
    num_shards = F.ceil(
        F.greatest(
            F.count("*") / shard_pages, F.sum(F.octet_length("html")) / _SHARD_BYTES
        )
    )
    large_hosts = stored(
        df.groupBy("host").agg(num_shards.alias("shards")).filter("shards > 1")
    )

    unsharded_df = lookup_join(df, large_hosts, "host", "left_anti").select(
        "key", "url", "host", blocks
    )
    texts_df = unsharded_df.groupBy("host").applyInArrow(extract_host, output_schema)
    if not large_hosts.isEmpty():
        shard = F.pmod(F.xxhash64("key", "url", "html"), "shards").alias("shard")
        sharded_df = lookup_join(df, large_hosts, "host", "inner").select(
            "key", "url", "host", shard, "shards", blocks
        )
        shards = sharded_df.groupBy(*SHARD_KEY)
        shards_with_counts = shards.cogroup(
            count_repeats(shards, repeats).groupBy(*SHARD_KEY)
        )
        texts_df = texts_df.unionByName(
            shards_with_counts.applyInArrow(extract_shard, output_schema)
        )
    return texts_df.toDF(key, url, "text")


def _extract_shard_texts(
    rows: pa.Table, repeats: RepeatConfig, host_counts: pa.Table | None = None
) -> pa.Table:
    """Extract the main texts of a whole host, or of one shard if ``host_counts`` is given."""
    payloads = to_string_list(rows["blocks"])
    pages = {
        payload: deserialize_blocks(payload) for payload in dict.fromkeys(payloads)
    }
    stream = TokenStream(list(pages.values()), repeats)
    repeat_levels = iter(
        (
            stream.spreads() if host_counts is None else stream.spreads_in(host_counts)
        ).tolist()
    )
    texts = {
        payload: _extract_page_text(page, [next(repeat_levels) for _ in page])
        for payload, page in pages.items()
    }
    text_array = pa.array([texts[payload] for payload in payloads], rows["url"].type)
    return pa.table({"key": rows["key"], "url": rows["url"], "text": text_array})


def _extract_page_text(blocks: list[Block], repeat_levels: list[int]) -> str:
    """Return the main text of a page, given its blocks and their repetition levels."""
    candidates = [i for i, block in enumerate(blocks) if not block.is_furniture]
    # No original content outside the boilerplate indicates a misleading wrapper, such as a form around the whole page.
    if all(
        blocks[i].is_link or (repeat_levels[i] > _UNIQUE and not blocks[i].is_prose)
        for i in candidates
    ):
        candidates = [
            i
            for i, block in enumerate(blocks)
            if block.zone == ARTICLE and block.is_prose
        ] or candidates
    # An article served under several URLs has no unique blocks, so treat its least repeated blocks as unique.
    min_level = min(
        (repeat_levels[i] for i in candidates if not blocks[i].is_link), default=_UNIQUE
    )
    unique = {
        i
        for i in candidates
        if repeat_levels[i] == min_level
        and (blocks[i].is_heading or not blocks[i].is_link)
    }
    region, is_article = _find_article_blocks(blocks, candidates, unique)
    content_styles = {(blocks[i].parent, blocks[i].kind) for i in unique}
    template_chars = sum(
        len(blocks[i].text) for i in region if repeat_levels[i] == _TEMPLATE
    )
    is_near_duplicate = template_chars > max(
        sum(len(blocks[i].text) for i in region) / 2, _MAX_NOTICE_LENGTH
    )

    def should_keep(i: int) -> bool:
        block = blocks[i]
        is_content = (block.parent, block.kind) in content_styles or (
            is_article and block.is_prose and not block.is_link
        )
        return i in unique or (
            is_content and (repeat_levels[i] < _TEMPLATE or is_near_duplicate)
        )

    return "\n".join(blocks[i].text for i in region if should_keep(i))


def _find_article_blocks(
    blocks: list[Block], candidates: list[int], unique: set[int]
) -> tuple[list[int], bool]:
    """Return the candidate block indices inside the article container, and whether a container was found.

    Falls back to all candidates if there is no container.
    """
    weights = [len(block.text) if i in unique else 0 for i, block in enumerate(blocks)]
    title_idx = next(
        (i for i in candidates if i in unique and blocks[i].is_heading), None
    )
    for zone in (ARTICLE, CONTENT):
        in_zone = [i for i in candidates if blocks[i].zone >= zone]
        if in_zone and sum(weights[i] for i in in_zone) >= sum(weights) / 5:
            lacks_title = (
                title_idx is not None
                and title_idx < in_zone[0]
                and not blocks[in_zone[0]].is_heading
            )
            return [title_idx] * lacks_title + in_zone, True
    if title_idx is None:
        return candidates, False
    # Walk up the title's ancestors until one contains at least half of the unique text, excluding the title.
    prefix_sums = [0, *accumulate(weights)]
    depths = [-1, *(block.joint_depth for block in blocks[1:]), -1]
    start, stop = title_idx, title_idx + 1
    while (depth := max(depths[start], depths[stop])) >= 0:
        while depths[start] >= depth:
            start -= 1
        while depths[stop] >= depth:
            stop += 1
        if (
            prefix_sums[stop] - prefix_sums[start] - weights[title_idx]
            >= (prefix_sums[-1] - weights[title_idx]) / 2
        ):
            break
    return [i for i in candidates if start <= i < stop], stop - start < len(blocks)
