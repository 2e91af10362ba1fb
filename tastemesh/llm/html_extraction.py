"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree, where regions with the same path share a node.
Content repeated across pages is treated as template: the higher the entropy of a node's layout
and text, the higher its importance. The tree is a table of nodes built by aggregation, so no task
has to hold an entire host in memory. Low-importance subtrees are then pruned from each page.

Entropy alone cannot distinguish an article from user comments or rotating ads, and gives no signal
for single-page hosts, so markup hints are also used where available.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import add, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    length,
    log,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh.llm import batches, dom
from tastemesh.llm.columns import null_to_empty
from tastemesh.llm.dom import Block, Region
from tastemesh.llm.joins import prepare_hash_join_side
from tastemesh.plans.skew import broadcast_if_small
from tastemesh.plans.staging import stage

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
# A node's descendants are weighted by ATTENUATION ** n_styles, and its own layout by the remainder.
ATTENUATION = 0.9
# Smooth entropies with this many pseudo-pages of different text, since two or three pages are weak evidence.
PRIOR_PAGES = 2
# Minimum share of a site's important text for a subtree to count as the article, with and without the title.
TITLED_SHARE, UNTITLED_SHARE = 0.25, 0.5
REGION_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "style": pa.int64(),
        "mark": pa.int8(),
        "is_part": pa.bool_(),
    }
)
BLOCK_TYPE = pa.struct(
    {
        "region": pa.int32(),
        "text": pa.string(),
        "plain_chars": pa.int32(),
        "is_title": pa.bool_(),
    }
)
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "page": pa.int64(),
        "regions": pa.list_(REGION_TYPE),
        "blocks": pa.list_(BLOCK_TYPE),
    }
)


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.5, use_marks: bool = True
) -> DataFrame:
    """Extract the main text from each row's `html`, returning only `page_id`, `url`, `text` and `n_chars`.

    Blocks are joined with newlines in document order. Null, empty or template-only HTML yields
    empty text. A page whose URL is null or has no host is treated as its own site.
    Pages with identical text are counted once in the tree, so duplicate rows do not affect scores.
    If `use_marks` is False, markup hints are ignored and only the style tree is used.
    """
    host = lower(regexp_extract(null_to_empty("url"), HOST_PATTERN, 1)).alias("host")
    html_df = pages.select(
        col("page_id").cast("bigint"), "url", host, null_to_empty("html").alias("html")
    )
    parsed_df = stage(
        html_df.mapInArrow(
            partial(_parse_pages, use_marks=use_marks), from_arrow_schema(PAGE_SCHEMA)
        ),
        compact=True,
    )

    # Collect scores per layout: pages with the same nodes share them, and a site has few distinct layouts.
    with_layout_df = parsed_df.withColumn("layout", col("regions.node"))
    layouts_df = (
        with_layout_df.select("layout")
        .distinct()
        .select(xxhash64("layout").alias("layout_id"), "layout")
    )
    layout_nodes_df = layouts_df.select(
        "layout_id", explode(array_distinct("layout")).alias("node")
    )
    node_stats = collect_list(
        struct("node", "n_styles", "presentation", "content", "bulk")
    ).alias("nodes")
    layout_stats_df = broadcast_if_small(
        layout_nodes_df.join(
            prepare_hash_join_side(build_style_tree(parsed_df)), "node"
        )
        .groupBy("layout_id")
        .agg(node_stats)
    )

    joined_df = with_layout_df.withColumn("layout_id", xxhash64("layout")).join(
        layout_stats_df, "layout_id"
    )
    prune = partial(_prune_pages, min_importance=min_importance)
    text_df = joined_df.select(*PAGE_SCHEMA.names, "nodes").mapInArrow(
        prune, "page_id bigint, url string, text string"
    )
    return text_df.withColumn("n_chars", length("text").cast("bigint"))


def build_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Compute `n_pages`, `n_styles`, `bulk` and two importance scores in [0, 1] for each `node`.

    bulk: average characters per page, excluding links and titles.
    presentation: entropy of the node's styles across its pages.
    content: one minus the entropy of each text's distribution across the node's pages, as a length-weighted
        average. Link text scores zero. Null if the node never contains text directly.
    """

    def group_page_counts(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy("node", *keys)
            .agg(count_distinct("page").alias("n"))
            .groupBy("node")
        )

    def weighted_sum(weight: Column | int) -> Column:
        return F.sum(col("n") * weight)

    style_stats_df = group_page_counts(
        parsed_df.select("page", inline("regions")), "style"
    ).agg(
        weighted_sum(1).alias("n_pages"),
        count("*").alias("n_styles"),
        weighted_sum(log("n")).alias("sameness"),
    )
    blocks_df = parsed_df.select(
        "page", col("regions.node").alias("nodes"), inline("blocks")
    ).selectExpr(
        "page",
        "nodes[region] AS node",
        "xxhash64(text) AS text",
        "length(text) AS chars",
        "plain_chars",
        "is_title",
    )
    text_stats_df = group_page_counts(
        blocks_df, "text", "chars", "plain_chars", "is_title"
    ).agg(
        weighted_sum(expr("IF(is_title, 0, plain_chars)")).alias("body_chars"),
        weighted_sum(col("chars")).alias("chars"),
        weighted_sum(col("plain_chars")).alias("plain_chars"),
        weighted_sum(col("plain_chars") * log("n")).alias("spread"),
    )
    return style_stats_df.join(text_stats_df, "node", "left").selectExpr(
        "node",
        "n_pages",
        "n_styles",
        "body_chars / n_pages AS bulk",
        "1 - coalesce(try_divide(sameness, n_pages * ln(n_pages)), 0) AS presentation",
        f"(plain_chars - spread / ln(n_pages + {PRIOR_PAGES})) / chars AS content",
    )


def _parse_pages(
    rows: Iterator[pa.RecordBatch], use_marks: bool
) -> Iterator[pa.RecordBatch]:
    def parse_page(page_id: int | None, url: str | None, host: str, html: str) -> tuple:
        regions, blocks = dom.parse(html, dom.stable_hash(host or html))
        if use_marks:
            blocks = _remove_boilerplate(regions, blocks)
        else:
            regions = [region._replace(mark=dom.PLAIN) for region in regions]
            blocks = [block._replace(is_title=False) for block in blocks]
        return (
            page_id,
            url,
            dom.stable_hash("\n".join(block.text for block in blocks)),
            regions,
            blocks,
        )

    for batch in batches.slice_batches(rows, "html"):
        yield batches.from_tuples(
            [parse_page(**page) for page in batch.to_pylist()], PAGE_SCHEMA
        )


def _prune_pages(
    rows: Iterator[pa.RecordBatch], min_importance: float
) -> Iterator[pa.RecordBatch]:
    def extract_page_text(
        regions: list[dict], blocks: list[dict], nodes: list[dict]
    ) -> str:
        regions, stats_by_node = [Region(**region) for region in regions], {
            node["node"]: node for node in nodes
        }
        node_stats = [stats_by_node[region.node] for region in regions]
        important_blocks = _filter_by_importance(
            regions, [Block(**block) for block in blocks], node_stats, min_importance
        )
        return "\n".join(
            block.text
            for block in _select_main_content(regions, important_blocks, node_stats)
        )

    for batch in rows:
        pages = zip(batch["regions"], batch["blocks"], batch["nodes"])
        texts = pa.array(
            [extract_page_text(*(field.as_py() for field in page)) for page in pages],
            pa.string(),
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _filter_by_importance(
    regions: Sequence[Region],
    blocks: list[Block],
    node_stats: Sequence[dict],
    limit: float,
) -> list[Block]:
    """Drop blocks in subtrees whose composite importance is below `limit`.

    Composite importance combines a region's presentation score with the length-weighted scores of its contents.
    A subtree is protected if it contains a landmark, an important title or the longest important block.
    """
    char_counts = [0] * len(regions)
    weighted_scores = [0.0] * len(regions)
    for block in blocks:
        char_counts[block.region] += len(block.text)
        weighted_scores[block.region] += (
            len(block.text) * node_stats[block.region]["content"]
        )
    direct_char_counts = char_counts.copy()
    composite_scores = [0.0] * len(regions)
    for index, region in reversed(list(enumerate(regions))):
        content_weight = ATTENUATION ** node_stats[index]["n_styles"]
        content_score = weighted_scores[index] / max(char_counts[index], 1)
        composite_scores[index] = (1 - content_weight) * node_stats[index][
            "presentation"
        ] + content_weight * content_score
        if index:
            char_counts[region.parent] += char_counts[index]
            weighted_scores[region.parent] += (
                char_counts[index] * composite_scores[index]
            )

    def is_important(index: int) -> bool:
        # Text directly between child regions is scored as a separate leaf, with no presentation component.
        importance = (
            composite_scores[index]
            if direct_char_counts[index] == char_counts[index]
            else node_stats[index]["content"]
        )
        return importance >= limit or regions[index].mark == dom.LANDMARK

    important_blocks = [block for block in blocks if is_important(block.region)]
    max_plain_chars = max((block.plain_chars for block in important_blocks), default=0)
    protected = [region.mark == dom.LANDMARK for region in regions]
    for block in important_blocks:
        protected[block.region] |= (
            block.is_title or block.plain_chars == max_plain_chars
        )
    protected = _aggregate_subtrees(regions, protected, or_)
    pruned = _propagate_flags(
        regions,
        [
            score < limit and not is_protected
            for score, is_protected in zip(composite_scores, protected)
        ],
    )
    return [block for block in important_blocks if not pruned[block.region]]


def _remove_boilerplate(regions: Sequence[Region], blocks: list[Block]) -> list[Block]:
    """Drop blocks in regions marked as definite or likely boilerplate.

    A likely boilerplate region is kept as an article wrapper if it contains most of the text
    and the page's title (or the first landmark, if there is no title).
    """
    title_regions = {block.region for block in blocks if block.is_title}
    anchors = (
        title_regions
        or [
            index for index, region in enumerate(regions) if region.mark == dom.LANDMARK
        ][:1]
    )
    contains_anchor = _aggregate_subtrees(
        regions, [index in anchors for index in range(len(regions))], or_
    )
    definite_boilerplate = _propagate_flags(
        regions, [region.mark == dom.FURNITURE for region in regions]
    )
    char_counts = _count_plain_chars(
        regions, [block for block in blocks if not definite_boilerplate[block.region]]
    )
    wrapper_flags = [
        has_anchor and 2 * n_chars > char_counts[0]
        for has_anchor, n_chars in zip(contains_anchor, char_counts)
    ]
    likely_boilerplate = [
        region.mark == dom.SUSPECT and not is_wrapper
        for region, is_wrapper in zip(regions, wrapper_flags)
    ]
    is_boilerplate = _propagate_flags(
        regions, list(map(or_, definite_boilerplate, likely_boilerplate))
    )
    return [block for block in blocks if not is_boilerplate[block.region]]


def _select_main_content(
    regions: Sequence[Region], blocks: list[Block], node_stats: Sequence[dict]
) -> list[Block]:
    """Select the blocks in the landmark enclosing the title, or else the region with the most text site-wide.

    Without a landmark, use the smallest complete enclosing subtree that has multiple blocks and the
    minimum share of the site's text. This excludes unmarked comments, even if longer than the article.
    """
    if not blocks:
        return []
    n_blocks, avg_chars = [0] * len(regions), [0.0] * len(regions)
    for block in blocks:
        n_blocks[block.region] += 1
    # Count each node's `bulk` once, even if several regions map to it.
    for index in {
        regions[block.region].node: block.region for block in blocks
    }.values():
        avg_chars[index] = node_stats[index]["bulk"]
    in_landmark = _propagate_flags(
        regions, [region.mark == dom.LANDMARK for region in regions]
    )
    anchor = max(
        blocks,
        key=lambda block: (
            block.is_title,
            in_landmark[block.region],
            avg_chars[block.region],
        ),
    )
    n_blocks, avg_chars = (
        _aggregate_subtrees(regions, values, add) for values in (n_blocks, avg_chars)
    )
    min_chars = avg_chars[0] * (TITLED_SHARE if anchor.is_title else UNTITLED_SHARE)

    def is_content_root(index: int) -> bool:
        if in_landmark[anchor.region]:
            return regions[index].mark == dom.LANDMARK
        return index == 0 or (
            n_blocks[index] > 1
            and avg_chars[index] >= min_chars
            and not regions[index].is_part
        )

    content_root = anchor.region
    while not is_content_root(content_root):
        content_root = regions[content_root].parent
    in_main_content = _propagate_flags(
        regions, [index == content_root for index in range(len(regions))]
    )
    return [block for block in blocks if in_main_content[block.region]]


def _count_plain_chars(regions: Sequence[Region], blocks: Sequence[Block]) -> list[int]:
    char_counts = [0] * len(regions)
    for block in blocks:
        char_counts[block.region] += block.plain_chars
    return _aggregate_subtrees(regions, char_counts, add)


def _aggregate_subtrees[T](
    regions: Sequence[Region], values: list[T], combine: Callable[[T, T], T]
) -> list[T]:
    """Combine each region's value with those of all its descendants, in place."""
    for index in range(len(regions) - 1, 0, -1):
        values[regions[index].parent] = combine(
            values[regions[index].parent], values[index]
        )
    return values


def _propagate_flags(regions: Sequence[Region], flags: list[bool]) -> list[bool]:
    """Propagate each set flag to all of the region's descendants, in place."""
    for index in range(1, len(regions)):
        flags[index] |= flags[regions[index].parent]
    return flags
