"""Main text extraction from web pages by removing boilerplate that recurs within a host.

Every element subtree is hashed and the hashes are counted per host. Recurrence is measured per
slot, such as the first or last child of an element: if recurring subtrees together fill a slot on
most pages, all of them are removed. This catches section-specific menus and rotating ads. Content
unique to each page, such as comments, is removed if its markup identifies it or it is mostly links.

Pages are parsed twice rather than stored in parsed form, so only hashes are shuffled for the count.
"""

from collections import Counter, defaultdict
from collections.abc import Collection
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest, xxh64_intdigest

from tastekin.llm.documents import pack_columns, text_column, unpack_columns
from tastekin.llm.markup import Page
from tastekin.llm.words import make_text_udf
from tastekin.sources.scratch import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_MAX_LINK_SHARE = 0.6
_MIN_PAGES, _MIN_SHARE = 3, 0.5
_MIN_PAGES_IN_ARTICLE = 5
_MIN_SHARE_IN_ARTICLE = 0.9
# A subtree found with this fraction of a menu's or footer's occurrences is part of the same layout.
_MIN_COOCCURRENCE_SHARE = 0.9
# Treat a page's rarest variants as its article if removing them retains less than this fraction of
# the text.
_MIN_RETAINED_SHARE = 0.2
# These tags are normal in body text, so unlike other containers they do not indicate a layout.
_PROSE_TAGS = {
    "",
    *"blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre table ul".split(),
}

_SUBTREE_KEY = ["host", "subtree", "in_article"]
_SLOT = pa.struct({"frame": pa.int64(), "place": pa.int32()})
_SUBTREE = pa.struct(
    {
        "subtree": pa.int64(),
        "in_article": pa.bool_(),
        "unmarked": pa.bool_(),
        "parent": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "slots": pa.list_(_SLOT),
    }
)
_OUTLINE = pa.struct({"story": pa.binary(), "subtrees": pa.list_(_SUBTREE)})
_OUTLINE_SCHEMA = """
    story binary,
    subtrees array<struct<
        subtree: bigint, in_article: boolean, unmarked: boolean, parent: bigint,
        ends: array<bigint>, slots: array<struct<frame: bigint, place: int>>
    >>
"""


def _extract_host() -> Column:
    host = lower(regexp_extract(col("url").cast("string"), _HOST, 1))
    return nullif(host, lit("")).alias("host")


def _page_hash() -> Column:
    return xxhash64(text_column("html")).alias("page")


def _hash(*parts: int | str) -> int:
    return xxh64_intdigest(repr(parts).encode()) - 2**63


def _content_block_mask(page: Page) -> list[bool]:
    """Return whether each block qualifies as main text based on markup alone."""
    has_article = any(
        block.in_article and not block.surrounds_article for block in page.blocks
    )
    return [
        not block.surrounds_article
        and (block.in_article if has_article else block.link_share <= _MAX_LINK_SHARE)
        for block in page.blocks
    ]


def _strip_boilerplate(page: Page, template_hashes: Collection[int] = ()) -> str:
    """Return the page text without template subtrees and non-content blocks."""
    removed, removed_start = set(), len(page.blocks)
    for subtree in reversed(page.subtrees):
        if subtree.digest in template_hashes and subtree.blocks.start < removed_start:
            removed.update(subtree.blocks)
            removed_start = subtree.blocks.start
    retained = (
        i
        for i, is_content in enumerate(_content_block_mask(page))
        if is_content and i not in removed
    )
    return "\n".join(page.blocks[i].text for i in retained)


def _extract_page_text(page: Page, hits: list[dict]) -> str:
    """Return the main text, restoring the rarest template matches if too little text remains.

    Republished articles can fill a slot just like a template, but removing them leaves little text.
    """
    template_hashes = {hit["subtree"] for hit in hits}
    text = _strip_boilerplate(page, template_hashes)
    rare_counts = {hit["subtree"]: hit["n_pages"] for hit in hits if hit["rare"]}
    if not rare_counts:
        return text
    min_count = min(rare_counts.values())
    fallback_text = _strip_boilerplate(
        page, {h for h in template_hashes if rare_counts.get(h) != min_count}
    )
    return (
        text if len(text) >= _MIN_RETAINED_SHARE * len(fallback_text) else fallback_text
    )


def _locate_subtrees(page: Page) -> list[tuple]:
    """List each distinct subtree with its parent, the parent's first and last child, and its slots.

    A slot is a position within a frame, indexed from the start or the end. The frame is the parent,
    identified by its own position and ancestor tags. Outside an article, sibling containers with
    the same tag also form a frame, which exists only on pages that have such containers.
    """
    subtrees, children, roots = page.subtrees, [], []
    for i, subtree in enumerate(subtrees):
        child_indices = []
        while roots and subtrees[roots[-1]].blocks.start >= subtree.blocks.start:
            child_indices.append(roots.pop())
        children.append(child_indices[::-1])
        roots.append(i)
    content_cumsum = [0, *accumulate(_content_block_mask(page))]
    has_content = defaultdict(bool)
    for node in subtrees:
        has_content[node.digest] |= (
            content_cumsum[node.blocks.stop] > content_cumsum[node.blocks.start]
        )

    locations = {}
    stack = (
        [(roots, _hash(*(subtrees[i].digest for i in roots)), 0, 1)] if roots else []
    )
    while stack:
        siblings, parent, forward_frame, backward_frame = stack.pop()
        end_hashes = sorted(
            {subtrees[siblings[0]].digest, subtrees[siblings[-1]].digest}
        )
        tag_counts = Counter(subtrees[i].tag for i in siblings)
        seen_counts = defaultdict(int)
        for position, i in enumerate(siblings):
            digest, in_article, _, path, tag = subtrees[i]
            slots = [
                (forward_frame, position),
                (backward_frame, len(siblings) - 1 - position),
            ]
            if children[i]:
                stack.append(
                    (children[i], digest, *(_hash(*slot, path) for slot in slots))
                )
            if not in_article and tag not in _PROSE_TAGS:
                slots.append((_hash(forward_frame, tag), seen_counts[tag]))
                seen_counts[tag] += 1
                slots.append(
                    (_hash(backward_frame, tag), tag_counts[tag] - seen_counts[tag])
                )
            locations.setdefault(
                (digest, in_article), (has_content[digest], parent, end_hashes, [])
            )
            locations[digest, in_article][-1].extend(slots)
    return [(*key, *fields) for key, fields in locations.items()]


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Return ``host, page, story, subtrees`` for each page that has a host."""

    def build_outline(page: Page) -> tuple:
        return xxh64_digest(_strip_boilerplate(page).encode()), _locate_subtrees(page)

    def build_outlines(htmls: pa.Array) -> pa.Array:
        return pa.array([build_outline(Page(html.as_py())) for html in htmls], _OUTLINE)

    outline_col = make_text_udf(build_outlines, _OUTLINE_SCHEMA)(
        text_column("html")
    ).alias("outline")
    outlines = pages.select(_extract_host(), _page_hash(), outline_col).filter(
        "host IS NOT NULL"
    )
    return materialize(outlines.select("host", "page", "outline.*"), "outlines")


def _find_slot_templates(unique_pages: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Find recurring subtrees that mostly occur in slots dominated by recurring subtrees."""
    frames_expr = (
        "array_distinct(flatten(transform(subtrees, each -> each.slots.frame)))"
    )
    frame_counts = (
        unique_pages.selectExpr("host", f"explode({frames_expr}) AS frame")
        .groupBy("host", "frame")
        .agg(count("*").alias("n_framed"))
    )
    # Count each occurrence in its most frequent slot: a footer is always last, but third by chance.
    modal_slots = (
        occurrences.groupBy(*_SUBTREE_KEY, "n_pages", "share", "slots")
        .agg(F.sum("times").alias("times"))
        .selectExpr("*", "xxhash64(slots) AS use", "inline(slots)")
        .withColumn(
            "here",
            F.sum("times").over(Window.partitionBy(*_SUBTREE_KEY, "frame", "place")),
        )
        .withColumn(
            "most", F.max("here").over(Window.partitionBy(*_SUBTREE_KEY, "use"))
        )
        .filter("here = most")
        .select(*_SUBTREE_KEY, "n_pages", "share", "use", "times", "frame", "place")
    )
    modal_slots = materialize(modal_slots, "slots")
    slot_key = ["host", "in_article", "frame", "place"]
    template_slots = (
        modal_slots.groupBy(*slot_key, "share")
        .agg(
            F.sum("times").alias("n_filled"),
            count_distinct("subtree").alias("n_variants"),
        )
        .join(frame_counts, ["host", "frame"])
        .filter("n_filled >= share * n_framed")
        .select(*slot_key, "n_variants", "n_framed")
    )
    return (
        modal_slots.join(template_slots.filter("n_framed > 1"), slot_key)
        .groupBy(*_SUBTREE_KEY, "n_pages", "use", "times")
        .agg(F.min("n_variants").alias("n_variants"))
        .groupBy(*_SUBTREE_KEY, "n_pages")
        .agg(F.sum("times").alias("times"), F.max("n_variants").alias("n_variants"))
        .filter("2 * times > n_pages")
        .selectExpr("host", "subtree", "n_pages", "n_pages <= n_variants AS rare")
    )


def _find_cooccurring_subtrees(
    occurrences: DataFrame, templates: DataFrame
) -> DataFrame:
    """Find recurring subtrees that co-occur with a template at the start or end of their parent."""
    anchors = templates.filter("NOT rare").selectExpr(
        "host", "subtree AS anchor", "n_pages AS n_anchored"
    )
    return (
        occurrences.withColumn("anchor", explode("ends"))
        .groupBy(*_SUBTREE_KEY, "n_pages", "anchor")
        .agg(F.sum("times").alias("times"))
        .join(anchors.distinct(), ["host", "anchor"])
        .filter(f"times >= {_MIN_COOCCURRENCE_SHARE} * n_anchored")
        .groupBy(*_SUBTREE_KEY, "n_pages")
        .agg(F.sum("times").alias("times"))
        .filter("2 * times > n_pages")
        .selectExpr("host", "subtree", "n_pages", "false AS rare")
    )


def _detect_templates(
    outlines: DataFrame,
    min_pages: int = _MIN_PAGES,
    min_share: float = _MIN_SHARE,
    min_pages_in_article: int = _MIN_PAGES_IN_ARTICLE,
    min_share_in_article: float = _MIN_SHARE_IN_ARTICLE,
) -> DataFrame:
    min_pages_expr = f"if(in_article, {min_pages_in_article}, {min_pages})"
    unique_pages = outlines.groupBy("host", "story").agg(
        min_by("subtrees", "page").alias("subtrees")
    )
    unique_pages = materialize(unique_pages.drop("story"), "stories")
    subtrees = unique_pages.selectExpr("host", "inline(subtrees)")
    recurring = (
        subtrees.groupBy(*_SUBTREE_KEY)
        .agg(count("*").alias("n_pages"), count_distinct("parent").alias("n_parents"))
        .filter(f"n_pages >= {min_pages_expr}")
        .withColumn(
            "share", expr(f"if(in_article, {min_share_in_article}, {min_share})")
        )
    )
    recurring = materialize(recurring, "recurring")
    sitewide = (
        recurring.join(unique_pages.groupBy("host").count(), "host")
        .filter("n_pages >= share * count")
        .selectExpr("host", "subtree", "n_pages", "false AS rare")
    )
    # A subtree that recurs only within its parent, like a quoted line, is kept or removed with it.
    occurrences = (
        subtrees.join(recurring.filter(f"n_parents >= {min_pages_expr}"), _SUBTREE_KEY)
        .groupBy(*_SUBTREE_KEY, "n_pages", "share", "ends", "slots")
        .agg(count("*").alias("times"))
    )
    occurrences = materialize(occurrences, "uses")
    templates = materialize(
        sitewide.union(_find_slot_templates(unique_pages, occurrences)), "fillers"
    )
    return (
        templates.union(_find_cooccurring_subtrees(occurrences, templates))
        .groupBy("host", "subtree")
        .agg(F.max("n_pages").alias("n_pages"), F.min("rare").alias("rare"))
    )


def find_site_templates(
    pages: DataFrame,
    min_pages: int = _MIN_PAGES,
    min_share: float = _MIN_SHARE,
    min_pages_in_article: int = _MIN_PAGES_IN_ARTICLE,
    min_share_in_article: float = _MIN_SHARE_IN_ARTICLE,
) -> DataFrame:
    """Return ``host, subtree, n_pages, rare`` for each template subtree in pages (``url, html``).

    A subtree is recurring if it appears on at least ``min_pages`` pages of a host. It is a template
    if it also appears on ``min_share`` of the host's pages, if recurring subtrees together fill
    ``min_share`` of its slot, or if it nearly always co-occurs with a menu or footer. Stricter
    thresholds apply inside an element marked as the article, to preserve frequently quoted
    paragraphs. Pages are deduplicated by main text so that copies of an article are not mistaken
    for a template. A subtree is ``rare`` if its page count does not exceed the number of variants
    in its slot, in which case it is retained on pages with little other text.
    """
    thresholds = min_pages, min_share, min_pages_in_article, min_share_in_article
    return _detect_templates(_extract_outlines(pages), *thresholds)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the main ``text`` of each page (``url, html``), detecting templates if none are given.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or empty HTML produces empty text. Only markup is used if
    the URL is null or has no host, or if the host has too few pages. Long pages are not truncated,
    and duplicate rows are retained. Other columns are preserved, but an existing ``text`` column is
    replaced. Empty input produces empty output.

    Templates are joined on host and subtree, so each page receives only the templates it contains.
    """

    def extract(htmls: pa.Array, hits: pa.Array) -> pa.Array:
        texts = [
            _extract_page_text(Page(html.as_py()), page_hits.as_py() or [])
            for html, page_hits in zip(htmls, hits)
        ]
        return pa.array(texts, pa.string())

    outlines = _extract_outlines(pages)
    if templates is None:
        templates = materialize(_detect_templates(outlines), "templates")
    hits = (
        outlines.selectExpr("host", "page", "inline(subtrees)")
        .filter("unmarked")
        .join(templates, ["host", "subtree"])
        .groupBy("host", "page")
        .agg(collect_set(struct("subtree", "n_pages", "rare")).alias("hits"))
    )
    hits = materialize(hits, "hits")
    joined = pack_columns(pages, _extract_host(), _page_hash()).join(
        hits, ["host", "page"], "left"
    )
    text = arrow_udf(extract, "string")(text_column("row.html"), "hits")
    return unpack_columns(joined.withColumn("text", text), "text")
