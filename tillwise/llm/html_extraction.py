"""Extract the main text of web pages by removing boilerplate repeated across each site."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    size,
    struct,
)

from tillwise.llm.batches import map_texts, iter_text_slices
from tillwise.llm.corpus import unique_column_name
from tillwise.llm.html_outline import Element, Outline
from tillwise.llm.urls import extract_host
from tillwise.operators.execution import materialize
from tillwise.operators.joins import lookup_join

# Minimum number and fraction of a site's distinct pages that a subtree must appear on to count as template.
MIN_PAGES = 3
MIN_SHARE = 0.5
# Articles get copied and share lines, so plain paragraphs next to a page's own text need a higher threshold.
MIN_PROSE_SHARE = 0.9
# A container is a menu if link text makes up at least this fraction of each of its blocks.
MENU_LINK_SHARE = 2 / 3


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full page in ``html``.

    Removes the subtrees that `find_site_templates` finds for the host in ``url``. Menus, ads and comments
    often vary between pages, so elements marked up as such are also removed, as are link containers.
    If a page marks up its article, only that element is used. Character references are decoded,
    whitespace is collapsed, and blocks are joined with a space.

    Null or empty HTML yields empty text, and pages without a host have no template. Pages are
    scanned twice rather than cached. They are shuffled only if the templates are too large to
    broadcast, and even then pages from the largest hosts are not shuffled.
    """
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    # A host's template size is bounded by its average number of subtrees per page divided by min_share.
    share_map = map_from_entries(collect_list(struct("subtree", "share"))).alias(
        template_col
    )
    templates = materialize(
        find_site_templates(pages, min_pages, min_share)
        .groupBy(col("host").alias(host_col))
        .agg(share_map)
    )

    def extract_batch(htmls: pa.Array, share_maps: pa.Array) -> pa.Array:
        outlines = (
            Outline(html)
            for chunk in iter_text_slices(htmls)
            for html in chunk.to_pylist()
        )
        return pa.array(
            [
                get_article_text(page, dict(shares.as_py() or ()))
                for page, shares in zip(outlines, share_maps)
            ],
            pa.string(),
        )

    with_template = lookup_join(
        pages.withColumn(host_col, extract_host("url")), templates, host_col, "left"
    )
    text = arrow_udf(extract_batch, "string").asNondeterministic()("html", template_col)
    return with_template.withColumn("text", text).drop(host_col, template_col)


def find_site_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the recurring ``subtree`` hashes per ``host``, with the ``share`` of its pages containing each.

    Pages are deduplicated by text and structure so that a copied article is not mistaken for a template.
    """

    def hash_subtrees(htmls: pa.LargeStringArray) -> pa.ListArray:
        keys = [
            list(dict.fromkeys(element.key for element in Outline(html).elements))
            for html in htmls.to_pylist()
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    hashed = pages.select(
        extract_host("url").alias("host"),
        map_texts(hash_subtrees, "array<long>", "html").alias("subtrees"),
    )
    deduped = materialize(
        hashed.where((col("host") != "") & (size("subtrees") > 0)).distinct()
    )
    page_counts = materialize(
        deduped.groupBy("host")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    subtree_counts = (
        deduped.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    recurring = subtree_counts.where(col("count") >= min_pages).join(
        page_counts, "host"
    )
    shares = recurring.select(
        "host", "subtree", (col("count") / col("pages")).alias("share")
    )
    return shares.where(col("share") >= min_share)


def get_article_text(page: Outline, template: Mapping[int, float]) -> str:
    """Return the article text without menus or template blocks. ``template`` maps subtree hashes to page shares."""
    is_text = (
        link_chars < MENU_LINK_SHARE * len(block)
        for block, link_chars in zip(page.blocks, page.linked)
    )
    char_offsets, cum_text_blocks = (
        list(accumulate(values, initial=0))
        for values in (map(len, page.blocks), is_text)
    )

    def text_length(element: Element) -> int:
        return char_offsets[element.end] - char_offsets[element.first]

    def is_boilerplate(element: Element) -> bool:
        if element.is_prose:
            has_prose_parent = element.parent.is_prose
            return (
                not has_prose_parent
                and template.get(element.key, 0) >= MIN_PROSE_SHARE
                or is_menu(element)
            )
        return element.key in template or is_menu(element)

    def is_menu(element: Element) -> bool:
        is_candidate = (
            not element.is_prose
            or element.tag in ("ul", "ol", "td")
            and not element.in_article
        )
        return (
            is_candidate
            and cum_text_blocks[element.end] == cum_text_blocks[element.first]
        )

    if not page.blocks:
        return ""
    article = _find_article(page, text_length)
    # An element containing most of a marked-up article is never boilerplate, however often the article was copied.
    max_boilerplate_length = (
        text_length(article) / 2 if article.is_article else text_length(article) - 1
    )
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in page.elements:
        if text_length(element) <= max_boilerplate_length and is_boilerplate(element):
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
    keep_mask = [not depth for depth in accumulate(depth_deltas)]
    return " ".join(
        compress(
            page.blocks[article.first : article.end],
            keep_mask[article.first : article.end],
        )
    )


def _find_article(page: Outline, text_length: Callable[[Element], int]) -> Element:
    """Return the innermost article element with over half of the largest one's text, or the root if there is none."""
    articles = [element for element in page.elements if element.is_article]
    if not articles:
        return page.elements[-1]
    largest = max(articles, key=text_length)
    candidates = (
        element
        for element in articles
        if largest.first <= element.first and element.end <= largest.end
    )
    return next(
        element
        for element in candidates
        if 2 * text_length(element) > text_length(largest)
    )
