"""Extract the main text of web pages by removing each site's template (boilerplate).

Every element subtree is hashed, and Spark counts how many of a host's pages contain it. Subtrees that occur on a large
fraction or a large number of a host's pages form its template and are removed from all its pages. Adverts, menus and
comments vary in text between pages but keep their position, so each container is also hashed without its text. Such a
*slot* is part of the template if it meets the same thresholds and contains little of the pages' non-link text. The
remaining content, and all content on hosts with very few pages, is filtered using semantic markup.

Only hashes are shuffled for the counts. The templates are broadcast if they are small, and otherwise joined to the
subtrees of each page. The pages are then read a second time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_texts, broadcast_model
from tastegraph.llm.markup import ARTICLE, Block, Page, select_main_content
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import fits_broadcast, lookup, lookup_by

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Shares of a page's non-link text are stored as integer thousandths so that their sums are exact.
PER_MILLE = 1_000


@dataclass(frozen=True)
class TemplateRemoval:
    """Remove template subtrees: those on at least ``min_pages`` and at least ``min_share`` of a host's pages.

    At ``many_pages`` or more, ``min_share`` is waived, as each section or language of a large host has its own template.
    Inside an ``<article>``, ``min_article_share`` and twice ``min_pages`` are always required, as articles quote each
    other. Pages are deduplicated by main text before counting, so copies of an article never make it a template. A page
    whose URL is null or has no host has no template.

    A recurring slot is removed if it averages less than ``max_slot_share`` of its pages' non-link text, except on pages
    where it overlaps the main content. Each page is parsed in full by one task, regardless of length.
    """

    min_pages: int = 3
    min_share: float = 0.3
    min_article_share: float = 0.8
    many_pages: int = 50
    max_slot_share: float = 0.25

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and the ``n_template_blocks`` removed for each row.

        Character references are decoded, whitespace in a block is collapsed to one space, and blocks are joined with
        newlines; ``<br>`` also ends a block. Null or empty HTML and template-only pages yield an empty string.
        """
        outlines = _extract_page_outlines(pages)
        templates = materialize(self._templates(outlines), "templates")
        rows = pages.select("page_id", "url", "html", _host_hash(), _page_hash())
        if fits_broadcast(templates):
            templates_by_host: dict[int, dict[int, bool]] = {}
            for host, subtree, in_articles in templates.collect():
                templates_by_host.setdefault(host, {})[subtree] = in_articles
            broadcast_templates = broadcast_model(pages.sparkSession, templates_by_host)
            main_text = _main_text_column(
                "host", lambda host: broadcast_templates.value.get(host, {})
            )
        else:
            rows = lookup_by(
                rows,
                _match_page_templates(outlines, templates),
                ["host", "page"],
                "left",
                skewed_like=outlines,
            )
            main_text = _main_text_column(
                "template", lambda entries: dict(entries or ())
            )
        return rows.select("page_id", "url", main_text.alias("main")).select(
            "page_id",
            "url",
            "main.text",
            F.length("main.text").cast("long").alias("n_chars"),
            "main.n_template_blocks",
        )

    def templates(self, pages: DataFrame) -> DataFrame:
        """Return the template ``host`` and ``subtree`` hashes, and whether each also applies ``in_articles``."""
        return self._templates(_extract_page_outlines(pages))

    def _templates(self, outlines: DataFrame) -> DataFrame:
        outlines = outlines.filter("host IS NOT NULL AND content IS NOT NULL")
        deduplicated = (
            outlines.groupBy("host", "content")
            .agg(F.max("subtrees").alias("subtrees"))
            .drop("content")
        )
        deduplicated = materialize(deduplicated, "outlines")
        host_sizes = materialize(
            deduplicated.groupBy("host").agg(F.count("*").alias("n_pages")), "hosts"
        )

        subtrees = deduplicated.select("host", F.inline("subtrees")).groupBy(
            "host", "subtree"
        )
        counts = subtrees.agg(F.count("*").alias("n"), F.sum("share").alias("shares"))
        n, n_pages = F.col("n"), F.col("n_pages")
        has_low_share = F.col("shares") < self.max_slot_share * PER_MILLE * n
        recurring = lookup(
            counts.filter((n >= self.min_pages) & has_low_share),
            host_sizes,
            "host",
            skewed_like=deduplicated,
        )
        applies_in_articles = (n >= 2 * self.min_pages) & (
            n >= self.min_article_share * n_pages
        )
        templates = recurring.filter(
            (n >= self.min_share * n_pages) | (n >= self.many_pages)
        )
        return templates.select(
            "host", "subtree", applies_in_articles.alias("in_articles")
        )


def _host_hash() -> Column:
    hostname = F.regexp_extract(F.lower("url"), HOST_PATTERN, 1)
    return F.when(hostname != "", F.xxhash64(hostname)).alias("host")


def _page_hash() -> Column:
    return F.xxhash64("page_id", "url", "html").alias("page")


def _extract_page_outlines(pages: DataFrame) -> DataFrame:
    """Return each row's ``host`` and ``page`` hashes, plus ``content`` and ``subtrees`` (null if the HTML is null)."""
    return_type = "content long, subtrees array<struct<subtree: long, share: int>>"
    outline = map_texts(
        _build_outlines, return_type, F.when(_host_hash().isNotNull(), F.col("html"))
    )
    outlines = pages.select(
        _host_hash(),
        _page_hash(),
        F.when(F.isnotnull("html"), outline).alias("outline"),
    )
    return materialize(outlines.select("host", "page", "outline.*"), "pages")


def _match_page_templates(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the matching ``template`` entries per ``host`` and ``page``, so each map is bounded by its page's size."""
    subtrees = outlines.select(
        "host", "page", F.explode("subtrees.subtree").alias("subtree")
    )
    template = F.map_from_entries(
        F.collect_set(F.struct("subtree", "in_articles"))
    ).alias("template")
    matched = lookup_by(subtrees, templates, ["host", "subtree"])
    return materialize(matched.groupBy("host", "page").agg(template), "found")


def _build_outlines(html: pa.Array) -> pa.Array:
    subtrees_type = pa.list_(pa.struct({"subtree": pa.int64(), "share": pa.int32()}))
    outlines = [_build_outline(Page(page)) for page in html.to_pylist()]
    return pa.array(
        outlines, pa.struct({"content": pa.int64(), "subtrees": subtrees_type})
    )


def _build_outline(page: Page) -> tuple[int, list[tuple[int, int]]]:
    """Return a hash of the likely main content, and (hash, text share) per subtree and slot. Subtree shares are 0."""
    prefix_sums = [
        0,
        *itertools.accumulate(
            0 if block.is_link else len(block.text) for block in page.blocks
        ),
    ]
    char_counts = {tree.hash: 0 for tree in page.subtrees}
    for tree in page.subtrees:
        if tree.slot is not None:
            char_counts[tree.slot] = (
                char_counts.get(tree.slot, 0)
                + prefix_sums[tree.stop]
                - prefix_sums[tree.start]
            )
    shares = sorted(
        (subtree, PER_MILLE * n_chars // max(1, prefix_sums[-1]))
        for subtree, n_chars in char_counts.items()
    )
    return (
        xxhash.xxh3_64_intdigest(_join_block_texts(select_main_content(page.blocks)))
        >> 1,
        shares,
    )


def _main_text_column(
    column: str, get_template: Callable[..., Mapping[int, bool]]
) -> Column:
    """Extract each page's main text, removing the template that ``get_template`` returns for its ``column`` value."""

    def extract_main_texts(html, values):
        texts = [
            _extract_page_text(page.as_py(), get_template(value.as_py()))
            for page, value in zip(html, values)
        ]
        return pa.array(
            texts, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
        )

    return F.arrow_udf(extract_main_texts, "text string, n_template_blocks long")(
        "html", column
    )


def _extract_page_text(
    html: str | None, template: Mapping[int, bool]
) -> tuple[str, int]:
    """Return the main text and removed block count. ``template`` maps each hash to whether it applies in articles."""
    page = Page(html or "")
    deleted: set[int] = set()
    # Outer subtrees close last, so iterating in reverse deletes each block only once.
    for tree in reversed(page.subtrees):
        if (
            tree.start not in deleted
            and tree.hash in template
            and (not tree.scope & ARTICLE or template[tree.hash])
        ):
            deleted.update(range(tree.start, tree.stop))

    start, stop = _find_protected_range(
        page,
        select_main_content(
            block for block in page.blocks if block.number not in deleted
        ),
    )
    last_start = len(page.blocks)
    for tree in reversed(page.subtrees):
        if (
            tree.start < last_start
            and tree.slot in template
            and (tree.stop <= start or tree.start >= stop)
        ):
            deleted.update(range(tree.start, tree.stop))
            last_start = tree.start
    return _join_block_texts(
        select_main_content(
            block for block in page.blocks if block.number not in deleted
        )
    ), len(deleted)


def _find_protected_range(page: Page, main_blocks: list[Block]) -> tuple[int, int]:
    """Return the block range that is exempt from slot removal.

    This is the main content if the markup declares it. Otherwise it runs from the headline to the end of the
    container with the majority of the main text.
    """
    if not main_blocks:
        return 0, 0
    if main_blocks[0].scope:
        return main_blocks[0].number, main_blocks[-1].number + 1
    lengths = {block.number: len(block.text) for block in main_blocks}
    prefix_sums = [
        0,
        *itertools.accumulate(
            lengths.get(index, 0) for index in range(len(page.blocks))
        ),
    ]
    containers = (
        (tree.start, tree.stop) for tree in page.subtrees if tree.slot is not None
    )
    majority_spans = (
        span
        for span in containers
        if 2 * (prefix_sums[span[1]] - prefix_sums[span[0]]) > prefix_sums[-1]
    )
    start, stop = next(majority_spans, (0, len(page.blocks)))
    return (
        max(
            (
                block.number
                for block in main_blocks
                if block.is_headline and block.number < start
            ),
            default=start,
        ),
        stop,
    )


def _join_block_texts(blocks: list[Block]) -> str:
    return "\n".join(block.text for block in blocks)
