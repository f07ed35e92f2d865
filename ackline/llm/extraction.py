"""Extract the main text of web pages by removing site templates.

The first pass hashes each page's DOM subtrees, and Spark counts how many of a host's pages contain
each one. The second pass removes the recurring subtrees, which identify the site template
regardless of markup. Boilerplate that varies between pages, such as ads and comments, cannot be
detected by frequency and is removed if the markup labels it as such.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator
from itertools import accumulate, compress

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.llm.expressions import sanitize_text
from ackline.llm.markup import PROSE_TAGS, Element, ParsedPage
from ackline.llm.shuffles import salted_left_join
from ackline.llm.sites import find_recurring_parts
from ackline.llm.words import chunk_batches

MAX_PAGE_FRACTION = 0.2
MIN_PAGES = 3
MAX_LINK_DENSITY = 0.7
HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_main_text(
    pages: DataFrame,
    max_fraction: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Extract ``text`` and ``n_template_blocks`` from ``html``, keeping ``page_id`` and ``url``.

    A subtree is part of the template if it appears on more than ``max_fraction`` of its host's
    pages and on at least ``min_pages``; pages with the same article count once. Paragraphs, lists
    and tables in a marked-up article are content and are never individually treated as template.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined by two line feeds. Null or empty HTML yields empty text, and malformed HTML is parsed
    on a best-effort basis. Pages whose URL is null or has no host are cleaned using markup only.
    """
    normalized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        _extract_host(F.col("url")).alias("host"),
        sanitize_text("html"),
    )
    subtree_hashes = normalized_pages.select("host", "text").mapInArrow(
        _hash_subtrees, "host string, content long, parts array<long>"
    )
    templates = find_recurring_parts(subtree_hashes, max_fraction, min_pages)
    return salted_left_join(
        normalized_pages, templates, "host", spread=F.struct("page_id", "url")
    ).mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, n_template_blocks long",
    )


def extract_page_text(
    page: ParsedPage, template_hashes: Container[int] = ()
) -> tuple[str, int]:
    """Return a page's main text and the number of its blocks within template subtrees."""
    template_mask = _build_block_mask(
        page, (e for e in _iter_removable_elements(page) if e.digest in template_hashes)
    )
    boilerplate_mask = _build_block_mask(
        page, (e for e in page.elements if e.is_furniture and not e.holds_story)
    )
    candidate_mask = [not (a or b) for a, b in zip(template_mask, boilerplate_mask)]
    content_elements = [element for element in page.elements if element.is_content]
    for region in (
        [element for element in content_elements if element.tag == "article"],
        content_elements,
    ):
        keep_mask = [
            a and b for a, b in zip(candidate_mask, _build_block_mask(page, region))
        ]
        if any(keep_mask):
            break
    else:
        block_info = zip(candidate_mask, page.link_chars, page.blocks)
        keep_mask = [
            is_candidate and link_chars <= MAX_LINK_DENSITY * len(text)
            for is_candidate, link_chars, text in block_info
        ]
    return "\n\n".join(compress(page.blocks, keep_mask)), sum(template_mask)


def _extract_host(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))


def _iter_removable_elements(page: ParsedPage) -> Iterator[Element]:
    return (e for e in page.elements if not (e.in_content and e.tag in PROSE_TAGS))


def _build_block_mask(page: ParsedPage, elements: Iterable[Element]) -> list[bool]:
    """Return a boolean mask of the blocks contained in any of ``elements``."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        content_hashes, subtree_hashes = [], []
        for page in map(ParsedPage, chunk["text"].to_pylist()):
            content_hashes.append(
                xxhash.xxh3_64_intdigest(extract_page_text(page)[0]) >> 1
            )
            subtree_hashes.append(
                list({element.digest for element in _iter_removable_elements(page)})
            )
        yield pa.record_batch(
            {
                "host": chunk["host"],
                "content": pa.array(content_hashes, pa.int64()),
                "parts": pa.array(subtree_hashes, pa.list_(pa.int64())),
            }
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        results = [
            extract_page_text(ParsedPage(html), set(template_hashes.as_py() or ()))
            for html, template_hashes in zip(
                chunk["text"].to_pylist(), chunk["recurring"]
            )
        ]
        texts, n_template_blocks = zip(*results)
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": pa.array(texts, chunk["text"].type),
                "n_template_blocks": pa.array(n_template_blocks, pa.int64()),
            }
        )
