"""Extract the main text of web pages, using per-host suffix arrays to detect template boilerplate.

Each page is tokenised into words and tags. A host's token streams are concatenated and their suffixes
sorted, which groups repeated token windows. Windows found on many distinct pages are treated as template:
blocks they mostly cover are removed, and unique content is kept. Repetition cannot detect reader comments,
rotating adverts or the menu of a single-page host, so blocks identified as such by the markup are also removed.
Each layout or language of a host may have its own template, so windows are also counted per layout.

Large hosts are hash-partitioned into parts of bounded size. Duplicate pages are distributed like any others
and counted only in the first part that contains them. A window on a given fraction of all distinct pages reaches
that fraction in at least one part, so each part's suffix array generates candidates, which all parts then count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.llm import ragged
from orderloom.llm.documents import materialise
from orderloom.llm.markup import Zone, parse_page
from orderloom.llm.suffixes import sort_suffixes
from orderloom.llm.texts import Words, iter_batch_slices, hash_windows
from orderloom.operators.joins import lookup_join

PART_BYTES = 4 << 20

# Per-page overhead added to the HTML size when sizing parts.
_PAGE_OVERHEAD_BYTES = 128

# Target minimum pages per part, even for huge pages. With only one or two, every window would be a candidate.
_MIN_PAGES = 16

# Subtracted from share * pages before rounding down, to get the largest page count strictly below the threshold.
_EPSILON = 1e-9

# Sentinel layout for host-wide counts. Every page belongs to it as well as to its own layout.
_ANY_LAYOUT = 0

_PART_KEYS = ["host", "part"]
_LAYOUT_KEYS = ["host", "layout"]


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a window of `window_tokens` tokens as template.

    A window is template for a host if it occurs on at least `share` of its pages, with a minimum of two.
    It is template for a layout if it occurs on at least `share` of the host's pages with that layout, with a
    minimum of `layout_pages`. Near-duplicates share a layout, so the layout rule is skipped for any page
    that would lose most of its text.

    Articles quote and copy each other, so `article_share` and `article_pages` apply inside article markup.
    If most of an article would be removed, the whole article is kept.
    """

    window_tokens: int = 6
    share: float = 0.4
    article_share: float = 0.8
    article_pages: int = 5
    layout_pages: int = 10


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Extract the main text from pages with `page_id`, `url` and `html` columns. Other columns are ignored.

    Returns `page_id`, `url`, `text` (blocks joined by a space) and `n_chars`. `n_template_blocks` counts
    blocks removed for being repeated, and `n_marked_blocks` those removed based on markup alone.
    Null, empty or textless HTML yields an empty text. Pages without a host are grouped as one host.
    Duplicate pages are all returned but count once per host. Results do not depend on `part_bytes`.
    """
    normalised = pages.select(
        "page_id",
        col("url").cast("string"),
        make_valid_utf8(col("html").cast("string")).alias("html"),
        lower(
            regexp_extract(
                concat_ws("", "url"), r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
            )
        ).alias("host"),
    )
    host_bytes = F.sum(coalesce_zero(octet_length("html")) + _PAGE_OVERHEAD_BYTES)
    n_parts = ceil(least(host_bytes / part_bytes, count("*") / _MIN_PAGES))
    large_hosts = materialise(
        normalised.groupBy("host").agg(n_parts.alias("n_parts")).where("n_parts > 1")
    )
    salted = lookup_join(normalised, large_hosts, ["host"], "left").fillna(
        {"n_parts": 1}
    )
    salted = salted.withColumn(
        "part", pmod(xxhash64("page_id", "url", "html"), col("n_parts"))
    )
    page_schema = (
        f"page_id {normalised.schema['page_id'].dataType.simpleString()}, url string"
    )
    content_schema = (
        "digest binary, layout long, blocks array<string>, zones array<byte>"
    )
    parsed_schema = (
        f"{page_schema}, host string, n_parts long, part long, {content_schema}"
    )
    # All passes reuse this shuffle.
    parts = (
        salted.mapInArrow(_split_pages, parsed_schema)
        .repartition(*_PART_KEYS)
        .groupBy(_PART_KEYS)
    )

    part_pages = parts.applyInArrow(
        _list_distinct_pages, "host string, part long, digest binary, layout long"
    )
    assignments = _assign_pages_to_parts(rule, part_pages)
    local_candidates = parts.cogroup(assignments.groupBy(_PART_KEYS)).applyInArrow(
        lambda part, assigned: pa.concat_tables(
            _find_candidate_windows(rule, part, rows)
            for rows in _split_by_layout(assigned)
        ),
        "host string, layout long, window long, lead long",
    )
    candidates = _replicate_windows_to_parts(
        _prune_candidates(rule, local_candidates, assignments), assignments
    )
    counts = parts.cogroup(
        candidates.unionByName(assignments, allowMissingColumns=True).groupBy(
            _PART_KEYS
        )
    ).applyInArrow(
        lambda part, lookups: pa.concat_tables(
            _count_candidate_windows(rule, part, rows)
            for rows in _split_by_layout(lookups)
        ),
        "host string, layout long, window long, holders long, pages long",
    )
    template = counts.groupBy(*_LAYOUT_KEYS, "window").agg(
        F.sum("holders").alias("holders"),
        (F.sum("holders") / F.sum("pages")).alias("share"),
    )
    min_support = when(col("layout") == _ANY_LAYOUT, 2).otherwise(rule.layout_pages)
    template = template.where(
        (col("holders") >= min_support) & (col("share") >= rule.share)
    )
    page_layouts = part_pages.withColumn(
        "layout", explode(array(lit(_ANY_LAYOUT), "layout"))
    )
    texts = parts.cogroup(
        _replicate_windows_to_parts(template, page_layouts).groupBy(_PART_KEYS)
    ).applyInArrow(
        lambda part, windows: _extract_part_text(rule, part, windows),
        f"{page_schema}, text string, n_template_blocks long, n_marked_blocks long",
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        *texts.columns[3:],
    )


class _TokenStream:
    """The pages of one part as a single token stream. A window is identified by its first token's position."""

    def __init__(self, pages: pa.Table, window_tokens: int):
        self.blocks = pc.list_flatten(pages["blocks"])
        self.zones, self.block_offsets = ragged.from_arrow(pages["zones"])
        self.tokens = Words.of(self.blocks, b" ")
        self.page_offsets = self.tokens.offsets[self.block_offsets]
        self.window_tokens = window_tokens
        self.hashes = hash_windows(self.tokens.hashes(), window_tokens).view(np.int64)

    def windows(self) -> np.ndarray:
        """Return all windows that do not cross a page boundary."""
        starts = self.page_offsets[:-1]
        ends = self.page_offsets[1:]
        return ragged.concat_ranges(
            starts, np.maximum(ends - self.window_tokens + 1, starts)
        )

    def occurrences(self, hashes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows whose hash is in `hashes`, and the index of each matching hash."""
        windows = self.windows()
        hash_idx = np.asarray(
            pc.index_in(self.hashes[windows], hashes.combine_chunks()).fill_null(-1)
        )
        return windows[hash_idx >= 0], hash_idx[hash_idx >= 0]

    def holders(
        self, windows: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return the support of each group of equal windows, i.e. the number of pages containing it."""
        stride = len(self.page_offsets)
        keys = np.sort(
            group_ids.astype(np.int64) * stride
            + np.searchsorted(self.page_offsets[1:], windows, "right")
        )
        return np.bincount(
            keys[ragged.is_run_start(keys)] // stride, minlength=n_groups
        )

    def mostly_covered(self, hashes: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of blocks in which windows matching `hashes` cover more than half the tokens."""
        windows, _ = self.occurrences(hashes)
        covered = ragged.ranges_to_mask(
            windows, windows + self.window_tokens, len(self.tokens.codes)
        )
        return 2 * ragged.sum_lists(covered, self.tokens.offsets) > self.tokens.counts


def _split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch[chunk]
        for full_batch in batches
        for chunk in iter_batch_slices(full_batch["html"])
    ):
        blocks, zones, layouts = zip(
            *(parse_page(html or "") for html in batch["html"].to_pylist())
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest("\n".join(page).encode()) for page in blocks],
            pa.binary(),
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(layout.encode()) for layout in layouts], np.uint64
        ).view(np.int64)
        with_hashes = (
            batch.drop_columns("html")
            .append_column("digest", digests)
            .append_column("layout", pa.array(hashes))
        )
        with_blocks = with_hashes.append_column(
            "blocks", pa.array(blocks, pa.list_(pa.string()))
        )
        yield with_blocks.append_column("zones", pa.array(zones, pa.list_(pa.int8())))


def _assign_pages_to_parts(rule: TemplateRule, part_pages: DataFrame) -> DataFrame:
    """Assign each distinct page to one part for counting.

    Emits one row for the host, and another for the page's layout if that layout could add to the template.
    """
    distinct = part_pages.groupBy("host", "digest").agg(
        F.min("part").alias("part"), F.min("layout").alias("layout")
    )
    sizes = distinct.groupBy(_LAYOUT_KEYS).agg(count("part").alias("pages"))
    sizes = lookup_join(
        sizes, sizes.groupBy("host").agg(F.sum("pages").alias("host_pages")), ["host"]
    )
    eligible_layout = when(
        col("pages").between(rule.layout_pages, col("host_pages") - 1), col("layout")
    )
    layouts = array_compact(array(lit(_ANY_LAYOUT), eligible_layout))
    return lookup_join(distinct, sizes, _LAYOUT_KEYS).select(
        *_PART_KEYS, "digest", explode(layouts).alias("layout")
    )


def _replicate_windows_to_parts(windows: DataFrame, pages: DataFrame) -> DataFrame:
    """Replicate each window to every part that has pages with its layout."""
    layout_parts = pages.groupBy(_LAYOUT_KEYS).agg(collect_set("part").alias("parts"))
    return lookup_join(windows, layout_parts, _LAYOUT_KEYS).select(
        *windows.columns, explode("parts").alias("part")
    )


def _split_by_layout(table: pa.Table) -> list[pa.Table]:
    """Return one table per layout, or a single empty table if the input is empty."""
    return [
        table.filter(pc.equal(table["layout"], layout))
        for layout in table["layout"].unique()
    ] or [table]


def _select_pages_by_digest(
    pages: pa.Table, digests: pa.Array | pa.ChunkedArray
) -> pa.Table:
    return pages.take(pc.index_in(digests, pages["digest"].combine_chunks()))


def _list_distinct_pages(part: pa.Table) -> pa.Table:
    return part.group_by(
        [*_PART_KEYS, "digest", "layout"], use_threads=False
    ).aggregate([])


def _prune_candidates(
    rule: TemplateRule, candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Keep the candidates whose upper bound on relative support reaches `rule.share`.

    The bound assumes a window fell just below the threshold in every part that did not report it.
    A part full of duplicates counts few pages and reports all their windows. Pruning avoids replicating
    those to every other part.
    """
    max_unreported = (rule.share * col("count") - _EPSILON).cast("long")
    sizes = assignments.groupBy(*_LAYOUT_KEYS, "part").count()
    totals = sizes.groupBy(_LAYOUT_KEYS).agg(
        F.sum("count").alias("pages"), F.sum(max_unreported).alias("unnoticed")
    )
    excess_support = candidates.groupBy(*_LAYOUT_KEYS, "window").agg(
        F.sum("lead").alias("lead")
    )
    viable = lookup_join(excess_support, totals, _LAYOUT_KEYS).where(
        f"(lead + unnoticed) / pages >= {rule.share}"
    )
    return viable.select(*_LAYOUT_KEYS, "window")


def _find_candidate_windows(
    rule: TemplateRule, part: pa.Table, assignments: pa.Table
) -> pa.Table:
    """Use a suffix array to find frequent windows in the pages assigned to this part for one layout.

    A window's `lead` is its page count minus the largest count that falls below the part's share threshold.
    """
    pages = _select_pages_by_digest(part, assignments["digest"])
    stream = _TokenStream(pages, rule.window_tokens)
    codes = stream.tokens.codes
    windows = stream.windows()
    order, group_offsets = sort_suffixes(
        codes.view(np.uint8),
        windows * codes.itemsize,
        rule.window_tokens * codes.itemsize,
    )
    max_unreported = int(rule.share * len(pages) - _EPSILON)
    min_support = max(max_unreported + 1, 2 if part["n_parts"][0].as_py() == 1 else 1)
    large_groups = np.flatnonzero(np.diff(group_offsets) >= min_support)
    starts = group_offsets[large_groups]
    ends = group_offsets[large_groups + 1]
    group_ids = ragged.parent_indices(ragged.lengths_to_offsets(ends - starts))
    support = stream.holders(
        windows[order[ragged.concat_ranges(starts, ends)]], group_ids, len(large_groups)
    )
    is_frequent = support >= min_support
    candidates = stream.hashes[windows[order[starts[is_frequent]]]]
    result = (
        assignments.select(_LAYOUT_KEYS)
        .take(np.zeros_like(candidates))
        .append_column("window", pa.array(candidates))
    )
    return result.append_column("lead", pa.array(support[is_frequent] - max_unreported))


def _count_candidate_windows(
    rule: TemplateRule, part: pa.Table, lookups: pa.Table
) -> pa.Table:
    """Count how many of this part's assigned pages contain each candidate window.

    Each row of `lookups` has either the `digest` of an assigned page or a candidate `window`.
    """
    pages = _select_pages_by_digest(part, lookups["digest"].drop_null())
    candidates = lookups.filter(lookups["window"].is_valid())
    stream = _TokenStream(pages, rule.window_tokens)
    support = stream.holders(*stream.occurrences(candidates["window"]), len(candidates))
    counts = candidates.select([*_LAYOUT_KEYS, "window"]).append_column(
        "holders", pa.array(support)
    )
    return counts.append_column("pages", pa.array(np.full(len(candidates), len(pages))))


def _extract_part_text(
    rule: TemplateRule, part: pa.Table, template: pa.Table
) -> pa.Table:
    def get_template(layout: int | pa.Scalar) -> pa.Table:
        return template.filter(pc.equal(template["layout"], layout))

    has_layout_template = pc.is_in(part["layout"], template["layout"].unique())
    groups = [
        (pages, get_template(pages["layout"][0]))
        for pages in _split_by_layout(part.filter(has_layout_template))
        if len(pages)
    ]
    groups.append((part.filter(pc.invert(has_layout_template)), template[:0]))
    return pa.concat_tables(
        _extract_layout_text(rule, pages, get_template(_ANY_LAYOUT), windows)
        for pages, windows in groups
        if len(pages)
    )


def _flag_template_blocks(
    rule: TemplateRule, stream: _TokenStream, template: pa.Table
) -> np.ndarray:
    """Return a mask of the blocks that belong to the template."""
    zones = stream.zones
    offsets = stream.block_offsets
    page_idx = ragged.parent_indices(stream.block_offsets)
    strict_template = template.filter(
        (pc.field("share") >= rule.article_share)
        & (pc.field("holders") >= rule.article_pages)
    )
    in_article = zones == Zone.ARTICLE
    is_strict_match = stream.mostly_covered(strict_template["window"])
    article_tokens = stream.tokens.counts * in_article
    is_duplicate = 2 * ragged.sum_lists(
        article_tokens * is_strict_match, offsets
    ) > ragged.sum_lists(article_tokens, offsets)
    is_template = np.where(
        in_article,
        is_strict_match & ~is_duplicate[page_idx],
        stream.mostly_covered(template["window"]),
    )
    return is_template & (zones != Zone.TAGS)


def _extract_layout_text(
    rule: TemplateRule,
    pages: pa.Table,
    host_template: pa.Table,
    layout_template: pa.Table,
) -> pa.Table:
    stream = _TokenStream(pages, rule.window_tokens)
    zones = stream.zones
    offsets = stream.block_offsets
    page_idx = ragged.parent_indices(stream.block_offsets)
    is_template = _flag_template_blocks(rule, stream, host_template)

    # If the markup identifies a page's main content, drop everything outside it.
    best_zone = np.full(len(pages), Zone.PLAIN, zones.dtype)
    np.maximum.at(best_zone, page_idx, zones * ~is_template)
    is_content = ~is_template & (zones == best_zone[page_idx])

    if len(layout_template):
        is_layout_match = _flag_template_blocks(rule, stream, layout_template)
        content_tokens = stream.tokens.counts * is_content
        is_near_duplicate = 2 * ragged.sum_lists(
            content_tokens * is_layout_match, offsets
        ) > ragged.sum_lists(content_tokens, offsets)
        is_template |= is_layout_match & ~is_near_duplicate[page_idx]
        is_content &= ~is_template
    texts = ragged.to_arrow(
        stream.blocks.filter(is_content).combine_chunks(),
        ragged.lengths_to_offsets(is_content)[offsets],
    )
    return pa.table(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": pc.binary_join(texts, " "),
            "n_template_blocks": ragged.sum_lists(is_template, offsets),
            "n_marked_blocks": ragged.sum_lists(
                (zones != Zone.TAGS) & ~is_template & ~is_content, offsets
            ),
        }
    )
