"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, the hashes are counted per host, and subtrees that occur on many
of a host's pages are removed from all of them. Boilerplate that varies between pages, such as
adverts and reader comments, cannot be found this way and is detected from its markup instead.

Pages are parsed once in each of the two stages, so only hashes need to be stored in between.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from gatekit.llm.documents import sanitize_text
from gatekit.llm.html_outline import HEADING_TAGS, Outline, Role, Subtree
from gatekit.llm.tasks import Columns, map_slices, stored
from gatekit.operators.groups import first_per_key
from gatekit.operators.joins import lookup

_HASHED_PAGE_SCHEMA = "host string, text binary, subtrees array<binary>"
_DIGEST_BYTES = 8
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Articles without the page's headline are treated as teasers unless they exceed this share of text.
_MIN_ARTICLE_SHARE = 0.25


@dataclass(frozen=True)
class TemplateThresholds:
    """The minimum number and fraction of a host's pages that a template subtree must occur on."""

    pages: int
    share: float

    def reached(self, pages: Column, host_pages: Column) -> Column:
        """Return whether a subtree's page count meets both thresholds."""
        return (pages >= self.pages) & (pages / host_pages >= self.share)


def site_templates(
    pages: DataFrame,
    outside_thresholds: TemplateThresholds = TemplateThresholds(3, 0.3),
    inside_thresholds: TemplateThresholds = TemplateThresholds(5, 0.8),
) -> DataFrame:
    """Return one row per ``host`` with the digests of the subtrees that make up its template.

    Articles can quote each other, so the thresholds are stricter for subtrees inside an article
    element (``within``) than outside it (``around``). Pages are deduplicated by text so that a
    duplicated article is not mistaken for a template. The minimum fraction limits a host's row to
    the size of a few pages, regardless of how many pages the host has.
    """
    html_df = pages.select(_host(), sanitize_text("html")).where(
        F.col("host").isNotNull()
    )
    hashed_df = map_slices(html_df, _hash_pages, _HASHED_PAGE_SCHEMA, "html")
    deduped_df = first_per_key(hashed_df, ["text", "host"], ["subtrees"])
    deduped_df = stored(deduped_df.drop("text"), "subtrees")
    host_counts_df = deduped_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    subtrees_df = deduped_df.select("host", F.explode("subtrees").alias("digest"))
    counts_df = subtrees_df.groupBy("host", "digest").agg(F.count("*").alias("pages"))
    counts_df = counts_df.where(
        F.col("pages") >= min(outside_thresholds.pages, inside_thresholds.pages)
    )

    meets_outside = outside_thresholds.reached(F.col("pages"), F.col("host_pages"))
    meets_inside = inside_thresholds.reached(F.col("pages"), F.col("host_pages"))
    frequent_df = lookup(counts_df, host_counts_df, ["host"], "inner").where(
        meets_outside | meets_inside
    )
    templates_df = frequent_df.groupBy("host").agg(
        F.listagg(F.when(meets_outside, F.col("digest"))).alias("around"),
        F.listagg(F.when(meets_inside, F.col("digest"))).alias("within"),
    )
    return stored(templates_df, "site-templates")


def extract_text(pages: DataFrame, templates_df: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    ``templates_df`` is the output of :func:`site_templates`, computed from ``pages`` by default.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` ends a block. Null or empty pages, and pages without an article, produce
    empty text. Pages whose URL is null or has no host are filtered by markup only. Null IDs and
    duplicate rows are preserved.
    """
    templates_df = site_templates(pages) if templates_df is None else templates_df
    joined_df = lookup(
        pages.select("page_id", "url", _host(), sanitize_text("html")),
        templates_df,
        ["host"],
    )
    return map_slices(
        joined_df, _extract_pages, "page_id long, url string, text string", "html"
    )


def main_text(
    page: Outline, around: Collection[bytes] = (), within: Collection[bytes] = ()
) -> str:
    """Return the article text of a page, given the digests of its site's template."""
    in_article = _subtree_mask(page, _find_subtrees_by_role(page, Role.ARTICLE))
    keep_mask = [
        not is_boilerplate for is_boilerplate in _boilerplate_mask(page, in_article)
    ]
    in_outer_template = _subtree_mask(
        page, (tree for tree in page.subtrees if tree.digest in around)
    )
    in_inner_template = _subtree_mask(
        page, (tree for tree in page.subtrees if tree.digest in within)
    )
    for i, block in enumerate(page.blocks):
        is_menu = block.linked and block.tag != "h1"
        if in_inner_template[i] if in_article[i] else in_outer_template[i] or is_menu:
            keep_mask[i] = False
    in_scope = _subtree_mask(page, _find_article_subtrees(page, keep_mask))
    return "\n".join(
        block.text for block in compress(page.blocks, map(min, keep_mask, in_scope))
    )


def _host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _parse_outlines(pages: pa.RecordBatch) -> Iterator[Outline]:
    return (
        Outline(html.removeprefix("\N{BYTE ORDER MARK}"))
        for html in pages["html"].to_pylist()
    )


def _hash_pages(pages: pa.RecordBatch) -> Columns:
    text_digests, subtree_digests = [], []
    for page in _parse_outlines(pages):
        text_digests.append(xxh3_64_digest(main_text(page).encode()))
        subtree_digests.append(sorted({tree.digest for tree in page.subtrees}))
    return {"host": pages["host"], "text": text_digests, "subtrees": subtree_digests}


def _extract_pages(pages: pa.RecordBatch) -> Columns:
    around = _build_digest_sets(pages["around"])
    within = _build_digest_sets(pages["within"])
    texts = list(map(main_text, _parse_outlines(pages), around, within))
    return {"page_id": pages["page_id"], "url": pages["url"], "text": texts}


def _build_digest_sets(templates: pa.Array) -> list[set[bytes]]:
    encoded = templates.fill_null(b"").dictionary_encode()
    digest_sets = [
        {
            packed[start : start + _DIGEST_BYTES]
            for start in range(0, len(packed), _DIGEST_BYTES)
        }
        for packed in encoded.dictionary.to_pylist()
    ]
    return [digest_sets[index] for index in encoded.indices.to_numpy()]


class _SubtreeSums:
    """Prefix sums of a per-block value, used to total it over any subtree."""

    def __init__(self, values: Iterable[int]):
        self._before = list(accumulate(values, initial=0))
        self.total = self._before[-1]

    def of(self, tree: Subtree) -> int:
        return self._before[tree.end] - self._before[tree.start]


def _find_subtrees_by_role(page: Outline, role: Role) -> list[Subtree]:
    return [tree for tree in page.subtrees if tree.role is role]


def _subtree_mask(page: Outline, subtrees: Iterable[Subtree]) -> list[bool]:
    """Return a mask of the blocks contained in any of the subtrees."""
    deltas = [0] * (len(page.blocks) + 1)
    for tree in subtrees:
        deltas[tree.start] += 1
        deltas[tree.end] -= 1
    return list(map(bool, accumulate(deltas[:-1])))


def _boilerplate_mask(page: Outline, in_article: list[bool]) -> list[bool]:
    """Return a mask of the blocks marked up as menus, headers, adverts, comments or similar."""
    text_length = _SubtreeSums(len(block.text) for block in page.blocks)
    h1_count = _SubtreeSums(block.tag == "h1" for block in page.blocks)
    titled_articles = [
        tree for tree in _find_subtrees_by_role(page, Role.ARTICLE) if h1_count.of(tree)
    ]
    main_tree = max(
        _find_subtrees_by_role(page, Role.MAIN) or titled_articles,
        key=text_length.of,
        default=None,
    )

    def contains_article(tree: Subtree) -> bool:
        if main_tree:
            return tree.start <= main_tree.start and main_tree.end <= tree.end
        return h1_count.of(tree) > 0 and 2 * text_length.of(tree) > text_length.total

    likely_boilerplate = [
        tree
        for tree in _find_subtrees_by_role(page, Role.SUSPECT)
        if not contains_article(tree)
    ]
    in_boilerplate = _subtree_mask(
        page, _find_subtrees_by_role(page, Role.FURNITURE) + likely_boilerplate
    )
    in_header = _subtree_mask(page, _find_subtrees_by_role(page, Role.HEADER))
    return [
        in_boilerplate[i]
        or in_header[i]
        and not (in_article[i] and block.tag in HEADING_TAGS)
        for i, block in enumerate(page.blocks)
    ]


def _find_article_subtrees(page: Outline, keep_mask: list[bool]) -> list[Subtree]:
    """Return the subtrees marked up as the article or main content.

    Falls back to the smallest subtree with a headline and most of the text, then to the whole page.
    """
    text_length = _SubtreeSums(
        len(block.text) * keep for block, keep in zip(page.blocks, keep_mask)
    )
    titles = [
        tree for tree in page.subtrees if tree.tag == "h1" and text_length.of(tree)
    ]
    h1_count = _SubtreeSums(_subtree_mask(page, titles))
    articles = _find_subtrees_by_role(page, Role.ARTICLE)
    if any(map(h1_count.of, articles)):
        return articles
    if sum(map(text_length.of, articles)) > _MIN_ARTICLE_SHARE * text_length.total:
        return (
            articles
            + [title for title in titles if title.end <= articles[0].start][-1:]
        )
    if main_trees := [
        tree for tree in _find_subtrees_by_role(page, Role.MAIN) if text_length.of(tree)
    ]:
        return main_trees
    for tree in page.subtrees:
        if (
            0 < h1_count.of(tree) < tree.end - tree.start
            and 3 * text_length.of(tree) > 2 * text_length.total
        ):
            return [tree]
    return [Subtree("", Role.PLAIN, 0, len(page.blocks))]
