"""Extract the main text of web pages by removing boilerplate repeated across a site.

The first pass hashes every element subtree and counts the pages per host that contain it. The second
pass removes the recurring subtrees. Only hashes are persisted between the passes, never the pages.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import map_slices, text_or_empty
from tamiz.llm.checkpoints import checkpoint_reliably
from tamiz.llm.kernels.markup import parse_page
from tamiz.operators.broadcasts import fits_broadcast, measure_size_bytes
from tamiz.operators.skew import hot_keys, salted_join

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum number and percentage of a host's pages a subtree must appear on to be part of its template.

    Sites rotate many menus and boxes, so a low threshold is enough for layout. Text-like content, such
    as a paragraph, may just be quoted often and needs a much higher one.
    """

    min_pages: int = 3
    layout_percent: int = 1
    text_percent: int = 60


def _with_site_hash(pages: DataFrame) -> DataFrame:
    """Add `site`, a hash of the URL's host, or null if there is no host."""
    url = F.col("url").cast("string")
    host = F.regexp_extract(F.lower(url), _HOST_PATTERN, 1)
    site = F.when(host != "", F.shiftrightunsigned(F.xxhash64(host), 1))
    return pages.select(
        F.col("page_id").cast("long"),
        url,
        site.alias("site"),
        text_or_empty("html").alias("html"),
    )


def learn_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the row count `n_rows` and the `template` subtree hashes for each `site`.

    Pages are deduplicated by main text, so that an article crawled many times is not mistaken for a
    template. A template has at most 100 / `layout_percent` times as many subtrees as the site's
    average page, regardless of the number of pages.
    """

    def hash_pages(batch: pa.RecordBatch) -> Iterable:
        for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
            page = parse_page(html, site)
            yield site, page.digest_of_main_text(), sorted(
                set(page.subtrees().values())
            )

    schema = "site BIGINT, article BIGINT, subtrees ARRAY<BIGINT>"
    with_host = _with_site_hash(pages).filter("site IS NOT NULL").select("site", "html")
    hashed = map_slices(
        with_host, lambda batch: zip(*hash_pages(batch)), schema, "html"
    )
    articles = checkpoint_reliably(
        hashed.groupBy("site", "article").agg(
            F.min("subtrees").alias("subtrees"), F.count("*").alias("n_rows")
        )
    )
    sites = articles.groupBy("site").agg(
        F.count("*").alias("n_articles"), F.sum("n_rows").alias("n_rows")
    )
    subtree_counts = (
        articles.select("site", F.explode("subtrees").alias("subtree"))
        .groupBy("site", "subtree")
        .count()
    )
    candidates = subtree_counts.filter(F.col("count") >= thresholds.min_pages)
    min_percent = F.when(F.col("subtree") % 2 == 1, thresholds.text_percent).otherwise(
        thresholds.layout_percent
    )
    with_site_totals = salted_join(
        candidates, sites, "site", hot_keys(sites, "site", F.col("n_rows"))
    )
    recurring = with_site_totals.filter(
        100 * F.col("count") >= min_percent * F.col("n_articles")
    )
    templates = recurring.groupBy("site").agg(
        F.collect_list("subtree").alias("template")
    )
    return sites.select("site", "n_rows").join(templates, "site", "left")


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Broadcast the templates if they fit, to avoid shuffling pages; otherwise salt the join for large sites."""
    lookup = templates.select("site", "template")
    if fits_broadcast(pages.sparkSession, measure_size_bytes(lookup)):
        return pages.join(F.broadcast(lookup), "site", "left")
    # Give pages without a host their own negative join keys, which match nothing and avoid null-key skew.
    keyed_pages = pages.withColumn(
        "site", F.coalesce("site", F.xxhash64("page_id", "html").bitwiseOR(-(2**63)))
    )
    return salted_join(
        keyed_pages,
        lookup,
        "site",
        hot_keys(templates, "site", F.col("n_rows")),
        "left",
    )


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_template_blocks` for each row of `pages` (`page_id`, `url`, `html`).

    The text contains the remaining blocks in page order, one per line, with character references decoded
    and whitespace collapsed. A recurring heading or list item is kept if it belongs to the page's own
    section or list. Non-repeating boilerplate, such as changing adverts and reader comments, is detected
    from its markup. Pages without a host, or from a site with too few pages, rely on markup alone.

    A null or empty page yields an empty text, malformed markup is parsed on a best-effort basis, and duplicate
    rows and null ids are preserved. A very long or deeply nested page is parsed in full by a single task.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts, removed_counts = [], []
        for site, html, template in zip(
            *(batch[name].to_pylist() for name in ("site", "html", "template"))
        ):
            blocks, n_removed = parse_page(html, site if template else 0).main_blocks(
                frozenset(template or ())
            )
            texts.append("\n".join(blocks))
            removed_counts.append(n_removed)
        return [batch["page_id"], batch["url"], texts, removed_counts]

    joined = _join_templates(
        _with_site_hash(pages), checkpoint_reliably(learn_templates(pages, thresholds))
    )
    return map_slices(
        joined,
        extract_batch,
        "page_id BIGINT, url STRING, text STRING, n_template_blocks BIGINT",
        "html",
    )
