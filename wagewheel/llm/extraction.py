"""Extract the main text of web pages by removing each host's repeated boilerplate.

Each page is serialized as a stream of words and block tags. A suffix array over a host's
concatenated streams finds the token runs shared by many distinct pages, which form the host's
template. Extraction drops the blocks that match the template and keeps the unique prose around the
headline and main content. Each section of a host (a URL folder at any depth) also has a template.
It is learned from text outside articles and page chrome, and catches notices specific to one
language or department.

Repetition can't detect rotating ads, user comments or the menu of a single-page host, so blocks
that the markup identifies as page chrome are dropped as well.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, dropwhile

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
)
from xxhash import xxh3_64_intdigest

from wagewheel.llm.html_blocks import CONTAINER_TAGS, Block, Element, parse_blocks
from wagewheel.llm.suffix_array import compute_run_keys, find_shared_runs
from wagewheel.llm.tables import materialize, unnest_columns, nest_columns
from wagewheel.llm.tasks import Batches, to_single_row_list, configure_executors
from wagewheel.llm.words import sanitize_text
from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.operators.joins import lookup_join

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
FOLDER_PATTERN = HOST_PATTERN + r"[^/?#]*+([^?#]*)/"
# Key columns of a template. An empty section means the whole host.
SCOPE_COLUMNS = ["host", "section"]
MIN_PAGES_PER_BUCKET = 16
# Weight multiplier for words that follow the headline, applied again for words in an article.
PREFERENCE_FACTOR = 4
# Fraction of matching words that makes a block boilerplate, even if it contains a date or a name.
MAJORITY_THRESHOLD = 0.6
# Blocks that count as prose even if they consist entirely of links.
PROSE_TAGS = {"blockquote", "h1", "h2", "h3", "h4", "p", "pre"}
# Containers that don't mark the end of the content.
GENERIC_CONTAINER_TAGS = {"center", "div", "section"}


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    A template run is ``run_tokens`` long and appears on at least ``share`` of a host's distinct
    pages, with a minimum of ``fewest_pages``. Articles can legitimately repeat each other, so
    ``share_in_article`` and ``fewest_in_article`` apply inside an ``article`` element. A section's
    run must appear in ``share`` of its distinct texts, with a minimum of ``fewest_in_section``.
    ``lot_bytes`` is the HTML size per suffix array; it bounds memory and doesn't affect results.
    """

    run_tokens: int = 6
    share: float = 0.5
    fewest_pages: int = 3
    share_in_article: float = 0.9
    fewest_in_article: int = 8
    lot_bytes: int = 1 << 20
    fewest_in_section: int = 8


def extract_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add a ``text`` column with the main text of each row's full ``html``, one line per block.

    ``templates`` defaults to those learned from ``pages``. Null, empty and textless pages produce
    an empty string. A page whose ``url`` is null or has no host has no template. Duplicate pages
    count once towards the template but are all kept. All input columns are preserved, except that
    an existing ``text`` column is replaced.
    """
    configure_executors(pages.sparkSession)
    templates = learn_templates(pages, rules) if templates is None else templates

    @arrow_udf("string")
    def extract_main_text(
        html: pa.Array, runs: pa.Array, firm_runs: pa.Array, folder_runs: pa.Array
    ) -> pa.Array:
        texts = []
        for page, *template, section_runs in zip(html, runs, firm_runs, folder_runs):
            blocks = parse_blocks(page.as_py())
            boilerplate, strict_boilerplate = _find_template_blocks(
                blocks, *template, rules.run_tokens
            )
            boilerplate |= _find_section_boilerplate(
                blocks, boilerplate, section_runs, rules.run_tokens
            )
            main_blocks = _select_main_blocks(blocks, boilerplate, strict_boilerplate)
            texts.append("\n".join(" ".join(block.words) for block in main_blocks))
        return pa.array(texts, pa.string())

    keyed_pages = nest_columns(pages, host=_extract_host(), folder=_extract_folder())
    joined = lookup_join(
        keyed_pages, templates.filter("section = ''").drop("section"), "host"
    )
    joined = lookup_join(
        joined, _aggregate_section_runs(keyed_pages, templates), "host", "folder"
    )
    text = extract_main_text(
        sanitize_text("row.html"), "runs", "firm_runs", "section_runs"
    )
    return unnest_columns(joined.withColumn("text", text), "text")


def learn_templates(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return the sorted ``runs`` and ``firm_runs`` keys for each ``host`` and ``section``.

    ``firm_runs`` are the runs that also meet the in-article thresholds. An empty section means the
    whole host; other sections are learned the same way.

    Large hosts are hashed into buckets, and each bucket reports the runs that reach half the
    required share locally. This bounds the unreported counts, so the sums decide nearly every run.
    The few borderline runs are recounted over all pages, which makes the result exact.
    """
    configure_executors(pages.sparkSession)
    keyed_pages = pages.select(
        _extract_host().alias("host"), _extract_folder().alias("folder"), "html"
    ).dropna()
    keyed_pages = keyed_pages.withColumn("html", sanitize_text("html"))
    bucket_counts = materialize(_count_runs_per_bucket(keyed_pages, rules))
    page_totals = summarize(bucket_counts, SCOPE_COLUMNS, "sum(lot_pages) AS all_pages")
    reported_counts = summarize(
        bucket_counts.selectExpr(*SCOPE_COLUMNS, "lot_pages", "inline(runs)"),
        [*SCOPE_COLUMNS, "run"],
        "sum(pages) AS pages",
        "sum(lot_pages) AS heard_from",
    )
    min_pages_expr = (
        f"if(section = '', {rules.fewest_pages}, {rules.fewest_in_section})"
    )
    candidates = materialize(
        lookup_join(reported_counts, page_totals, *SCOPE_COLUMNS)
        .selectExpr(
            "*",
            f"pages + (all_pages - heard_from) * {rules.share / 2} AS at_most",
            f"greatest(all_pages * {rules.share}, {min_pages_expr}) AS needed",
            f"greatest(all_pages * {rules.share_in_article}, {rules.fewest_in_article}) AS firm",
        )
        .filter("at_most >= needed")
    )
    needs_recount = expr("pages < needed OR (pages < firm AND at_most >= firm)")
    if not candidates.filter(needs_recount).isEmpty():
        recounted = _recount_candidate_runs(
            keyed_pages, candidates.filter(needs_recount), rules.run_tokens
        )
        candidates = union_by_name(candidates.filter(~needs_recount), recounted)
    return materialize(
        summarize(
            candidates.filter("pages >= needed"),
            SCOPE_COLUMNS,
            "sort_array(collect_list(run)) AS runs",
            "sort_array(collect_list(run) FILTER (WHERE pages >= firm)) AS firm_runs",
        )
    )


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))


def _extract_folder() -> Column:
    return regexp_extract(sanitize_text("url"), FOLDER_PATTERN, 2)


def _explode_sections(df: DataFrame) -> DataFrame:
    """Emit each row once per ``section`` that contains its ``folder``, including the whole host."""
    depths_expr = "sequence(1, size(split(folder, '/')))"
    sections_expr = (
        f"transform({depths_expr}, depth -> substring_index(folder, '/', depth))"
    )
    return df.selectExpr("*", f"explode({sections_expr}) AS section")


def _aggregate_section_runs(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the sorted ``section_runs`` of all enclosing sections per ``host`` and ``folder``."""
    folders = _explode_sections(pages.select("host", "folder").distinct())
    matched = lookup_join(
        folders, templates.filter("section != ''"), *SCOPE_COLUMNS, how="inner"
    )
    merge_expr = (
        "sort_array(array_distinct(flatten(collect_list(runs)))) AS section_runs"
    )
    return materialize(summarize(matched, ["host", "folder"], merge_expr))


def _filter_unclassified_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks that are not marked up as an article or as page chrome."""
    return [block for block in _remove_chrome(blocks) if not block.element.article]


def _serialize_blocks(blocks: list[Block]) -> bytes:
    return " ".join(
        chain.from_iterable(block.lead + block.words for block in blocks)
    ).encode()


def _hash_tokens(stream: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, stream.split()), np.uint64)


def _hash_stream(stream: bytes) -> int:
    return xxh3_64_intdigest(stream) >> 1


def _count_runs_per_bucket(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Count each bucket's distinct pages (``lot_pages``) and the pages per frequent run."""
    buckets_by_size = f"sum(bytes) div {rules.lot_bytes} + 1"
    buckets_by_count = f"sum(pages) div {MIN_PAGES_PER_BUCKET}"
    size_aggs = "count(*) AS pages", "sum(octet_length(html)) AS bytes"
    folders = _explode_sections(
        materialize(summarize(pages, ["host", "folder"], *size_aggs))
    )
    scopes = summarize(
        folders,
        SCOPE_COLUMNS,
        f"least({buckets_by_size}, {buckets_by_count}) AS lots",
        "sum(pages) AS held",
    )
    scopes = scopes.filter(
        f"if(section = '', lots > 1, held >= {rules.fewest_in_section})"
    )
    bucket_plans = summarize(
        lookup_join(folders, scopes, *SCOPE_COLUMNS, how="inner"),
        ["host", "folder"],
        "map_from_entries(collect_list(struct(section, lots))) AS lots",
    )

    def assign_buckets(batches: Batches) -> Batches:
        """Bucket streams by hash, deduplicate them per batch and compress them for the shuffle."""
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            rows = {}
            for host, page, plan in zip(
                batch["host"].to_pylist(), batch["html"], batch["lots"]
            ):
                blocks = parse_blocks(page.as_py())
                buckets_per_section = {"": 1} | dict(plan.as_py() or ())
                unclassified_stream = len(
                    buckets_per_section
                ) > 1 and _serialize_blocks(_filter_unclassified_blocks(blocks))
                for section in buckets_per_section if unclassified_stream else [""]:
                    stream = (
                        unclassified_stream if section else _serialize_blocks(blocks)
                    )
                    if (
                        key := (host, section, digest := _hash_stream(stream))
                    ) not in rows:
                        bucket = digest % (buckets_per_section[section] or 1)
                        rows[key] = host, section, bucket, compressor.compress(stream)
            yield pa.record_batch(
                list(zip(*rows.values())), [*SCOPE_COLUMNS, "lot", "stream"]
            )

    def count_runs(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        streams = {
            stream for batch in batches for stream in batch["stream"].to_pylist()
        }
        tokens = [_hash_tokens(zstandard.decompress(stream)) for stream in streams]
        shared_runs = find_shared_runs(
            tokens, rules.run_tokens, len(streams) * rules.share / 2
        )
        runs = to_single_row_list(
            pa.StructArray.from_arrays(shared_runs, ["run", "pages"])
        )
        scope = {"host": [key[0]], "section": [key[1]]}
        yield pa.record_batch({**scope, "lot_pages": [len(streams)], "runs": runs})

    pages_with_plans = lookup_join(pages, materialize(bucket_plans), "host", "folder")
    streams = pages_with_plans.mapInArrow(
        assign_buckets, "host string, section string, lot long, stream binary"
    )
    return streams.groupBy(*SCOPE_COLUMNS, "lot").applyInArrow(
        count_runs,
        "host string, section string, lot_pages long, runs array<struct<run:long,pages:long>>",
    )


def _recount_candidate_runs(
    pages: DataFrame, candidates: DataFrame, run_tokens: int
) -> DataFrame:
    """Return ``candidates`` with the exact number of distinct pages that contain each run."""

    @arrow_udf("array<struct<digest:long,run:long>>")
    def find_occurrences(
        html: pa.Array, sections: pa.Array, runs: pa.Array
    ) -> pa.Array:
        results = []
        for page, section, candidate_runs in zip(html, sections.to_pylist(), runs):
            blocks = parse_blocks(page.as_py())
            stream = _serialize_blocks(
                _filter_unclassified_blocks(blocks) if section else blocks
            )
            matched_runs = np.intersect1d(
                compute_run_keys(_hash_tokens(stream), run_tokens),
                candidate_runs.values,
            )
            results.append(
                list(
                    zip(
                        [_hash_stream(stream)] * len(matched_runs),
                        matched_runs.tolist(),
                    )
                )
            )
        return pa.array(
            results, pa.list_(pa.struct({"digest": pa.int64(), "run": pa.int64()}))
        )

    runs_by_scope = materialize(
        summarize(candidates, SCOPE_COLUMNS, "collect_list(run) AS runs")
    )
    scoped_pages = lookup_join(
        _explode_sections(pages), runs_by_scope, *SCOPE_COLUMNS, how="inner"
    )
    occurrences = scoped_pages.select(
        *SCOPE_COLUMNS, inline(find_occurrences("html", "section", "runs"))
    )
    counts = summarize(
        occurrences, [*SCOPE_COLUMNS, "run"], "count(DISTINCT digest) AS pages"
    )
    return candidates.drop("pages").join(counts, [*SCOPE_COLUMNS, "run"])


def _find_template_blocks(
    blocks: list[Block], runs: pa.ListScalar, firm_runs: pa.ListScalar, run_tokens: int
) -> tuple[set[Block], set[Block]]:
    """Return the blocks mostly covered by ``runs`` and those fully covered by ``firm_runs``."""
    keys = (
        compute_run_keys(_hash_tokens(_serialize_blocks(blocks)), run_tokens)
        if runs.is_valid
        else ()
    )
    if not len(keys):
        return set(), set()
    block_ends = np.cumsum([len(block.lead) + len(block.words) for block in blocks])
    word_counts = np.array([len(block.words) for block in blocks])

    def find_covered_blocks(template: pa.ListScalar, min_coverage: float) -> set[Block]:
        template_keys = template.values.to_numpy()
        if not len(template_keys):
            return set()
        is_run_start = (
            template_keys.take(template_keys.searchsorted(keys), mode="clip") == keys
        )
        covered_positions = np.flatnonzero(
            np.convolve(is_run_start, np.ones(run_tokens))
        )
        covered_counts = covered_positions.searchsorted(
            block_ends
        ) - covered_positions.searchsorted(block_ends - word_counts)
        return {
            blocks[index]
            for index in np.flatnonzero(covered_counts >= min_coverage * word_counts)
        }

    return find_covered_blocks(runs, MAJORITY_THRESHOLD), find_covered_blocks(
        firm_runs, 1.0
    )


def _find_section_boilerplate(
    blocks: list[Block],
    host_boilerplate: set[Block],
    runs: pa.ListScalar,
    run_tokens: int,
) -> set[Block]:
    """Return the blocks repeated within the page's sections, unless they are its main content.

    A section may contain several versions of one text. In that case the repeated blocks include
    the headline, everything below it, or most of a page that has no headline.
    """
    if not runs.is_valid:
        return set()
    shared_blocks, _ = _find_template_blocks(
        _filter_unclassified_blocks(blocks), runs, runs, run_tokens
    )
    main_blocks = _select_main_blocks(blocks, host_boilerplate, set())
    remaining = [block for block in main_blocks if block not in shared_blocks]
    if headline := _find_headline(main_blocks):
        is_near_duplicate = headline in shared_blocks or remaining == [headline]
    else:
        is_near_duplicate = 2 * sum(len(b.words) for b in remaining) < sum(
            len(b.words) for b in main_blocks
        )
    return set() if is_near_duplicate else shared_blocks


def _select_main_blocks(
    blocks: list[Block], boilerplate: set[Block], strict_boilerplate: set[Block]
) -> list[Block]:
    """Select the blocks in the main containers and the surrounding prose, excluding boilerplate."""
    blocks = _remove_chrome(blocks)
    if not blocks:
        return []
    unique_blocks = [block for block in blocks if block not in boilerplate]
    headline = _find_headline(unique_blocks)
    container_by_block = _map_blocks_to_containers(blocks)
    main_containers = _find_main_containers(container_by_block, unique_blocks, headline)
    prose = [
        block
        for block in unique_blocks
        if not block.linked or block.element.tag in PROSE_TAGS
    ]
    if main_containers.isdisjoint(_find_titled_articles(blocks)):
        selected = _find_surrounding_prose(main_containers, prose, headline)
    else:
        selected = _find_descendant_blocks(
            main_containers | _find_titled_articles(unique_blocks), prose
        )
    if not any(container.article for container in main_containers):
        return [block for block in unique_blocks if block in selected]
    article_blocks = [
        block
        for block in blocks
        if container_by_block[block] in main_containers or block in selected
    ]
    content_blocks = [
        block for block in article_blocks if block not in strict_boilerplate
    ]
    # If even the title matches the template, the host's pages are duplicates of this article.
    is_duplicate = any(
        block.element.tag == "h1"
        for block in strict_boilerplate.intersection(article_blocks)
    )
    return content_blocks if content_blocks and not is_duplicate else article_blocks


def _find_surrounding_prose(
    main_containers: set[Element], prose: list[Block], headline: Block | None
) -> set[Block]:
    """Return the prose under a common ancestor of the headline and ``main_containers``.

    Uses the nearest such ancestor that contains most of the unique words, then extends the
    selection to the end of the generic containers that enclose it.
    """
    anchors = main_containers | {headline.element} if headline else main_containers
    anchor_counts = Counter(
        ancestor for anchor in anchors for ancestor in anchor.lineage()
    )
    word_counts = Counter()
    for block in (block for block in prose if not block.linked):
        word_counts.update(dict.fromkeys(block.element.lineage(), len(block.words)))
    *common_ancestors, page_root = (
        ancestor
        for ancestor in next(iter(main_containers)).lineage()
        if anchor_counts[ancestor] == len(anchors)
    )
    content_root = wrapper = next(
        (
            ancestor
            for ancestor in common_ancestors
            if 2 * word_counts[ancestor] > word_counts[page_root]
        ),
        page_root,
    )
    while wrapper.tag in GENERIC_CONTAINER_TAGS and wrapper.parent.tag in (
        *GENERIC_CONTAINER_TAGS,
        "main",
    ):
        wrapper = wrapper.parent
    return _find_descendant_blocks(
        {wrapper},
        dropwhile(lambda block: content_root not in block.element.lineage(), prose),
    )


def _find_descendant_blocks(
    elements: set[Element], blocks: Iterable[Block]
) -> set[Block]:
    return {
        block for block in blocks if not elements.isdisjoint(block.element.lineage())
    }


def _find_titled_articles(blocks: Iterable[Block]) -> set[Element]:
    return {block.element.article for block in blocks if block.element.tag == "h1"} - {
        None
    }


def _remove_chrome(blocks: list[Block]) -> list[Block]:
    """Drop the blocks inside page chrome.

    A form or misleadingly named container with a title and most of the words is kept, since it
    only wraps the page.
    """
    word_counts = Counter()
    for block in blocks:
        word_counts[block.element.chrome] += len(block.words)
    titled_chrome = {
        block.element.chrome for block in blocks if block.element.tag == "h1"
    } - {None}
    half_total = word_counts.total() / 2
    wrappers = {
        element
        for element in titled_chrome
        if element.tag in CONTAINER_TAGS and word_counts[element] > half_total
    }
    return [block for block in blocks if block.element.chrome in (None, *wrappers)]


def _find_headline(blocks: list[Block]) -> Block | None:
    """Return the ``h1`` with the most words under it, skipping linked ones as site names."""
    word_counts, heading = Counter(), None
    for block in (block for block in blocks if not block.linked):
        heading = block if block.element.tag == "h1" else heading
        word_counts[heading] += len(block.words) if heading else 0
    return max(word_counts, key=word_counts.get, default=None)


def _find_main_containers(
    container_by_block: dict[Block, Element],
    unique_blocks: list[Block],
    headline: Block | None,
) -> set[Element]:
    """Return a titled article, or the container with the most unique words plus related ones."""
    weights = Counter(dict.fromkeys(container_by_block.values(), 0))
    for block in unique_blocks:
        weights[container_by_block[block]] += 0 if block.linked else len(block.words)
    following_blocks = (
        unique_blocks[unique_blocks.index(headline) + 1 :] if headline else []
    )
    intro_container = next(
        (container_by_block[block] for block in following_blocks if not block.linked),
        None,
    )
    titled_articles = _find_titled_articles(container_by_block)

    def score_container(container: Element) -> tuple[bool, int]:
        num_boosts = (container is intro_container) + (container.article is not None)
        return (
            container in titled_articles,
            weights[container] * PREFERENCE_FACTOR**num_boosts,
        )

    best = max(weights, key=score_container)
    is_under_headline = (
        headline is not None and container_by_block[headline] is best.parent
    )
    if best in titled_articles or (
        best.look in ("div", "td") and not is_under_headline
    ):
        return {best}
    if (
        is_under_headline
        and intro_container is best.parent
        and intro_container.tag not in ("html", "body")
    ):
        return {best, intro_container}
    return {
        other
        for other in weights
        if (other.parent, other.look) == (best.parent, best.look)
    }


def _map_blocks_to_containers(blocks: list[Block]) -> dict[Block, Element]:
    """Map each block to its article, or else the nearest container that isn't just a paragraph."""
    block_counts = Counter(block.element for block in blocks)

    def find_container(element: Element) -> Element:
        start = (
            element.parent if block_counts[element] == 1 and element.parent else element
        )
        return element.article or next(
            ancestor for ancestor in start.lineage() if ancestor.tag in CONTAINER_TAGS
        )

    return {block: find_container(block.element) for block in blocks}
