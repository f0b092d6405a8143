"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL on the same host.

Neighbouring URLs share a template, so lines that appear in both pages in the same order are treated as
boilerplate. Only line hashes are sorted and paired; the page text is not.

Menus and adverts that vary between pages are aligned by slot (see `split_page_parts`). Markup resolves the two cases
that diffing cannot: content that no sibling has in any form, and a paragraph that two articles share by chance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import compress, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    least,
    lower,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from flowwarden.llm.html_lines import parse_page
from flowwarden.llm.page_parts import split_page_parts
from flowwarden.llm.tables import read_corpus
from flowwarden.llm.words import counts_to_offsets, get_chunk_slices
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import number_rows
from flowwarden.session import (
    arrow_schema,
    materialize,
    materialize_with_aggregates,
    new_work_path,
)
from flowwarden.sources.tables import DataLocation

_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
# The outline holds everything needed to pair a page: the hash, length and bit flags (`marks`) of each part.
_PARSED_SCHEMA = """
    page_id long, url string, outline struct<title: long, hashes: binary, lengths: binary, marks: binary>,
    parts array<string>, joint_depths binary"""
_TEXT_SCHEMA = "page_id long, url string, text string, shared_lines int"
_DELETION_SCHEMA = "content long, shared binary, is_open boolean"
_SIBLINGS_TYPE = "array<struct<remoteness: array<long>, is_shared: binary>>"
_SIBLING_MATCH_SCHEMA = f"content long, found {_SIBLINGS_TYPE}"

_RULED_OUT = 1
_PROTECTED = 2
_PROSE = 4
_HEADLINE = 8

# The sibling search radius grows by this factor on each iteration.
_RADIUS_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class PairingConfig:
    """The initial sibling search covers `reach` pages on each side. Each task pairs a run of `run_pages` pages.

    A neighbour with the same title that would leave less than `least_own_share` of a page's text is a duplicate rather
    than a sibling, so the next nearest is tried. Prose must also appear in `witnesses` more siblings to be removed.
    The search expands, up to the whole host, as long as a missing sibling could still change the page's text.
    """

    reach: int = 3
    least_own_share: float = 0.25
    witnesses: int = 2
    run_pages: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.reach <= self.run_pages:
            raise ValueError("reach must be from 1 to run_pages")


def extract_main_text(
    pages: DataFrame, pairing: PairingConfig = PairingConfig()
) -> DataFrame:
    """Return page_id, url, text, n_chars and shared_lines for each row of `pages` (page_id, url, html).

    text holds the page's remaining blocks in order, one per line; shared_lines counts the lines removed by diffing.
    Boilerplate declared in the markup and text outside the `article` are removed even if no sibling has them. A page
    without an article has its link lines removed and is narrowed to the element containing its headline and half its text.

    Null or empty HTML yields empty text, and long pages are not truncated. A page with no URL or no sibling on its
    host is cleaned using its markup alone. Ties between siblings are broken by distance in URL order, then in favour
    of the earlier page. Pages on a host with the same title and lines are deduplicated to their first URL for pairing,
    and have the same lines removed. Empty input yields no rows, and other columns are ignored.
    """
    parsed = _parse_pages(pages)
    with_deletions = parsed.join(
        broadcast_if_small(_find_shared_parts(parsed, pairing)), "content", "left"
    )
    texts = with_deletions.select(
        "page_id", "url", "parts", "outline.marks", "joint_depths", "shared"
    )
    return texts.mapInArrow(_extract_text_batches, _TEXT_SCHEMA).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "shared_lines"
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into parts and write them to Parquet, so that parsing runs once and pairing skips the text column."""
    schema = arrow_schema(_PARSED_SCHEMA)
    path = new_work_path(pages.sparkSession, "parsed_pages")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[rows] for batch in batches for rows in get_chunk_slices(batch["html"])
        ):
            yield pa.RecordBatch.from_pylist(
                [page | _parse_html(page["html"]) for page in batch.to_pylist()], schema
            )

    parsed = pages.select(col("page_id").cast("long"), "url", "html").mapInArrow(
        parse_batches, _PARSED_SCHEMA
    )
    keyed = parsed.withColumn("host", lower(regexp_extract("url", _URL_PATTERN, 1)))
    keyed = keyed.withColumn("content", xxhash64("host", "outline"))
    keyed.write.parquet(path, compression="zstd")
    return pages.sparkSession.read.schema(keyed.schema).parquet(path)


def _parse_html(html: str | None) -> dict:
    page = parse_page(html)
    parts = split_page_parts(page)
    flags = np.array(
        [
            (part.is_ruled_out, part.is_protected, part.is_prose, part.is_headline)
            for part in parts
        ],
        bool,
    )
    outline = {
        "title": xxhash.xxh3_64_intdigest(page.title.encode()) >> 1,
        "hashes": b"".join(
            xxhash.xxh3_64_digest((part.slot or part.text).encode(), bool(part.slot))
            for part in parts
        ),
        "lengths": np.array(
            [0 if part.slot else len(part.text) for part in parts], np.int32
        ).tobytes(),
        "marks": np.packbits(flags.reshape(-1, 4), axis=1, bitorder="little").tobytes(),
    }
    joint_depths = np.array([part.joint_depth for part in parts], np.int32).tobytes()
    return {
        "outline": outline,
        "parts": [part.text for part in parts],
        "joint_depths": joint_depths,
    }


def _find_shared_parts(parsed: DataFrame, pairing: PairingConfig) -> DataFrame:
    """Return each `content` hash that has parts to delete, with a bitmask of those parts in `shared`.

    Distinct pages are numbered in URL order and partitioned into equal-sized runs, regardless of host. Pages near a
    boundary are replicated to the adjacent run, so that partitioning does not affect which pages are paired.
    """
    by_content = parsed.where("host <> '' AND length(outline.hashes) > 0").groupBy(
        "host", "content"
    )
    distinct = by_content.agg(
        F.min(regexp_extract("url", _URL_PATTERN, 2)).alias("path"),
        first("outline").alias("outline"),
    )
    numbered, _ = number_rows(distinct, ["host", "path", "content"])
    run_bounds = (
        floor((col("row_no") + offset) / pairing.run_pages)
        for offset in (-pairing.reach, pairing.reach)
    )
    runs = numbered.withColumn("run", explode(sequence(*run_bounds))).groupBy("run")
    schema = arrow_schema(_DELETION_SCHEMA)
    deletions = runs.applyInArrow(
        lambda run: pa.Table.from_pylist(list(_diff_run(run, pairing)), schema),
        _DELETION_SCHEMA,
    )
    deletions, any_unresolved = materialize_with_aggregates(deletions, F.max("is_open"))
    if any_unresolved:
        deletions = deletions.where("NOT is_open").union(
            _expand_sibling_search(numbered, deletions.where("is_open"), pairing)
        )
    return deletions.where("shared IS NOT NULL").drop("is_open")


def _expand_sibling_search(
    numbered: DataFrame, unresolved: DataFrame, pairing: PairingConfig
) -> DataFrame:
    """Compute deletions for `unresolved` pages by searching their host for siblings with an increasing radius."""
    host_bounds = numbered.groupBy("host").agg(
        F.min("row_no").alias("first_no"), F.max("row_no").alias("last_no")
    )
    pending = numbered.join(unresolved, "content", "left_semi").join(
        broadcast_if_small(host_bounds), "host"
    )
    pending = materialize(pending.withColumn("siblings", array().cast(_SIBLINGS_TYPE)))
    resolved = []
    prev_radius = 0
    radius = pairing.reach * _RADIUS_GROWTH_FACTOR
    any_unresolved = True
    while any_unresolved:
        matches = _find_siblings_in_range(
            numbered, pending, prev_radius, radius, pairing
        )
        nearest = F.slice(
            sort_array(concat("siblings", "found")), 1, 1 + pairing.witnesses
        )
        pending = pending.join(matches, "content", "left").withColumn(
            "siblings", coalesce(nearest, "siblings")
        )
        is_unresolved = f"size(siblings) <= {pairing.witnesses} AND greatest(row_no - first_no, last_no - row_no) > {radius}"
        pending, any_unresolved = materialize_with_aggregates(
            pending.drop("found"), F.max(expr(is_unresolved))
        )
        resolved.append(
            pending.where(f"NOT ({is_unresolved})").select(
                "content", "outline", "siblings"
            )
        )
        pending = pending.where(is_unresolved)
        prev_radius = radius
        radius = radius * _RADIUS_GROWTH_FACTOR
    schema = arrow_schema(_DELETION_SCHEMA)

    def finalize_deletion(page: dict) -> dict:
        sibling_masks = (
            np.frombuffer(sibling["is_shared"], bool) for sibling in page["siblings"]
        )
        return _build_deletion(page, sibling_masks, pairing) | {"is_open": False}

    def finalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(
                list(map(finalize_deletion, batch.to_pylist())), schema
            )
            for batch in batches
        )

    return reduce(DataFrame.union, resolved).mapInArrow(
        finalize_batches, _DELETION_SCHEMA
    )


def _find_siblings_in_range(
    numbered: DataFrame,
    pending: DataFrame,
    prev_radius: int,
    radius: int,
    pairing: PairingConfig,
) -> DataFrame:
    """Collect into `found` each pending page's best siblings per run, at a row distance in (`prev_radius`, `radius`]."""
    row_bounds = greatest(col("row_no") - radius, "first_no"), least(
        col("row_no") + radius, "last_no"
    )
    target_run = explode(
        sequence(*(floor(bound / pairing.run_pages) for bound in row_bounds))
    )
    probes = pending.select(
        target_run.alias("visited"), struct(*numbered.columns).alias("page")
    )
    candidates = numbered.withColumn("run", floor(col("row_no") / pairing.run_pages))
    candidates = candidates.join(
        probes.selectExpr("visited AS run").distinct(), "run", "left_semi"
    )
    schema = arrow_schema(_SIBLING_MATCH_SCHEMA)

    def match_siblings(run_probes: pa.Table, run: pa.Table) -> pa.Table:
        pages = (page.as_py() for page in run_probes["page"])
        return pa.Table.from_pylist(
            list(_search_run(pages, run.to_pylist(), prev_radius, radius, pairing)),
            schema,
        )

    matches = (
        probes.groupBy("visited")
        .cogroup(candidates.groupBy("run"))
        .applyInArrow(match_siblings, _SIBLING_MATCH_SCHEMA)
    )
    return matches.groupBy("content").agg(flatten(collect_list("found")).alias("found"))


def _diff_run(run: pa.Table, pairing: PairingConfig) -> Iterator[dict]:
    pages = run.sort_by("row_no").to_pylist()
    for index, page in enumerate(pages):
        if page["row_no"] // pairing.run_pages == page["run"]:
            window = pages[max(index - pairing.reach, 0) : index + pairing.reach + 1]
            neighbours = [
                other
                for other in window
                if other is not page and other["host"] == page["host"]
            ]
            deletion = _build_deletion(
                page,
                (
                    is_shared
                    for _, is_shared in _rank_siblings(page, neighbours, pairing)
                ),
                pairing,
            )
            deletion["is_open"] &= any(
                abs(other["row_no"] - page["row_no"]) == pairing.reach
                for other in neighbours
            )
            if deletion["shared"] or deletion["is_open"]:
                yield deletion


def _search_run(
    pages: Iterable[dict],
    run: list[dict],
    prev_radius: int,
    radius: int,
    pairing: PairingConfig,
) -> Iterator[dict]:
    @cache
    def split_by_title(
        host: str, title: int
    ) -> tuple[np.ndarray, list[dict], list[dict]]:
        """Return a common line subsequence of the host's pages with this title, those pages, and its other pages."""
        same_title = [
            other
            for other in run
            if other["host"] == host and other["outline"]["title"] == title
        ]
        different_title = [
            other
            for other in run
            if other["host"] == host and other["outline"]["title"] != title
        ]
        line_hashes = [
            np.frombuffer(other["outline"]["hashes"], np.int64) for other in same_title
        ] or [np.zeros(0, np.int64)]
        return (
            reduce(lambda acc, hashes: acc[lcs_mask(acc, hashes)], line_hashes),
            same_title,
            different_title,
        )

    for page in pages:
        common_hashes, same_title, candidates = split_by_title(
            page["host"], page["outline"]["title"]
        )
        # One alignment rules out all same-title pages if their common lines alone make them duplicates of this page.
        if (
            _shared_mask_unless_duplicate(page["outline"], common_hashes, True, pairing)
            is not None
        ):
            candidates = candidates + same_title
        in_range = [
            other
            for other in candidates
            if prev_radius < abs(other["row_no"] - page["row_no"]) <= radius
        ]
        nearest = islice(_rank_siblings(page, in_range, pairing), 1 + pairing.witnesses)
        if matches := [
            {"remoteness": distance, "is_shared": is_shared.tobytes()}
            for distance, is_shared in nearest
        ]:
            yield {"content": page["content"], "found": matches}


def _rank_siblings(
    page: dict, candidates: list[dict], pairing: PairingConfig
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each sibling's distance key and shared-line mask, longest common path prefix first."""

    def distance_key(other: dict) -> list[int]:
        prefix_length = len(commonprefix([page["path"], other["path"]]))
        return [-prefix_length, abs(other["row_no"] - page["row_no"]), other["row_no"]]

    for other in sorted(candidates, key=distance_key):
        outline = page["outline"]
        other_outline = other["outline"]
        other_hashes = np.frombuffer(other_outline["hashes"], np.int64)
        if (
            is_shared := _shared_mask_unless_duplicate(
                outline,
                other_hashes,
                other_outline["title"] == outline["title"],
                pairing,
            )
        ) is not None:
            yield distance_key(other), is_shared


def _shared_mask_unless_duplicate(
    outline: dict,
    other_hashes: np.ndarray,
    has_same_title: bool,
    pairing: PairingConfig,
) -> np.ndarray | None:
    lengths = np.frombuffer(outline["lengths"], np.int32)
    is_shared = lcs_mask(np.frombuffer(outline["hashes"], np.int64), other_hashes)
    min_unique_chars = pairing.least_own_share * lengths.sum() if has_same_title else 1
    return is_shared if lengths[~is_shared].sum() >= min_unique_chars else None


def _build_deletion(
    page: dict, sibling_masks: Iterator[np.ndarray], pairing: PairingConfig
) -> dict:
    """Return the deletable parts `shared` with the first sibling, with `is_open` set if more siblings could change them."""
    flags = np.frombuffer(page["outline"]["marks"], np.uint8)
    is_undecided = flags & (_RULED_OUT | _PROTECTED) == 0
    if (nearest_mask := next(sibling_masks, None)) is None:
        return {
            "content": page["content"],
            "shared": None,
            "is_open": bool(is_undecided.any()),
        }
    is_template = nearest_mask & (flags & _PROTECTED == 0)
    needs_confirmation = is_undecided & (flags & _PROSE > 0)
    # Two articles may share a paragraph by chance, so only delete it if the next siblings contain it too.
    confirming_masks = list(
        islice(
            sibling_masks,
            pairing.witnesses if (is_template & needs_confirmation).any() else 0,
        )
    )
    for is_shared in confirming_masks:
        is_template &= is_shared | ~needs_confirmation
    is_unresolved = len(confirming_masks) < pairing.witnesses and bool(
        (is_template & needs_confirmation).any()
    )
    shared = np.packbits(is_template).tobytes() if is_template.any() else None
    return {"content": page["content"], "shared": shared, "is_open": is_unresolved}


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask over `left` of a longest common subsequence with `right` (Hirschberg's linear-space algorithm)."""
    is_common = np.zeros(len(left), bool)
    indices = np.flatnonzero(np.isin(left, right))
    stack = [(indices, right[np.isin(right, left)])] if len(indices) else []
    while stack:
        indices, right = stack.pop()
        items, mid = left[indices], len(indices) // 2
        if np.array_equal(items, right) or len(items) == 1 and items[0] in right:
            is_common[indices] = True
        elif mid and len(right):
            forward = _lcs_prefix_lengths(items[:mid], right)
            backward = _lcs_prefix_lengths(items[mid:][::-1], right[::-1])
            split = np.argmax(forward + backward[::-1])
            stack += [(indices[:mid], right[:split]), (indices[mid:], right[split:])]
    return is_common


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.where(right == item, lengths[:-1] + 1, lengths[1:])
        )
    return lengths


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch.slice(start, 512)
        for batch in batches
        for start in range(0, len(batch), 512)
    ):
        texts, shared_lines = zip(
            *map(
                _strip_boilerplate,
                *(column.to_pylist() for column in batch.columns[2:]),
            )
        )
        extracted = {
            "text": pa.array(texts, pa.string()),
            "shared_lines": pa.array(shared_lines, pa.int32()),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **extracted}
        )


def _strip_boilerplate(
    parts: list[str], packed_marks: bytes, joint_depths: bytes, shared: bytes | None
) -> tuple[str, int]:
    """Return the text left after diffing and markup filtering, and the number of lines that diffing removed."""
    flags, is_shared = np.frombuffer(packed_marks, np.uint8), np.zeros(len(parts), bool)
    if shared:
        is_shared = np.unpackbits(np.frombuffer(shared, np.uint8), count=len(parts)) > 0
    sizes = (
        np.fromiter(map(len, parts), np.int64) * ~is_shared * (flags & _RULED_OUT == 0)
    )
    main_slice = _find_headline_container(
        flags & _HEADLINE > 0, np.frombuffer(joint_depths, np.int32), sizes
    )
    shared_lines = sum(part.count("\n") + 1 for part in compress(parts, is_shared))
    return "\n".join(compress(parts[main_slice], sizes[main_slice])), shared_lines


def _find_headline_container(
    is_headline: np.ndarray, joint_depths: np.ndarray, sizes: np.ndarray
) -> slice:
    """Return the slice for the innermost element containing the first remaining `h1`, another line and half the text."""
    if not len(headlines := np.flatnonzero(is_headline & (sizes > 0))):
        return slice(None)
    start = last = headlines[0]
    boundary_depths = [-1, *joint_depths[1:], -1]
    offsets = counts_to_offsets(sizes)
    while (depth := max(boundary_depths[start], boundary_depths[last + 1])) >= 0:
        while boundary_depths[start] >= depth:
            start -= 1
        while boundary_depths[last + 1] >= depth:
            last += 1
        if 2 * (offsets[last + 1] - offsets[start]) >= offsets[-1]:
            return slice(start, last + 1)
    return slice(None)


def page_main_texts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    pairing: PairingConfig = PairingConfig(),
) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"), pairing)
