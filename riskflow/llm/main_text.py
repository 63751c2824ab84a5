"""Extract the main text of web pages by comparing each page with its nearest neighbour by URL.

Adjacent pages in a host's URL order share a template, so lines that align between them are treated
as boilerplate. HTML markup handles two cases that alignment cannot: boilerplate that differs on
every page, such as rotating adverts and reader comments, is also removed, and prose inside a marked
article is kept even if the neighbour happens to quote it.

Pages are shuffled once into balanced range partitions by URL, so a large host spans many tasks.
The first and last page of each range are replicated to the adjacent range, so every page sees its
true neighbours regardless of partition boundaries. A run of near-duplicates is compared with the
pages just outside it. If a boundary splits such a run, the ranges on both sides are shuffled once
more to find those pages first. Each task holds only a few parsed pages in memory and spills long
runs to a temporary file.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from os.path import commonprefix
from tempfile import SpooledTemporaryFile
from typing import IO, Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    broadcast,
    col,
    concat,
    explode,
    lag,
    lead,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.llm.alignment import find_lcs_positions
from riskflow.llm.batches import TARGET_BATCH_SIZE, portions, to_record_batches
from riskflow.llm.columns import (
    normalize_text,
    sha256_digest,
    url_host,
    url_path,
    url_query,
    cast_to_long,
)
from riskflow.llm.html_lines import ARTICLE, FURNITURE, Line, extract_visible_lines
from riskflow.operators.ordering import KeyRanges
from riskflow.workspace import stage

# A neighbour that leaves less than this fraction of a page's text is a near-duplicate and cannot
# be used to detect the template.
MIN_UNIQUE_TEXT_RATIO = 0.05

_SORT_COLUMNS = ("host", "target", "page_id")
_RESULT_SCHEMA = "page_id BIGINT, url STRING, text STRING, neighbour_id BIGINT, n_shared_lines BIGINT"
_NEIGHBOURS_SCHEMA = (
    "range_no INT, side STRING, "
    "witness STRUCT<page_id: BIGINT, closeness: INT, texts: ARRAY<STRING>>"
)
_BEFORE, _AFTER = "before", "after"

_Record = dict[str, Any]


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    target: str
    range_no: int
    is_visitor: bool
    lines: list[Line]


class _TemplateNeighbour(NamedTuple):
    """A page used for template detection. ``closeness`` is the URL targets' common prefix length."""

    page_id: int | None
    closeness: int
    texts: list[str]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``neighbour_id`` and ``n_shared_lines`` for each row.

    ``text`` contains the retained lines of the full ``html`` in page order, joined by single
    spaces. ``n_shared_lines`` counts the lines removed because they align with the page
    ``neighbour_id``. That neighbour is whichever of the previous and next page shares the longer
    path and query prefix, with ties going to the previous page. Near-duplicates are skipped, so
    all pages in a run of any length are compared with the same page outside the run.

    Pages with no host or no usable neighbour are cleaned using markup only. Null or empty HTML
    produces empty text. Rows with null or duplicate IDs each get their own result, other columns
    are ignored, and empty input produces empty output.
    """
    keyed = pages.select(
        cast_to_long("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        url_host("url").alias("host"),
        concat(url_path("url"), url_query("url")).alias("target"),
        normalize_text("html").alias("html"),
    )
    ranges = KeyRanges.balanced(keyed, _SORT_COLUMNS, keyed.count())
    n_ranges = len(ranges.cuts) + 1
    replicated = _replicate_boundary_pages(ranges.assign(keyed))
    if ranges.cuts:
        split_ranges = stage(
            _map_range_partitions(
                replicated.where("is_end"),
                n_ranges,
                _find_split_duplicate_runs,
                "range_no INT",
            )
        )
        if not split_ranges.isEmpty():
            cross_range_neighbours = _find_cross_range_neighbours(
                replicated, broadcast(split_ranges), n_ranges
            )
            replicated = replicated.unionByName(
                cross_range_neighbours, allowMissingColumns=True
            )
    return _map_range_partitions(
        replicated, n_ranges, _extract_range_texts, _RESULT_SCHEMA
    )


def _map_range_partitions(
    rows: DataFrame,
    n_ranges: int,
    func: Callable[[Iterable[_Record]], Iterable[_Record]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each range in URL order. Non-page rows sort first."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row for batch in portions(batches, "html") for row in batch.to_pylist()
        )
        for _, range_rows in groupby(records, itemgetter("range_no")):
            if "text" in schema.names:
                yield from to_record_batches(func(range_rows), schema, "text")
            else:
                yield from (
                    pa.RecordBatch.from_pylist([record], schema)
                    for record in func(range_rows)
                )

    return (
        rows.repartitionById(n_ranges, "range_no")
        .sortWithinPartitions("range_no", *_SORT_COLUMNS, xxhash64("url", "html"))
        .mapInArrow(process_batches, ddl)
    )


def _replicate_boundary_pages(pages: DataFrame) -> DataFrame:
    """Copy each range's first page to the previous range and its last page to the next range."""
    sort_key = struct(*_SORT_COLUMNS)
    range_window = Window.partitionBy(lit(0)).orderBy("range_no")
    # One fixed-width row per range, for at most ordering.MAX_RANGES ranges.
    boundaries = (
        pages.groupBy("range_no")
        .agg(
            _key_digest(F.min(sort_key)).alias("first_key"),
            _key_digest(F.max(sort_key)).alias("last_key"),
        )
        .withColumn("range_before", lag("range_no").over(range_window))
        .withColumn("range_after", lead("range_no").over(range_window))
    )
    destinations = array(
        "range_no",
        when(_key_digest(sort_key) == col("first_key"), col("range_before")),
        when(_key_digest(sort_key) == col("last_key"), col("range_after")),
    )
    return (
        pages.join(broadcast(stage(boundaries)), "range_no", "left")
        .withColumn("destination", explode(array_compact(destinations)))
        .select(
            *_SORT_COLUMNS,
            "url",
            "html",
            col("destination").alias("range_no"),
            (col("destination") != col("range_no")).alias("is_visitor"),
            _key_digest(sort_key)
            .isin(col("first_key"), col("last_key"))
            .alias("is_end"),
        )
    )


def _key_digest(key: Column) -> Column:
    return sha256_digest(to_json(key))


def _find_split_duplicate_runs(rows: Iterable[_Record]) -> Iterator[_Record]:
    """Yield the range number if either of its boundaries splits a run of near-duplicates."""
    for page, next_page in pairwise(map(_parse_page, rows)):
        at_boundary = page.is_visitor != next_page.is_visitor
        if at_boundary and (
            _is_near_duplicate(page, next_page) or _is_near_duplicate(next_page, page)
        ):
            yield {"range_no": page.range_no}
            return


def _find_cross_range_neighbours(
    replicated: DataFrame, split_ranges: DataFrame, n_ranges: int
) -> DataFrame:
    """Find the nearest template neighbour on either side of each range in ``split_ranges``."""
    pages = replicated.join(split_ranges, "range_no", "left_semi")
    neighbours = stage(
        _map_range_partitions(
            pages, n_ranges, _find_boundary_neighbours, _NEIGHBOURS_SCHEMA
        )
    )
    # The window covers one fixed-width row per side for at most ordering.MAX_RANGES ranges.
    range_window = Window.partitionBy("side").orderBy("range_no")
    next_ranges = sequence(
        "range_no", lead("range_no", 1, n_ranges - 1).over(range_window)
    )
    previous_ranges = sequence(lag("range_no", 1, 0).over(range_window), "range_no")
    target_ranges = (
        when(col("side") == _BEFORE, next_ranges)
        .otherwise(previous_ranges)
        .alias("reach")
    )
    return (
        neighbours.join(
            broadcast(neighbours.select("range_no", "side", target_ranges)),
            ["range_no", "side"],
        )
        .withColumn("range_no", explode(array_remove("reach", col("range_no"))))
        .join(split_ranges, "range_no", "left_semi")
    )


def _find_boundary_neighbours(rows: Iterable[_Record]) -> Iterator[_Record]:
    """Yield the template neighbours before the range's last page and after its first, if known.

    A null ``witness`` marks a host boundary.
    """
    neighbours = {}
    for page, next_page in pairwise(map(_parse_page, rows)):
        if not next_page.is_visitor and not _is_near_duplicate(page, next_page):
            neighbours[_BEFORE] = _to_template_neighbour(page, next_page)
        if (
            _AFTER not in neighbours
            and not page.is_visitor
            and not _is_near_duplicate(next_page, page)
        ):
            neighbours[_AFTER] = _to_template_neighbour(next_page, page)
    for side, neighbour in neighbours.items():
        yield {
            "range_no": page.range_no,
            "side": side,
            "witness": neighbour and neighbour._asdict(),
        }


def _extract_range_texts(rows: Iterable[_Record]) -> Iterator[_Record]:
    """Extract the main text of a range's pages, buffering near-duplicates until their run ends."""
    page = None
    neighbours = {_BEFORE: None, _AFTER: None}
    with SpooledTemporaryFile(TARGET_BATCH_SIZE) as spill_file:

        def flush_run(
            last_page: _Page, after: _TemplateNeighbour | None
        ) -> Iterator[_Record]:
            for spilled_page, before in _drain_spilled_pages(spill_file):
                yield _remove_template(spilled_page, before, after)
            if not last_page.is_visitor:
                yield _remove_template(last_page, neighbours[_BEFORE], after)

        for row in rows:
            if row.get("side"):
                neighbours[row["side"]] = row["witness"] and _TemplateNeighbour(
                    **row["witness"]
                )
                continue
            next_page = _parse_page(row)
            if page:
                if not _is_near_duplicate(next_page, page):
                    yield from flush_run(page, _to_template_neighbour(next_page, page))
                elif not page.is_visitor:
                    _spill_page(spill_file, page, neighbours[_BEFORE])
                if not _is_near_duplicate(page, next_page):
                    neighbours[_BEFORE] = _to_template_neighbour(page, next_page)
            page = next_page
        if page:
            yield from flush_run(page, neighbours[_AFTER])


def _spill_page(
    spill_file: IO[bytes], page: _Page, before: _TemplateNeighbour | None
) -> None:
    """Pickle a page and its neighbour as plain tuples, as tasks cannot import the classes by name."""
    serializable_page = page._replace(lines=[*map(tuple, page.lines)])
    pickle.dump((tuple(serializable_page), before and tuple(before)), spill_file)


def _drain_spilled_pages(
    spill_file: IO[bytes],
) -> Iterator[tuple[_Page, _TemplateNeighbour | None]]:
    end_offset = spill_file.tell()
    spill_file.seek(0)
    while spill_file.tell() < end_offset:
        (*fields, lines), before = pickle.load(spill_file)
        yield _Page(*fields, [*map(Line._make, lines)]), before and _TemplateNeighbour(
            *before
        )
    spill_file.seek(0)


def _parse_page(row: _Record) -> _Page:
    return _Page(
        *[row[name] for name in _Page._fields[:-1]], extract_visible_lines(row["html"])
    )


def _is_same_host(other: _Page, page: _Page) -> bool:
    return other.host == page.host != ""


def _is_near_duplicate(other: _Page, page: _Page) -> bool:
    return _is_same_host(other, page) and _has_too_little_unique_text(
        [line.text for line in other.lines], page
    )


def _has_too_little_unique_text(other_texts: list[str], page: _Page) -> bool:
    """Check whether the page's fraction of unaligned text is below ``MIN_UNIQUE_TEXT_RATIO``."""
    page_texts = [line.text for line in page.lines]
    lengths = {
        index: len(page_texts[index]) for index in _find_candidate_lines(page.lines)
    }
    min_unique_chars = MIN_UNIQUE_TEXT_RATIO * sum(lengths.values())
    other_text_set = set(other_texts)
    # Fast path for most pairs: lines missing from the other page cannot align.
    if (
        sum(
            length
            for index, length in lengths.items()
            if page_texts[index] not in other_text_set
        )
        >= min_unique_chars
    ):
        return False
    return (
        sum(
            lengths[index]
            for index in lengths.keys() - find_lcs_positions(page_texts, other_texts)
        )
        < min_unique_chars
    )


def _to_template_neighbour(other: _Page, page: _Page) -> _TemplateNeighbour | None:
    if not _is_same_host(other, page):
        return None
    prefix_length = len(commonprefix([other.target, page.target]))
    return _TemplateNeighbour(
        other.page_id, prefix_length, [line.text for line in other.lines]
    )


def _remove_template(
    page: _Page, before: _TemplateNeighbour | None, after: _TemplateNeighbour | None
) -> _Record:
    texts = [line.text for line in page.lines]
    candidate_indices = _find_candidate_lines(page.lines)
    usable_neighbours = [
        other
        for other in (before, after)
        if other and not _has_too_little_unique_text(other.texts, page)
    ]
    neighbour = max(usable_neighbours, key=lambda other: other.closeness, default=None)
    aligned_indices = find_lcs_positions(texts, neighbour.texts) if neighbour else []
    template_indices = {
        index for index in aligned_indices if not _is_article_prose(page.lines[index])
    }
    return {
        "page_id": page.page_id,
        "url": page.url,
        "text": " ".join(
            texts[index] for index in candidate_indices if index not in template_indices
        ),
        "neighbour_id": neighbour and neighbour.page_id,
        "n_shared_lines": len(template_indices),
    }


def _find_candidate_lines(lines: list[Line]) -> list[int]:
    """Return the indices of article lines, falling back to all but boilerplate and link-only lines."""
    article_indices = [
        index for index, line in enumerate(lines) if line.zone == ARTICLE
    ]
    return article_indices or [
        index
        for index, line in enumerate(lines)
        if line.zone != FURNITURE and not line.is_only_links
    ]


def _is_article_prose(line: Line) -> bool:
    return line.zone == ARTICLE and line.is_prose
