"""Extract the main text of web pages by inferring each host's template.

Uses the equivalence class method (Arasu and Garcia-Molina, 2003):

1. Tokens generated by the same part of a template occur equally often on every page of the host.
   Group tokens by their per-page occurrence vector and keep the frequent groups.
2. A class is valid if its tokens have a consistent order and it nests properly with the other
   classes. The hierarchy of valid classes forms the template.
3. The slots between template tokens vary from page to page. The slot with the most variable text
   across the host contains the article. This prevents a long comment from being selected over a
   short article, and does not rely on meaningful CSS class names.

An occurrence vector has one entry per page, so it is represented as a sum of hashes that is
partially aggregated before the shuffle. All three steps use every page without collecting a host's
pages in one place. A template only contains tokens found on a minimum fraction of pages, so its
size is bounded in terms of page size.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foldwright.functions.expressions import alias_columns
from foldwright.llm.html_outline import ROOT, TEXT, outline_of
from foldwright.llm.html_slots import Page, nest_classes
from foldwright.llm.rows import column
from foldwright.llm.texts import batched_udf, number_lists, to_valid_utf8
from foldwright.operators.joins import lookup_join
from foldwright.runtime.workspace import materialize, working_tables

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

_LAYOUT_VOTE_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "number": pa.int32(),
        "markup": pa.list_(pa.int64()),
        "parent": pa.int32(),
        "votes": pa.int64(),
    }
)
_SLOT_SHARE_SCHEMA = pa.schema(
    {"host": pa.int64(), "slot": pa.int64(), "percent": pa.int64(), "votes": pa.int64()}
)
_STRUCTURE_COLUMNS = ("tokens", "kinds", "weights", "links")


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for including a class or slot in a template.

    Attributes:
        min_pages, min_share: minimum number and fraction of a host's pages that must contain the
            class or slot.
        min_agreement: minimum fraction of a class's pages that agree on its order and parent.
        min_richness: minimum mean score of a content slot, relative to each page's top slot.
            A page with no qualifying slot falls back to its own highest-scoring slot.
    """

    min_pages: int = 4
    min_share: float = 0.05
    min_agreement: float = 0.9
    min_richness: float = 0.6

    def is_frequent(self) -> str:
        """Return a SQL predicate for minimum ``support``, given the host's ``pages`` count."""
        return f"support >= greatest({self.min_pages}, pages * {self.min_share})"


def _parse_page(page: str) -> tuple:
    outline = outline_of(page)
    counts = Counter(outline.tokens)
    return *outline, [counts.pop(token, 0) for token in outline.tokens]


def outline_pages(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    """Parse each page into an outline with a ``host`` hash and token ``counts``.

    ``counts`` holds each token's total at its first occurrence and 0 at later occurrences.
    """
    parse_udf = batched_udf(
        _parse_page,
        "tokens array<long>, kinds array<byte>, weights array<int>, links array<int>,"
        " texts array<string>, counts array<int>",
    )
    host = lower(
        regexp_extract(coalesce(column(url_column), lit("")), _HOST_PATTERN, 1)
    )
    return pages.select(
        *alias_columns(
            id=column(id_column), url=column(url_column), host=xxhash64(host)
        ),
        parse_udf(to_valid_utf8(column(html_column))).alias("outline"),
    ).select("id", "url", "host", "outline.*")


def find_equivalence_classes(
    outlines: DataFrame, host_counts: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each host's frequent ``classes``, sorted by descending support.

    Each class has ``markup`` tokens and ``fixed`` text tokens. Text whose occurrence vector matches
    no markup is treated as a passage quoted by several pages and does not form a class.
    """
    token_stats = (
        outlines.withColumn("page", xxhash64("id", "tokens"))
        .select("host", "page", inline(arrays_zip("tokens", "kinds", "counts")))
        .toDF("host", "page", "token", "kind", "times")
        .where("times > 0")
        .groupBy("host", "token")
        .agg(
            *alias_columns(
                support="count(*)", vector="sum(hash(page, times))", kind="max(kind)"
            )
        )
        .where(col("support") >= thresholds.min_pages)
    )
    return (
        token_stats.join(host_counts, "host")
        .where(thresholds.is_frequent())
        .groupBy("host", "support", "vector")
        .agg(
            *alias_columns(
                markup=f"array_sort(collect_list(IF(kind <> {TEXT}, token, NULL)))",
                fixed=f"collect_list(IF(kind = {TEXT}, token, NULL))",
            )
        )
        .where("size(markup) > 1")
        .withColumns(
            {"is_root": array_contains("markup", ROOT), "size": size("markup")}
        )
        .groupBy("host")
        .agg(
            sort_array(
                collect_list(struct("support", "is_root", "size", "markup", "fixed")),
                asc=False,
            ).alias("classes")
        )
    )


def _iter_host_values(
    batch: pa.RecordBatch, column_name: str, transform: Callable[[Any], Any]
) -> Iterator[tuple]:
    """Yield each row's host and the transformed value of a host-level column, cached per host."""
    cache = {}
    for row_idx, host in enumerate(batch["host"].to_numpy().tolist()):
        if host not in cache:
            cache[host] = transform(batch[column_name][row_idx].as_py())
        yield host, cache[host]


def _votes_to_batch(votes: Counter, schema: pa.Schema) -> pa.RecordBatch:
    rows = [dict(zip(schema.names, (*key, count))) for key, count in votes.items()]
    return pa.RecordBatch.from_pylist(rows, schema)


def _count_layout_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_class_index(classes: list[list[int]]) -> tuple[dict[int, int], list[int]]:
        class_by_token = {
            token: class_id
            for class_id, markup in enumerate(classes)
            for token in markup
        }
        return class_by_token, [len(markup) for markup in classes]

    for batch in batches:
        pages = zip(
            _iter_host_values(batch, "markup", build_class_index),
            number_lists(batch["tokens"]),
        )
        votes = Counter(
            (host, *layout)
            for (host, class_index), tokens in pages
            for layout in nest_classes(tokens, *class_index)
        )
        yield _votes_to_batch(votes, _LAYOUT_VOTE_SCHEMA)


def select_valid_classes(
    outlines: DataFrame, classes: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return one row per valid template class, with its ordered ``markup`` and its ``parent``."""
    markup = classes.select("host", col("classes.markup").alias("markup"))
    layout_votes = (
        lookup_join(outlines.select("host", "tokens"), markup, ["host"], "inner")
        .mapInArrow(_count_layout_votes, from_arrow_schema(_LAYOUT_VOTE_SCHEMA))
        .groupBy("host", "number", "markup", "parent")
        .agg(F.sum("votes").alias("votes"))
    )
    indexed_classes = classes.select(
        "host", posexplode("classes").alias("number", "class")
    )
    return (
        layout_votes.join(indexed_classes, ["host", "number"])
        .where(col("votes") >= col("class.support") * thresholds.min_agreement)
        .select("host", "number", "parent", "markup", "class.fixed")
    )


def _load_template(stored: dict | None) -> dict[str, frozenset[int]]:
    return {
        field: frozenset(stored[field] if stored else ())
        for field in ("markup", "fixed")
    }


def _iter_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, frozenset[int], Page]]:
    """Yield the host, template markup tokens and ``Page`` for each row."""
    structures = zip(*(number_lists(batch[name]) for name in _STRUCTURE_COLUMNS))
    for (host, template), structure in zip(
        _iter_host_values(batch, "template", _load_template), structures
    ):
        yield host, template["markup"], Page(*structure, template["fixed"])


def _count_slot_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = Counter(
            (host, slot, round(100 * share))
            for host, markup, page in _iter_pages(batch)
            for slot, share in page.slot_shares().items()
            if slot in markup
        )
        yield _votes_to_batch(votes, _SLOT_SHARE_SCHEMA)


def _find_content_slots(
    outlines: DataFrame,
    templates: DataFrame,
    host_counts: DataFrame,
    thresholds: TemplateThresholds,
) -> DataFrame:
    """Return each host's template slots that score high on variable text, with mean scores."""
    return (
        lookup_join(
            outlines.select("host", *_STRUCTURE_COLUMNS), templates, ["host"], "inner"
        )
        .mapInArrow(_count_slot_shares, from_arrow_schema(_SLOT_SHARE_SCHEMA))
        .groupBy("host", "slot")
        .agg(
            *alias_columns(
                support="sum(votes)", share="sum(percent * votes) / sum(100 * votes)"
            )
        )
        .where(col("share") >= thresholds.min_richness)
        .join(host_counts, "host")
        .where(thresholds.is_frequent())
        .groupBy("host")
        .agg(*alias_columns(rich="collect_list(struct(slot, share))"))
    )


def _select_content_blocks(*columns: pa.Array) -> pa.Array:
    batch = pa.record_batch(
        list(columns), ["host", *_STRUCTURE_COLUMNS, "template", "rich"]
    )
    content_slots = _iter_host_values(
        batch, "rich", lambda slots: dict(map(dict.values, slots or []))
    )
    block_masks = [
        page.article(slots)
        for (*_, page), (_, slots) in zip(_iter_pages(batch), content_slots)
    ]
    return pa.array(block_masks, pa.list_(pa.bool_()))


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    thresholds: TemplateThresholds = TemplateThresholds(),
) -> DataFrame:
    """Return the ID, URL and extracted article ``text`` for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Pages are parsed in full, even if long or malformed. Null
    HTML and pages without an article produce an empty string. Pages without a URL are grouped as
    one host. If a host has too few pages to infer a template, all text is treated as variable.
    Ties between slots go to the first on the page. Duplicate rows are preserved, null IDs are
    allowed, other columns are ignored, and empty input produces an empty DataFrame.
    """
    with working_tables(pages.sparkSession) as store:
        outlines = materialize(
            outline_pages(pages, id_column, url_column, html_column), "zstd"
        )
        host_counts = store(outlines.groupBy("host").agg(F.count("*").alias("pages")))
        classes = store(find_equivalence_classes(outlines, host_counts, thresholds))
        template_fields = {
            name: flatten(collect_list(name)) for name in ("markup", "fixed")
        }
        template = struct(*alias_columns(**template_fields))
        valid_classes = select_valid_classes(outlines, classes, thresholds)
        templates = store(
            valid_classes.groupBy("host").agg(*alias_columns(template=template))
        )
        content_slots = _find_content_slots(
            outlines, templates, host_counts, thresholds
        )
        extraction_rules = materialize(templates.join(content_slots, "host", "left"))

    select_blocks_udf = arrow_udf(_select_content_blocks, "array<boolean>")
    content_blocks = F.filter("texts", lambda _, i: get("chosen", i))
    return (
        lookup_join(outlines, extraction_rules, ["host"])
        .withColumn(
            "chosen", select_blocks_udf("host", *_STRUCTURE_COLUMNS, "template", "rich")
        )
        .select(
            col("id").alias(id_column),
            col("url").alias(url_column),
            array_join(content_blocks, "\n\n").alias("text"),
        )
    )
