"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Follows Arasu and Garcia-Molina, "Extracting structured data from Web pages" (2003). A token's
*occurrence vector* holds its count on each page of its host. Tokens with the same vector were very
likely generated by the same part of a template, and form an equivalence class. The frequent classes
that are ordered and properly nested make up the template, and data fills the slots between them.

Vectors are compared by a sum of per-page hashes, so every step is an aggregation with a map-side
combine before its shuffle, and a host's pages never need to be collected in a single task.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.llm.execution import (
    map_partition_rows,
    releasing_shuffles,
    sanitize_text,
)
from cohortgate.llm.html_article import RoleTextStats
from cohortgate.llm.html_slots import Template, resolve_nesting
from cohortgate.llm.html_tokens import CLOSE, Token, tokenize
from cohortgate.operators.joins import measured, aggregate_by_key
from cohortgate.workspace import materialize

# Minimum fraction of a host's pages that a class must occur on. This also bounds the template size
# to the mean number of tokens per page divided by this fraction.
MIN_SUPPORT = 0.25
# Text shared by fewer pages than this may be a coincidence.
MIN_TEXT_PAGES = 4
# A class is valid if it has the same order and parent on this fraction of the pages containing it.
MIN_AGREEMENT = 0.9

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?/*(?:[^/?#@]*@)?([^/?#:]*)"


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.trim(F.coalesce("url", F.lit("")))), _HOST, 1)
    return pages.select(
        "page_id",
        "url",
        F.xxhash64(host).alias("host"),
        sanitize_text("html").alias("html"),
    )


def _count_token_occurrences(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        tokens = [token for token in tokenize(row["html"]) if token.kind != CLOSE]
        counts = Counter(token.key for token in tokens)
        for key, token in {token.key: token for token in tokens}.items():
            char_counts = len(token.text), token.link_chars
            yield row["host"], row["page"], token.element.role, key, counts[
                key
            ], *char_counts


def build_token_vectors(pages: DataFrame) -> DataFrame:
    """Aggregate ``pages``, ``occurrences`` and an occurrence ``vector`` hash per host and token."""
    non_empty_pages = _with_host(pages).filter("html <> ''")
    keyed_pages = non_empty_pages.select(
        "host", "html", F.xxhash64("page_id", "html").alias("page")
    )
    schema = "host long, page long, role long, token long, n long, chars long, link_chars long"
    return (
        map_partition_rows(keyed_pages, _count_token_occurrences, schema)
        .groupBy("host", "role", "token")
        .agg(
            F.count("*").alias("pages"),
            F.sum("n").alias("occurrences"),
            F.sum(F.hash("page", "n")).alias("vector"),
            F.expr("sum(n * chars) AS chars"),
            F.expr("min(chars) AS distinct_chars"),
            F.expr("min(chars - link_chars) AS fresh_chars"),
        )
    )


def _filter_frequent_tokens(vectors: DataFrame, min_support: float) -> DataFrame:
    root_tokens = vectors.filter(F.col("token") == tokenize("")[0].key)
    host_page_counts = root_tokens.selectExpr("host", "pages AS host_pages")
    return (
        vectors.filter(f"pages >= if(token = role, 2, {MIN_TEXT_PAGES})")
        .join(host_page_counts, "host")
        .filter(F.col("pages") >= min_support * F.col("host_pages"))
    )


def _build_equivalence_classes(frequent_tokens: DataFrame) -> DataFrame:
    """Group tokens by occurrence vector. Groups without markup are shared data and are dropped."""
    return (
        frequent_tokens.groupBy("host", "pages", "occurrences", "vector")
        .agg(
            F.collect_list("token").alias("tokens"),
            F.expr("min(if(token = role, token, NULL)) AS name"),
        )
        .filter("name IS NOT NULL")
        .selectExpr("host", "name", "tokens", "pages", "occurrences > pages AS repeats")
    )


def _aggregate_role_text_stats(
    vectors: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in RoleTextStats._fields[1:])
    text_stats = aggregate_by_key(
        vectors.filter("token <> role"), ["host", "role"], *sums
    )
    elements = frequent_tokens.filter("token = role").select("host", "role", "pages")
    roles = elements.join(text_stats, ["host", "role"])
    roles_json = F.to_json(F.collect_list(F.array("role", *RoleTextStats._fields)))
    return aggregate_by_key(roles, "host", roles_json.alias("roles"))


def _collect_classes_by_host(classes: DataFrame) -> DataFrame:
    classes_json = F.to_json(F.collect_list(F.struct("name", "tokens", "repeats")))
    return aggregate_by_key(classes, "host", classes_json.alias("classes"))


def _parse_template(classes: str | None, roles: str | None) -> Template:
    parsed_classes = json.loads(classes or "[]")
    return Template(
        {
            token: eq_class["name"]
            for eq_class in parsed_classes
            for token in eq_class["tokens"]
        },
        frozenset(
            eq_class["name"] for eq_class in parsed_classes if eq_class["repeats"]
        ),
        {role: RoleTextStats(*stats) for role, *stats in json.loads(roles or "[]")},
    )


def _parse_pages(rows: Iterator[dict]) -> Iterator[tuple[dict, list[Token], Template]]:
    parse_cached = lru_cache(maxsize=256)(_parse_template)
    return (
        (row, tokenize(row["html"]), parse_cached(row["classes"], row.get("roles")))
        for row in rows
    )


def _extract_layouts(rows: Iterator[dict]) -> Iterator[tuple]:
    for row, tokens, template in _parse_pages(rows):
        nesting = resolve_nesting(tokens, template.class_of)
        for name, order in nesting.orders.items():
            yield row["host"], name, zlib.crc32(
                repr((order, nesting.parents[name])).encode()
            )


def infer_templates(pages: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Infer a template per hashed ``host``: valid ``classes`` and ``roles`` text stats, as JSON."""
    with releasing_shuffles(pages.sparkSession):
        vectors = materialize(build_token_vectors(pages))
        frequent_tokens = materialize(_filter_frequent_tokens(vectors, min_support))
        classes = materialize(_build_equivalence_classes(frequent_tokens))
        candidates = measured(_collect_classes_by_host(classes))
        pages_with_classes = (
            _with_host(pages).select("host", "html").join(candidates, "host")
        )
        layout_counts = materialize(
            map_partition_rows(
                pages_with_classes,
                _extract_layouts,
                "host long, name long, layout long",
            )
            .groupBy("host", "name", "layout")
            .count()
        )
    valid_classes = classes.join(layout_counts, ["host", "name"]).filter(
        f"count >= {MIN_AGREEMENT} * pages"
    )
    return _collect_classes_by_host(valid_classes).join(
        _aggregate_role_text_stats(vectors, frequent_tokens), "host", "left"
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract each page's article from ``html``, returning ``page_id``, ``url`` and ``text``.

    Text blocks are joined with newlines, and ``<br>`` ends a block. ``templates`` may come from an
    earlier crawl; by default they are inferred from ``pages``. If the host has no matching
    template, extraction falls back to the page's own structure. Null or empty html gives empty
    text, pages without a url are treated as one host, and duplicate rows are preserved. Other
    columns are ignored.
    """

    def extract_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row, tokens, template in _parse_pages(rows):
            yield row["page_id"], row["url"], template.main_text(tokens)

    template_lookup = measured(
        infer_templates(pages) if templates is None else templates
    )
    pages_with_templates = _with_host(pages).join(template_lookup, "host", "left")
    return map_partition_rows(
        pages_with_templates,
        extract_partition,
        "page_id long, url string, text string",
        size=256,
    )
