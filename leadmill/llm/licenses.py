"""Licence detection by hashing canonicalised text, using only built-in DataFrame functions.

Canonicalisation removes differences that never change a licence's meaning, similar to the SPDX matching guidelines:
case, whitespace, punctuation, list numbers, copyright lines and spelling variants. A text, paragraph span or line
matches only if its entire canonical form equals that of a known licence, so a licence with an inserted clause does
not match the original.
"""

from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.llm.corpus import select_keyed_texts
from leadmill.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    GNU_GRANTS,
    LICENSE_NAMES,
    NOTICE_PREFIXES,
    load_legal_codes,
)
from leadmill.operators.broadcasts import broadcast_if_small
from leadmill.operators.projection import eval_once, with_computed
from leadmill.storage.scratch import stage, stage_with_metrics

# Spelling variants and their canonical forms, as they appear after whitespace and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Characters that differ between variants. Stripping them gives the same result however a text is spelt or split.
_SPELLING_VARIANT_CHARS = {
    char
    for a, b in EQUIVALENT_SPELLINGS.items()
    for char in a + b
    if a.count(char) != b.count(char)
}
_EDGE_CHARS = 12

# Also require a copyright symbol or year, since a wrapped line may start with a phrase like "copyright notice".
_COPYRIGHT_LINE = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\) *\d{4})[^\n]*(?:\W{1,20}all rights reserved)?"
_LIST_NUMBER = r"\(?\d{1,2}[.)](?= +\p{L})"
_IGNORED_TEXT_PATTERN = (
    rf"\n[^\p{{L}}\p{{N}}\n]{{0,20}}?(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
)


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return `(document, doc_id, text_license, licenses, digest)` per document.

    `text_license` is the licence matching the entire text, if any, and `digest` is the SHA-256 of the canonical text.
    `licenses` is a sorted array that also includes matches on a whole line, paragraph or paragraph span. The catalogue
    has columns `(license_id, text)` and defaults to `build_license_catalogue`. Null and empty texts in either input
    never match. Rows are deduplicated by id and text.
    """
    catalogue = (
        build_license_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    canonical_forms = catalogue.select(
        "license_id", _canonicalize(_normalize_lines(F.col("text"))).alias("form")
    )
    lookup = stage_with_metrics(
        canonical_forms.filter("form != ''")
        .select("license_id", "form", _digest("form"))
        .dropna()
        .distinct()
    )

    texts = select_keyed_texts(documents)
    segments = texts.select(
        "document",
        F.posexplode_outer(eval_once(_normalize_lines(F.col("text")), _split_segments)),
    )
    segment_digests = segments.select(
        "document",
        (F.col("pos") == 0).alias("is_whole"),
        _digest(_canonicalize(F.col("col"))),
    )
    span_digests = _find_paragraph_spans(texts, lookup.rows).select(
        "document", F.lit(False), _digest(_canonicalize(F.col("run")))
    )
    matched = segment_digests.union(span_digests).join(
        broadcast_if_small(lookup.rows.drop("form"), lookup.count), "digest", "left"
    )
    return (
        matched.filter("is_whole OR license_id IS NOT NULL")
        .groupBy("document")
        .agg(
            F.min(F.when(F.col("is_whole"), F.col("license_id"))).alias("text_license"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.min(F.when(F.col("is_whole"), F.col("digest"))).alias("digest"),
        )
        .select("document", "document.doc_id", "text_license", "licenses", "digest")
    )


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default catalogue: titled and untitled full texts, GNU grants, SPDX tags and one-sentence notices."""
    titles = [
        (license_id, f"{name} {suffix}")
        for license_id, names in LICENSE_NAMES.items()
        for name in (license_id, *names)
        for suffix in ("", "License")
    ]
    texts = [
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
        *FULL_TEXTS.items(),
        *load_legal_codes(),
        *GNU_GRANTS,
        *[
            (license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in LICENSE_NAMES
        ],
        *[
            (license_id, f"{article} {title}\n{FULL_TEXTS[license_id]}")
            for license_id, title in (*titles, ("MIT", "MIT License (MIT)"))
            for article in ("", "The")
            if license_id in FULL_TEXTS
        ],
    ]

    def to_dataframe(rows: list[tuple[str, str]]) -> DataFrame:
        license_ids, license_texts = (
            F.split(F.lit("\f".join(column)), "\f") for column in zip(*rows)
        )
        return spark.range(1).select(
            F.inline(F.arrays_zip(license_ids, license_texts)).alias(
                "license_id", "text"
            )
        )

    notice_prefix = F.explode(
        F.lit([" ".join(words) for words in product(*NOTICE_PREFIXES)])
    )
    notices = (
        to_dataframe(titles)
        .withColumn("opening", notice_prefix)
        .select("license_id", F.concat_ws(" ", "opening", "text"))
    )
    return to_dataframe(texts).union(notices)


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, drop copyright lines and list numbers, and keep only letters, digits, `&` and line feeds."""
    cleaned = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), _IGNORED_TEXT_PATTERN, "\n"
    )
    return F.btrim(
        F.regexp_replace(F.replace(cleaned, F.lit(" ")), r"[^\p{L}\p{N}&\n]+", ""),
        F.lit("\n"),
    )


def _split_segments(squeezed: Column) -> Column:
    """Return an array of the full normalised text, followed by each multi-line paragraph and then each line."""
    paragraphs = F.filter(
        F.split(squeezed, "\n\n"),
        lambda paragraph: paragraph.contains("\n") & (paragraph != squeezed),
    )
    return F.concat(
        F.array(squeezed), paragraphs, F.array_remove(F.split(squeezed, "\n"), "")
    )


def _find_paragraph_spans(texts: DataFrame, known_forms: DataFrame) -> DataFrame:
    """Return `(document, run)` for every multi-paragraph span that could match a known `form`.

    A matching span equals the form once spelling-variant characters are stripped, so only spans with the same
    stripped prefix, suffix and length are materialised.
    """
    paragraphs = F.split(_normalize_lines(F.col("text")), "\n\n+")
    exploded = texts.select(
        "document", F.posexplode_outer(paragraphs).alias("number", "skeleton")
    )
    fingerprints = with_computed(
        exploded, skeleton=_strip_variant_chars("skeleton")
    ).selectExpr(
        "document",
        "number",
        "length(skeleton) AS chars",
        f"left(skeleton, {_EDGE_CHARS}) AS opening",
        f"right(skeleton, {_EDGE_CHARS}) AS closing",
    )
    deduplicated = fingerprints.repartition("document").distinct()
    with_offsets = stage(
        deduplicated.withColumn(
            "end", F.sum("chars").over(Window.partitionBy("document").orderBy("number"))
        )
    )

    def join_on_affix(
        join_key: str, extract_affix: Callable[[Column, str], Column]
    ) -> DataFrame:
        widths = F.explode(F.sequence(F.lit(0), F.lit(_EDGE_CHARS))).alias("width")
        stripped_forms = (
            known_forms.select(_strip_variant_chars("form").alias("skeleton"))
            .distinct()
            .select("skeleton", widths)
        )
        affixes = stripped_forms.select(
            extract_affix(F.col("skeleton"), "width").alias(join_key),
            F.length("skeleton").alias("size"),
        )
        staged = stage_with_metrics(affixes.distinct())
        return with_offsets.join(
            broadcast_if_small(staged.rows, staged.count), join_key
        )

    span_starts = join_on_affix("opening", F.left).selectExpr(
        "document", "size", "end - chars + size AS end", "number AS first"
    )
    span_ends = join_on_affix("closing", F.right).selectExpr(
        "document", "size", "end", "number AS last"
    )
    span_bounds = span_starts.join(span_ends, ["document", "size", "end"]).filter(
        "first < last"
    )
    spans = stage_with_metrics(
        span_bounds.groupBy("document").agg(
            F.collect_list(F.struct("first", "last")).alias("spans")
        ),
        runs=F.sum(F.size("spans")),
    )

    def build_span_texts(parts: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.array_join(
                F.slice(parts, span.first + 1, span.last - span.first + 1), ""
            ),
        )

    candidates = texts.join(
        broadcast_if_small(spans.rows, spans.metrics["runs"] or 0), "document"
    )
    return candidates.select(
        "document",
        F.explode_outer(eval_once(paragraphs, build_span_texts)).alias("run"),
    )


def _strip_variant_chars(squeezed: str) -> Column:
    return F.regexp_replace(
        squeezed, f"[\n{''.join(sorted(_SPELLING_VARIANT_CHARS))}]+", ""
    )


def _canonicalize(squeezed: Column) -> Column:
    replacements = {"\n": "", **EQUIVALENT_SPELLINGS}.items()
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, squeezed
    )


def _digest(canonical_form: Column | str) -> Column:
    return F.sha2(canonical_form, 256).alias("digest")
