"""Detect secrets and weaker credential parts that are only significant in combination.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are always reported.
Weak matches, such as usernames, addresses and random-looking tokens, need a counterpart in the same scope: an
identifier or endpoint needs a secret, and a secret needs an identifier or endpoint. A bare random-looking token must
also be near its counterpart, which is checked with an interval join. Python is only used to locate the matches,
because Spark's regex functions do not return their spans.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadmill.llm.corpus import select_keyed_texts
from leadmill.llm.words import slice_batches
from leadmill.storage.scratch import stage


class CredentialPattern(NamedTuple):
    """A regex for a credential part. Its last group (or whole match) must have at least `min_length` characters."""

    name: str
    role: str
    is_strong: bool
    pattern: str
    min_length: int = 1


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
# Pattern order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    CredentialPattern("access", "identifier", True, r"AKIA[A-Z0-9]+", 20),
    CredentialPattern("hex", "secret", True, r"[0-9a-f]{24,}"),
    CredentialPattern(
        "login",
        "identifier",
        False,
        rf"(?i:user(?:_?name)?|login|(?:client|key|app)_?id){_ASSIGNMENT_OPERATOR}([\w.@+-]+)",
    ),
    CredentialPattern("url_user", "identifier", False, r"://([^\s/:@]+):[^\s/@]+@"),
    CredentialPattern("url_password", "secret", False, r"://[^\s/:@]+:([^\s/@]+)@"),
    CredentialPattern(
        "passphrase",
        "secret",
        False,
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|_key){_ASSIGNMENT_OPERATOR}([^\s"';,]+)""",
        4,
    ),
    CredentialPattern("random", "secret", False, r"[A-Za-z0-9+/_-]{20,}={0,2}"),
    CredentialPattern(
        "endpoint", "endpoint", False, r"://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)"
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w-]+\.[\w.-]*\w(?::\d+)?)",
    ),
    CredentialPattern(
        "endpoint", "endpoint", False, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{2,5})?\b"
    ),
    CredentialPattern(
        "email", "identifier", False, r"(?<![\w.+:/-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+"
    ),
)
STRONG_KINDS = [spec.name for spec in CREDENTIAL_PATTERNS if spec.is_strong]

# A scope ends at a blank line, a line of dashes or a config section header.
_SCOPE_DELIMITER = r"\n[ \t\r]*(?:---+[ \t\r]*|\[[^\[\]\n]+\][ \t\r]*)?(?=\n)"
_PARTS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "order": pa.int32(),
            "end": pa.int64(),
            "scope": pa.int32(),
        }
    )
)


def find_credentials(documents: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return `(document, doc_id, spans, copies)` per document; a span is `(kind, role, start, end, linked)`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by `CREDENTIAL_PATTERNS` order.
    A part is `linked` if it has a non-overlapping counterpart anywhere in its scope. Only links involving a
    random-looking token, which has no key identifying it as a secret, are limited to `max_distance` characters. A
    weak match with exactly the same span as an earlier pattern is dropped. Null and empty texts have no spans. Rows
    with the same ID and text are deduplicated, and `copies` holds the original row count.
    """
    texts = select_keyed_texts(documents)
    schema = texts.select("document").schema.add("parts", from_arrow_type(_PARTS_TYPE))
    matches = texts.mapInArrow(_locate_parts, schema).select(
        "document", F.inline_outer("parts")
    )
    match_counts = matches.groupBy(*matches.columns).agg(F.count("*").alias("copies"))
    parts = stage(match_counts).withColumns(
        {name: _lookup_pattern_field(name) for name in ("name", "role", "is_strong")}
    )

    matched_parts = parts.dropna(subset="start")
    links = _find_linked_in_scope(matched_parts.where("name != 'random'")).union(
        _find_linked_nearby(matched_parts, max_distance)
    )
    link_flags = links.distinct().withColumn("linked", F.lit(True))
    flagged = parts.join(link_flags, ["document", "start", "order"], "left").fillna(
        {"linked": False}
    )
    span = F.struct(F.col("name").alias("kind"), "role", "start", "end", "linked")
    reported_span = F.when(
        F.col("is_strong") | F.col("linked"),
        F.struct("start", "order", span.alias("span")),
    )
    spans = flagged.groupBy("document", "copies").agg(
        F.sort_array(F.collect_list(reported_span))["span"].alias("spans")
    )
    return spans.select("document", "document.doc_id", "spans", "copies")


def _lookup_pattern_field(field: str) -> Column:
    return F.get(F.lit([getattr(spec, field) for spec in CREDENTIAL_PATTERNS]), "order")


def _find_linked_in_scope(parts: DataFrame) -> DataFrame:
    """Find parts with a non-overlapping counterpart, using the counterparts' min end and max start per scope."""
    scope_keys = ["document", "scope"]
    by_role = parts.groupBy(
        *scope_keys, (F.col("role") == "secret").alias("of_secrets")
    )
    bounds = by_role.agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )
    with_bounds = parts.withColumn("of_secrets", F.col("role") != "secret").join(
        bounds, [*scope_keys, "of_secrets"]
    )
    return with_bounds.where("first_end <= start OR last_start >= end").select(
        "document", "start", "order"
    )


def _find_linked_nearby(parts: DataFrame, max_distance: int) -> DataFrame:
    """Find parts with a nearby counterpart. Binning by offset keeps the interval join linear on dense files."""

    def explode_bins(margin: int, alias: str) -> DataFrame:
        first_bin, last_bin = (
            F.floor(offset / (max_distance + 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return parts.withColumn(
            "stretch", F.explode(F.sequence(first_bin, last_bin))
        ).alias(alias)

    join_condition = F.expr(
        "part.document = other.document AND part.scope = other.scope AND part.stretch = other.stretch"
        " AND (part.role = 'secret') != (other.role = 'secret')"
    ) & F.expr("greatest(part.start - other.end, other.start - part.end)").between(
        0, max_distance
    )
    linked = explode_bins(max_distance, "part").join(
        explode_bins(0, "other"), join_condition, "left_semi"
    )
    return linked.select("document", "start", "order")


def _locate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract credential parts. One combined regex skips texts with nothing to report: no strong match or secret."""
    prefilter_regex = "|".join(
        spec.pattern
        for spec in CREDENTIAL_PATTERNS
        if spec.is_strong or spec.role == "secret"
    )
    for batch in slice_batches(batches):
        match_mask = pc.match_substring_regex(
            batch["text"], prefilter_regex
        ).to_pylist()
        parts = [
            _extract_parts(text.as_py()) if matched else []
            for text, matched in zip(batch["text"], match_mask)
        ]
        yield pa.record_batch(
            {"document": batch["document"], "parts": pa.array(parts, _PARTS_TYPE)}
        )


def _extract_parts(text: str) -> list[tuple[int, int, int, int]]:
    scope_boundaries = [match.start() for match in re.finditer(_SCOPE_DELIMITER, text)]
    parts, seen_spans = [], set()
    for pattern_idx, spec in enumerate(CREDENTIAL_PATTERNS):
        for match in re.finditer(spec.pattern, text, re.ASCII):
            start, end = span = match.span(match.re.groups)
            is_valid = end - start >= spec.min_length and (
                spec.name != "random" or _looks_random(match[0])
            )
            if is_valid and (spec.is_strong or span not in seen_spans):
                parts.append(
                    (start, pattern_idx, end, bisect_right(scope_boundaries, start))
                )
                seen_spans.add(span)
    return parts


def _looks_random(token: str) -> bool:
    return len(set(token)) >= 14 and all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
