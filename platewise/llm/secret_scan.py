"""Detect credentials in text and distinguish likely live secrets from widely copied examples.

A tutorial key appears under many owners, whereas a leaked key appears under a single owner, possibly in many
repositories. Each candidate is therefore hashed, and its distinct owners and repositories are counted across
the corpus. Only hashes are shuffled or stored, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from platewise.functions.values import (
    ColumnOrName,
    as_column,
    quote_identifier,
    unique_column_name,
)
from platewise.llm.arrays import bind_once, prefix_scan
from platewise.llm.batches import text_or_empty
from platewise.operators.joins import balanced_join
from platewise.storage import materialize

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


class Rule(NamedTuple):
    """A regex detection rule. The secret is capture group ``group``, which must end where the full match ends.

    Matches are leftmost and non-overlapping; those with a secret shorter than ``min_length`` are then dropped.
    Matches of a ``tentative`` rule are reported only if classified as live. ``hints`` is a substring pre-filter:
    text that contains none of them is skipped.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    tentative: bool = False
    hints: tuple[str, ...] = ("",)


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        hints=(":", "="),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16, hints=("AKIA",)),
    Rule("hex", r"[0-9a-f]{32,}", min_length=32),
)

# Passwords embedded in URLs, and long strings that mix uppercase letters, lowercase letters and digits.
TENTATIVE_RULES = (
    Rule(
        "url",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        min_length=8,
        group=1,
        tentative=True,
        hints=("://",),
    ),
    Rule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*[0-9])(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]++",
        min_length=24,
        tentative=True,
        hints=tuple("0123456789"),
    ),
)

# Substrings that identify a value as a placeholder.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx|0000000|1234567"
_MIN_DISTINCT_CHARS = 7


def find_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = BASE_RULES + TENTATIVE_RULES,
    example_owners: int = 3,
    example_repositories: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
) -> DataFrame:
    """Scan the full text of each document and return one row per secret found, classified in ``verdict``.

    A secret is an ``example`` if it appears under at least ``example_owners`` owners and in at least
    ``example_repositories`` repositories. Otherwise it is ``live`` if it looks generated, and ``weak`` if it
    is a plain word or a placeholder. By default, each document counts as a separate repository.

    The other columns are ``id`` and ``text_hash``, which identify the document; ``kind``; ``start`` and ``end``,
    zero-based code point offsets with an exclusive end; ``rule``, the index of the matching rule; ``secret_sha256``;
    ``n_owners`` and ``n_repositories``; and ``match_start``, the offset of the full regex match, such as the
    variable name in an assignment. Null text yields no findings. Null counts as one owner, and as one repository
    per owner. Duplicate rows are counted and reported once.
    """
    inputs = docs.select(id_col, text_or_empty(text_col), owner_col, repository_col)
    inputs = inputs.toDF("id", "text", "owner", "repository")
    spans = concat(
        *(
            _find_spans(col("text"), rule, rule_index)
            for rule_index, rule in enumerate(rules)
        )
    )
    text_hash = xxhash64("text").alias("text_hash")
    candidates = materialize(
        inputs.select("id", text_hash, "owner", "repository", inline(spans))
    )

    # Each step uses map-side partial aggregation, so a widely copied secret does not become a hot key.
    per_repository = candidates.groupBy("secret_sha256", "owner", "repository").count()
    owner_aggs = count("*").alias("n_repositories"), F.sum("count").alias("count")
    per_owner = per_repository.groupBy("secret_sha256", "owner").agg(*owner_aggs)
    per_secret = per_owner.groupBy("secret_sha256").agg(
        count("*"), F.sum("n_repositories"), F.sum("count")
    )
    per_secret = materialize(
        per_secret.toDF("secret_sha256", "n_owners", "n_repositories", "count")
    )

    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_generated"), LIVE).otherwise(WEAK)
    )
    findings = balanced_join(
        candidates.drop("owner", "repository").distinct(),
        per_secret,
        "secret_sha256",
        key_counts=per_secret,
    )
    findings = findings.withColumn("verdict", verdict).filter(
        ~col("tentative") | (col("verdict") == LIVE)
    )
    location_cols = ["id", "text_hash", "start", "rule", "end", "kind"]
    return findings.select(
        *location_cols,
        "verdict",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        "match_start",
    )


def with_secrets(
    docs: DataFrame,
    findings: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    out: str = "secrets",
) -> DataFrame:
    """Add or replace column ``out`` with an array of each document's ``findings``, sorted by start and then rule."""
    key_col = unique_column_name(docs, f"{out}_key")
    details = struct(
        *(name for name in findings.columns if name not in ("id", "text_hash"))
    )
    per_doc = findings.groupBy(struct("id", "text_hash").alias(key_col)).agg(
        collect_list(details).alias(out)
    )
    join_key = struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )
    joined = (
        docs.withColumn(key_col, join_key)
        .drop(out)
        .join(per_doc.hint("shuffle_hash"), key_col, "left")
    )
    return joined.withColumn(out, coalesce(sort_array(out), array())).drop(key_col)


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    marker: str = "<SECRET>",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace every finding except examples with ``marker``, preserving all rows, columns and null texts."""
    spans_col = unique_column_name(docs, "spans")
    to_redact = findings.filter(col("verdict") != EXAMPLE).select(
        "id", "text_hash", "start", "end"
    )
    annotated = with_secrets(
        docs, to_redact, id_col=id_col, text_col=text_col, out=spans_col
    )
    redacted = bind_once(
        text_or_empty(text_col), lambda text: replace_spans(text, spans_col, marker)
    )
    redacted = when(size(spans_col) > 0, redacted).otherwise(col(text_col))
    return annotated.withColumn(text_col, redacted).select(
        *map(quote_identifier, docs.columns)
    )


def replace_spans(text: ColumnOrName, spans: ColumnOrName, marker: str) -> Column:
    """Replace ``spans``, which must be sorted by ``start``, with a marker. Overlapping spans share one marker."""
    text, spans = as_column(text), as_column(spans)

    def rebuild_text(running_max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = running_max_ends[index]
            gap = substring(text, prev_end + 1, span.start - prev_end)
            return when(span.start >= prev_end, concat(gap, lit(marker)))

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, element_at(running_max_ends, -1) + 1),
        )

    return bind_once(
        prefix_scan(array_prepend(spans.getField("end"), 0), greatest), rebuild_text
    )


def _find_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the spans of a rule's secrets. End offsets are the cumulative sum of gap and match lengths."""
    pattern = lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        secret = match.secret
        fields = {
            "match_start": end - match.n_chars,
            "start": end - length(secret),
            "end": end,
            "rule": lit(rule_index),
            "kind": lit(rule.kind),
            "tentative": lit(rule.tentative),
            "secret_sha256": sha2(secret, 256),
            "looks_generated": _looks_generated(secret),
        }
        return when(
            length(secret) >= rule.min_length,
            struct(*(fields[name].alias(name) for name in fields)),
        )

    def locate_matches(matches: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + match.n_chars,
        )
        return zip_with(
            matches, prefix_scan(strides, lambda acc, x: acc + x), build_span
        )

    def build_match(secret: Column, full_match: Column) -> Column:
        return struct(secret.alias("secret"), length(full_match).alias("n_chars"))

    def extract_spans(secrets: Column) -> Column:
        matches = zip_with(secrets, regexp_extract_all(text, pattern, 0), build_match)
        return when(size(secrets) > 0, bind_once(matches, locate_matches))

    has_hint = exists(array(*map(lit, rule.hints)), lambda hint: text.contains(hint))
    spans = when(
        has_hint,
        bind_once(regexp_extract_all(text, pattern, rule.group), extract_spans),
    )
    return coalesce(array_compact(spans), array())


def _looks_generated(secret: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARS
    )
    return (
        secret.rlike(r"[0-9]|[a-z][A-Z]|\AAKIA")
        & ~secret.rlike(_PLACEHOLDER)
        & has_enough_distinct_chars
    )
