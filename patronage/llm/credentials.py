"""Detect and redact secrets by pairing the parts of a credential.

Strong matches, such as an access key id or a value assigned to ``token``, are always reported. Weak
matches, such as a user name, an address or a random-looking string, are harmless in isolation. They
are reported only if a complementary part appears nearby in the same paragraph: an identifier or
endpoint needs a secret, and a secret needs an identifier or endpoint.

A text with no strong match and no secret therefore has nothing to report, and a row-level filter
excludes it before any shuffle. For the remaining texts, pairing shuffles only the match offsets.
Everything runs as built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.text import evaluate_once, text_or_empty
from patronage.sources.scratch import stage_as_parquet

MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of credential part. ``role`` is identifier, secret or endpoint.

    Matches of ``pattern`` are leftmost and non-overlapping. The part is capture group ``group``,
    which must end where the match ends. It is valid if it has at least ``min_length`` characters
    and contains a match for ``requires``.

    ``hint`` is a cheaper prefilter regex that lets most texts skip ``pattern``. It is run on the
    text with a space prepended, and must match whenever ``pattern`` matches the original text.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    requires: str = ""
    strong: bool = False
    hint: str = ""


def _assignment_pattern(name_pattern: str, value_chars: str) -> str:
    return rf"""(?i)({name_pattern})["']?\x20*[:=]\x20*["']?({value_chars}+)"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSPHRASE_NAMES = "pass(?:word|wd|phrase)?|pwd|secret(?:_?(?:access_?)?key)?"
_LOGIN_NAMES = "user(?:_?name|_?id)?|login|client_?id|account(?:_?name|_?id)"
_HOST_NAMES = "host(?:_?name)?|server|endpoint"
_MIXED_CASE_AND_DIGIT = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"

# Prefilter patterns for Detector.hint. Each fails fast at most positions in a text.
_ASSIGNMENT_OPERATOR = (
    rf"""[:=](?<=(?i:{_SECRET_NAMES}|{_PASSPHRASE_NAMES}|["'\x20]).)"""
)
_LONG_WORD = r"\s\S{20}"

STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        _assignment_pattern(_SECRET_NAMES, "[A-Z0-9+/_.=-]"),
        group=2,
        min_length=6,
        strong=True,
        hint=_ASSIGNMENT_OPERATOR,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}", strong=True, hint=_LONG_WORD),
    Detector("hex", "secret", "[0-9a-f]{24,}", strong=True, hint=_LONG_WORD),
)
DETECTORS = (
    *STRONG_DETECTORS,
    Detector(
        "passphrase",
        "secret",
        _assignment_pattern(_PASSPHRASE_NAMES, r"""[^\s"',;]"""),
        group=2,
        min_length=4,
        hint=_ASSIGNMENT_OPERATOR,
    ),
    Detector(
        "opaque",
        "secret",
        "[A-Za-z0-9+/_-]{30,}={0,2}",
        requires=_MIXED_CASE_AND_DIGIT,
        hint=_LONG_WORD,
    ),
    Detector(
        "login", "identifier", _assignment_pattern(_LOGIN_NAMES, "[A-Z0-9_.@-]"), 2, 3
    ),
    Detector(
        "host",
        "endpoint",
        _assignment_pattern(_HOST_NAMES, "[A-Z0-9.:-]"),
        2,
        requires=r"\w[.:]\w",
    ),
    Detector("url", "endpoint", r"""://([^\s"'<>]+)""", 1, 4),
)

_PARAGRAPH_BREAK = Detector("break", "break", r"\n[\x20\t\r]*\n")
_SPAN_FIELDS = ("start", "priority", "end", "kind", "strong", "match_start")


def find_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, sorted by start offset and then by detector.

    Each span has ``start`` and ``end`` as zero-based, end-exclusive code point offsets; its
    detector's ``priority``, ``kind`` and ``strong``; and ``match_start``, the start of the full
    regex match. Weak candidates need a complementary part within ``reach`` characters, and are
    dropped if a strong span already covers them.

    Rows are scanned independently, even if their ids are null or duplicated. Null and empty texts
    have no spans. Other columns pass through, but an existing ``secrets`` column is replaced.
    """
    spans_df = _find_secret_spans(docs_df, detectors, reach)
    doc_spans_df = spans_df.groupBy("key").agg(
        _collect_sorted(*_SPAN_FIELDS).alias("spans")
    )
    secrets = F.coalesce("spans", F.array())
    document = F.col("document").withField("secrets", secrets).alias("document")
    return (
        _join_to_documents(docs_df, doc_spans_df).select(document).select("document.*")
    )


def redact_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_PAIR_DISTANCE,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous range of text detected by ``find_secrets`` with ``placeholder``.

    Null texts, texts without secrets and all other columns are left unchanged.
    """
    span_window = Window.partitionBy("key").orderBy("start", "priority")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = _find_secret_spans(docs_df, detectors, reach).withColumn(
        "clear_from", prev_max_end
    )
    doc_spans_df = spans_df.groupBy("key").agg(
        _collect_sorted("start", "clear_from").alias("spans"),
        F.max("end").alias("last_end"),
    )

    def redact(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        leading_spans = F.filter(
            "spans",
            lambda span: span["clear_from"].isNull()
            | (span["clear_from"] < span["start"]),
        )
        unredacted_segments = F.transform(
            leading_spans,
            lambda span: slice_text(
                F.coalesce(span["clear_from"], F.lit(0)), span["start"]
            ),
        )
        return F.concat_ws(
            placeholder,
            unredacted_segments,
            slice_text(F.col("last_end"), F.size(chars)),
        )

    text = F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(
        evaluate_once(F.split(text_or_empty("document.text"), ""), redact)
    )
    document = F.col("document").withField("text", text).alias("document")
    is_candidate = _may_contain_secret(detectors)
    redacted_df = (
        _join_to_documents(docs_df.filter(is_candidate), doc_spans_df)
        .select(document)
        .select("document.*")
    )
    return docs_df.filter(~is_candidate).union(redacted_df)


def _may_contain_secret(detectors: Sequence[Detector]) -> Column:
    """Return a non-null predicate for texts that match a strong or secret-role detector."""
    text = text_or_empty()
    trigger_detectors = [d for d in detectors if d.strong or d.role == "secret"]

    def matches_hint_group(hint: str) -> Column:
        matches_any = reduce(
            or_, (text.rlike(d.pattern) for d in trigger_detectors if d.hint == hint)
        )
        return F.concat(F.lit(" "), text).rlike(hint) & matches_any

    return reduce(
        or_,
        map(matches_hint_group, dict.fromkeys(d.hint for d in trigger_detectors)),
        F.lit(False),
    )


def _row_key() -> Column:
    """Return a join key that includes a text hash, since ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _join_to_documents(docs_df: DataFrame, doc_spans_df: DataFrame) -> DataFrame:
    return docs_df.select(_row_key(), F.struct("*").alias("document")).join(
        doc_spans_df, "key", "left"
    )


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _find_secret_spans(
    docs_df: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    if reach < 1:
        raise ValueError("reach must be at least 1.")
    parts_df = stage_as_parquet(
        _find_candidate_parts(
            docs_df.filter(_may_contain_secret(detectors)), detectors
        ),
        "credential-parts",
    )
    return parts_df.filter("strong").unionByName(
        _find_paired_weak_parts(parts_df, reach)
    )


def _find_paired_weak_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return weak parts that end within ``reach`` before, or start within it after, a complement.

    The range join is binned into cells of ``reach`` characters, so each join key has few parts.
    """
    ranges_df = parts_df.selectExpr(
        "key",
        "scope",
        "role != 'secret' AS is_secret",
        f"stack(2, 'before', start - {reach}, start, 'after', `end`, `end` + {reach})"
        " AS (side, low, high)",
    ).withColumn(
        "cell", F.expr(f"explode(sequence(low div {reach}, high div {reach}))")
    )
    boundaries_df = parts_df.filter("NOT strong AND NOT covered").selectExpr(
        "*",
        "role = 'secret' AS is_secret",
        "stack(2, 'before', `end`, 'after', start) AS (side, edge)",
    )
    boundaries_df = boundaries_df.withColumn("cell", F.expr(f"edge div {reach}"))
    join_keys = ("key", "scope", "is_secret", "side", "cell")
    key_conditions = [
        F.col(f"edges.{key}") == F.col(f"zones.{key}") for key in join_keys
    ]
    in_range = F.expr("edge BETWEEN low AND high")
    paired_df = boundaries_df.alias("edges").join(
        ranges_df.alias("zones"), [*key_conditions, in_range], "semi"
    )
    return paired_df.select(parts_df.columns).distinct()


def _find_candidate_parts(
    docs_df: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per candidate part, with its offsets.

    ``scope`` is the paragraph index, and ``covered`` flags parts contained in a strong span.
    """
    text = F.col("text")
    candidates = F.concat(
        *(_extract_matches(text, d, priority) for priority, d in enumerate(detectors))
    )
    paragraph_breaks = _extract_matches(text, _PARAGRAPH_BREAK, len(detectors))
    all_matches = evaluate_once(
        candidates,
        lambda parts: F.when(F.size(parts) > 0, F.concat(parts, paragraph_breaks)),
    )
    matches_df = docs_df.select(_row_key(), text_or_empty().alias("text")).select(
        "key", F.inline(all_matches)
    )

    end_offset = F.sum("advance").over(
        Window.partitionBy("key", "priority").orderBy("number")
    )
    offsets_df = (
        matches_df.distinct()
        .repartition("key")
        .withColumn("end", end_offset.cast("int"))
        .filter("counts")
        .selectExpr(
            "*", "`end` - length AS start", "`end` - match_length AS match_start"
        )
    )
    running_window = Window.partitionBy("key").orderBy("start")
    max_strong_end = F.max(F.when(F.col("strong"), F.col("end")).otherwise(0)).over(
        running_window
    )
    return offsets_df.select(
        "key",
        "role",
        *_SPAN_FIELDS,
        F.count_if(F.col("role") == "break").over(running_window).alias("scope"),
        (F.col("end") <= max_strong_end).alias("covered"),
    ).filter("role != 'break'")


def _extract_matches(text: Column, detector: Detector, priority: int) -> Column:
    """Return an array of structs, one per match of ``detector``.

    ``advance`` is the distance from the end of the previous match to the end of this one.
    """

    def build_match_struct(match: Column, gap: Column, index: Column) -> Column:
        part = F.regexp_extract(match, detector.pattern, detector.group)
        is_valid = (F.length(part) >= detector.min_length) & part.rlike(
            detector.requires
        )
        return F.struct(
            F.lit(priority).alias("priority"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.strong).alias("strong"),
            index.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            F.length(part).alias("length"),
            is_valid.alias("counts"),
        )

    def build_match_array(matches: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            return F.transform(
                matches,
                lambda match, index: build_match_struct(match, gaps[index], index),
            )

        match_structs = evaluate_once(F.split(text, detector.pattern), zip_with_gaps)
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), build_match_array
    )
