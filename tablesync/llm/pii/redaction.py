"""Detect and redact PII spans row by row, without a shuffle."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import text_or_empty, with_struct_fields
from tablesync.llm.expressions import let, prefix_scan
from tablesync.llm.pii.candidates import find_candidate_spans
from tablesync.llm.pii.model import SpanModel


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans``: an array of ``kind, start, end, certain, score``, sorted by start.

    Offsets are zero-based code points with an exclusive end. Well-formed email and IPv4 addresses,
    international phone numbers and card numbers with a valid check digit are ``certain``: they are
    always included, with score 1. Any other candidate is included if its score meets the threshold
    for its PII type and no other included span covers it.

    Null or empty text has no spans. Rows are processed independently, so duplicates are preserved.
    """

    def score_span(span: Column) -> Column:
        score = F.when(span["certain"], 1.0).otherwise(model.score(span["features"]))
        return span.dropFields("features").withField("score", score)

    spans = F.filter(
        F.transform(find_candidate_spans(text_or_empty()), score_span),
        lambda span: span["score"] >= model.threshold(span["kind"]),
    )
    return with_struct_fields(
        docs, F.struct(let(_sort_spans(spans), _drop_covered_spans).alias("spans"))
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Run ``find_pii`` and add or replace ``redacted``: the text with placeholders for its spans.

    A placeholder names the PII type, as in ``[EMAIL]``. Overlapping spans share the first span's
    placeholder. Text without spans is unchanged, and null stays null.
    """
    text, spans = F.col("text"), F.col("spans")
    redacted = F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(text)
    return with_struct_fields(
        find_pii(docs, model), F.struct(redacted.alias("redacted"))
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, breaking ties by longest, then certain, then highest score."""
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["score"],
            span.alias("span"),
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def _reach(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), lambda a, b: F.greatest(a, b))


def _drop_covered_spans(spans: Column) -> Column:
    return let(
        _reach(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > F.get(max_ends, i))
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, using fixed-width UTF-32 to keep total slicing linear."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.get(max_ends, i)
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            _reach(spans), lambda max_ends: build_redacted_text(utf32_bytes, max_ends)
        ),
    )
