"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats, and their spans always take precedence. A trained
character-level tagger adds what they miss, such as a mistyped card number or a phone number
without a country code.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from tallyhouse.llm.frames import sliced_udf, temp_column_name, sanitize_text
from tallyhouse.llm.pii_patterns import KINDS, Span, find_pattern_spans
from tallyhouse.llm.ragged import RaggedArray, byte_class
from tallyhouse.llm.tagger import Tagger, encode_symbols

_MIN_LEARNED_SPAN = 7
# Every PII kind contains a digit, an "@" or a bracket obfuscating one, which rules out plain words.
_PII_TRIGGER_BYTES = byte_class(b"0123456789@([{")
_SLICE_BYTES = 2 << 20
_PII_SPAN_TYPE = pa.struct(
    {"kind": "string", "start": "int32", "end": "int32", "learned": "bool"}
)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``pii`` column of spans with ``kind``, ``start``, ``end`` and ``learned`` fields.

    Spans are sorted by kind, then start. Offsets are in code points, end exclusive. Learned spans
    never overlap another span. Null and empty texts get an empty list.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, tagger)
        rows = (
            [(*span, learned) for span, learned in spans_by_row[row]]
            for row in range(len(texts))
        )
        return pa.array(rows, pa.list_(_PII_SPAN_TYPE))

    result_type = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
    return docs.withColumn(
        "pii", sliced_udf(detect_batch, result_type, _SLICE_BYTES)(sanitize_text())
    )


def mask_pii(
    docs: DataFrame, tagger: Tagger, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, merging overlaps.

    If given, ``length_column`` is updated with the new character count. Rows without PII are left
    unchanged, including those with null text.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts = [None] * len(texts)
        for row, detections in _find_spans_by_row(texts, tagger).items():
            masked_texts[row] = _mask_spans(
                texts[row].as_py(), [span for span, _ in detections]
            )
        return pa.array(masked_texts, pa.string())

    temp_column = temp_column_name()
    updates = {"text": coalesce(temp_column, "text")}
    if length_column:
        updates[length_column] = coalesce(length(temp_column), length_column)
    masked_df = docs.withColumn(
        temp_column, sliced_udf(mask_batch, "string", _SLICE_BYTES)(sanitize_text())
    )
    return masked_df.withColumns(updates).drop(temp_column)


def _find_spans_by_row(
    texts: pa.Array, tagger: Tagger
) -> dict[int, list[tuple[Span, bool]]]:
    """Map each row containing PII to its spans, each flagged True if the tagger detected it."""
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)
    pattern_spans = {
        row: find_pattern_spans(texts[row].as_py())
        for row in np.flatnonzero(may_match).tolist()
    }
    symbols = encode_symbols(RaggedArray.of_bytes(texts))
    is_matched = np.zeros(len(symbols.values), bool)
    spans_by_row = defaultdict(list)
    for row, spans in pattern_spans.items():
        for span in spans:
            is_matched[symbols.bounds[row] :][span.start : span.end] = True
            spans_by_row[row].append((span, False))
    for row, tag, start, end in tagger.spans(symbols):
        span_slice = slice(symbols.bounds[row] + start, symbols.bounds[row] + end)
        for rel_start, rel_end in _iter_unmatched_ranges(
            is_matched[span_slice], symbols.values[span_slice]
        ):
            spans_by_row[row].append(
                (Span(KINDS[tag - 1], start + rel_start, start + rel_end), True)
            )
    for spans in spans_by_row.values():
        spans.sort(key=lambda entry: (KINDS.index(entry[0].kind), entry[0].start))
    return spans_by_row


def _iter_unmatched_ranges(
    is_matched: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield whitespace-trimmed ranges that no pattern matched and that could contain PII."""
    edges = np.flatnonzero(np.diff(is_matched, prepend=True, append=True))
    for start, end in edges.reshape(-1, 2):
        non_whitespace = start + np.flatnonzero(symbols[start:end] > ord(" "))
        if (
            len(non_whitespace) >= _MIN_LEARNED_SPAN
            and _PII_TRIGGER_BYTES[symbols[non_whitespace]].any()
        ):
            yield int(non_whitespace[0]), int(non_whitespace[-1]) + 1


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
