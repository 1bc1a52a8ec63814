"""Train the PII tagger on windows of labelled text.

A tagger trained only on regex labels would just relearn the patterns. Training therefore also
injects synthetic values into real text: PII formats that the patterns miss, and non-PII numbers.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.learning import bounded_sample
from tallyhouse.llm.pii_patterns import KINDS, Span, find_pattern_spans
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.tagger import MARGIN, PADDING, Tagger, encode_symbols

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Synthetic value templates: # is a digit, N a number below 256, W a word, H sixteen hex digits.
_PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W_N@W.W.net",
        "W.N@W#.W.com",
        "W[at]W.com",
        "W (at) W.org",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "##.#.#.N", "N[.]N[.]N[.]N"),
    "card": (
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "N",
        "####",
        "######",
        "N.#",
        "#.#.#",
        "N,###,###",
        "$N.##",
        "N%",
        "(####)",
        "[N]",
        "+N",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-####",
        "N-N",
        "N N N",
    ),
    *(
        "H",
        '"HH########"',
        "W#",
        "W-N",
        "@W",
        "W @ W",
        "W.W",
        "www.W.com",
        "(W)",
        "[W]",
        "W_W",
    ),
)
_WINDOW_WIDTH = 96
_BATCH_SIZE = 48
_WINDOWS_PER_DOCUMENT = 8

_Window = tuple[str, bytes]


def fit_pii_tagger(
    docs: DataFrame,
    spans_column: str | None = None,
    max_documents: int = 4_000,
    steps: int = 500,
) -> Tagger:
    """Train a tagger on a few windows from each of at most ``max_documents`` documents.

    ``spans_column`` holds the labels as structs of kind, start and end. If it is omitted or its
    value is null, labels come from the regex patterns, without card checksum validation.
    If ``docs`` is empty, the tagger is trained on synthetic data only.
    """
    labels = col(spans_column) if spans_column else lit(None)
    labelled_df = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        labels.cast(SPANS_SCHEMA).alias("spans"),
    )
    sample_df = bounded_sample(labelled_df, max_documents, "doc_id", "text")
    window_table = sample_df.mapInArrow(
        _extract_labelled_windows, "text string, tags binary"
    ).toArrow()
    windows = sorted(
        zip(window_table["text"].to_pylist(), window_table["tags"].to_pylist())
    )
    tagger = Tagger.untrained(len(KINDS) + 1)
    tagger.train(_generate_batches(windows), steps)
    return tagger


def _extract_labelled_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"text": pa.string(), "tags": pa.binary()})
    for batch in batches:
        windows = []
        for text, labelled_spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist()
        ):
            if labelled_spans is None:
                windows += _sample_windows(
                    text, find_pattern_spans(text, checksum=False)
                )
            else:
                windows += _sample_windows(
                    text, [Span(**span) for span in labelled_spans]
                )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, window)) for window in windows], schema
        )


def _sample_windows(text: str, spans: list[Span]) -> Iterator[_Window]:
    """Sample one random window, plus more near spans and numbers, the most informative regions."""
    rng = random.Random(zlib.crc32(text.encode()))
    padded = (chr(PADDING) * MARGIN + text).ljust(
        max(len(text) + 2 * MARGIN, _WINDOW_WIDTH), chr(PADDING)
    )
    tags = np.zeros(len(padded), np.uint8)
    for kind, start, end in spans:
        tags[MARGIN + start : MARGIN + end] = KINDS.index(kind) + 1
    anchors = {span.start for span in spans} | {
        m.start() for m in re.finditer(r"\b\d", text)
    }
    anchors = rng.sample(sorted(anchors), min(len(anchors), _WINDOWS_PER_DOCUMENT - 1))
    for anchor in [rng.randrange(len(padded)), *anchors]:
        start = min(
            max(anchor + MARGIN - rng.randrange(8, _WINDOW_WIDTH // 2), 0),
            len(padded) - _WINDOW_WIDTH,
        )
        if not tags[start] and not tags[start + _WINDOW_WIDTH - 1]:
            yield padded[start : start + _WINDOW_WIDTH], tags[
                start : start + _WINDOW_WIDTH
            ].tobytes()


def _generate_batches(
    windows: list[_Window],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, mixing tagged, untagged, numeric, synthetic and noise windows."""
    rng = random.Random(0)
    tagged = [window for window in windows if any(window[1])]
    untagged = [window for window in windows if not any(window[1])]
    numeric = [window for window in untagged if re.search(r"\d", window[0])]

    def sample_background() -> _Window:
        return (
            rng.choice(untagged)
            if untagged and rng.random() < 0.7
            else _generate_noise_window(rng)
        )

    def make_positive() -> _Window:
        kind = rng.choice(KINDS)
        template = rng.choice(_PII_TEMPLATES[kind])
        return _inject_synthetic_value(
            sample_background(), template, KINDS.index(kind) + 1, rng
        )

    def make_negative() -> _Window:
        return _inject_synthetic_value(
            sample_background(), rng.choice(_NON_PII_TEMPLATES), 0, rng
        )

    samplers = [
        sample_background,
        make_positive,
        make_positive,
        make_positive,
        make_negative,
        make_negative,
    ]
    samplers += [
        lambda pool=pool: rng.choice(pool) for pool in (tagged, numeric) if pool
    ]
    while True:
        texts, tags = zip(*(samplers[i % len(samplers)]() for i in range(_BATCH_SIZE)))
        symbols = encode_symbols(RaggedArray.of_bytes(pa.array(texts))).values
        labels = np.frombuffer(b"".join(tags), np.uint8)
        yield symbols.reshape(_BATCH_SIZE, _WINDOW_WIDTH).T, labels.reshape(
            _BATCH_SIZE, _WINDOW_WIDTH
        ).T


def _inject_synthetic_value(
    window: _Window, template: str, tag: int, rng: random.Random
) -> _Window:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "W": lambda: _generate_random_word(rng),
        "H": lambda: rng.randbytes(8).hex(),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    start = rng.randrange(2, _WINDOW_WIDTH - len(value) - 2)
    prefix = rng.choice([" "] * 8 + ["\n", ": ", " <", ' "'])
    suffix = rng.choice([" "] * 8 + ["\n", ". ", ", ", "! ", "> ", '" ', ".\n"])
    text = (
        window[0][: start - len(prefix)] + prefix + value + suffix + window[0][start:]
    )
    if rng.random() < 0.1:
        text = text.encode().upper().decode()
    return text[:_WINDOW_WIDTH], (bytes(start) + bytes([tag]) * len(value)).ljust(
        _WINDOW_WIDTH, b"\0"
    )


def _generate_noise_window(rng: random.Random) -> _Window:
    """Generate random words and punctuation so that the tagger sees every character in training."""
    separators = (
        [" "] * 40
        + [", ", ". ", "\n", "é", "\t"] * 3
        + [f"{s} " for s in string.punctuation]
    )
    words = (_generate_random_word(rng) for _ in range(_WINDOW_WIDTH // 3))
    cased_words = (word.title() if rng.random() < 0.2 else word for word in words)
    return "".join(word + rng.choice(separators) for word in cased_words)[
        :_WINDOW_WIDTH
    ], bytes(_WINDOW_WIDTH)


def _generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10)))
