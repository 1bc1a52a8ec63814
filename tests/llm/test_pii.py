"""Tests for PII patterns, tagger numerics and combined detection. All personal data is synthetic."""

import random
import re
from dataclasses import astuple
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.pii import find_pii, mask_pii
from tallyhouse.llm.pii_patterns import find_pattern_spans
from tallyhouse.llm.pii_training import SPANS_SCHEMA, fit_pii_tagger
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.tagger import WINDOW_SIZE, Tagger, viterbi_decode, encode_symbols
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def find_reference_spans(text):
    """Find PII spans using the standard library's backtracking regex engine as a reference."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        doubled = (n * 2 if i % 2 else n for i, n in enumerate(reversed(digits)))
        return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(4)
    return fit_pii_tagger(
        documents(
            spark, [*EDGE_CASE_TEXTS, *(generate_text(rng, 60) for _ in range(300))]
        )
    )


def learned(tagger, texts):
    spans = tagger.spans(encode_symbols(RaggedArray.of_bytes(pa.array(texts))))
    return sorted((row, texts[row][start:end]) for row, _, start, end in spans)


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"@..  -+()é٣a01", "4111", "1111", "256", "1.1", "b.c", "a@b"])
    )
)
def test_pattern_spans_match_reference(fragments):
    text = "".join(fragments)
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_pattern_rules():
    text = "é a@b.c@d.e 1.2.3.4.5 999.1.2.3.4 0001.2.3.255 4111 1111 1111 1111, +1 (555) 010-0000"
    actual = [(kind, text[start:end]) for kind, start, end in find_pattern_spans(text)]
    assert actual == [
        ("email", "a@b.c"),
        ("ip", "1.2.3.4"),
        ("ip", "0001.2.3.255"),
        ("phone", "+1 (555) 010-0000"),
    ]
    assert find_pattern_spans("4111-1111-1111-1111 or 4111111111111112") == [
        ("card", 0, 19)
    ]


def test_long_runs_take_linear_time():
    assert (
        find_pattern_spans(
            "a" * 300_000 + " @ " + "7" * 300_000 + " " + "9" * 9_000 + ".1.1.1"
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(
        *(param.astype(np.float64) for param in astuple(Tagger.untrained(3)))
    )
    batch = rng.integers(97, 101, (6, 4)), rng.integers(0, 3, (6, 4))
    for param, gradient in zip(
        vars(model).values(), model.loss(*batch)[1], strict=True
    ):
        step = 1e-6 * rng.normal(size=param.shape)
        param += step
        loss_plus = model.loss(*batch)[0]
        param -= 2 * step
        loss_minus = model.loss(*batch)[0]
        param += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    for window, decoded_path in enumerate(viterbi_decode(scores, transitions).T):
        path_scores = {
            path: scores[range(5), path, window].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=5)
        }
        assert tuple(decoded_path) == max(path_scores, key=path_scores.get)


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = "é" + generate_text(random.Random(5), 200)
    card = "5500 1234 5678 9011"
    texts = [
        f"{filler[:length]} {card} {filler[:50]}" for length in range(2 * WINDOW_SIZE)
    ]
    assert learned(tagger, texts) == [(row, card) for row in range(len(texts))]


def test_tagger_detects_held_out_pii_with_few_false_positives(tagger):
    rng = random.Random(6)

    def fill_template(template):
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    def embed_in_text(values):
        return [
            f"{generate_text(rng, 40)} {value} {generate_text(rng, 40)}"
            for value in values
        ]

    pii_values = [
        fill_template(s)
        for s in ("(###) ###-####", "#" * 16, "pat.##@mail.example.org") * 40
    ]
    non_pii_values = [
        fill_template(s) for s in ("19##", "20##-0#-1#", "$##.##", "v#.#", "") * 40
    ]
    assert (
        len(
            set(learned(tagger, embed_in_text(pii_values))) & set(enumerate(pii_values))
        )
        >= 114
    )
    assert len(learned(tagger, embed_in_text(non_pii_values))) <= 2
    assert learned(tagger, [generate_text(rng, 100_000)]) == []


def test_finds_and_masks_pii(spark, tagger):
    mixed_text = (
        "Köln 🙂 call (555) 010-4477 or write to pat@example.org from 10.20.30.40 today"
    )
    long_text = generate_text(random.Random(7), 50_000)
    texts = [
        mixed_text,
        mixed_text,
        "+4 111 111 111 119",
        f"{long_text} kim@example.net",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "-1L AS n_chars"
    )
    spans_by_doc = collect_by_doc_id(find_pii(docs, tagger), "pii")
    assert [
        (s["kind"], mixed_text[s["start"] : s["end"]], s["learned"])
        for s in spans_by_doc[0]
    ] == [
        ("email", "pat@example.org", False),
        ("ip", "10.20.30.40", False),
        ("phone", "(555) 010-4477", True),
    ]
    assert [span["kind"] for span in spans_by_doc[2]] == ["card", "phone"]
    assert spans_by_doc[1] == spans_by_doc[0] and spans_by_doc[4:] == [[]] * len(
        EDGE_CASE_TEXTS
    )

    masked = mask_pii(docs, tagger, "n_chars")
    expected_texts = ["Köln 🙂 call <PHONE> or write to <EMAIL> from <IP> today"] * 2
    expected_texts += ["<PHONE>", f"{long_text} <EMAIL>"]
    assert masked.dtypes == docs.dtypes
    assert collect_by_doc_id(masked, "text") == [*expected_texts, *EDGE_CASE_TEXTS]
    assert collect_by_doc_id(masked, "n_chars") == [
        *map(len, expected_texts),
        *[-1] * len(EDGE_CASE_TEXTS),
    ]


def test_tagger_learns_new_format_from_provided_labels(spark):
    rng = random.Random(8)
    rows = []
    for doc_id in range(250):
        prefix, value = (
            generate_text(rng, 15) + " ",
            f"TEL~{rng.randrange(10**5):05d}~X",
        )
        span = ("phone", len(prefix), len(prefix) + len(value))
        rows.append((doc_id, f"{prefix}{value} {generate_text(rng, 15)}", [span]))
    docs = spark.createDataFrame(
        rows[:200], f"doc_id long, text string, marks {SPANS_SCHEMA}"
    )
    predictions = learned(
        fit_pii_tagger(docs, "marks", steps=200), [row[1] for row in rows[200:]]
    )
    assert (
        sum(bool(re.fullmatch(r"TEL~\d{5}~X", value)) for _, value in predictions) >= 45
    )


def test_plain_words_are_not_masked_when_tagger_tags_everything(spark):
    biased_tagger = Tagger.untrained(5)
    biased_tagger.output[:, 1, -1] = 50
    masked = mask_pii(
        documents(spark, ["Plain words, and more.", "pat (at) example.org"]),
        biased_tagger,
    )
    assert collect_by_doc_id(masked, "text") == ["Plain words, and more.", "<EMAIL>"]
