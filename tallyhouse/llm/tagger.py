"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in numpy.

Tag 0 is outside any span. Windows are batched along the last array axis, so that every step of the
recurrence works on contiguous memory. The network is small because it runs on every character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.learning import Adam
from tallyhouse.llm.ragged import RaggedArray, ranges, run_starts

PADDING = ord("\n")
WINDOW_SIZE = 256
MARGIN = 20

_WINDOW_STRIDE = WINDOW_SIZE - 2 * MARGIN
_EMBEDDING_DIM = 8
_HIDDEN_DIM = 8
_WINDOWS_PER_BATCH = 1_280
_NON_ASCII = 128
_SYMBOL_OF_BYTE = np.minimum(np.arange(256), _NON_ASCII).astype(np.uint8)
_SYMBOL_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


def encode_symbols(texts: RaggedArray) -> RaggedArray:
    """Encode UTF-8 texts as one symbol ID per code point.

    All digits share one ID, and all non-ASCII characters share another.
    """
    characters = texts.where(texts.values & 0xC0 != 0x80)
    return RaggedArray(_SYMBOL_OF_BYTE[characters.values], characters.bounds)


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF sequence tagger.

    The first axis of ``gates`` and ``output`` is the direction; their last column is a bias.
    ``transitions[a, b]`` scores tag ``b`` after ``a``. Self-transitions score 0, and all other
    transitions score at most 0.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_tags: int, seed: int = 0) -> Tagger:
        """Initialize random weights, with similar embeddings within each character class."""
        rng = np.random.default_rng(seed)
        characters = [*map(chr, range(_NON_ASCII)), "é"]
        checks = (str.isalpha, str.isdigit, str.isspace, ".".__eq__, "@".__eq__)
        embedding = rng.normal(0, 0.1, (_EMBEDDING_DIM, len(characters)))
        embedding[: len(checks)] += [list(map(check, characters)) for check in checks]
        gates = rng.normal(
            0, 0.25, (2, 4 * _HIDDEN_DIM, _EMBEDDING_DIM + _HIDDEN_DIM + 1)
        )
        gates[:, _HIDDEN_DIM : 2 * _HIDDEN_DIM, -1] = np.linspace(0, 1.5, _HIDDEN_DIM)
        output = rng.normal(0, 0.25, (2, num_tags, _HIDDEN_DIM + 1))
        transitions = 4 * (np.eye(num_tags) - 1)
        return cls(
            *(
                param.astype(np.float32)
                for param in (embedding, gates, output, transitions)
            )
        )

    def train(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train in place on batches of symbols and tags, each shaped (position, window)."""
        optimizer = Adam([self.embedding, self.gates, self.output, self.transitions])
        for step, batch in zip(range(steps), batches):
            optimizer.step(self.loss(*batch)[1], 0.04 * min(1, 2 - 2 * step / steps))
            np.clip(self.transitions, -30, 0, out=self.transitions)
            np.fill_diagonal(self.transitions, 0)

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores shaped (position, tag, window).

        If ``cache`` is given, append each step's activations to it for backpropagation.
        """
        seq_len, num_windows = symbols.shape
        dtype = self.gates.dtype
        state = np.zeros((2, _EMBEDDING_DIM + _HIDDEN_DIM + 1, num_windows), dtype)
        state[:, -1] = 1
        cell = np.zeros((2, _HIDDEN_DIM, num_windows), dtype)
        scores = np.zeros((seq_len, len(self.transitions), num_windows), dtype)
        for step in range(seq_len):
            self.embedding.take(symbols[step], 1, state[0, :_EMBEDDING_DIM], "clip")
            self.embedding.take(symbols[~step], 1, state[1, :_EMBEDDING_DIM], "clip")
            gates = self.gates @ state
            np.tanh(gates, out=gates)
            gates[:, :-_HIDDEN_DIM] *= 0.5
            gates[:, :-_HIDDEN_DIM] += 0.5
            in_gate, forget_gate, out_gate, candidate = gates.reshape(
                2, 4, _HIDDEN_DIM, num_windows
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(cell)
            if cache is not None:
                cache.append(
                    (
                        state.copy(),
                        prev_cell,
                        cell_tanh,
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                    )
                )
            np.multiply(out_gate, cell_tanh, out=state[:, _EMBEDDING_DIM:-1])
            forward, backward = self.output @ state[:, _EMBEDDING_DIM:]
            scores[step] += forward
            scores[~step] += backward
        return scores

    def loss(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of the tags and its gradient for each parameter."""
        cache = []
        loss, d_scores, d_transitions = _crf_loss(
            self.emissions(symbols, cache), self.transitions, tags
        )
        states, prev_cell, cell_tanh, in_gate, forget_gate, out_gate, candidate = map(
            np.stack, zip(*cache)
        )
        d_out = np.stack([d_scores, d_scores[::-1]], 1).astype(states.dtype)
        hidden = np.concatenate([out_gate * cell_tanh, states[:, :, -1:]], 2)
        d_hidden = self.output[:, :, :-1].mT @ d_out
        gate_derivatives = np.stack(
            [
                candidate * 2 * in_gate * (1 - in_gate),
                prev_cell * 2 * forget_gate * (1 - forget_gate),
                cell_tanh * 2 * out_gate * (1 - out_gate),
                in_gate * (1 - candidate**2),
            ],
            2,
        )
        hidden_wrt_cell = out_gate * (1 - cell_tanh**2)
        d_gates = gate_derivatives.reshape(len(symbols), 2, 4 * _HIDDEN_DIM, -1)
        d_states = np.zeros((len(symbols) + 1, *states.shape[1:]), states.dtype)
        d_cell = 0
        for step in reversed(range(len(symbols))):
            d_step_hidden = d_hidden[step] + d_states[step + 1, :, _EMBEDDING_DIM:-1]
            d_cell = d_cell + d_step_hidden * hidden_wrt_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_step_hidden, d_cell], 1)
            d_states[step] = self.gates.mT @ d_gates[step]
            d_cell = d_cell * forget_gate[step]
        d_inputs = (
            d_states[:-1, 0, :_EMBEDDING_DIM] + d_states[-2::-1, 1, :_EMBEDDING_DIM]
        )
        d_embedding = [
            np.bincount(symbols.ravel(), gradient.ravel(), self.embedding.shape[1])
            for gradient in d_inputs.swapaxes(0, 1)
        ]
        d_weights = [(d_gates @ states.mT).sum(0), (d_out @ hidden.mT).sum(0)]
        return loss, [np.array(d_embedding), *d_weights, d_transitions]

    def spans(self, texts: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, tag, start, end)`` for every span in the encoded texts.

        Each text is split into overlapping windows, and each character takes its scores from the
        window that contains it outside the margins. Adjacent candidate windows are then decoded
        as one sequence, so they share a single path and a span may cross any number of them.
        """
        window_counts = -(-texts.lengths // _WINDOW_STRIDE)
        rows = np.repeat(np.arange(len(texts)), window_counts)
        offsets = ranges(np.zeros_like(window_counts), window_counts) * _WINDOW_STRIDE
        candidates, scores = self._live_windows(texts, rows, offsets)
        is_group_start = run_starts(
            candidates - np.arange(len(candidates))
        ) | run_starts(rows[candidates])
        group_starts = np.flatnonzero(is_group_start)
        group_sizes = np.diff(group_starts, append=len(candidates))
        for size in np.unique(group_sizes):
            batch_starts = group_starts[group_sizes == size]
            batch_scores = np.concatenate(
                [scores[:, :, batch_starts + step] for step in range(size)]
            )
            for window, path in zip(
                candidates[batch_starts],
                viterbi_decode(batch_scores, self.transitions).T,
            ):
                row, offset = rows[window], offsets[window]
                path = path[: texts.bounds[row + 1] - texts.bounds[row] - offset]
                starts = np.flatnonzero(run_starts(path))
                for start, end in zip(starts, [*starts[1:], len(path)]):
                    if path[start]:
                        yield int(row), int(path[start]), int(offset + start), int(
                            offset + end
                        )

    def _live_windows(
        self, texts: RaggedArray, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and margin-trimmed scores of windows that may contain a span."""
        starts = texts.bounds[:-1] + WINDOW_SIZE * np.arange(len(texts))
        padded = np.full(
            len(texts.values) + WINDOW_SIZE * (len(texts) + 1), PADDING, np.uint8
        )
        for start, text in zip(starts + MARGIN, texts):
            padded[start : start + len(text)] = text
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_SIZE)[
            starts[rows] + offsets
        ]
        candidates = [np.empty(0, np.int64)]
        candidate_scores = [np.empty((_WINDOW_STRIDE, len(self.transitions), 0), "f4")]
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            symbols = windows[batch_start : batch_start + _WINDOWS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            scores = self.emissions(symbols)
            batch_candidates = np.flatnonzero(self._leaves_outside(scores))
            candidates.append(batch_start + batch_candidates)
            candidate_scores.append(scores[MARGIN:-MARGIN, :, batch_candidates])
        return np.concatenate(candidates), np.concatenate(candidate_scores, 2)

    def _leaves_outside(self, scores: np.ndarray) -> np.ndarray:
        """Flag windows where an in-span path ever outscores tag 0 in a Viterbi forward pass."""
        entry_scores = self.transitions[0, 1:, None]
        relative_scores = scores[:, 1:] - scores[:, :1]
        best_scores = entry_scores
        for step_scores in relative_scores:
            best_scores = np.add(
                step_scores, np.maximum(best_scores, entry_scores), out=step_scores
            )
        return (relative_scores.max(0) > 0).any(0)


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag paths, shaped (position, window), assuming tag 0 before and after."""
    best_scores = transitions[0][:, None] + scores[0]
    backpointers = np.zeros(scores.shape, np.uint8)
    for step in range(1, len(scores)):
        candidate_scores = best_scores[:, None] + transitions[:, :, None]
        backpointers[step] = candidate_scores.argmax(0)
        best_scores = candidate_scores.max(0) + scores[step]
        best_scores -= best_scores[0]
    paths = np.zeros((len(scores), scores.shape[2]), np.uint8)
    tags = (best_scores + transitions[:, :1]).argmax(0)
    windows = np.arange(scores.shape[2])
    for step in reversed(range(len(scores))):
        paths[step] = tags
        tags = backpointers[step, tags, windows]
    return paths


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    scores = scores.astype(np.float64) - scores.max(1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty((len(scores), 1, scores.shape[2]))
    for step in range(len(scores)):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(0)
        alpha[step] /= scales[step]
    exp_scores /= scales
    for step in range(len(scores) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])
    gold = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    gold_transitions = (gold[:-1] @ gold[1:].mT).sum(0)
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (exp_scores * beta)[1:].mT
    ).sum(0)
    loss = (
        np.log(scales).sum()
        - (gold * scores).sum()
        - (gold_transitions * transitions).sum()
    )
    return loss, alpha * beta - gold, expected_transitions - gold_transitions
