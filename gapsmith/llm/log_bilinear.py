"""Batched scoring and gradient computation for a log-bilinear language model.

The context word embeddings are scaled by per-position weights and summed to predict the next word's
embedding (Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models", 2012). The output is factored into class and word, so two small softmaxes normalize it exactly.

Frequent words have their own output embeddings. A rare word is hashed to a *cell* in a square table, and
its embedding is the sum of that cell's row and column embeddings. For any number of rare words, their
softmax then reduces to two small matrix products and a bilinear form over the table of cell counts.
"""

import math
from itertools import pairwise

import numpy as np

from gapsmith.llm.numerics import sigmoid
from gapsmith.llm.words import sizes_to_offsets

SIDE = 128

_NOISE_TABLE = 4_096
_RARE_NOISE_TABLE = 1 << 18
_LOGITS_AT_ONCE = 100_000
# Bound scores so that exponentiating the sum of two does not overflow float32.
_MAX_SCORE = 40


def _block_slices(start: int, end: int, row_width: int) -> list[slice]:
    step = math.ceil(_LOGITS_AT_ONCE / row_width)
    return [
        slice(offset, min(offset + step, end)) for offset in range(start, end, step)
    ]


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table[rows]``, accumulating duplicates. NumPy is fast only per column, so pack two in one."""
    packed_dtype = (
        np.result_type(table, np.complex64) if table.shape[1] % 2 == 0 else table.dtype
    )
    for column, updates in zip(table.view(packed_dtype).T, values.view(packed_dtype).T):
        np.add.at(column, rows, updates)


class LogBilinear:
    """Model structure for word IDs ordered by descending ``counts``. Weights are passed in as one flat array.

    The last count is the total for all rare words, which form their own class, and ``cell_counts`` breaks
    it down by cell. One extra ID is the start-of-text token. Scores are offsets from the
    unigram model.
    """

    def __init__(
        self,
        counts: np.ndarray,
        context: int,
        dimensions: int,
        cell_counts: np.ndarray | None = None,
    ):
        self.context = context
        self.dimensions = dimensions
        self.start = len(counts)
        cell_counts = np.zeros(SIDE * SIDE) if cell_counts is None else cell_counts
        # Treat the unknown word as an extra rare word with a count of one and no embedding.
        self.unknown_share = 1 / float(cell_counts.sum() + 1)
        self.cell_shares = (
            (cell_counts * self.unknown_share).astype(np.float32).reshape(SIDE, SIDE)
        )
        sample_points = (
            (np.arange(_RARE_NOISE_TABLE) + 0.5) / _RARE_NOISE_TABLE * cell_counts.sum()
        )
        self.cell_noise = np.searchsorted(np.cumsum(cell_counts), sample_points).astype(
            np.uint16
        )
        # Balance classes by square-root frequency to keep both softmaxes small for the average token.
        mass = np.sqrt(counts[:-1])
        classes = (
            (np.cumsum(mass) - mass)
            / max(mass.sum(), 1)
            * (math.isqrt(len(counts)) // 2)
        ).astype(np.int64)
        self.bounds = np.array(
            [
                *np.flatnonzero(np.diff(classes, prepend=-1)),
                len(counts) - 1,
                len(counts),
            ]
        )
        self.class_of = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        # Outputs are the words followed by the classes, which form one extra softmax group.
        probs = np.concatenate(
            [counts, np.add.reduceat(counts, self.bounds[:-1])]
        ).astype(np.float64)
        quantiles = (np.arange(_NOISE_TABLE) + 0.5) / _NOISE_TABLE
        tables = []
        for start, end in pairwise([*self.bounds, len(probs)]):
            probs[start:end] /= probs[start:end].sum()
            tables.append(
                start + np.searchsorted(np.cumsum(probs[start:end]), quantiles)
            )
        self.shares = probs.astype(np.float32)
        self.noise = np.array(tables, np.min_scalar_type(len(probs)))
        self.shapes = [
            (self.start + 1, dimensions),
            (context, dimensions),
            (len(probs) + 2 * SIDE, dimensions),
        ]

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views of the input embeddings, position weights and output embeddings."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, ends[:-1]), self.shapes)
        ]

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return initial weights that reproduce the unigram model."""
        weights = rng.normal(0, 0.2, sum(map(math.prod, self.shapes))).astype(
            np.float32
        )
        _, positions, outputs = self._parts(weights)
        positions[:], outputs[:] = positions + 1, 0
        return weights

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the context words preceding each token, given the token's offset within its text."""
        lags = range(1, self.context + 1)
        return np.column_stack(
            [np.where(offsets >= lag, np.roll(tokens, lag), self.start) for lag in lags]
        )

    def contrasts(
        self, tokens: np.ndarray, n_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return each token's class and word ID, each followed by ``n_samples`` unigram noise samples."""
        classes = self.class_of[tokens]
        candidates = np.empty((2, 1 + n_samples, len(tokens)), np.int64)
        draws = rng.integers(
            _NOISE_TABLE, size=(2, n_samples, len(tokens)), dtype=np.uint16
        )
        candidates[0, 0], candidates[0, 1:] = self.start + classes, self.noise[-1].take(
            draws[0]
        )
        candidates[1, 0], candidates[1, 1:] = tokens, self.noise.take(
            classes * _NOISE_TABLE + draws[1]
        )
        return candidates.transpose(2, 0, 1)

    def rare_contrasts(
        self, cells: np.ndarray, n_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return a row of rare-word ``cells`` followed by ``n_samples`` rows of unigram noise samples."""
        return np.vstack(
            [
                cells,
                self.cell_noise.take(
                    rng.integers(_RARE_NOISE_TABLE, size=(n_samples, len(cells)))
                ),
            ]
        )

    def _hashed_rows(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return len(self.shares) + cells // SIDE, len(self.shares) + SIDE + cells % SIDE

    def contrastive_gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        candidates: np.ndarray,
        rare_cells: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the noise-contrastive estimation (NCE) loss gradient for the ``candidates`` from ``contrasts``.

        ``rare_cells`` is the output of ``rare_contrasts`` for the rare words in the batch.
        """
        inputs, positions, outputs = self._parts(weights)
        n_tokens, _, n_candidates = candidates.shape
        contexts = np.ascontiguousarray(contexts.T)
        candidates = candidates.reshape(n_tokens, -1).T
        context_vecs = inputs.take(contexts, axis=0)
        candidate_vecs = outputs.take(candidates, axis=0)
        predicted = np.einsum("ptd,pd->td", context_vecs, positions)
        errors = sigmoid(
            np.einsum("td,ctd->ct", predicted, candidate_vecs)
            - math.log(n_candidates - 1)
        )
        errors[::n_candidates] -= 1
        grad_predicted = np.einsum("ct,ctd->td", errors, candidate_vecs)
        gradient = np.zeros_like(weights)
        grad_inputs, grad_positions, grad_outputs = self._parts(gradient)
        if rare_cells is not None:
            rare_idx = np.flatnonzero(candidates[n_candidates] == self.start - 1)
            hashed_rows = self._hashed_rows(rare_cells)
            rare_predicted = predicted.take(rare_idx, axis=0)
            rare_vecs = sum(outputs.take(rows, axis=0) for rows in hashed_rows)
            rare_errors = sigmoid(
                np.einsum("td,ctd->ct", rare_predicted, rare_vecs)
                - math.log(len(rare_cells) - 1)
            )
            rare_errors[0] -= 1
            grad_predicted[rare_idx] += np.einsum("ct,ctd->td", rare_errors, rare_vecs)
            grad_rare = np.einsum("td,ct->ctd", rare_predicted, rare_errors).reshape(
                -1, self.dimensions
            )
            for rows in hashed_rows:
                _scatter_add_rows(grad_outputs, rows.ravel(), grad_rare)
        grad_positions[:] = np.einsum("ptd,td->pd", context_vecs, grad_predicted)
        for rows, position in zip(contexts, positions):
            _scatter_add_rows(grad_inputs, rows, grad_predicted * position)
        for rows, error in zip(candidates, errors):
            _scatter_add_rows(
                grad_outputs, rows, np.einsum("td,t->td", predicted, error)
            )
        return gradient

    def _predictions(self, weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        inputs, positions, outputs = self._parts(weights)
        predicted = np.empty((len(contexts), self.dimensions), weights.dtype)
        max_norm = _MAX_SCORE / max(np.linalg.norm(outputs, axis=1).max(), 1)
        for rows in _block_slices(0, len(contexts), self.context * self.dimensions):
            vectors = np.einsum(
                "ptd,pd->td", inputs.take(contexts[rows].T, axis=0), positions
            )
            norms = np.sqrt(np.einsum("td,td->t", vectors, vectors))
            predicted[rows] = (
                vectors * (max_norm / np.maximum(norms, max_norm))[:, None]
            )
        return predicted

    def rare_scores(
        self, weights: np.ndarray, contexts: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each rare word's score given its context, and the log normalizer over all rare words.

        Their difference is the natural log of the ratio of model to unigram probability within the rare class.
        """
        hashed_vecs = np.ascontiguousarray(
            self._parts(weights)[2][len(self.shares) :].T
        )
        predicted, (scores, log_normalizers) = self._predictions(
            weights, contexts
        ), np.zeros((2, len(cells)))
        for rows in _block_slices(0, len(cells), 2 * SIDE):
            logits = predicted[rows] @ hashed_vecs
            offsets = np.arange(len(cells[rows])) * 2 * SIDE
            scores[rows] = logits.take(offsets + cells[rows] // SIDE) + logits.take(
                offsets + SIDE + cells[rows] % SIDE
            )
            exp_logits = np.exp(logits, out=logits)
            sums = np.einsum(
                "tc,tc->t",
                exp_logits[:, :SIDE] @ self.cell_shares,
                exp_logits[:, SIDE:],
            )
            log_normalizers[rows] = np.log(sums + self.unknown_share)
        return scores, log_normalizers

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return each token's normalized natural-log probability given its context, or its class's for a rare word."""
        outputs = self._parts(weights)[2]
        predicted = self._predictions(weights, contexts)
        log_probs = np.zeros(len(tokens))
        classes = self.class_of.take(tokens)

        def log_softmax(
            vectors: np.ndarray, start: int, end: int, targets: np.ndarray
        ) -> np.ndarray:
            scores = vectors @ outputs[start:end].T
            target_exp = np.exp(scores, out=scores).take(
                np.arange(len(targets)) * (end - start) + targets - start
            )
            return np.log(target_exp) + np.log(
                self.shares.take(targets) / (scores @ self.shares[start:end])
            )

        for rows in _block_slices(0, len(tokens), len(self.bounds)):
            log_probs[rows] = log_softmax(
                predicted[rows],
                self.start,
                len(self.shares),
                self.start + classes[rows],
            )
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        offsets = sizes_to_offsets(np.bincount(classes))
        for (start, end), row_range in zip(
            pairwise(self.bounds[:-1]), pairwise(offsets)
        ):
            for rows in (
                order[block] for block in _block_slices(*row_range, end - start)
            ):
                log_probs[rows] += log_softmax(
                    predicted.take(rows, axis=0), start, end, tokens.take(rows)
                )
        return log_probs
