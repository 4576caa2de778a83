"""Document quality from a small convolutional network over bytes, in numpy.

A document is cut into overlapping chunks that cover all its bytes.  Filters over
eight neighbouring bytes slide along each chunk and keep their highest response; a
hidden layer reads a chunk's responses; the highest value of each hidden unit over
all chunks gives one probability for the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK, HOP, WIDTH, STRIDE = 128, 96, 8, 2
FILTERS, HIDDEN = 24, 12


def _byte_features() -> np.ndarray:
    """Fixed description of the 256 byte values: their kind and their bits."""
    b = np.arange(256)
    upper, lower, digit = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122), (b >= 48) & (b <= 57)
    space, high = np.isin(b, [9, 10, 13, 32]), b >= 128
    kinds = np.stack([upper, lower, digit, space, b == 10, high, (b > 32) & (b < 127) & ~(upper | lower | digit), b == 0])
    return np.concatenate([kinds.T * 1.0, ((b[:, None] >> np.arange(8)) & 1) * 0.5 - 0.25], axis=1).astype(np.float32)


BYTES = _byte_features()


def chunked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks (rows of bytes, zero beyond a text's end) of all texts, and each text's first chunk."""
    sizes = np.diff(offsets)
    counts = np.maximum(0, -(-(sizes - CHUNK) // HOP)) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[owner] + (np.arange(len(owner)) - first[owner]) * HOP
    at = start[:, None] + np.arange(CHUNK)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.where(inside, at, len(data))], 0), first[:-1]


@dataclass
class QualityNet:
    """Weights of the network; ``filters`` is (width, byte features, filters)."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int, prior: float) -> QualityNet:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(0.3, WIDTH, BYTES.shape[1], FILTERS), np.zeros(FILTERS, np.float32),
                   draw(0.3, FILTERS, HIDDEN), np.full(HIDDEN, 0.1, np.float32), draw(0.3, HIDDEN),
                   np.array([prior], np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of every filter at every second byte of each chunk."""
        tables = np.einsum("be,kef->kbf", BYTES, self.filters)
        places = (CHUNK - WIDTH) // STRIDE + 1
        total = np.zeros((len(chunks), places, FILTERS), np.float32)
        for k in range(WIDTH):
            total += tables[k][chunks[:, k:k + STRIDE * places:STRIDE]]
        return total

    def chunk_vectors(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(np.maximum(pooled + self.bias, 0) @ self.hidden + self.hidden_bias, 0)

    def scores(self, data: np.ndarray, offsets: np.ndarray, rows: int = 2000) -> np.ndarray:
        """Probability of good quality for each text."""
        chunks, first = chunked(data, offsets)
        vectors = np.concatenate([self.chunk_vectors(self.responses(chunks[i:i + rows]).max(axis=1))
                                  for i in range(0, len(chunks), rows)])
        return _probability(np.maximum.reduceat(vectors, first, axis=0) @ self.out + self.out_bias)

    def gradients(self, chunks: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss for each array of :meth:`weights`."""
        found = self.responses(chunks)
        place = found.argmax(axis=1)
        pooled = np.take_along_axis(found, place[:, None], 1)[:, 0]
        active = np.maximum(pooled + self.bias, 0)
        vectors = np.maximum(active @ self.hidden + self.hidden_bias, 0)
        top = np.maximum.reduceat(vectors, first, axis=0)
        error = (_probability(top @ self.out + self.out_bias) - labels) / len(labels)
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(chunks))))
        winner = (vectors == top[owner]) & (vectors > 0)
        share = winner / np.maximum(np.add.reduceat(winner, first, axis=0, dtype=np.float32), 1)[owner]
        d_vectors = share * (error[:, None] * self.out)[owner]
        d_active = (d_vectors @ self.hidden.T) * (active > 0)
        d_filters = np.zeros_like(self.filters)
        column = np.arange(FILTERS)
        for k in range(WIDTH):
            seen = np.take_along_axis(chunks, place * STRIDE + k, 1).astype(np.int64)
            by_byte = np.bincount((seen * FILTERS + column).ravel(), d_active.ravel(), 256 * FILTERS)
            d_filters[k] = BYTES.T @ by_byte.reshape(256, FILTERS)
        return [d_filters, d_active.sum(0), active.T @ d_vectors, d_vectors.sum(0), top.T @ error,
                np.array([error.sum()])]


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def train(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> QualityNet:
    """Fit a network to texts and their 0/1 labels by Adam on the log loss, in ``steps`` batches."""
    rng = np.random.default_rng(seed)
    batch = min(batch, len(labels))
    share = np.clip(labels.mean(), 0.01, 0.99)
    net = QualityNet.fresh(seed, float(np.log(share / (1 - share))))
    mean = [np.zeros_like(w) for w in net.weights()]
    power = [np.zeros_like(w) for w in net.weights()]
    chunks, first = chunked(data, offsets)
    first = np.append(first, len(chunks))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(-(-steps * batch // len(labels)))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch:step * batch]
        counts = first[rows + 1] - first[rows]
        starts = np.cumsum(counts) - counts
        take = np.arange(counts.sum()) + np.repeat(first[rows] - starts, counts)
        for w, g, m, p in zip(net.weights(), net.gradients(chunks[take], starts, labels[rows]), mean, power):
            m += 0.1 * (g - m)
            p += 0.01 * (g * g - p)
            w -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step))
                  / (np.sqrt(p / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net
