"""A small gated recurrent network in numpy that predicts the next token.

The output is factored by class: first the class of the next token, then the
token among the ``WIDTH`` of its class. Only the most frequent tokens have
classes with learned members; the last ``TAIL`` classes gather all other words
by their ending, and what a word weighs within them is left to the caller.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa

STATE = 16
WIDTH = 32
HEAD = 32 * WIDTH
TAIL = 64
CLASSES = HEAD // WIDTH + TAIL
SYMBOLS = HEAD + TAIL

SHAPES = {
    "inputs": (SYMBOLS + 1, 3 * STATE),  # the last row stands for the start of a text
    "carry": (STATE, 3 * STATE),
    "classes": (STATE, CLASSES),
    "class_bias": (CLASSES,),
    "members": (HEAD // WIDTH, STATE, WIDTH),
    "member_bias": (HEAD // WIDTH, WIDTH),
}
Weights = dict[str, np.ndarray]


def tail_symbol(word: bytes) -> int:
    return HEAD + crc32(word[-2:]) % TAIL


@cache
def ending_symbols() -> np.ndarray:
    """The symbols of all words of two bytes or more by their last two, then of those
    of a single byte."""
    return np.array([tail_symbol(bytes(e)) for e in [*product(range(256), repeat=2), *zip(range(256))]], np.int32)


def tail_symbols(words: pa.BinaryArray) -> np.ndarray:
    """``tail_symbol`` of each word; none is empty."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    last, before = data[ends[1:] - 1].astype(np.int32), data[np.maximum(ends[1:] - 2, 0)].astype(np.int32)
    return ending_symbols()[np.where(np.diff(ends) > 1, before, 256) * 256 + last]


def unpack(flat: np.ndarray) -> Weights:
    """The weights as views of one flat array of 32-bit floats."""
    ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {k: p.reshape(s) for (k, s), p in zip(SHAPES.items(), np.split(flat.astype(np.float32, copy=False), ends[:-1]), strict=True)}


def pack(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def first_weights(symbol_counts: np.ndarray) -> Weights:
    """Small random weights, and biases that give each symbol its overall
    frequency: training starts from the unigram model."""
    rng = np.random.default_rng(0)
    weights = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in SHAPES.items()}
    counts = np.log(symbol_counts + 0.5)
    members = counts[:HEAD].reshape(-1, WIDTH)
    weights["member_bias"] = (members - log_sum(members)).astype(np.float32)
    classes = np.concatenate([log_sum(members)[:, 0], counts[HEAD:]])
    weights["class_bias"] = (classes - log_sum(classes)).astype(np.float32)
    return weights


def log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=-1, keepdims=True)
    return top + np.log(np.exp(x - top).sum(axis=-1, keepdims=True))


def streams(texts: list[np.ndarray], most: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lay whole texts end to end on parallel streams and cut these into windows.

    Yields, per window, arrays of steps x streams: the symbol before, the symbol
    to predict and the number of the text. Streams that have ended drop out, so
    those left are always the first ones.
    """
    n = min(most, len(texts))
    loads = [(0, i, []) for i in range(n)]
    for t in sorted(range(len(texts)), key=lambda t: -len(texts[t])):
        load, i, on = loads[0]
        on.append(t)
        heapq.heapreplace(loads, (load + len(texts[t]), i, on))
    loads.sort(key=lambda x: -x[0])
    steps = max((load for load, *_ in loads), default=0)
    after, text = np.zeros((steps, n), np.int32), np.full((steps, n), -1, np.int32)
    before = np.full((steps, n), SYMBOLS, np.int32)
    for column, (load, _, on) in enumerate(loads):
        if on:
            after[:load, column] = np.concatenate([texts[t] for t in on])
            text[:load, column] = np.repeat(on, [len(texts[t]) for t in on])
    same = text[1:] == text[:-1]
    before[1:][same] = after[:-1][same]
    at = 0
    while at < steps:
        alive = int((text[at] >= 0).sum())
        end = min(steps, at + window, loads[alive - 1][0])
        yield before[at:end, :alive], after[at:end, :alive], text[at:end, :alive]
        at = end


def even_streams(texts: list[np.ndarray], most: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut texts laid end to end into parallel streams of equal length, and these
    into windows: the symbols before and those to predict, steps x streams.

    Only for learning: a text that goes on in the next stream starts there with an
    empty state. In return no stream runs on alone, however long a text is.
    """
    after = np.concatenate(texts)
    before = np.concatenate([[SYMBOLS], after[:-1]]).astype(np.int32)
    before[np.cumsum([len(t) for t in texts[:-1]], dtype=int)] = SYMBOLS
    n = min(most, len(after))
    steps, longer = divmod(len(after), n)
    starts = np.arange(n) * steps + np.minimum(np.arange(n), longer)
    for at in range(0, steps, window):
        places = starts + np.arange(at, min(at + window, steps))[:, None]
        yield before[places], after[places]
    if longer:
        places = starts[None, :longer] + steps
        yield before[places], after[places]


def forward(w: Weights, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """States after each step of a window, and what the way back needs. A text's
    first step starts from an empty state."""
    shape, both = before.shape, 2 * STATE
    states, last, news = (np.empty((*shape, STATE), np.float32) for _ in range(3))
    gates, carried = w["inputs"][before], np.empty((*shape, 3 * STATE), np.float32)
    runs_on = (before != SYMBOLS).astype(np.float32)[..., None]
    for t in range(len(before)):
        old = np.multiply(state, runs_on[t], out=last[t])
        a, x = np.matmul(old, w["carry"], out=carried[t]), gates[t]
        gate, new = x[:, :both], news[t]
        gate += a[:, :both]
        np.negative(gate, out=gate)
        np.exp(gate, out=gate)
        gate += 1
        np.reciprocal(gate, out=gate)
        np.multiply(gate[:, :STATE], a[:, both:], out=new)
        new += x[:, both:]
        np.tanh(new, out=new)
        state = np.subtract(old, new, out=states[t])
        state *= gate[:, STATE:]
        state += new
    return states, (last, carried[..., both:], gates[..., :both], news, runs_on)


def backward(w: Weights, before: np.ndarray, kept: tuple, back: np.ndarray, learn: Weights) -> None:
    """Gradients of the recurrent part, from those of the states of a window."""
    last, a, gates, new, runs_on = kept
    reset, update = gates[..., :STATE], gates[..., STATE:]
    # What a gradient of the state is multiplied with on its way into each gate.
    into_new = (1 - update) * (1 - new * new)
    into_reset = into_new * a * reset * (1 - reset)
    slopes = np.concatenate([into_reset, (last - new) * update * (1 - update), into_new * reset], axis=-1)
    stays, turned = update * runs_on, w["carry"].T.copy()
    ahead, carried, total = np.zeros_like(back[0]), np.empty_like(slopes), np.empty_like(back)
    for t in range(len(before) - 1, -1, -1):
        ahead = np.add(ahead, back[t], out=total[t])
        by_gate = carried[t].reshape(-1, 3, STATE)
        np.multiply(slopes[t].reshape(-1, 3, STATE), ahead[:, None], out=by_gate)
        ahead = ahead * stays[t] + (carried[t] @ turned) * runs_on[t]
    learn["carry"][:] = last.reshape(-1, STATE).T @ carried.reshape(-1, 3 * STATE)
    carried[..., 2 * STATE :] = total * into_new
    symbols = before.ravel().astype(np.int16)
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    starts = np.flatnonzero(np.diff(symbols, prepend=-1))
    learn["inputs"][symbols[starts]] = np.add.reduceat(carried.reshape(-1, 3 * STATE)[order], starts)


def softmax(scores: np.ndarray, own: np.ndarray, learning: bool) -> np.ndarray:
    """Log-probability of each row's own column. When learning, ``scores`` become
    their gradients."""
    rows = np.arange(len(own))
    scores -= scores.max(axis=1, keepdims=True)
    chosen = scores[rows, own]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    if learning:
        scores /= total[:, None]
        scores[rows, own] -= 1
    return chosen - np.log(total)


def output(w: Weights, states: np.ndarray, after: np.ndarray, learn: Weights | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the symbols that follow, and, when gradients are
    gathered in ``learn``, the gradient for the states."""
    # By symbol, so that the members of a class lie together, rare words last.
    order = np.argsort(after.astype(np.int16), kind="stable")
    after, states = after[order], states[order]
    group = np.where(after < HEAD, after // np.int32(WIDTH), after - (HEAD - HEAD // WIDTH))
    learning = learn is not None
    scores = states @ w["classes"]
    scores += w["class_bias"]
    logp = softmax(scores, group, learning)
    back = np.empty_like(states if learning else states[:0])
    if learning:
        learn["classes"][:], learn["class_bias"][:] = states.T @ scores, scores.sum(axis=0)
        np.matmul(scores, w["classes"].T, out=back)
    ends = np.searchsorted(group, np.arange(HEAD // WIDTH + 1)).tolist()
    own = after % WIDTH
    for c, (start, end) in enumerate(zip(ends, ends[1:], strict=False)):
        if start < end:
            s = states[start:end]
            scores = s @ w["members"][c]
            scores += w["member_bias"][c]
            logp[start:end] += softmax(scores, own[start:end], learning)
            if learning:
                learn["members"][c], learn["member_bias"][c] = s.T @ scores, scores.sum(axis=0)
                back[start:end] += scores @ w["members"][c].T
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return logp[places], back[places] if learning else back


def score(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each whole text (symbols, the end included)."""
    total, state = np.zeros(len(texts)), np.zeros((256, STATE), np.float32)
    for before, after, text in streams(texts, 256, 32):
        states, _ = forward(w, before, state[: before.shape[1]])
        state = states[-1]
        logp, _ = output(w, states.reshape(-1, STATE), after.ravel())
        total += np.bincount(text.ravel(), logp, len(texts))
    return total


def train(w: Weights, texts: list[np.ndarray], rate: float = 0.02) -> Weights:
    return train_chunks(w, [texts], rate)


def train_chunks(w: Weights, chunks: Iterable[list[np.ndarray]], rate: float = 0.02, most: int = 256, window: int = 16) -> Weights:
    """One pass over whole texts with backpropagation truncated to a window; the
    state is carried from window to window. Steps by Adam, whose weights and
    moments go on from chunk to chunk, so only one chunk is held at a time. There
    are at most ``most`` streams, and fewer when the first chunk is so small that
    they would leave less than 256 steps."""
    flat = pack(w).astype(np.float32)
    w, gradient = unpack(flat), np.zeros_like(flat)
    learn, mean, spread = unpack(gradient), np.zeros_like(flat), np.zeros_like(flat)
    step = 0
    for texts in chunks:
        if not step:
            most = int(np.clip(sum(map(len, texts)) // (256 * window), 1, most))
        state = np.zeros((most, STATE), np.float32)
        for before, after in even_streams(texts, most, window):
            gradient[:] = 0
            states, kept = forward(w, before, state[: before.shape[1]])
            state = states[-1]
            _, back = output(w, states.reshape(-1, STATE), after.ravel(), learn)
            backward(w, before, kept, back.reshape(states.shape), learn)
            step += 1
            gradient /= before.size
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient * gradient - spread)
            flat -= rate / (1 - 0.9**step) * mean / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return w
