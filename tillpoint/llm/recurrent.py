"""A small gated recurrent language model in numpy.

Many documents run side by side, one per lane; a lane that ends a document goes
on with the next from an empty state.  Training cuts back-propagation at the
window, while states carry over, so every prediction sees the document so far.

Words are numbered from the most to the least frequent and dealt in turn to
classes of fixed number and size.  A prediction chooses the class, then the place
in it, so it takes two short lists instead of one of all words.  The model's size
depends on nothing else.  An untrained model predicts each word with its share.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16
SIDE = 96
"""Number of classes, and of places in each."""

WORDS = SIDE * SIDE
"""Words that a model tells apart."""

LANES = 256
WINDOW = 16
"""Words after which training cuts back-propagation, and more where lanes have ended, so that steps stay equally large."""

STEPS = 250
"""Training steps that a batch of documents should at least allow; smaller batches run in fewer lanes."""

RATE = 0.01
"""Learning rate at the start of a batch of documents; it falls to 0 towards the end."""


TABLE_RATE = 0.3
"""Learning rate of the vectors of words, classes and places at the start of a batch."""

CAUTION = {"embed": 0.001, "choice": 0.1}
"""Squared slopes that every vector starts with; the more, the less a few occurrences move it."""

CORE = {"input": (HIDDEN, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "change": (HIDDEN, HIDDEN), "bias": (3 * HIDDEN,)}
"""Parts that all words share."""


def shares(weights: np.ndarray) -> np.ndarray:
    """Logarithm of every place's share of its class, then of every class's share of all, for words of these weights."""
    dealt = np.full(WORDS, 1e-30)
    dealt[: len(weights)] += weights
    dealt = dealt.reshape(SIDE, SIDE).T
    sums = dealt.sum(axis=1)
    return np.log(np.append(dealt / sums[:, None], sums / sums.sum())).astype(np.float32)


def new_model(seed: int = 5) -> dict[str, np.ndarray]:
    """An untrained model, in half precision as it is sent and averaged."""
    random = np.random.default_rng(seed)
    draw = lambda shape: random.normal(0, 0.3 / np.sqrt(shape[0]), shape) if len(shape) > 1 else np.zeros(shape)
    core = np.concatenate([draw(shape).ravel() for shape in CORE.values()])
    embed = random.normal(0, 0.5, (WORDS, HIDDEN))
    return {"core": core[None].astype(np.float16), "embed": embed.astype(np.float16), "choice": np.zeros((WORDS + SIDE, HIDDEN + 1), dtype=np.float16)}


def unpack(packed: dict[str, np.ndarray], known: np.ndarray) -> dict[str, np.ndarray]:
    """A model to run or train, which adds what it learned to the known ``shares``."""
    flat, at, model = packed["core"][0].astype(np.float32), 0, {"shares": known}
    for name, shape in CORE.items():
        size = int(np.prod(shape))
        model[name] = flat[at : at + size].reshape(shape)
        at += size
    model |= {name: packed[name].astype(np.float32) for name in CAUTION}
    model["choice"][:, -1] += known
    return model


def learned(model: dict, moments: list, words: int) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows that training changed, per part of a packed model: their numbers, weights for averaging, and vectors."""
    core = np.concatenate([model[name].ravel() for name in CORE])[None]
    found = {"core": (np.zeros(1, dtype=np.int64), np.array([words], dtype=np.float32), core)}
    for name, least in CAUTION.items():
        rows = np.flatnonzero(moments[3][name] > np.float32(least))
        found[name] = rows, moments[3][name][rows] - np.float32(least), model[name][rows]
    found["choice"][2][:, -1] -= model["shares"][found["choice"][0]]
    return found


def _sigmoid(x: np.ndarray) -> None:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def lanes(lengths: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Lane and first step of every document, the longest placed first, each in the emptiest lane."""
    lane, start = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free = [(0, n) for n in range(count)]
    for doc in np.argsort(-np.asarray(lengths), kind="stable"):
        used, n = heapq.heappop(free)
        lane[doc], start[doc] = n, used
        heapq.heappush(free, (used + lengths[doc], n))
    return lane, start


def run(model: dict, docs: list[np.ndarray], moments: list | None = None) -> np.ndarray:
    """Natural log-probability of each document's numbers; with ``moments`` (the optimiser's state), also learn from them.

    Every document is read whole from its first word to its end mark.
    """
    scores = np.zeros(len(docs))
    if not docs:
        return scores
    lengths = [len(doc) for doc in docs]
    most = LANES if moments is None else min(LANES, max(16, sum(lengths) // (WINDOW * STEPS)))
    lane, start = lanes(lengths, min(most, len(docs)))
    count, ends = int(lane.max()) + 1, start + np.array(lengths)
    last = np.zeros(count, dtype=np.int64)
    np.maximum.at(last, lane, ends)
    order = np.argsort(-last, kind="stable")
    last, lane = last[order], np.argsort(order, kind="stable")[lane]  # lanes that end early come last
    steps = int(last[0])
    target = np.full((steps, count), -1, dtype=np.int32)
    source = np.full((steps, count), WORDS - 1, dtype=np.int32)
    owner = np.zeros((steps, count), dtype=np.int32)
    keep = np.ones((steps, count, 1), dtype=np.float32)
    for number, doc in enumerate(docs):
        n, at, end = lane[number], start[number], start[number] + lengths[number]
        target[at:end, n], source[at + 1 : end, n], owner[at:end, n] = doc, doc[:-1], number
        keep[at, n] = 0
    state = np.zeros((count, HIDDEN), dtype=np.float32)
    at = 0
    while at < steps:
        live = int((last > at).sum())
        part = slice(at, at + WINDOW * count // live), slice(0, live)
        state = _window(model, source[part], target[part], owner[part], keep[part], state[part[1]], scores, moments, 1 - at / steps)
        at = part[0].stop
    return scores


def _window(model, source, target, owner, keep, state, scores, moments, rate):
    """One window of all lanes: add up log-probabilities, take a training step, hand on the states."""
    steps, count = source.shape
    size = HIDDEN
    words = model["embed"].take(source.ravel(), axis=0)
    inputs = (words @ model["input"] + model["bias"]).reshape(steps, count, 3 * size)
    states = np.empty((steps, count, size), dtype=np.float32)
    befores, kepts, changes, gates = (np.empty((steps, count, width), dtype=np.float32) for width in (size, size, size, 2 * size))
    for step in range(steps):
        before = np.multiply(state, keep[step], out=befores[step])
        gate = np.matmul(before, model["gates"], out=gates[step])
        gate += inputs[step, :, : 2 * size]
        _sigmoid(gate)
        kept = np.multiply(gate[:, size:], before, out=kepts[step])
        change = np.matmul(kept, model["change"], out=changes[step])
        change += inputs[step, :, 2 * size :]
        np.tanh(change, out=change)
        state = np.subtract(change, before, out=states[step])
        state *= gate[:, :size]
        state += before

    real = np.flatnonzero(target.ravel() >= 0)
    real = real[np.argsort((target.ravel()[real] % SIDE).astype(np.uint8), kind="stable")]
    hidden = np.append(states.reshape(-1, size)[real], np.ones((len(real), 1), dtype=np.float32), axis=1)
    found, back, slopes = _choose(model["choice"].reshape(SIDE + 1, SIDE, -1), hidden, target.ravel()[real], moments is not None)
    scores += np.bincount(owner.ravel()[real], weights=found, minlength=len(scores))
    if moments is not None and len(real):
        _learn(model, slopes, source, real, back, (befores, kepts, changes, gates), keep, moments, rate)
    return state


def _choose(choice, hidden, wanted, learn):
    """Log-probabilities of the wanted words, sorted by class; to learn, also the slopes of states and of ``choice``."""
    places, classes = np.divmod(wanted, SIDE)
    cuts = np.searchsorted(classes, np.arange(SIDE + 1)).tolist()
    groups = [(n, slice(*cut)) for n, cut in enumerate(zip(cuts, cuts[1:])) if cut[0] < cut[1]]
    chances = np.empty((2, len(wanted), SIDE), dtype=np.float32)
    np.matmul(hidden, choice[SIDE].T, out=chances[0])
    for n, group in groups:
        np.matmul(hidden[group], choice[n].T, out=chances[1, group])
    np.clip(chances, -80, 80, out=chances)
    chosen = np.array([[0], [1]]), np.arange(len(wanted)), np.stack([classes, places])
    found = chances[chosen]
    np.exp(chances, out=chances)
    total = chances @ np.ones(SIDE, dtype=np.float32)
    found = (found - np.log(total)).sum(axis=0)
    if not learn:
        return found, None, None
    # Dividing the few columns of the states by the totals saves dividing all chances.
    chances[chosen] -= total
    parts = hidden / total[:, :, None]
    slopes, back = np.zeros_like(choice), np.empty((2, *hidden.shape), dtype=np.float32)
    np.matmul(chances[0].T, parts[0], out=slopes[SIDE])
    np.matmul(chances[0], choice[SIDE], out=back[0])
    for n, group in groups:
        np.matmul(chances[1, group].T, parts[1, group], out=slopes[n])
        np.matmul(chances[1, group], choice[n], out=back[1, group])
    back /= total[:, :, None]
    return found, back.sum(axis=0)[:, :-1], slopes.reshape(-1, hidden.shape[1])


def _move(model, name, rows, slopes, moments, rate):
    """One step of Adagrad, with one sum of squares per vector."""
    squares = moments[3][name]
    squares[rows] += np.einsum("ij,ij->i", slopes, slopes) / slopes.shape[1]
    model[name][rows] -= slopes * (TABLE_RATE * rate / np.sqrt(squares[rows]))[:, None]


def _learn(model, chosen, source, real, back, trace, keep, moments, rate):
    """Back-propagation through the window's steps, and one step of Adam for the parts that all words share."""
    steps, count = source.shape
    size = HIDDEN
    slopes = {}
    above = np.zeros((steps * count, size), dtype=np.float32)
    above[real] = back
    above = above.reshape(steps, count, size)
    befores, kepts, changes, gates = trace
    updates, resets = gates[..., :size], gates[..., size:]
    stays = 1 - updates
    by_change, by_update, by_reset = updates * (1 - changes * changes), (changes - befores) * updates * stays, befores * resets * (1 - resets)
    back_change, back_gates = np.ascontiguousarray(model["change"].T), np.ascontiguousarray(model["gates"].T)
    down = np.zeros((count, size), dtype=np.float32)
    entry = np.empty((steps, count, 3 * size), dtype=np.float32)
    for step in reversed(range(steps)):
        down += above[step]
        new = np.multiply(down, by_change[step], out=entry[step, :, 2 * size :])
        inner = new @ back_change
        np.multiply(down, by_update[step], out=entry[step, :, :size])
        np.multiply(inner, by_reset[step], out=entry[step, :, size : 2 * size])
        inner *= resets[step]
        down *= stays[step]
        down += inner
        down += entry[step, :, : 2 * size] @ back_gates
        down *= keep[step]
    entry, befores, kepts = entry.reshape(-1, 3 * size), befores.reshape(-1, size), kepts.reshape(-1, size)
    slopes["change"], slopes["gates"] = kepts.T @ entry[:, 2 * size :], befores.T @ entry[:, : 2 * size]
    slopes["bias"] = entry.sum(axis=0)
    slopes["input"] = model["embed"][source.ravel()].T @ entry
    below = entry @ model["input"].T

    if not moments:
        moments.extend([0, *({name: np.zeros_like(model[name]) for name in CORE} for _ in range(2))])
        moments.append({name: np.full(len(model[name]), least, dtype=np.float32) for name, least in CAUTION.items()})
    _move(model, "choice", slice(None), chosen, moments, rate)
    order = np.argsort(source.ravel().astype(np.uint16), kind="stable")
    words = source.ravel()[order]
    firsts = np.flatnonzero(np.diff(words, prepend=-1))
    _move(model, "embed", words[firsts], np.add.reduceat(below[order], firsts), moments, rate)
    moments[0] += 1
    rate *= RATE * np.sqrt(1 - 0.99 ** moments[0]) / (1 - 0.9 ** moments[0])
    for name in CORE:
        slope = slopes[name] / len(real)
        first, second = moments[1][name], moments[2][name]
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        model[name] -= rate * first / (np.sqrt(second) + 1e-5)
