"""A gated recurrent network over a vocabulary of any size, in numpy, with a class-factored softmax.

Arrays hold a column for each word of a window, step by step, and results go to
arrays made once: allocating them anew would take longer than the arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

#: Units of the hidden state.
UNITS = 24
#: Documents read side by side, and words between updates.  The state goes on from one window to the next.
LANES, WINDOW = 256, 32
RATE = 0.01
#: Words predicted at a time, few enough for their probabilities to stay in a core's cache.
BLOCK = 1024

Network = dict[str, np.ndarray]


def new_network(counts: np.ndarray) -> Network:
    """A network that begins by predicting each item in proportion to its count.

    Items are dealt to as many classes as each has members: the fewest outputs for a word.
    """
    draw, side = np.random.default_rng(3), math.isqrt(len(counts) - 1) + 1
    counts = np.pad(counts, (0, side * side - len(counts))) + 1e-3
    share = counts.reshape(side, side) / counts.sum()
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    net = {"input": small(side * side, 3 * UNITS), "state": small(3 * UNITS, UNITS), "class": small(side, UNITS + 1) / 10, "word": small(side, side, UNITS + 1) / 10}
    net["class"][:, -1] = np.log(share.sum(axis=1))
    net["word"][:, :, -1] = np.log(share / share.sum(axis=1, keepdims=True))
    return net


def _windows(texts: Iterable[tuple[object, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list, list[int] | None]]:
    """Deal texts to lanes and cut the lanes into windows.

    Yields previous items, items (-1 for none), where texts begin, and the pieces of
    texts as (lane, from, to, text's name, whether it ends).  Every text ends with item 0.
    Once no texts are left and most lanes are empty, the others go on in narrower
    windows; the last value then says which lanes these are, else it is None.
    """
    texts, lanes, open_ = iter(texts), [None] * LANES, True
    while open_ or any(lanes):
        left = None
        if not open_ and sum(map(bool, lanes)) <= len(lanes) // 2:
            left = [i for i, x in enumerate(lanes) if x]
            lanes = [lanes[i] for i in left]
        items = np.full((len(lanes), WINDOW), -1)
        before = np.zeros((len(lanes), WINDOW), np.int64)
        begins = np.zeros((len(lanes), WINDOW), bool)
        pieces = []
        for lane in range(len(lanes)):
            at = 0
            while at < WINDOW:
                if lanes[lane] is None:
                    following = next(texts, None) if open_ else None
                    if following is None:
                        open_ = False
                        break
                    lanes[lane] = (*following, 0)
                    begins[lane, at] = True
                name, text, read = lanes[lane]
                n = min(WINDOW - at, len(text) - read)
                items[lane, at : at + n] = text[read : read + n]
                if read:
                    before[lane, at] = text[read - 1]
                before[lane, at + 1 : at + n] = text[read : read + n - 1]
                ends = read + n == len(text)
                pieces.append((lane, at, at + n, name, ends))
                lanes[lane] = None if ends else (name, text, read + n)
                at += n
        if pieces:
            yield before.T, items.T, begins.T, pieces, left


class _Window:
    """Space for the values of one window."""

    def __init__(self, net: Network, lanes: int = LANES) -> None:
        n, (classes, members, _) = lanes * WINDOW, net["word"].shape
        rows = {"old": UNITS, "gates": 2 * UNITS, "back": UNITS, "new": UNITS, "out": UNITS + 1, "to_gates": 3 * UNITS, "to_state": 3 * UNITS}
        for name, height in rows.items():
            setattr(self, name, np.zeros((height, n), np.float32))
        self.kind, self.member = np.empty((classes, BLOCK), np.float32), np.empty((members, BLOCK), np.float32)
        self.out[-1] = 1  # the bias of the output layers
        self.from_state = np.empty((3 * UNITS, lanes), np.float32)


def _read(net: Network, before: np.ndarray, begins: np.ndarray, state: np.ndarray, w: _Window) -> np.ndarray:
    """Run the gates over a window; returns the last state."""
    given, lanes, fresh = np.take(net["input"], before.ravel(), axis=0).T.copy(), before.shape[1], begins.any(axis=1)
    for t in range(WINDOW):
        s = slice(t * lanes, (t + 1) * lanes)
        old, gates, new, out = w.old[:, s], w.gates[:, s], w.new[:, s], w.out[:-1, s]
        old[:] = state
        if fresh[t]:
            old[:, begins[t]] = 0
        np.matmul(net["state"], old, out=w.from_state)
        np.add(given[: 2 * UNITS, s], w.from_state[: 2 * UNITS], out=gates)
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        w.back[:, s] = w.from_state[2 * UNITS :]
        np.multiply(gates[UNITS:], w.back[:, s], out=new)
        new += given[2 * UNITS :, s]
        np.tanh(new, out=new)
        np.subtract(old, new, out=out)
        out *= gates[:UNITS]
        out += new
        state = out
    return state.copy()


def _softmax(x: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of the right row in each column; x becomes all probabilities, less one for the right one."""
    columns = np.arange(x.shape[1])
    np.minimum(x, 80, out=x)
    log_p = x[right, columns]
    np.exp(x, out=x)
    total = np.ones(len(x), np.float32) @ x
    x /= total
    x[right, columns] -= 1
    return log_p - np.log(total)


def _predict(net: Network, states: np.ndarray, items: np.ndarray, w: _Window, grads: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each item given the state: that of its class times that within the class."""
    classes, members, _ = net["word"].shape
    order = np.argsort((items // members).astype(np.uint16), kind="stable")
    items, states, n = items[order], np.take(states, order, axis=1), len(items)
    kind = items // members
    met, firsts = np.unique(kind, return_index=True)
    log_p, down = np.empty(n), np.empty((UNITS, n), np.float32)
    if grads is not None:
        grads |= {"class": np.zeros_like(net["class"]), "word": np.zeros((len(met), members, UNITS + 1), np.float32), "classes met": met}
    for lo in range(0, n, BLOCK):
        hi = min(lo + BLOCK, n)
        given, of_kind, of_member = states[:, lo:hi], w.kind[:, : hi - lo], w.member[:, : hi - lo]
        some = range(np.searchsorted(firsts, lo, "right") - 1, np.searchsorted(firsts, hi))
        parts = [(i, slice(max(firsts[i], lo) - lo, (firsts[i + 1] if i + 1 < len(met) else n) - lo)) for i in some]
        np.matmul(net["class"], given, out=of_kind)
        for i, s in parts:
            np.matmul(net["word"][met[i]], given[:, s], out=of_member[:, s])
        log_p[lo:hi] = _softmax(of_kind, kind[lo:hi]) + _softmax(of_member, items[lo:hi] % members)
        if grads is not None:
            grads["class"] += of_kind @ given.T
            np.matmul(net["class"][:, :-1].T, of_kind, out=down[:, lo:hi])
            for i, s in parts:
                grads["word"][i] += of_member[:, s] @ given[:, s].T
                down[:, lo:hi][:, s] += net["word"][met[i]][:, :-1].T @ of_member[:, s]
    back = np.argsort(order)
    return log_p[back], None if grads is None else np.take(down, back, axis=1)


class _Mover:
    """Moves weights against their gradients, each scaled by the running size of its gradient.

    Given ``rows``, only these are read and written, so that a window costs the same for any
    vocabulary: the size fades for the windows that passed a row by, and a gradient
    counts at once.  Weights that every window meets follow the running mean of gradients.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.size = weights, np.zeros_like(weights)
        self.mean = np.float32(0)
        self.last = np.zeros((len(weights), *[1] * (weights.ndim - 1)), np.float32)

    def move(self, step: int, grads: np.ndarray, rows: np.ndarray | None = None) -> None:
        at = slice(None) if rows is None else rows
        size = self.size[at] * np.float32(0.99) ** (step - self.last[at])
        size += np.float32(0.01) * (grads * grads)
        self.size[at], self.last[at] = size, step
        if rows is None:
            self.mean = self.mean + np.float32(0.1) * (grads - self.mean)
            grads = self.mean / np.float32(1 - 0.9**step)
        np.sqrt(size, out=size)
        size *= np.float32((1 - 0.99**step) ** -0.5)
        size += np.float32(1e-6)
        np.divide(grads, size, out=size)
        size *= np.float32(RATE)
        self.weights[at] -= size


def train(net: Network, texts: Iterable[tuple[object, np.ndarray]]) -> int:
    """Improve a network in place by truncated backpropagation through time; returns the number of items read."""
    w, state, read = _Window(net), np.zeros((UNITS, LANES), np.float32), 0
    moved = {k: _Mover(v) for k, v in net.items()}
    for step, (before, items, begins, _, left) in enumerate(_windows(texts), 1):
        lanes = before.shape[1]
        if left:
            w, state = _Window(net, lanes), state[:, left]
        if step == 1 or left:
            above, later, spare = (np.zeros((UNITS, n), np.float32) for n in (lanes * WINDOW, lanes, lanes))
        state = _read(net, before, begins, state, w)
        flat, real = before.ravel(), np.flatnonzero(items.ravel() >= 0)
        grads: Network = {}
        _, down = _predict(net, np.take(w.out, real, axis=1), items.ravel()[real], w, grads)
        above[:] = 0
        above[:, real] = down
        later[:] = 0
        for t in reversed(range(WINDOW)):
            s = slice(t * lanes, (t + 1) * lanes)
            error, keep, reset, new, old = above[:, s], w.gates[:UNITS, s], w.gates[UNITS:, s], w.new[:, s], w.old[:, s]
            to_keep, to_reset, to_new = (w.to_gates[i * UNITS : (i + 1) * UNITS, s] for i in range(3))
            error += later
            np.subtract(1, keep, out=spare)
            np.multiply(new, new, out=to_new)
            np.subtract(1, to_new, out=to_new)
            to_new *= spare
            to_new *= error
            np.subtract(old, new, out=to_keep)
            to_keep *= error
            to_keep *= keep
            to_keep *= spare
            np.subtract(1, reset, out=spare)
            np.multiply(to_new, w.back[:, s], out=to_reset)
            to_reset *= reset
            to_reset *= spare
            w.to_state[: 2 * UNITS, s] = w.to_gates[: 2 * UNITS, s]
            np.multiply(to_new, reset, out=w.to_state[2 * UNITS :, s])
            np.matmul(net["state"].T, w.to_state[:, s], out=later)
            np.multiply(error, keep, out=spare)
            later += spare
            later[:, begins[t]] = 0
        order = np.argsort(flat, kind="stable")
        starts = np.flatnonzero(np.diff(flat[order], prepend=-1))
        given = np.add.reduceat(np.take(w.to_gates.T.copy(), order, axis=0), starts, axis=0)
        n = np.float32(len(real))
        moved["state"].move(step, w.to_state @ w.old.T / n)
        moved["class"].move(step, grads["class"] / n)
        moved["word"].move(step, grads["word"] / n, grads["classes met"])
        moved["input"].move(step, given / n, flat[order][starts])
        read += len(real)
    return read


def score(net: Network, texts: Iterable[tuple[object, np.ndarray]]) -> Iterator[tuple[object, float]]:
    """The natural log-likelihood of each whole text, in the order in which they end."""
    w, state, sums = _Window(net), np.zeros((UNITS, LANES), np.float32), {}
    for before, items, begins, pieces, left in _windows(texts):
        if left:
            w, state = _Window(net, len(left)), state[:, left]
        state = _read(net, before, begins, state, w)
        real = np.flatnonzero(items.ravel() >= 0)
        log_p = np.zeros(items.size)
        log_p[real] = _predict(net, np.take(w.out, real, axis=1), items.ravel()[real], w)[0]
        log_p = log_p.reshape(items.shape)
        total = np.concatenate((np.zeros((1, items.shape[1])), np.cumsum(log_p, axis=0)))
        for lane, start, end, name, ends in pieces:
            gained = sums.pop(name, 0.0) + total[end, lane] - total[start, lane]
            if ends:
                yield name, float(gained)
            else:
                sums[name] = gained
