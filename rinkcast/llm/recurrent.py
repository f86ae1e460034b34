"""A gated recurrent network over word classes, trained by truncated backpropagation in NumPy.

The output is factored. A softmax over classes comes first. Frequent words have a
second softmax within their class; the share of other words in theirs is left to
the caller.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
#: Classes of frequent words, words in each, and classes of all others.
HEAD_CLASSES, HEAD_SIZE, TAIL_CLASSES = 32, 32, 32
HEAD = HEAD_CLASSES * HEAD_SIZE
CLASSES = HEAD_CLASSES + TAIL_CLASSES
#: Inputs: frequent words by rank, then the classes of others. The first word is the end of a text.
INPUTS, END = HEAD + TAIL_CLASSES, 0
#: Steps of a window, most texts read side by side, and the step size of the updates.
WINDOW, LANES, RATE = 16, 512, 0.02
#: Windows that a short stream is still cut into, by reading fewer texts side by side.
WINDOWS = 64
SHAPES = {"input": (INPUTS, HIDDEN), "gates": (HIDDEN, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "class": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
          "word": (HEAD_CLASSES, HIDDEN, HEAD_SIZE), "word_bias": (HEAD_CLASSES, HEAD_SIZE)}
PARAMETERS = sum(int(np.prod(s)) for s in SHAPES.values())


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The parameter arrays as views of one flat vector."""
    found, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        found[name], at = flat[at:at + size].reshape(shape), at + size
    return found


def initial(head_counts: np.ndarray, tail_counts: np.ndarray) -> np.ndarray:
    """Small random weights, with biases that start the model at the word frequencies."""
    flat = (np.random.default_rng(1).standard_normal(PARAMETERS) * 0.08).astype(np.float32)
    views(flat)["input"][:] *= 6
    p, head = views(flat), head_counts.reshape(HEAD_CLASSES, HEAD_SIZE) + 0.01
    p["word_bias"][:] = np.log(head / head.sum(axis=1, keepdims=True))
    classes = np.concatenate([head.sum(axis=1), tail_counts + 1.0])
    p["class_bias"][:] = np.log(classes / classes.sum())
    return flat


def _softmax(logits: np.ndarray) -> np.ndarray:
    # States lie between -1 and 1, so logits stay far within these bounds; they only guard the exponential.
    np.clip(logits, -60, 60, out=logits)
    np.exp(logits, out=logits)
    logits /= logits @ np.ones((logits.shape[1], 1), logits.dtype)
    return logits


def _step(table: np.ndarray, weights: np.ndarray, inputs: np.ndarray, state: np.ndarray):
    """The next state, and what backpropagation needs. ``table`` holds what each input adds to the gates."""
    x, u = table[inputs], state @ weights
    gates = x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    keep, reset, inner = gates[:, :HIDDEN], gates[:, HIDDEN:], u[:, 2 * HIDDEN:]
    new = reset * inner
    new += x[:, 2 * HIDDEN:]
    np.tanh(new, out=new)
    return new + keep * (state - new), (keep, reset, new, inner)


def _outputs(p: dict, states: np.ndarray, targets: np.ndarray, grads: dict | None = None):
    """Log-probability of each target; with ``grads``, adds to them and returns the slope of the loss by state."""
    classes = np.where(targets < HEAD, targets // HEAD_SIZE, HEAD_CLASSES + targets - HEAD)
    chance, rows = _softmax(states @ p["class"] + p["class_bias"]), np.arange(len(states))
    logs, slope = np.log(chance[rows, classes] + 1e-30), None
    if grads is not None:
        chance[rows, classes] -= 1
        grads["class"] += states.T @ chance
        grads["class_bias"] += chance.sum(axis=0)
        slope = chance @ p["class"].T
    order = np.argsort(classes.astype(np.int16), kind="stable")
    bounds = np.searchsorted(classes[order], np.arange(HEAD_CLASSES + 1))
    own = order[:bounds[-1]]
    groups = [(k, slice(bounds[k], bounds[k + 1])) for k in np.flatnonzero(np.diff(bounds))]
    held, words, local = states[own], targets[own] % HEAD_SIZE, np.arange(len(own))
    inner = p["word_bias"][classes[own]]
    for k, part in groups:
        inner[part] += held[part] @ p["word"][k]
    inner = _softmax(inner)
    logs[own] += np.log(inner[local, words] + 1e-30)
    if grads is not None:
        inner[local, words] -= 1
        back = np.empty_like(held)
        for k, part in groups:
            grads["word"][k] += held[part].T @ inner[part]
            grads["word_bias"][k] += inner[part].sum(axis=0)
            back[part] = inner[part] @ p["word"][k].T
        slope[own] += back
    return logs, slope


def gradient(flat: np.ndarray, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
    """Loss and its slope over one window (steps by lanes), and the state after it.

    Lanes start from ``state`` but nothing is propagated back into it. A lane's
    state is cleared where a text begins.
    """
    p, slopes = views(flat), np.zeros_like(flat)
    g, table, held = views(slopes), p["input"] @ p["gates"], []
    shape = (*inputs.shape, HIDDEN)
    befores, states = np.empty(shape, flat.dtype), np.empty(shape, flat.dtype)
    carried = (inputs != END)[:, :, None]
    for t, step in enumerate(inputs):
        np.multiply(state, carried[t], out=befores[t])
        state, kept = _step(table, p["state"], step, befores[t])
        states[t] = state
        held.append(kept)
    logs, outer = _outputs(p, states.reshape(-1, HIDDEN), targets.ravel(), g)
    outer, back = outer.reshape(shape), np.zeros_like(state)
    by_input, by_state = np.empty((2, *inputs.shape, 3 * HIDDEN), flat.dtype)
    turned = p["state"].T.copy()
    for t in range(len(inputs) - 1, -1, -1):
        keep, reset, new, inner = held[t]
        back += outer[t]
        by_new = back * (1 - keep) * (1 - new * new)
        by_input[t, :, :HIDDEN] = back * (befores[t] - new) * keep * (1 - keep)
        by_input[t, :, HIDDEN:2 * HIDDEN] = by_new * inner * reset * (1 - reset)
        by_input[t, :, 2 * HIDDEN:] = by_new
        by_state[t, :, :2 * HIDDEN] = by_input[t, :, :2 * HIDDEN]
        np.multiply(by_new, reset, out=by_state[t, :, 2 * HIDDEN:])
        back *= keep
        back += by_state[t] @ turned
        back *= carried[t]
    by_input, words = by_input.reshape(-1, 3 * HIDDEN), inputs.ravel()
    g["state"] += befores.reshape(-1, HIDDEN).T @ by_state.reshape(-1, 3 * HIDDEN)
    order = np.argsort(words.astype(np.int16), kind="stable")
    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
    met, by_word = words[order[starts]], np.add.reduceat(by_input[order], starts)
    g["gates"] += p["input"][met].T @ by_word
    g["input"][met] = by_word @ p["gates"].T
    return -float(logs.sum()), slopes, state


def trained(flat: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """Parameters after one pass over a stream of targets, by Adam steps.

    The stream is cut into lanes that run side by side, each carrying its state
    from window to window. The last lane is filled up from the stream's beginning.
    """
    lanes = max(1, min(LANES, len(stream) // (WINDOW * WINDOWS)))
    length = -(-len(stream) // lanes)
    targets = np.resize(stream, (lanes, length)).T
    inputs = np.concatenate([np.full((1, lanes), END, targets.dtype), targets[:-1]])
    flat, first, second = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
    state = np.zeros((lanes, HIDDEN), np.float32)
    for count, at in enumerate(range(0, length, WINDOW), 1):
        part = slice(at, at + WINDOW)
        _, slope, state = gradient(flat, inputs[part], targets[part], state)
        slope /= targets[part].size
        first *= 0.9
        first += 0.1 * slope
        slope *= slope
        slope *= 0.01
        second *= 0.99
        second += slope
        scale = np.sqrt(second, out=slope)
        scale *= (1 - 0.99 ** count) ** -0.5
        scale += 1e-6
        np.divide(first, scale, out=scale)
        scale *= RATE / (1 - 0.9 ** count)
        flat -= scale
    return flat


def log_likelihoods(flat: np.ndarray, targets: np.ndarray, rows: np.ndarray, pool: int = 16_384) -> np.ndarray:
    """Natural log-probability of each text: ``targets[rows[i]:rows[i + 1]]``, its end included.

    All texts run side by side, the longest first, so that those still running are
    always the first ones. States are carried through a whole text.
    """
    p, lengths = views(flat), np.diff(rows)
    table = p["input"] @ p["gates"]
    order = np.argsort(-lengths, kind="stable")
    starts, running = rows[:-1][order], len(order) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    state, inputs = np.zeros((len(order), HIDDEN), np.float32), np.full(len(order), END)
    sums, held, size = np.zeros(len(order)), [], 0
    for t, n in enumerate(running.tolist()):
        state, _ = _step(table, p["state"], inputs[:n], state[:n])
        inputs = targets[starts[:n] + t]
        held.append((state, inputs))
        size += n
        if size >= pool or t == len(running) - 1:
            logs, _ = _outputs(p, np.concatenate([s for s, _ in held]), np.concatenate([i for _, i in held]))
            for part in np.split(logs, np.cumsum([len(i) for _, i in held])[:-1]):
                sums[:len(part)] += part
            held, size = [], 0
    result = np.empty(len(order))
    result[order] = sums
    return result
