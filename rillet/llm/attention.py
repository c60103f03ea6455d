"""A small causal self-attention model over subword ids, trained and run in numpy.

One attention layer looks back over a window; because its keys, values and
queries depend on one id each, they are tables. Ids are predicted in two
steps, class and member, so that no step is as wide as the vocabulary. A class
holds either ids that start a word or ids that continue one, which gives the
probability that a word ends at no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

STEP = 16  # ids scored per window; as many before them are context only
_PAD = 0


def windows(lines: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay sequences out in blocks of STEP: inputs, targets, the blocks to score, and where each target stands.

    Every sequence starts after the end id and is preceded by a block of
    padding, so a window is always a block and the one before it.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    blocks = -(-lengths // STEP)
    first = np.cumsum(blocks + 1) - blocks
    inputs = np.full((int((blocks + 1).sum()), STEP), _PAD, np.int32)
    targets = inputs.copy()
    scored = np.delete(np.arange(len(inputs)), first - 1)
    begins = np.cumsum(lengths) - lengths
    where = np.repeat(first * STEP - begins, lengths) + np.arange(lengths.sum())
    line = np.concatenate([*lines, np.zeros(0, np.int32)]).astype(np.int32)
    targets.ravel()[where] = line
    before = np.roll(line, 1)
    before[begins[lengths > 0]] = end
    inputs.ravel()[where] = before
    return inputs, targets, scored, where


def _sums_by_id(at: np.ndarray, rows: np.ndarray, ids: int) -> np.ndarray:
    """The sum of the rows by the id that ``at`` gives them; rows have an even width."""
    at = at.ravel().astype(np.uint16) if ids < 1 << 16 else at.ravel()
    order = np.argsort(at, kind="stable")
    at = at.take(order)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    sums = np.zeros((ids, rows.shape[-1]), np.float32)
    # Seen as complex numbers, two columns are added at a time.
    pairs = rows.reshape(-1, rows.shape[-1]).take(order, axis=0).view(np.complex64)
    sums[at.take(first)] = np.add.reduceat(pairs, first, axis=0).view(np.float32)
    return sums


class Attention:
    """The model. Id 0 is padding; ``starts`` marks the ids that start a word, ``counts`` their frequency."""

    def __init__(self, counts: np.ndarray, starts: np.ndarray, *, size: int = 16, hidden: int = 24, classes: int = 48, seed: int = 3) -> None:
        rng, ids = np.random.default_rng(seed), len(counts)
        share = (counts + 1.0) / (counts + 1.0).sum()
        order = np.lexsort((-counts, ~starts))
        middle = np.cumsum(share[order]) - share[order] / 2
        label = np.minimum((middle * classes).astype(np.int64), classes - 1) * 2 + ~starts[order]
        _, label = np.unique(label, return_inverse=True)
        self.members = [order[label == c] for c in range(label.max() + 1)]
        self.of, self.place = np.zeros(ids, np.int64), np.zeros(ids, np.int64)
        for c, members in enumerate(self.members):
            self.of[members], self.place[members] = c, np.arange(len(members))
        self.begins = np.array([starts[m[0]] for m in self.members])
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        mass = np.array([share[m].sum() for m in self.members])
        self.w = {
            "query": draw(ids, size), "key": draw(ids, size), "value": draw(ids, size), "self": draw(ids, hidden),
            "distance": np.zeros((STEP, 2 * STEP), np.float32), "mix": draw(size, hidden),
            "class": draw(hidden, len(self.members)), "class_bias": np.log(mass).astype(np.float32),
            "member": draw(ids, hidden), "member_bias": np.log(share).astype(np.float32),
        }
        self.mask = np.where(np.arange(2 * STEP)[None] <= np.arange(STEP)[:, None] + STEP, 0, -1e4).astype(np.float32)

    def _states(self, inputs: np.ndarray, block: np.ndarray, pooled: np.ndarray) -> np.ndarray:
        """The hidden state after each id of the blocks.

        ``pooled`` holds the values and a last column of ones, all 0 for padding,
        so one product gives the weighted sum and the sum of the weights.
        """
        w, own = self.w, inputs[block]
        seen = np.concatenate([inputs[block - 1], own], axis=1)
        weight = w["query"].take(own, axis=0) @ w["key"].take(seen, axis=0).transpose(0, 2, 1)
        weight += w["distance"] + self.mask
        np.exp(np.minimum(weight, 30, out=weight), out=weight)
        found = (weight @ pooled.take(seen, axis=0)).reshape(-1, pooled.shape[1])
        state = (found[:, :-1] / (found[:, -1:] + np.float32(1e-9))) @ w["mix"]
        state += w["self"].take(own.ravel(), axis=0)
        return np.tanh(state, out=state)

    def score(self, inputs: np.ndarray, targets: np.ndarray, blocks: np.ndarray, batch: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of every target, and of any word start in its place; each is scored once."""
        out, start = np.zeros(targets.shape, np.float32), np.zeros(targets.shape, np.float32)
        pooled = np.column_stack([self.w["value"], np.ones(len(self.of), np.float32)])
        pooled[_PAD] = 0
        sums = np.column_stack([np.ones(len(self.begins)), self.begins]).astype(np.float32)
        tables = [(np.ascontiguousarray(self.w["member"][m].T), self.w["member_bias"][m]) for m in self.members]
        ones = np.ones(len(self.of), np.float32)
        kinds, edges = self.of.astype(np.uint16), np.arange(len(self.members) + 1)
        for i in range(0, len(blocks), batch):
            block = blocks[i : i + batch]
            target = targets[block].ravel()
            order = np.argsort(kinds[target], kind="stable")
            # Targets of one class stand together from here on.
            target, state = target[order], np.concatenate([self._states(inputs, block[k : k + 128], pooled) for k in range(0, len(block), 128)]).take(order, axis=0)
            kind, place, row = kinds[target], self.place[target], np.arange(len(target))
            chance = state @ self.w["class"]
            chance += self.w["class_bias"]
            total = np.exp(chance, out=chance) @ sums
            share = chance[row, kind] / total[:, 0]
            cuts = np.searchsorted(kind, edges).tolist()
            for (member, bias), a, b in zip(tables, cuts, cuts[1:]):
                if a < b and len(bias) > 1:
                    chance = state[a:b] @ member
                    chance += bias
                    np.exp(chance, out=chance)
                    share[a:b] *= chance[row[: b - a], place[a:b]] / (chance @ ones[: len(bias)])
            back = np.empty_like(order)
            back[order] = row
            out[block] = np.log(np.maximum(share, np.float32(1e-37)))[back].reshape(-1, STEP)
            start[block] = np.log(total[:, 1] / total[:, 0])[back].reshape(-1, STEP)
        return out, start

    def _slopes(self, inputs: np.ndarray, targets: np.ndarray, block: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss over the blocks' targets."""
        w, ids, own = self.w, len(self.of), inputs[block]
        size, hidden = w["mix"].shape
        seen = np.concatenate([inputs[block - 1], own], axis=1)
        query, key, value = w["query"].take(own, axis=0), w["key"].take(seen, axis=0), w["value"].take(seen, axis=0)
        weight = query @ key.transpose(0, 2, 1)
        weight += w["distance"] + self.mask
        np.exp(np.minimum(weight, 30, out=weight), out=weight)
        weight *= (seen != _PAD).astype(np.float32)[:, None]
        weight *= (1 / (weight @ np.ones(2 * STEP, np.float32) + np.float32(1e-9)))[:, :, None]
        found = weight @ value
        state = found.reshape(-1, size) @ w["mix"]
        state += w["self"].take(own.ravel(), axis=0)
        np.tanh(state, out=state)

        # Targets of one class stand together from here on, so each class is one slice.
        # The last column of ``full`` is 1 and meets the biases.
        target = targets[block].ravel()
        order = np.argsort(self.of.astype(np.uint16).take(target), kind="stable")
        target, full = target.take(order), np.ones((len(order), hidden + 1), np.float32)
        full[:, :hidden] = state.take(order, axis=0)
        state = full[:, :hidden]
        kind, place = self.of.take(target), self.place.take(target)
        real = (target != _PAD).astype(np.float32)
        real /= max(1, int(real.sum()))

        def error(logits: np.ndarray, right: np.ndarray, scale: np.ndarray) -> np.ndarray:
            chance = np.exp(np.minimum(logits, 80, out=logits), out=logits)
            chance *= (scale / (chance @ np.ones(chance.shape[1], np.float32)))[:, None]
            chance.ravel()[np.arange(0, chance.size, chance.shape[1]) + right] -= scale
            return chance

        off = error(full @ np.vstack([w["class"], w["class_bias"]]), kind, real)
        slope = {"class": full.T @ off}
        back = off @ w["class"].T
        tables = np.column_stack([w["member"], w["member_bias"]])
        slopes = np.zeros_like(tables)
        cuts = np.searchsorted(kind, np.arange(len(self.members) + 1)).tolist()
        for members, a, b in zip(self.members, cuts, cuts[1:]):
            if a < b and len(members) > 1:
                table, rows = tables.take(members, axis=0), full[a:b]
                off = error(rows @ table.T, place[a:b], real[a:b])
                slopes[members] = off.T @ rows
                back[a:b] += off @ table[:, :hidden]
        slope |= {"class": slope["class"][:hidden], "class_bias": slope["class"][hidden], "member": slopes[:, :hidden], "member_bias": slopes[:, hidden]}
        back *= 1 - state * state
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        back = back.take(places, axis=0)

        slope["mix"] = found.reshape(-1, size).T @ back
        pooled = (back @ w["mix"].T).reshape(found.shape)
        pull = pooled @ value.transpose(0, 2, 1)
        # The mean pull under the weights is the pull of the weighted sum.
        pull -= np.einsum("bij,bij->bi", pooled, found)[:, :, None]
        pull *= weight
        rows = np.empty((*own.shape, hidden + size), np.float32)
        rows[..., :hidden] = back.reshape(*own.shape, hidden)
        np.matmul(pull, key, out=rows[..., hidden:])
        slope["self"], slope["query"] = np.split(_sums_by_id(own, rows, ids), [hidden], axis=1)
        rows = np.empty((*seen.shape, 2 * size), np.float32)
        np.matmul(weight.transpose(0, 2, 1), pooled, out=rows[..., :size])
        np.matmul(pull.transpose(0, 2, 1), query, out=rows[..., size:])
        slope["value"], slope["key"] = np.split(_sums_by_id(seen, rows, ids), [size], axis=1)
        return slope | {"distance": pull.sum(axis=0)}

    def _adam(self, slopes: dict[str, np.ndarray], moments: dict[str, tuple], step: int, rate: float) -> None:
        """One step of Adam; ``moments`` carries its running means from step to step."""
        size, scale = np.float32(rate / (1 - 0.9**step)), np.float32(1 / (1 - 0.98**step))
        for k, g in slopes.items():
            first, second = moments.setdefault(k, (np.zeros_like(self.w[k]), np.zeros_like(self.w[k])))
            first *= np.float32(0.9)
            first += np.float32(0.1) * g
            second *= np.float32(0.98)
            square = g * g
            square *= np.float32(0.02)
            second += square
            np.sqrt(np.multiply(second, scale, out=square), out=square)
            square += np.float32(1e-7)
            np.divide(first, square, out=square)
            square *= size
            self.w[k] -= square

    def train(self, inputs: np.ndarray, targets: np.ndarray, blocks: np.ndarray, steps: int, rate: float = 0.03, batch: int = 256, seed: int = 4) -> None:
        """Adam over random windows, with a step size that falls from ``rate``."""
        rng, moments = np.random.default_rng(seed), {}
        for step in range(1, steps + 1 if len(blocks) else 1):
            self._adam(self._slopes(inputs, targets, rng.choice(blocks, batch)), moments, step, rate * (1 - 0.9 * step / steps))

    def train_on_all(self, portions: Iterable[list[np.ndarray]], end: int, rate: float = 0.01, batch: int = 512, seed: int = 4) -> int:
        """Adam over every window of every portion of sequences, each once; returns the number of windows.

        Portions are read one at a time, so their number has no limit. The step
        size falls with the steps taken.
        """
        rng, moments, step, seen = np.random.default_rng(seed), {}, 0, 0
        for lines in portions:
            inputs, targets, blocks, _ = windows(lines, end)
            seen += len(blocks)
            for some in np.array_split(rng.permutation(blocks), -(-len(blocks) // batch) or 1):
                if len(some):
                    step += 1
                    self._adam(self._slopes(inputs, targets, some), moments, step, rate / (1 + step / 200) ** 0.5)
        return seen
