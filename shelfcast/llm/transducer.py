"""A lexicon mapping words to id sequences, stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits zero or more ids. Ids are emitted as early as possible, which lets words
share suffix states as well as prefix states. The serialized form is a few flat arrays that are read
directly from a memory map, so all workers on a machine share one copy.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate, chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.texts import as_lists

END_OF_WORD = 256
LABELS = 257
CELL = np.dtype("<i4")


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Build a serialized transducer from ``(word, ids)`` pairs. Words must be non-empty, distinct and sorted."""
    states: dict[tuple, int] = {(): 0}
    # Arcs of the states on the most recent word's path. Later words may still add arcs to these states.
    open_states: list[list] = [[]]
    prev_word = b""

    def finalize_states(depth: int) -> None:
        while len(open_states) > depth + 1:
            arcs = sorted(open_states.pop())
            prefix = (
                arcs[0][1]
                if len(arcs) == 1
                else commonprefix([ids for _, ids, _ in arcs])
            )
            state = tuple(
                (label, ids[len(prefix) :], target) for label, ids, target in arcs
            )
            open_states[-1].append(
                (
                    prev_word[len(open_states) - 1],
                    prefix,
                    states.setdefault(state, len(states)),
                )
            )

    for word, ids in entries:
        if word <= prev_word:
            raise ValueError("Words must be non-empty, distinct and sorted")
        finalize_states(len(commonprefix([prev_word, word])))
        open_states += [[] for _ in range(len(word) + 1 - len(open_states))]
        open_states[-1].append((END_OF_WORD, tuple(ids), 0))
        prev_word = word
    finalize_states(0)
    start = states.setdefault(tuple(open_states[0]), len(states))

    keys = [
        state_id * LABELS + label
        for state, state_id in states.items()
        for label, _, _ in state
    ]
    targets = (target for state in states for _, _, target in state)
    outputs = [ids for state in states for _, ids, _ in state]
    offsets = accumulate(map(len, outputs), initial=0)
    return np.fromiter(
        chain([start, len(keys)], keys, targets, offsets, chain.from_iterable(outputs)),
        CELL,
    ).tobytes()


class Lexicon:
    """A memory-mapped lexicon file in the format produced by ``compile_lexicon``."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, CELL, "r"))
        self.start, n_arcs = data[:2].tolist()
        self.keys, self.targets, offsets, ids = np.split(
            data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self.outputs = pa.ListArray.from_arrays(offsets, ids)

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's ids, or null for unknown words. Vectorized across words, one byte per step."""
        if not len(self.keys) or not len(words):
            return pa.nulls(len(words), self.outputs.type)
        ends = np.cumsum(pc.binary_length(words))
        word_bytes = np.frombuffer(
            pc.binary_join(as_lists(words, [0]), "")[0].as_buffer(), np.uint8
        )
        labels = np.insert(word_bytes.astype(CELL), ends, END_OF_WORD)
        active = np.arange(len(words))
        is_known = np.zeros(len(words), bool)
        states = np.full(len(words), self.start, CELL)
        cursors = np.append(0, ends[:-1]) + active
        steps = []
        while len(active):
            keys = states * LABELS + labels[cursors]
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            has_arc = self.keys[arcs] == keys
            at_end = labels[cursors] == END_OF_WORD
            steps.append((active[has_arc], arcs[has_arc]))
            is_known[active[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active = active[can_advance]
            states = self.targets[arcs[can_advance]]
            cursors = cursors[can_advance] + 1
        word_indices, arcs = map(np.concatenate, zip(*steps, strict=True))
        order = np.argsort(word_indices, kind="stable")
        arc_outputs = self.outputs.take(arcs[order])
        offsets = arc_outputs.offsets.take(
            np.searchsorted(word_indices[order], np.arange(len(words) + 1))
        )
        return pa.ListArray.from_arrays(
            offsets, arc_outputs.values, mask=pa.array(~is_known)
        )
