"""A minimal acyclic finite-state transducer from words to id sequences (Mihov and Maurel, 2001).

Each arc consumes a byte and emits zero or more ids; a final arc consumes the end-of-word marker. Ids are
emitted as soon as they are common to all words that use an arc. Equivalent states are merged, so words share
suffixes as well as prefixes.

The serialised form is a flat array of 32-bit integers that is searched in place, so it can be memory-mapped:
all Python workers on a machine share one copy, with no deserialisation cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import lengths_to_offsets, concat_ranges

_END_OF_WORD = 256
_NUM_LABELS = 257
_UINT32 = np.dtype("<u4")

Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(entries: Iterable[Entry]) -> bytes:
    """Build and serialise a transducer that maps exactly these words to their ids. Words must be distinct."""
    # Each state is keyed by its tuple of arcs. The state with no arcs is the final state for every word.
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: Sequence[Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            subtree = list(group)
            common_ids = (
                subtree[0][1]
                if len(subtree) == 1
                else commonprefix([ids for _, ids in subtree])
            )
            target = build_state(subtree, depth + 1, len(common_ids)) if byte else 0
            arcs.append(
                (byte[0] if byte else _END_OF_WORD, target, common_ids[num_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted(entries), 0, 0)
    keys = [
        state_id * _NUM_LABELS + label
        for arcs, state_id in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    # `build_state` forms a reference cycle that would keep the states alive until the next full garbage collection.
    states.clear()
    ids = [token for output in outputs for token in output]
    sections = (
        [start, len(keys)],
        keys,
        targets,
        lengths_to_offsets(list(map(len, outputs))),
        ids,
    )
    return b"".join(np.array(section, _UINT32).tobytes() for section in sections)


class Transducer:
    """A zero-copy view of a serialised transducer, such as a memory-mapped file."""

    def __init__(self, buffer: bytes | np.memmap):
        values = np.frombuffer(buffer, _UINT32)
        self._start, num_arcs = values[:2].tolist()
        sections = np.split(values[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self._keys, self._targets, self._output_starts, self._ids = sections

    @property
    def states(self) -> int:
        """The number of states. The start state is created last, so it has the highest id."""
        return self._start + 1

    def look_up(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and each word's ids (empty if unknown), vectorised across words."""
        is_known = np.zeros(len(words), bool)
        steps = [np.empty((2, 0), np.int64)]
        lengths = pc.binary_length(words).to_numpy()
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][
            : len(words)
        ]
        word_bytes = np.append(
            np.frombuffer(words.buffers()[2], np.uint8), np.uint32(0)
        )
        active = np.arange(len(words) if len(self._keys) else 0)
        states = np.full(len(active), self._start, np.uint32)
        depth = 0
        while len(active):
            at_end = lengths[active] == depth
            keys = states * _NUM_LABELS + np.where(
                at_end, _END_OF_WORD, word_bytes[starts[active] + depth]
            )
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            has_output = has_arc & (
                self._output_starts[arcs + 1] > self._output_starts[arcs]
            )
            steps.append(np.stack([active[has_output], arcs[has_output]]))
            is_known[active[has_arc & at_end]] = True
            active = active[has_arc & ~at_end]
            states = self._targets[arcs[has_arc & ~at_end]]
            depth = depth + 1

        emissions = np.concatenate(steps, axis=1)
        emissions = emissions[:, is_known[emissions[0]]]
        word_indices, arcs = emissions[:, np.argsort(emissions[0], kind="stable")]
        output_starts = self._output_starts[arcs].astype(np.int64)
        counts = self._output_starts[arcs + 1] - output_starts
        ids_per_word = np.bincount(word_indices, counts, len(words)).astype(np.int64)
        ids = self._ids[concat_ranges(output_starts, counts)].astype(np.int32)
        return is_known, pa.ListArray.from_arrays(lengths_to_offsets(ids_per_word), ids)
