"""A minimal acyclic finite-state transducer from words to id sequences (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the ids common to all words that pass through it. Pushing outputs
toward the start state lets words share suffix states as well as prefix states. The transducer is stored
as one flat array, which workers on the same machine share through memory mapping.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import Self

import numpy as np

from dimhistory.llm.ragged import lengths_to_offsets

END_OF_WORD = 256
NUM_LABELS = 257


class Transducer:
    """A transducer stored as a flat array: the start state and arc count, then the arc keys, targets and outputs.

    An arc's key is ``state * NUM_LABELS + label``, and the keys are sorted in ascending order.
    """

    def __init__(self, array: np.ndarray):
        self.array = array
        self.start, num_arcs = map(int, array[:2])
        self.keys, self.targets, self.bounds, self.outputs = np.split(
            array[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Self:
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[tuple, tuple]], input_pos: int, output_pos: int
        ) -> int:
            """Return the state id for the remaining suffixes of these words, merging states with identical arcs."""
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][input_pos]):
                group = list(group)
                common_prefix = (
                    group[0][1]
                    if len(group) == 1
                    else commonprefix([ids for _, ids in group])
                )
                target = (
                    0
                    if label == END_OF_WORD
                    else build_state(group, input_pos + 1, len(common_prefix))
                )
                arcs.append((label, target, common_prefix[output_pos:]))
            return states.setdefault(tuple(arcs), len(states))

        start = build_state(
            sorted(((*word, END_OF_WORD), tuple(ids)) for word, ids in lexicon.items()),
            0,
            0,
        )
        keys = [
            state * NUM_LABELS + label
            for arcs, state in states.items()
            for label, _, _ in arcs
        ]
        targets = [target for arcs in states for _, target, _ in arcs]
        outputs = [output for arcs in states for _, _, output in arcs]
        output_offsets = lengths_to_offsets(
            [len(output) for output in outputs]
        ).tolist()
        return cls(
            np.array(
                [start, len(keys), *keys, *targets, *output_offsets, *chain(*outputs)],
                "<i4",
            )
        )

    @classmethod
    def open(cls, path: str) -> Self:
        return cls(np.memmap(path, "<i4", "r").view(np.ndarray))

    @property
    def states(self) -> int:
        return self.start + 1

    def translate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in one vectorized traversal.

        Return a mask of the words found in the lexicon, their ids in emission order, and the word index of each id.
        """
        labels = np.insert(data.astype(np.int32), offsets[1:], END_OF_WORD)
        is_known = np.zeros(len(offsets) - 1, bool)
        word_indices = np.arange(len(is_known) if len(self.keys) else 0)
        positions = offsets[word_indices] + word_indices
        states = np.full(len(word_indices), self.start, np.int32)
        words_per_step = [word_indices[:0]]
        arcs_per_step = [word_indices[:0]]
        while len(word_indices):
            lookup_keys = states * NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self.keys[:-1], lookup_keys)
            has_arc = self.keys[arcs] == lookup_keys
            word_indices = word_indices[has_arc]
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            words_per_step.append(word_indices)
            arcs_per_step.append(arcs)
            is_active = labels[positions] != END_OF_WORD
            is_known[word_indices[~is_active]] = True
            word_indices = word_indices[is_active]
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]

        word_indices = np.concatenate(words_per_step)
        arcs = np.concatenate(arcs_per_step)
        word_indices, arcs = (
            word_indices[is_known[word_indices]],
            arcs[is_known[word_indices]],
        )
        lengths = self.bounds[arcs + 1] - self.bounds[arcs]
        output_indices = np.repeat(
            self.bounds[arcs] - lengths_to_offsets(lengths)[:-1], lengths
        ) + np.arange(lengths.sum())
        return is_known, self.outputs[output_indices], np.repeat(word_indices, lengths)
