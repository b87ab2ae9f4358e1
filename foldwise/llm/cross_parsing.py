"""Cross-parsing: split texts into the longest phrases found in a sample, using the sample's suffix automaton."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.arrays import to_vector
from foldwise.llm.batches import flatten_bytes

# Texts are split into windows of this many bytes and parsed in parallel. Each window starts and counts a new phrase.
WINDOW_BYTES = 512

_SPACE, _PADDING = ord(" "), 0


def has_letter(texts: pa.Array) -> np.ndarray:
    return to_vector(pc.match_substring_regex(texts, r"\pL").fill_null(False))


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased texts as bytes and offsets, collapsing each run of ASCII non-letters to a single space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_indices = np.flatnonzero(is_letter | follows_letter[:-1])
    return np.where(is_letter, data, np.uint8(_SPACE))[keep_indices], np.searchsorted(
        keep_indices, offsets
    )


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the (state, byte, next state) transitions of the sample's suffix automaton, whose initial state is 0."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    triples = (
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    )
    return np.fromiter(triples, (np.int32, 3))


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded window per column, and the index of the text that each column came from."""
    sizes = np.diff(offsets)
    is_text = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([sizes, -sizes % WINDOW_BYTES]).ravel(),
    )
    padded = np.full(len(is_text), _PADDING, np.uint8)
    padded[is_text] = data
    return padded.reshape(-1, WINDOW_BYTES).T.copy(), np.repeat(
        np.arange(len(sizes)), -(-sizes // WINDOW_BYTES)
    )


def count_phrases(transitions: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Count the longest-match phrases in each window. A byte that is not in the sample counts as its own phrase.

    The automaton is expanded into a dense transition table in which a missing transition restarts the match and
    sets the lowest bit. One lookup then advances all windows by a byte. Windows start in an extra dead state,
    which has no transitions.
    """
    states, edge_bytes, targets = transitions.T
    alphabet = edge_bytes[states == 0]
    dead_state = targets.max() + 1
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[_PADDING], byte_to_column[alphabet] = 0, np.arange(
        2, len(alphabet) + 2
    )
    width = len(alphabet) + 2
    restart_row = 2 * width * np.concatenate(
        [[dead_state, dead_state], targets[states == 0]]
    ) + (np.arange(width) > 0)
    table = np.tile(restart_row.astype(np.int32), dead_state + 1)
    table[states * width + byte_to_column[edge_bytes]] = 2 * width * targets

    entries = np.full(windows.shape[1], 2 * width * dead_state, np.int32)
    counts = np.zeros(windows.shape[1], np.int32)
    for row in windows:
        entries = table.take((entries >> 1) + byte_to_column.take(row))
        counts += entries & 1
    return counts
