"""SentencePiece text normalization that tracks the source offset of every normalized byte."""

import struct
from typing import NamedTuple

import numpy as np

from shelfsync.llm.tasks.blocks import offsets

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class NormalizerSpec(NamedTuple):
    """A model's normalizer settings."""

    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool


class CharacterMap:
    """A precompiled character map: a double-array trie followed by NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        (trie_bytes,) = struct.unpack_from("<I", compiled)
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack the bit fields of each double-array unit.
        self._label = units & 0x800000FF
        self._ends_key = (units & 0x100) > 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the longest matching key at each start position.

        Returns the match length (0 if none) and the offset and length of the replacement. The trie
        traversal is vectorized across all start positions, advancing one byte per iteration.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        node = np.full(len(starts), self._children[0])
        depth = 0
        while len(active):
            byte = data.take(starts[active] + depth, mode="clip")
            node = node ^ byte
            has_transition = (starts[active] + depth < len(data)) & (
                self._label[node] == byte
            )
            active = active[has_transition]
            node = node[has_transition]
            depth = depth + 1
            is_terminal = self._ends_key[node]
            node = node ^ self._children[node]
            (
                match_lengths[active[is_terminal]],
                replacement_offsets[active[is_terminal]],
            ) = (depth, self._value[node[is_terminal]])
        return (
            match_lengths,
            replacement_offsets,
            self._terminators[self._terminators.searchsorted(replacement_offsets)]
            - replacement_offsets,
        )


class Normalizer:
    def __init__(self, spec: NormalizerSpec):
        self._rules = spec
        self._map = CharacterMap(spec.character_map) if spec.character_map else None

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each byte, plus the end offset."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(starts, append=len(data))
        if self._map:
            data, sizes = self._replace(data, starts, sizes)
        source_offsets = np.repeat(starts, sizes)
        first_offset = 0
        if self._rules.remove_extra_whitespaces and len(data):
            data, source_offsets, first_offset = _collapse_spaces(data, starts, sizes)
        if self._rules.add_dummy_prefix and text:
            data = np.append(np.uint8(_SPACE), data)
            source_offsets = np.append(first_offset, source_offsets)

        space = SPACE_MARK if self._rules.escape_whitespaces else b" "
        source_offsets = np.append(
            np.repeat(source_offsets, np.where(data == _SPACE, len(space), 1)),
            len(text),
        )
        normalized = data.tobytes().replace(b" ", space)
        size = len(normalized)
        while self._rules.remove_extra_whitespaces and normalized.endswith(
            space, 0, size
        ):
            size -= len(space)
        return normalized[:size], source_offsets[: size + 1]

    def _replace(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the character map, returning the output bytes and their count per source character."""
        match_lengths, replacement_offsets, replacement_lengths = (
            self._map.longest_matches(data, starts)
        )
        new_sizes = np.where(match_lengths > 0, replacement_lengths, sizes)
        # A multi-character match consumes the following characters, unless it starts inside an
        # earlier match.
        match_end = 0
        for i in np.flatnonzero(match_lengths > sizes):
            if starts[i] >= match_end:
                match_end = starts[i] + match_lengths[i]
                new_sizes[i + 1 : starts.searchsorted(match_end)] = 0
        output_offsets = offsets(new_sizes)
        gather_indices = np.repeat(
            np.where(match_lengths > 0, replacement_offsets, starts)
            - output_offsets[:-1],
            new_sizes,
        )
        gather_indices += np.arange(output_offsets[-1])
        mapped = self._map.replacements.take(gather_indices, mode="clip")
        is_mapped = np.repeat(match_lengths > 0, new_sizes)
        return (
            np.where(is_mapped, mapped, data.take(gather_indices, mode="clip")),
            new_sizes,
        )


def _collapse_spaces(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Strip a replacement's leading spaces if it starts the text or follows a space.

    Returns the remaining bytes, their source offsets, and the offset after the leading spaces.
    """
    is_space = data == _SPACE
    char_offsets = offsets(sizes)[:-1]
    cumulative_non_spaces = offsets(~is_space)
    is_leading_space = cumulative_non_spaces[1:] == np.repeat(
        cumulative_non_spaces[char_offsets], sizes
    )
    keep_mask = ~(
        is_leading_space & np.repeat(np.append(True, is_space)[char_offsets], sizes)
    )
    is_single_space = (sizes == 1) & is_space.take(char_offsets, mode="clip")
    return (
        data[keep_mask],
        np.repeat(starts, sizes)[keep_mask],
        starts[np.argmin(is_single_space)],
    )
