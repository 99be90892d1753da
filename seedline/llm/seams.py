"""Joining the byte-pair encodings of neighbouring texts. These helpers run inside tasks.

A run of tokens is the encoding of a word exactly if every two neighbours in it encode to
themselves (Berglund and van der Merwe, 2023), and where words begin depends on a few characters
only. So two encodings of overlapping text can be spliced at any token that both have in the same
place, provided that this token is far enough from where either text was cut off.
"""

from collections.abc import Sequence

import numpy as np

from seedline.llm.byte_vocabulary import ByteVocabulary

# Whether a word begins somewhere depends on at most four characters either way.
_WORD_CONTEXT_BYTES = 16


class Splicer:
    """Turns the encodings of neighbouring stretches of text into that of the whole."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._vocabulary = vocabulary
        self._spellings = vocabulary.spellings
        self._sizes = np.fromiter(map(len, self._spellings), int)
        self._margin = _WORD_CONTEXT_BYTES + self._sizes[list(vocabulary.added)].max(
            initial=0
        )

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """The ids of a text, from those of its consecutive parts, joined half by half."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self.join(
            self.concatenate(parts[:middle]), self.concatenate(parts[middle:])
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode a window around the seam again, doubling each side of it that does not agree."""
        n_left = n_right = self._margin
        while True:
            start = self._character_start(left, len(left) - n_left)
            end = self._character_start(right, n_right)
            old = np.concatenate([left[start:], right[:end]])
            new = self._vocabulary.encode(
                b"".join(self._spellings[id_] for id_ in old).decode()
            )
            seam = self._sizes[left[start:]].sum()
            size = self._sizes[old].sum()
            before = self._shared_token(old, new, 0, seam) if start else (0, 0)
            goes_on = end < len(right)
            after = (
                self._shared_token(old, new, seam, size)
                if goes_on
                else (len(old), len(new))
            )
            if before and after:
                window = old[: before[0]], new[before[1] : after[1]], old[after[0] :]
                return np.concatenate([left[:start], *window, right[end:]])
            n_left *= 1 if before else 2
            n_right *= 1 if after else 2

    def _shared_token(
        self, old: np.ndarray, new: np.ndarray, low: int, high: int
    ) -> tuple[int, int] | None:
        """Where both encodings have the same token, well inside the bytes from low to high."""
        old_ends = self._sizes[old].cumsum()
        new_ends = self._sizes[new].cumsum()
        facing = np.searchsorted(new_ends, old_ends)
        same = (new_ends[facing] == old_ends) & (new[facing] == old)
        clearance = np.minimum(old_ends - self._sizes[old] - low, high - old_ends)
        found = np.flatnonzero(same & (clearance >= self._margin))
        return (found[0], facing[found[0]]) if len(found) else None

    def _character_start(self, ids: np.ndarray, place: int) -> int:
        """The nearest place at or before this one at which the ids can be cut into valid text."""
        place = min(max(place, 0), len(ids))
        while 0 < place < len(ids) and b"\x80" <= self._spellings[ids[place]] < b"\xc0":
            place -= 1
        return place
