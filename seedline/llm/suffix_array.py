"""Suffix array construction by greedy grouping (Baier, 2016), without recursion or renaming."""

import numpy as np


def build_suffix_array(text: bytes) -> list[int]:
    """Return the start offsets of all suffixes in lexicographic order.

    Suffixes with the same Lyndon prefix are ordered by the remainder, which is a smaller suffix.
    A single ascending pass therefore sorts them: each sorted suffix induces the positions of those
    whose prefix ends just before it, which lie along one chain of previous-smaller pointers.
    """
    group_ids, prev_smaller, next_slot = _lyndon_groups(text)
    suffix_array = [len(text)] * (len(text) + 1)
    for sorted_suffix in suffix_array:
        suffix = sorted_suffix - 1
        while (group_id := group_ids[suffix]) >= 0:
            suffix_array[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group_ids[suffix] = -1
            suffix = prev_smaller[suffix]
    return suffix_array[1:]


def find_repeated_starts(
    text: bytes, is_valid_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of valid offsets whose next ``length`` bytes recur at another valid offset.

    Such offsets are adjacent in the suffix array once invalid offsets are filtered out.
    """
    suffix_array = np.array(build_suffix_array(text))
    suffix_array = suffix_array[is_valid_start[suffix_array]]
    windows = np.ndarray(len(text) - length + 1, f"V{length}", text, strides=(1,))
    is_repeated = np.zeros(len(text), bool)
    for batch_start in range(0, len(suffix_array), 8192):
        offsets = suffix_array[batch_start : batch_start + 8193]
        substrings = windows[offsets]
        equals_next = substrings[1:] == substrings[:-1]
        is_repeated[offsets[1:][equals_next]] = is_repeated[
            offsets[:-1][equals_next]
        ] = True
    return is_repeated


def _lyndon_groups(text: bytes) -> tuple[list[int], list[int], dict[int, int]]:
    """Return each suffix's group and previous smaller suffix, and each group's first array slot.

    Suffixes are initially grouped by first byte. Groups form a doubly linked list (``prev_group``,
    ``next_group``) and are processed in descending order. By the time a group is processed, its
    prefix is a complete Lyndon prefix, which extends the prefixes of its members' previous smaller
    suffixes. On each extension, those suffixes move to a new group directly after their old one.
    The extra last entries of ``group_ids`` and ``prev_smaller`` are sentinels for offset -1.
    """
    group_ids = [*text, -1]
    prev_smaller = [None] * (len(text) + 1)
    members = [[] for _ in range(256)]
    for suffix, byte in enumerate(text):
        members[byte].append(suffix)
    prev_group = list(range(-1, 255))
    next_group = list(range(1, 257))
    first_slot = {}
    current_group, n_free_slots = 255, len(text) + 1
    while current_group >= 0:
        extended_groups = {}
        for suffix in members[current_group]:
            if group_ids[suffix] != current_group:
                continue
            smaller = suffix - 1
            while (next_candidate := prev_smaller[smaller]) is not None:
                smaller = next_candidate
            prev_smaller[suffix], old_group = smaller, group_ids[smaller]
            n_free_slots -= 1
            if old_group in extended_groups:
                group_ids[smaller] = new_group = extended_groups[old_group]
                members[new_group].append(smaller)
            elif old_group >= 0:
                group_ids[smaller] = extended_groups[old_group] = prev_group[
                    next_group[old_group]
                ] = new_group = len(members)
                members.append([smaller])
                prev_group.append(old_group)
                next_group.append(next_group[old_group])
                next_group[old_group] = new_group
        first_slot[current_group], members[current_group] = n_free_slots, None
        current_group = prev_group[current_group]
    return group_ids, prev_smaller, first_slot
