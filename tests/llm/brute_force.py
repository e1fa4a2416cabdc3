"""Brute-force reference implementations used to verify the operators."""

import re
from collections import defaultdict

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(sequence, min_repeats=4, min_length=6):
    """Find ``(start, length, period)`` runs by exhaustive search, sorted by start and period."""
    word_ids = np.unique(sequence, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(sequence) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        for start, length in zip(starts.tolist(), (stops - starts + period).tolist()):
            if length >= max(min_length, min_repeats * period):
                min_periods.setdefault((start, length), period)
    return sorted(
        ((*span, p) for span, p in min_periods.items()), key=lambda run: run[::2]
    )


def collapse_runs(sequence, detected_runs):
    dropped = {
        i
        for start, length, period in detected_runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in dropped]


def build_reference_trie(conversations):
    """Map each trie node's row to the conversation ids ending there, given ``{id: [(role, text)]}``."""
    node_ids = {}
    members = defaultdict(list)
    children = defaultdict(set)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        node = None
        for depth, turn in enumerate([("", ""), *turns]):
            parent = node
            node = node_ids.setdefault((node, depth, turn), len(node_ids))
            members[node].append(conv_id)
            children[parent].add(node)
        terminal_ids[node].append(conv_id)

    leaf_counts, saved_tokens, trie = {}, {}, {}
    for (parent, depth, (_, text)), node in reversed(node_ids.items()):
        n_convs, n_tokens, child_nodes = (
            len(members[node]),
            len(split_words(text)),
            children[node],
        )
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = (n_convs - 1) * n_tokens + sum(
            saved_tokens[child] for child in child_nodes
        )
        node_key = members[node][0], depth, members[parent][0] if depth else None
        counts = (
            n_convs,
            len(child_nodes),
            leaf_counts[node],
            saved_tokens[node],
            len(terminal_ids[node]),
        )
        trie[(*node_key, *counts, n_tokens)] = terminal_ids[node]
    return trie
