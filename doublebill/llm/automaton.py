"""A weighted backoff automaton over the n-grams of a single token stream."""

from dataclasses import dataclass

import numpy as np

from doublebill.llm.arrays import stable_argsort, extend_hashes, mark_run_starts

# End-of-text token, which is also the context for the first word of the next text.
END_TOKEN = 0
# Trie node for the empty context.
ROOT_NODE = 0
# The stream is split into lanes of this many tokens, which are processed in lockstep.
_LANE_LENGTH = 256


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters of an n-gram model with two-stage smoothing (Zhai and Lafferty, 2002).

    ``P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m)``, where ``h'`` is ``h`` without its first word
    and ``m = prior + novelty c(h)``. The unigram probability is ``P(w) = (c(w) + 1) / (N + V + 1)``
    for ``N`` training tokens and vocabulary size ``V``. Each distribution sums to 1 over the
    vocabulary plus one unknown word.
    """

    order: int = 3
    prior: float = 50.0
    novelty: float = 2.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0 or self.novelty < 0:
            raise ValueError(
                "order and prior must be positive, and novelty not negative"
            )


class NGramTrie:
    """A trie of the distinct n-grams in a token stream, with nodes numbered in level order.

    ``tokens`` must start with ``END_TOKEN`` and use every word id below ``n_words``. Each node has
    a ``parent`` that it extends by ``word``, a ``suffix`` link to the n-gram without its first
    word, and a ``count`` of occurrences at the positions selected by ``count_mask``. N-grams never
    cross a text boundary.
    """

    def __init__(
        self, tokens: np.ndarray, count_mask: np.ndarray, n_words: int, order: int
    ):
        self.tokens, self.n_words = tokens, n_words
        self.levels = [slice(1, n_words + 1)]
        node_ending_at = tokens + 1
        root_links = np.full(n_words + 1, ROOT_NODE, np.int32)
        parents = [root_links]
        suffixes = [root_links]
        words = [np.arange(-1, n_words, dtype=np.int32)]
        counts = [np.bincount(node_ending_at[count_mask], minlength=n_words + 1)]

        positions = np.arange(1, len(tokens), dtype=np.int32)
        for _ in range(1, order):
            keys = (
                node_ending_at[positions - 1].astype(np.int64) * n_words
                + tokens[positions]
            )
            sort_idx = stable_argsort(keys)
            sorted_positions = positions[sort_idx]
            is_new_ngram = mark_run_starts(keys[sort_idx])
            first_positions = sorted_positions[is_new_ngram]
            ngram_idx = np.cumsum(is_new_ngram, dtype=np.int32) - 1
            parents.append(node_ending_at[first_positions - 1])
            suffixes.append(node_ending_at[first_positions])
            words.append(tokens[first_positions])
            counts.append(
                np.bincount(
                    ngram_idx[count_mask[sorted_positions]],
                    minlength=len(first_positions),
                )
            )
            level_start = self.levels[-1].stop
            self.levels.append(slice(level_start, level_start + len(first_positions)))
            node_ending_at[sorted_positions] = level_start + ngram_idx
            positions = positions[tokens[positions] != END_TOKEN] + 1

        self.parent, self.suffix, self.word = map(
            np.concatenate, (parents, suffixes, words)
        )
        self.count = np.concatenate(counts, dtype=np.int32)

    def fingerprints(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a hash for each non-root node that identifies it across streams.

        Unigrams use 63 hash bits and longer n-grams use 56. The lowest bit is set if and only if
        the node is a unigram.
        """
        hashes = np.zeros(len(self.parent), np.uint64)
        hashes[self.levels[0]] = word_hashes | 1
        for level in self.levels[1:]:
            ngram_hashes = extend_hashes(
                hashes[self.parent[level]], word_hashes[self.word[level]]
            )
            hashes[level] = ngram_hashes >> 8 << 8
        return hashes[1:]


class BackoffAutomaton:
    """The subset of a corpus-level language model that is reachable from one token stream.

    It is built from ``totals``, the corpus-wide counts of the stream's n-grams.

    States are contexts. Each observed n-gram is an arc, weighted by its log10 probability, to the
    longest context that is a suffix of it. A state with no arc for the next word follows its
    failure arc to a shorter context and adds its backoff weight. The root accepts every word.
    """

    def __init__(
        self,
        trie: NGramTrie,
        totals: np.ndarray,
        denominator: int,
        smoothing: SmoothingConfig,
    ):
        self._n_words = trie.n_words
        self._order = smoothing.order
        backoff_mass = smoothing.prior + smoothing.novelty * totals
        probability = (totals + 1) / denominator
        target = np.arange(len(totals), dtype=np.int32)
        for level in trie.levels[1:]:
            context = trie.parent[level]
            suffix = trie.suffix[level]
            context_mass = backoff_mass[context]
            smoothed_counts = totals[level] + context_mass * probability[suffix]
            probability[level] = smoothed_counts / (totals[context] + context_mass)
            target[level] = np.where(
                trie.word[level] == END_TOKEN, target[suffix], target[level]
            )
        target[trie.levels[-1]] = target[trie.suffix[trie.levels[-1]]]

        is_arc = totals > 0
        is_arc[trie.levels[0]] = True
        self._labels = self._label(trie.parent[is_arc], trie.word[is_arc])
        self._targets = target[is_arc]
        self._weights = np.log10(probability[is_arc])
        self._failures = trie.suffix
        self._backoffs = np.log10(backoff_mass / (totals + backoff_mass))

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words

    def without_context(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's unigram log10 probability from the root's arcs, which come first."""
        return self._weights[tokens]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last ``order - 1`` tokens. Starting each lane from the root
        that many tokens early therefore yields the same states as a sequential scan.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_LENGTH), constant_values=END_TOKEN
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_LENGTH
        )[::_LANE_LENGTH]
        states = np.full(len(lanes), ROOT_NODE, np.int32)
        log_probs = np.stack([self._step(states, words) for words in lanes.T])
        return log_probs[overlap:].T.ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            query_labels = self._label(states[pending], words[pending])
            sort_idx = stable_argsort(query_labels)
            query_labels = query_labels[sort_idx]
            pending = pending[sort_idx]
            arcs = np.searchsorted(self._labels, query_labels, side="right") - 1
            has_arc = self._labels[arcs] == query_labels
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            log_probs[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return log_probs
