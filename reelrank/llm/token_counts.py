"""Count tokens under a unigram model (Kudo, 2018) by running the Viterbi algorithm over a trie of pre-tokens."""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from reelrank.llm.words import (
    Words,
    as_struct,
    sizes_to_offsets,
    apply_text_udf,
    expand_ranges,
)

# The whitespace marker in a SentencePiece vocabulary.
SPACE_MARK = "▁"

# An out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

# Each trie level has a fixed overhead, so longer pre-tokens are segmented individually, with identical results.
TRIE_DEPTH = 512

CODE_POINT_BITS = 21
NO_MATCH, START = 0, 1


class UnigramModel:
    """A vocabulary of pieces with log probabilities. Unknown characters fall back to one token per UTF-8 byte.

    The vocabulary is stored as an automaton with one state per piece prefix and a sorted array of edges.
    """

    def __init__(self, log_probabilities: Mapping[str, float]):
        prefixes = sorted(
            {
                piece[:end]
                for piece in log_probabilities
                for end in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, START)}
        edges = [
            (states[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1]), states[prefix])
            for prefix in prefixes[1:]
        ]
        self.edges, self.targets = np.array(
            [*sorted(edges), (np.iinfo(np.int64).max, NO_MATCH)]
        ).T.copy()
        self.scores = np.array(
            [-np.inf, *(log_probabilities.get(prefix, -np.inf) for prefix in prefixes)]
        )
        self.unknown_score = min(log_probabilities.values()) - UNKNOWN_PENALTY

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state for each state and code point, or ``NO_MATCH`` if there is no transition."""
        edge_keys = states << CODE_POINT_BITS | code_points
        edge_indices = np.searchsorted(self.edges, edge_keys)
        return np.where(
            self.edges[edge_indices] == edge_keys, self.targets[edge_indices], NO_MATCH
        )

    @cached_property
    def moves(self) -> dict[int, tuple[int, float]]:
        """The transition table from edge key to ``(target state, score)``, for single-character lookups."""
        scored_targets = zip(
            self.targets.tolist(), self.scores[self.targets].tolist(), strict=True
        )
        return dict(zip(self.edges.tolist(), scored_targets, strict=True))


def read_pieces(path: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model file with their log probabilities.

    BPE models store ranks instead, so their probabilities are estimated with Zipf's law. The resulting
    token counts only approximate those from the actual BPE merges.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        index
        for index in range(model.vocab_size())
        if not any(check(index) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == np.rint(scores)).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist(), strict=True))


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pre_tokens``, plus the ``n_tokens`` and ``log_probability`` of each text's most likely segmentation.

    As in SentencePiece, a pre-token begins at the start of the text and at every space, and is prefixed with
    the whitespace marker. The distinct pre-tokens in each slice of texts share a trie whose terminal nodes
    hold their token counts, which are summed per text. Tokens are never materialised, and there is no shuffle.

    Texts are not truncated, and null or empty text has zero counts. Ties between segmentations go to the
    one with the longest final piece. Duplicate rows are preserved, and empty input yields empty output.
    Existing columns with the same names are overwritten.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        words = Words.from_lists(pc.split_pattern(texts, " "))
        n_tokens, scores = segment(
            [SPACE_MARK + word for word in words.distinct()], model
        )
        is_non_empty = pc.binary_length(texts).to_numpy() > 0
        return as_struct(
            n_pre_tokens=np.diff(words.bounds) * is_non_empty,
            n_tokens=words.totals(n_tokens) * is_non_empty,
            log_probability=np.where(is_non_empty, words.totals(scores), 0.0),
        )

    token_stats = apply_text_udf(
        count_batch, "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    )
    return docs.withColumns(
        {
            name: token_stats[name]
            for name in ("n_pre_tokens", "n_tokens", "log_probability")
        }
    )


def segment(
    pre_tokens: list[str], model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each pre-token's most likely segmentation."""
    code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    lengths = np.fromiter(map(len, pre_tokens), np.int64)
    starts = sizes_to_offsets(lengths)[:-1]
    too_long = lengths > TRIE_DEPTH
    counts = np.zeros(len(lengths), np.int64)
    scores = np.zeros(len(lengths))
    counts[~too_long], scores[~too_long] = _viterbi_batch(
        code_points, starts[~too_long], (starts + lengths)[~too_long], model
    )
    for index in np.flatnonzero(too_long):
        counts[index], scores[index] = _viterbi_single(pre_tokens[index], model)
    return counts, scores


def _viterbi_single(pre_token: str, model: UnigramModel) -> tuple[int, float]:
    """Apply the :func:`_viterbi_batch` recurrence to one string of any length, storing only its active matches."""
    transitions = model.moves
    matches = []
    best_score = 0.0
    best_count = 0
    neg_inf = -np.inf
    no_transition = NO_MATCH, neg_inf
    for character in pre_token:
        code_point = ord(character)
        candidates = [*matches, (START, best_score, best_count)]
        matches, best_score = [], neg_inf
        for state, base_score, base_count in candidates:
            target, score = transitions.get(
                state << CODE_POINT_BITS | code_point, no_transition
            )
            n_tokens = 1
            if target != NO_MATCH:
                matches.append((target, base_score, base_count))
            if state == START and score == neg_inf:
                score = model.unknown_score
                n_tokens = len(character.encode())
            if base_score + score > best_score:
                best_score = base_score + score
                best_count = base_count + n_tokens
    return best_count, best_score


def _viterbi_batch(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of the input strings level by level, evaluating the Viterbi recurrence once per node.

    Each node stores the best score and token count for its prefix. Its active matches are pieces that
    started at an ancestor and may still be extended, each with the score and count at its start.
    """
    terminal_counts = np.zeros(len(starts), np.int64)
    terminal_scores = np.zeros(len(starts))
    string_ids = np.flatnonzero(ends > starts)
    node = np.zeros(len(string_ids), np.int64)
    best_score = np.zeros(1)
    best_count = np.zeros(1, np.int64)
    state = np.empty(0, np.int64)
    base_score = np.empty(0)
    base_count = np.empty(0, np.int64)
    match_offsets = np.zeros(2, int)
    for depth in range((ends - starts).max(initial=0)):
        keys, node = np.unique(
            node << CODE_POINT_BITS | code_points[starts[string_ids] + depth],
            return_inverse=True,
        )
        parent, code_point = np.divmod(keys, 1 << CODE_POINT_BITS)

        # Each node inherits its parent's active matches, followed by a new match starting at the parent.
        n_matches = np.diff(match_offsets)[parent] + 1
        inherited = expand_ranges(match_offsets[parent] + parent, n_matches)
        candidate_offsets = sizes_to_offsets(n_matches)
        state = model.step(
            np.insert(state, match_offsets[1:], START)[inherited],
            np.repeat(code_point, n_matches),
        )
        base_score = np.insert(base_score, match_offsets[1:], best_score)[inherited]
        base_count = np.insert(base_count, match_offsets[1:], best_count)[inherited]

        score = base_score + model.scores[state]
        count = base_count + 1
        is_unknown = np.isinf(score[candidate_offsets[1:] - 1])
        fallback_indices = candidate_offsets[1:][is_unknown] - 1
        score[fallback_indices] = base_score[fallback_indices] + model.unknown_score
        count[fallback_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_point[is_unknown], "right"
        )
        best_score = np.maximum.reduceat(score, candidate_offsets[:-1])
        best_indices = np.flatnonzero(score == np.repeat(best_score, n_matches))
        best_count = count[
            best_indices[np.searchsorted(best_indices, candidate_offsets[:-1])]
        ]

        is_active = state != NO_MATCH
        state = state[is_active]
        base_score = base_score[is_active]
        base_count = base_count[is_active]
        match_offsets = sizes_to_offsets(is_active)[candidate_offsets]
        is_terminal = starts[string_ids] + depth + 1 == ends[string_ids]
        terminal_counts[string_ids[is_terminal]] = best_count[node[is_terminal]]
        terminal_scores[string_ids[is_terminal]] = best_score[node[is_terminal]]
        string_ids = string_ids[~is_terminal]
        node = node[~is_terminal]
    return terminal_counts, terminal_scores
