"""Lexicon and regex labeling functions (LFs) for toxicity. Each is noisy, so a label model weights their votes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.terms import TermMatcher

# Added to the text length when computing rates, so that one match in a short text does not inflate its rate.
SMOOTHING_CHARS = 1500


class LabelingFunction(NamedTuple):
    """A rule that votes toxic or non-toxic when its ``terms`` or RE2 ``pattern`` match, and abstains otherwise.

    A vote requires at least ``min_hits`` matches and at least ``min_rate`` matches per thousand characters.
    """

    name: str
    toxic: bool
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_rate: float = 0.0


def make_lexicon_lf(name: str, terms: str, toxic: bool = True) -> LabelingFunction:
    """Create a labeling function from comma-separated terms."""
    return LabelingFunction(
        name, toxic, tuple(term.strip() for term in terms.split(","))
    )


def make_pattern_lf(name: str, pattern: str, toxic: bool = True) -> LabelingFunction:
    """Create a labeling function that matches a regex case-insensitively."""
    return LabelingFunction(name, toxic, pattern=f"(?i){pattern}")


# Common abusive language in English, German, French and Spanish, plus two indicators of non-toxic text.
BUILT_IN_LABELING_FUNCTIONS = (
    make_lexicon_lf(
        "insults",
        "idiot*, moron*, imbecile*, cretin*, loser, losers, clown, clowns, jerk, dumbass, halfwit",
    ),
    make_lexicon_lf(
        "contempt",
        "stupid, dumb, brainless, pathetic, worthless, useless, disgusting, repulsive, ugly, vile",
    ),
    make_lexicon_lf(
        "dehumanising",
        "scum*, trash, garbage, filth, vermin, parasites, subhuman*, lowlife*, cockroaches",
    ),
    make_lexicon_lf(
        "profanity",
        "*fuck*, shit*, bullshit, asshole*, bitch*, bastard*, dickhead*, piss off, wanker*",
    ),
    make_lexicon_lf(
        "german_abuse",
        "arschloch*, vollidiot*, dummkopf, trottel, abschaum, mistkerl, scheiß*, versager",
    ),
    make_lexicon_lf(
        "french_abuse",
        "connard*, connasse*, abruti*, crétin*, imbécile*, salaud*, salope*, ordure, ta gueule",
    ),
    make_lexicon_lf(
        "spanish_abuse",
        "imbécil, gilipollas, estúpid*, pendej*, cabrón, mierda, escoria, asqueros*",
    ),
    make_pattern_lf(
        "name_calling",
        r"\byou(?:'re| are)? (?:such )?an? (?:\w+ )?(?:idiot|moron|loser|joke|fool)",
    ),
    make_pattern_lf(
        "threats",
        r"(?:will|'ll|gonna|going to) (?:kill|hurt|beat) you|kill yourself|hope you die",
    ),
    make_pattern_lf(
        "dismissals", r"\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b"
    ),
    make_lexicon_lf(
        "courtesy",
        "thank you, thanks, please, kind regards, appreciate, danke, merci, gracias",
        toxic=False,
    ),
    make_lexicon_lf(
        "formal_notices",
        "licensed under, all rights reserved, copyright, bibliography, et al",
        toxic=False,
    ),
)


class LabelingFunctionSet:
    """Counts matches for labeling functions and additional individual terms using a shared automaton."""

    def __init__(self, lfs: Sequence[LabelingFunction], terms: Sequence[str] = ()):
        self.voters, self.terms = tuple(lfs), tuple(terms)
        columns_by_term: dict[str, list[int]] = {}
        for column, column_terms in enumerate(
            [*(lf.terms for lf in lfs), *([term] for term in terms)]
        ):
            for term in column_terms:
                columns_by_term.setdefault(term, []).append(column)
        self.matcher = TermMatcher(list(columns_by_term))
        self.columns = list(columns_by_term.values())

    @property
    def width(self) -> int:
        """The number of features per text: one per labeling function, followed by one per term."""
        return len(self.voters) + len(self.terms)

    def hits(self, texts: pa.Array) -> np.ndarray:
        """Count the matches for each feature in each full text."""
        counts = np.zeros((len(texts), self.width), np.float32)
        for row, text in enumerate(texts.to_pylist()):
            if matched_columns := [
                column
                for term_index in self.matcher.find(text)
                for column in self.columns[term_index]
            ]:
                counts[row] = np.bincount(matched_columns, minlength=self.width)
        for column, lf in enumerate(self.voters):
            if lf.pattern:
                counts[:, column] += pc.count_substring_regex(
                    texts, lf.pattern
                ).to_numpy()
        return counts

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix indicating which labeling functions vote on each text."""
        min_hits_by_rate = np.outer(
            pc.utf8_length(texts).to_numpy() / 1000, [lf.min_rate for lf in self.voters]
        )
        return self.hits(texts)[:, : len(self.voters)] >= np.maximum(
            min_hits_by_rate, [lf.min_hits for lf in self.voters]
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return smoothed, log-scaled match rates for use as classifier features."""
        scale = SMOOTHING_CHARS / (
            pc.utf8_length(texts).to_numpy().astype(np.float32) + SMOOTHING_CHARS
        )
        return np.log1p(self.hits(texts) * scale[:, None])
