"""Classify URLs by host and path rules, falling back to weighted keyword matching."""

import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.terms import TermMatcher
from reelrank.llm.words import as_struct, apply_text_udf

ALLOW, BLOCK = "allow", "block"

# Terms that are sufficient on their own to flag adult, gambling, drug-selling, piracy or fraud sites.
STRICT_TERMS = """
    *porn* xxx hentai* camgirl* sexcam* milf milfs gangbang* blowjob*
    casino casinos onlinecasino* sportsbook*
    viagra cialis levitra
    warez keygen* carding
""".split()

# Terms for the same categories, plus link and ad farms, that also appear on legitimate sites.
SOFT_TERMS = """
    adult sex sexy nude nudes naked erotic escort escorts fetish webcam hookup dating
    bet bets betting gambling poker roulette blackjack slots jackpot lottery odds
    pills pharmacy meds steroids prescription
    torrent crack cracked serials replica
    free cheap discount bonus win prize payday loans
    spam farm backlinks ads track tracker popunder clickbait
""".split()

# A URL is blocked when the total weight of its distinct terms reaches this threshold: one strict or two soft terms.
BLOCKING_WEIGHT = 1.0
VOCABULARY = dict.fromkeys(SOFT_TERMS, 0.5) | dict.fromkeys(
    STRICT_TERMS, BLOCKING_WEIGHT
)

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
HITS_SCHEMA = "terms array<string>, n_strict int, n_soft int, weight double"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Mapping[str, float] = VOCABULARY,
) -> DataFrame:
    """Add ``host, path, rule, verdict`` and the match columns ``terms, n_strict, n_soft, weight`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, the verdict
    comes from searching the percent-decoded URL for vocabulary terms with :class:`TermMatcher`. Terms with
    a weight of at least 1 are strict, the rest are soft, and each distinct term counts once per URL.

    Rows are classified independently, without a shuffle, so duplicates are preserved and empty input yields
    empty output. A URL that is null or lacks ``://`` has an empty host and path; null URLs get the ``allow``
    verdict. URLs are never truncated. Existing columns with the same names are overwritten.
    """
    terms = list(vocabulary)
    weights = list(vocabulary.values())
    matcher = TermMatcher(terms)

    def match_terms(urls: pa.Array) -> pa.Array:
        matches = [sorted(set(matcher.find(unquote(url)))) for url in urls.to_pylist()]
        strict_counts = [
            sum(weights[index] >= BLOCKING_WEIGHT for index in indices)
            for indices in matches
        ]
        return as_struct(
            terms=pa.array(
                [[terms[index] for index in indices] for indices in matches],
                pa.list_(pa.string()),
            ),
            n_strict=pa.array(strict_counts, pa.int32()),
            n_soft=pa.array(
                [
                    len(indices) - n_strict
                    for indices, n_strict in zip(matches, strict_counts, strict=True)
                ],
                pa.int32(),
            ),
            weight=pa.array(
                [
                    round(sum(weights[index] for index in indices), 9)
                    for indices in matches
                ],
                pa.float64(),
            ),
        )

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    with_url_parts = pages.withColumns({"host": host, "path": path})
    matches = apply_text_udf(match_terms, HITS_SCHEMA, "url")
    rule = _match_longest_rule(rules)
    verdict = F.coalesce(
        rule["verdict"],
        F.when(matches["weight"] >= BLOCKING_WEIGHT, BLOCK).otherwise(ALLOW),
    )
    match_cols = {
        name: matches[name] for name in ("terms", "n_strict", "n_soft", "weight")
    }
    return with_url_parts.withColumns(
        {"rule": rule["name"], "verdict": verdict, **match_cols}
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {verdict!r}."
            )
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name string, verdict string>")
    )
