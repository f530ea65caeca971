"""License detection using the Dice coefficient over word bigrams.

A span of a bigrams that shares s with a template of b bigrams has Dice 2s / (a + b). Since
s <= min(a, b), reaching threshold t requires b*t/(2-t) <= a <= b*(2-t)/t and s >= b*t/(2-t).
These size bounds prune all templates for most documents and leave few start positions to check
for each remaining candidate.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    col,
    get,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymark.llm.license_templates import LicenseTemplate, build_standard_templates
from tallymark.llm.tables import identified_texts

MAX_TEMPLATE_CHARACTERS = 2**24
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, start: long, end: long>>"
_ROUNDING_MARGIN = 1e-9

# A clause ends at a line break or at terminal punctuation.
_CLAUSE = re.compile(r"\S.*?(?:[.!?;:|](?=\s)|$)", re.MULTILINE)
_WORD = re.compile(r"[^ ]+")
_TYPOGRAPHY = re.compile(r"[©«®·»\u2010-\u2027\ufeff]")
_PUNCTUATION = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# Canonical forms of synonyms in license notices. Stop words map to empty bytes and are dropped.
_EQUIVALENT_WORDS = {
    **dict.fromkeys([b"the", b"a", b"an", b"version", b"v", b"international"], b""),
    **dict.fromkeys(
        [b"licenced", b"released", b"distributed", b"available"], b"licensed"
    ),
    **dict.fromkeys([b"project", b"file", b"library", b"program", b"content"], b"work"),
    b"licence": b"license",
    b"v2": b"2",
    b"v3": b"3",
}


class LicenseMatch(NamedTuple):
    license: str
    dice: float
    start: int
    end: int


class _CandidateMatch(NamedTuple):
    """A template match from word index `first` to `last`, inclusive. Better matches sort first."""

    minus_evidence: float
    first: int
    license: str
    dice: float
    last: int
    template: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best `license` and `dice`, distinct `licenses`, and `matches`.

    Any span of words can match, even mid-sentence, in text of any length. `matches` lists the spans
    that reach the threshold in document order, with half-open character offsets. Where spans
    overlap, the one with the highest evidence score is kept. Ties are broken by earliest position,
    then lowest license id. Rows without a match, including null or empty text, get a null
    `license`, a `dice` of 0 and empty arrays. Each input row produces one output row, and other
    columns are ignored. No shuffle is required.
    """
    matcher = LicenseMatcher(
        build_standard_templates() if templates is None else templates, threshold
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    @arrow_udf(_MATCHES_SCHEMA)
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array([matcher.find(text.as_py()) for text in texts], arrow_type)

    matches = col("matches")
    max_dice = array_max(matches["dice"])
    best_match = get(F.filter(matches, lambda match: match["dice"] == col("dice")), 0)
    return (
        identified_texts(documents)
        .select("doc_id", find_matches("text").alias("matches"))
        .withColumn("dice", zeroifnull(max_dice))
        .withColumn("licenses", array_sort(array_distinct(matches["license"])))
        .select(
            "doc_id",
            best_match["license"].alias("license"),
            "dice",
            "licenses",
            "matches",
        )
    )


def normalize_words(text: str) -> list[bytes]:
    """Tokenize, normalize case, Unicode forms and synonyms, and drop punctuation and stop words."""
    words = _split_casefolded_words(text)
    return list(filter(None, map(_EQUIVALENT_WORDS.get, words, words)))


def _split_casefolded_words(text: str) -> list[bytes]:
    normalized = _TYPOGRAPHY.sub(" ", unicodedata.normalize("NFKC", text).lower())
    return normalized.encode().translate(_PUNCTUATION).split()


def _tokenize_with_offsets(text: str) -> tuple[list[bytes], list[int], list[int]]:
    """Return normalized words with their start and end character offsets.

    The offsets of each clause's first and last words are extended to the clause boundaries.
    """
    cleaned_text = text.translate(
        {ord(c): " " for c in set(text) if not _split_casefolded_words(c)}
    )
    words_by_token = {
        token: normalize_words(token) for token in set(cleaned_text.split(" "))
    }
    words, starts, ends = [], [], []
    for token_match in _WORD.finditer(cleaned_text):
        for word in words_by_token[token_match.group()]:
            words.append(word)
            starts.append(token_match.start())
            ends.append(token_match.end())
    for clause in _CLAUSE.finditer(text):
        first = bisect_left(starts, clause.start())
        last = bisect_right(ends, clause.end()) - 1
        if first <= last:
            starts[first], ends[last] = clause.span()
    return words, starts, ends


class LicenseMatcher:
    """Matches text against size-sorted license templates using an inverted bigram index."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError("the templates are too large to be sent to every task")
        bigram_bags = [
            (Counter(pairwise(normalize_words(t.text))), t) for t in templates
        ]
        bigram_bags = sorted(
            (pair for pair in bigram_bags if pair[0]), key=lambda pair: pair[0].total()
        )
        self.threshold = threshold
        self.least_ratio = threshold / (2 - threshold) - _ROUNDING_MARGIN
        self.bags = [bag for bag, _ in bigram_bags]
        self.sizes = [bag.total() for bag, _ in bigram_bags]
        self.licenses = [template.license for _, template in bigram_bags]
        self.namings = [
            set(normalize_words(template.naming)) for _, template in bigram_bags
        ]
        self.index: dict[tuple[bytes, bytes], dict[int, int]] = defaultdict(dict)
        for template_id, (bag, _) in enumerate(bigram_bags):
            for bigram, count in bag.items():
                self.index[bigram][template_id] = count

    def find(self, text: str) -> list[LicenseMatch]:
        """Return the best non-overlapping matches in document order."""
        if not (candidates := self.candidates(normalize_words(text))):
            return []
        words, starts, ends = _tokenize_with_offsets(text)
        distinct_words = set(words)
        matched_mask = bytearray(len(words))
        matches = []
        heap = [
            candidate
            for template_id in candidates
            if self.namings[template_id] <= distinct_words
            for first in self._openings(template_id, words)
            if (
                candidate := self._best_passage(template_id, first, words, matched_mask)
            )
        ]
        heapify(heap)
        while heap:
            _, first, license_id, dice, last, template_id = heappop(heap)
            if not any(matched_mask[first : last + 1]):
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                matches.append(
                    LicenseMatch(license_id, dice, starts[first], ends[last])
                )
            elif shorter_match := self._best_passage(
                template_id, first, words, matched_mask
            ):
                heappush(heap, shorter_match)
        return sorted(matches, key=lambda match: match.start)

    def candidates(self, words: list[bytes]) -> list[int]:
        """Return the ids of templates with enough bigram overlap to match, smallest first."""
        overlap: Counter[int] = Counter()
        for bigram, n_in_text in Counter(
            filter(self.index.__contains__, pairwise(words))
        ).items():
            for template_id, n_in_template in self.index[bigram].items():
                overlap[template_id] += min(n_in_text, n_in_template)
        return sorted(
            i for i in overlap if overlap[i] >= self.least_ratio * self.sizes[i]
        )

    def _openings(self, template_id: int, words: list[bytes]) -> Iterator[int]:
        """Yield candidate start positions that are followed by enough template bigrams to match.

        Only the positions of template bigrams and required keywords are considered, since a span
        starting at any other word scores higher without that word.
        """
        bag = self.bags[template_id]
        keywords = self.namings[template_id]
        size = self.sizes[template_id]
        hits = [pos for pos, bigram in enumerate(pairwise(words)) if bigram in bag]
        for first in {
            *hits,
            *(pos for pos, word in enumerate(words) if word in keywords),
        }:
            hits_in_window = bisect_left(
                hits, first + size / self.least_ratio
            ) - bisect_left(hits, first)
            if hits_in_window >= size * self.least_ratio:
                yield first

    def _best_passage(
        self, template_id: int, first: int, words: list[bytes], matched_mask: bytearray
    ) -> _CandidateMatch | None:
        """Extend a span from `first` over unmatched words and return the best match, if any.

        Matches are ranked by evidence score (shared bigrams times Dice squared), so that one extra
        word that happens to fit a longer template does not outrank an exact match of a notice.
        """
        if matched_mask[first]:
            return None
        remaining_bigrams = dict(self.bags[template_id])
        missing_keywords = self.namings[template_id] - {words[first]}
        size = self.sizes[template_id]
        license_id = self.licenses[template_id]
        overlap = 0
        best_match = None
        max_mismatches = size / self.least_ratio - size
        for last in range(first + 1, len(words)):
            if remaining_bigrams.get(bigram := (words[last - 1], words[last])):
                remaining_bigrams[bigram] -= 1
                overlap += 1
            if matched_mask[last] or last - first - overlap > max_mismatches:
                break
            missing_keywords.discard(words[last])
            dice = 2 * overlap / (last - first + size)
            if dice >= self.threshold and not missing_keywords:
                candidate = _CandidateMatch(
                    -overlap * dice**2, first, license_id, dice, last, template_id
                )
                best_match = min(best_match or candidate, candidate)
        return best_match
