"""Line-level features for the quality model: character composition, structure and repetition.

Features are derived from the text alone and use no vocabulary, so they transfer across languages.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np

from tallymark.llm.batches import lengths_to_offsets

CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "stop", "outcry", "symbol")
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _OUTCRY, _SYMBOL = range(len(CHARACTER_CLASSES))
# Ordinary prose punctuation, and the exclamation and question marks that are overused in spam.
_STOPS = ".,;:'\"()-’“”«»。，、"
_OUTCRIES = "!?¡¿！？"

FEATURE_NAMES = (
    *(f"share_{char_class}" for char_class in CHARACTER_CLASSES),
    *(f"root_share_{char_class}" for char_class in CHARACTER_CLASSES),
    "starts_upper",
    "ends_with_stop",
    "log_characters",
    "log_words",
    "log_uses_per_word",
    "share_repeated_words",
    "squared_share_repeated_words",
    "share_doubled_words",
    "repeats_earlier_line",
)


class LineFeatureExtractor:
    """Extracts line features, caching each character's class on first use."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, -1, np.int8)

    def describe(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts on newlines and return line features, line lengths and lines per text."""
        lines_by_text = [text.split("\n") for text in texts]
        line_stats = [
            row for lines in lines_by_text for row in _compute_line_stats(lines)
        ]
        lengths, n_words, n_distinct, n_adjacent_repeats, is_duplicate = np.array(
            line_stats, np.int64
        ).T

        char_classes = self._classify("\n".join(texts) + "\n")
        starts = lengths_to_offsets(lengths + 1)[:-1]
        bin_indices = (
            np.repeat(np.arange(len(lengths)) * len(CHARACTER_CLASSES), lengths + 1)
            + char_classes
        )
        counts = np.bincount(
            bin_indices, minlength=len(lengths) * len(CHARACTER_CLASSES)
        )
        counts = counts.reshape(len(lengths), -1)
        counts[:, _SPACE] -= 1

        class_ratios = counts / np.maximum(lengths, 1)[:, None]
        repeated_word_ratio = (n_words - n_distinct) / np.maximum(n_words, 1)
        columns = [
            class_ratios,
            np.sqrt(class_ratios),
            char_classes[starts] == _UPPER,
            char_classes[starts + np.maximum(lengths - 1, 0)] == _STOP,
            np.log1p(lengths) / 5,
            np.log1p(n_words) / 5,
            np.log1p(n_words) - np.log1p(n_distinct),
            repeated_word_ratio,
            repeated_word_ratio**2,
            n_adjacent_repeats / np.maximum(n_words, 1),
            is_duplicate,
        ]
        n_lines = np.array([len(lines) for lines in lines_by_text])
        return np.column_stack(columns).astype(np.float32), lengths, n_lines

    def _classify(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points)
        uncached = np.unique(code_points[char_classes < 0])
        if not len(uncached):
            return char_classes
        self._kinds[uncached] = [
            _classify_character(chr(code_point)) for code_point in uncached
        ]
        return self._kinds.take(code_points)


def _compute_line_stats(lines: list[str]) -> Iterator[tuple[int, ...]]:
    seen = set()
    for line in lines:
        words = line.split()
        n_adjacent_repeats = sum(map(eq, words, words[1:]))
        yield len(line), len(words), len(set(words)), n_adjacent_repeats, bool(
            words
        ) and line in seen
        seen.add(line)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return (
        _STOP if character in _STOPS else _OUTCRY if character in _OUTCRIES else _SYMBOL
    )
