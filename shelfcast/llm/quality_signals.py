"""Language-independent text quality signals, each quantised to an integer below ``LEVELS``."""

import math
import unicodedata
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa

from shelfcast.llm.texts import map_characters

SIGNALS = (
    "length",
    "capitals",
    "digits",
    "symbols",
    "short_words",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
    "worst_noise",
)
LEVELS = 256

PLAIN, CAPITAL, DIGIT, SYMBOL = range(4)
# Punctuation used in ordinary prose, and the subset that can end a paragraph.
PROSE_PUNCTUATION = ".,;:!?¡¿'\"()-–—…‘’“”„«»、。，！？"
TERMINAL_PUNCTUATION = tuple(".!?\"'…’”»)。！？")
MAX_SHORT_WORD_LENGTH = 3
# Smoothing terms added to the denominators, so that very short texts do not produce extreme ratios.
SPARE_CHARACTERS = 20
SPARE_WORDS = 3
SPARE_LINES = 1


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM" or character.isspace() or character in PROSE_PUNCTUATION:
        return CAPITAL if category == "Lu" else PLAIN
    return DIGIT if category[0] == "N" else SYMBOL


def _compute_signal_ratios(text: str, char_classes: np.ndarray) -> list[float]:
    words = text.split()
    lines = list(filter(None, map(str.strip, text.splitlines())))
    n_words = len(words) + SPARE_WORDS
    n_lines = len(lines) + SPARE_LINES
    _, capital_ratio, digit_ratio, symbol_ratio = np.bincount(
        char_classes, minlength=4
    ) / (len(text) + SPARE_CHARACTERS)
    adjacent_repeat_ratio = sum(map(eq, words, words[1:])) / n_words
    return [
        min(1.0, math.log2(1 + len(text)) / 24),
        capital_ratio,
        digit_ratio,
        symbol_ratio,
        np.count_nonzero(
            np.fromiter(map(len, words), np.int32, len(words)) <= MAX_SHORT_WORD_LENGTH
        )
        / n_words,
        (max(len(words) - 1, 0) - len(set(pairwise(words)))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith(TERMINAL_PUNCTUATION) for line in lines) / n_lines,
        max(capital_ratio, symbol_ratio, adjacent_repeat_ratio),
    ]


def compute_signals(batch: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per full text, quantised on a square-root scale for finer resolution near zero."""
    texts = batch.to_pylist()
    char_classes = map_characters("".join(texts), _character_class, np.intp)
    classes_per_text = np.split(
        char_classes, np.cumsum([len(text) for text in texts[:-1]], dtype=int)
    )
    ratios = [
        _compute_signal_ratios(text, classes)
        for text, classes in zip(texts, classes_per_text, strict=True)
    ]
    return (np.sqrt(ratios) * (LEVELS - 1)).astype(np.int32)
