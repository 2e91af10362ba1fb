"""Statistical tests of whether a token's symbols are i.i.d. uniform over the alphabet of its encoding."""

import re
from collections import Counter
from itertools import pairwise
from math import erfc, exp, factorial, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common encodings, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
WORDS_OR_NUMBER_PATTERN = re.compile(r"[A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+")


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None for plain words and numbers."""
    if WORDS_OR_NUMBER_PATTERN.fullmatch(token):
        return None
    return next(
        (
            name
            for name, char_classes in ENCODINGS.items()
            if not token.strip("".join(char_classes))
        ),
        None,
    )


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value. A random token fails a test at significance level `p` with probability about `p`."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    class_probs = [len(symbols) / len(alphabet) for symbols in char_classes]
    symbol_to_class = [
        class_id for class_id, symbols in enumerate(char_classes) for _ in symbols
    ]
    symbol_ids = [alphabet.index(symbol) for symbol in token]
    class_ids = [symbol_to_class[symbol_id] for symbol_id in symbol_ids]
    return {
        "symbols": _chi_squared_test(symbol_ids, [1 / len(alphabet)] * len(alphabet)),
        "classes": _chi_squared_test(class_ids, class_probs),
        "runs": _runs_test(class_ids, class_probs),
        "serial": _serial_correlation_test(symbol_ids, len(alphabet)),
    }


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value (Fisher's method), which is roughly uniform for random tokens and near 0 otherwise."""
    p_values = run_randomness_tests(token, encoding).values()
    half_statistic = -sum(log(max(p, 1e-300)) for p in p_values)
    return exp(-half_statistic) * sum(
        half_statistic**power / factorial(power) for power in range(len(p_values))
    )


def _chi_squared_test(values: list[int], probs: list[float]) -> float:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    n, dof = len(values), len(probs) - 1
    statistic = max(
        sum(count**2 / (n * probs[value]) for value, count in Counter(values).items())
        - n,
        0,
    )
    variance = 2 / (9 * dof)
    return erfc(((statistic / dof) ** (1 / 3) - 1 + variance) / sqrt(2 * variance)) / 2


def _runs_test(class_ids: list[int], class_probs: list[float]) -> float:
    """Return the two-sided p-value for the number of transitions between character classes."""
    n_pairs = len(class_ids) - 1
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    n_transitions = sum(first != second for first, second in pairwise(class_ids))
    return erfc(abs(n_transitions - n_pairs * (1 - p_same_pair)) / sqrt(2 * variance))


def _serial_correlation_test(symbol_ids: list[int], n_symbols: int) -> float:
    """Return the two-sided p-value for the lag-1 autocorrelation of the symbols' alphabet indices."""
    mean = (n_symbols - 1) / 2
    variance = (n_symbols**2 - 1) / 12
    product_sum = sum(
        (first - mean) * (second - mean) for first, second in pairwise(symbol_ids)
    )
    return erfc(abs(product_sum) / (variance * sqrt(2 * (len(symbol_ids) - 1))))
