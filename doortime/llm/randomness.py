"""Statistical tests of whether a string could be uniformly random in its encoding.

The tests are Knuth's (The Art of Computer Programming, vol. 2, 3.3): chi-squared uniformity, runs
and serial correlation. Fisher's method combines them into one p-value. Keys and tokens typically
get non-significant p-values; words, paths and identifiers get very small ones.
"""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits


class Encoding:
    """An alphabet and its expected statistics under uniform sampling."""

    def __init__(self, name: str, alphabet: str):
        self.name = name
        self.symbols = frozenset(alphabet)
        size = len(alphabet)
        stddev = math.sqrt((size**2 - 1) / 12)
        self._value = {c: (i - (size - 1) / 2) / stddev for i, c in enumerate(alphabet)}
        self._case = {c: (c.isdigit(), c.islower(), c.isupper()) for c in alphabet}
        self._cell = {c: (*self._case[c], c in "aeiouAEIOU") for c in alphabet}
        self._case_shares = [n / size for n in Counter(self._case.values()).values()]
        self._cell_shares = {
            cell: n / size for cell, n in Counter(self._cell.values()).items()
        }

    def p_value(self, string: str) -> float:
        """Return the combined p-value under the null hypothesis that ``string`` is random."""
        tests = self.symbol_test, self.class_test, self.runs_test, self.serial_test
        fisher_statistic = -2 * sum(
            math.log(max(test(string), 1e-300)) for test in tests
        )
        return chi_squared_tail(fisher_statistic, 2 * len(tests))

    def symbol_test(self, string: str) -> float:
        """Run a chi-squared test on symbol frequencies to detect repetition."""
        expected = len(string) / len(self.symbols)
        statistic = sum(n * n for n in Counter(string).values()) / expected - len(
            string
        )
        return chi_squared_tail(statistic, len(self.symbols) - 1)

    def class_test(self, string: str) -> float:
        """Run a chi-squared test on character classes, which suits short strings.

        The classes are digits, punctuation, and the vowels and consonants of each case.
        """
        observed = Counter(map(self._cell.get, string))
        scaled = sum(n * n / self._cell_shares[cell] for cell, n in observed.items())
        return chi_squared_tail(
            scaled / len(string) - len(string), len(self._cell_shares) - 1
        )

    def runs_test(self, string: str) -> float:
        """Test for too few or too many runs of digits, lowercase and uppercase letters."""
        n_pairs = len(string) - 1
        transitions = sum(a != b for a, b in pairwise(map(self._case.get, string)))
        sum_p2, sum_p3 = (sum(p**k for p in self._case_shares) for k in (2, 3))
        variance = n_pairs * sum_p2 * (1 - sum_p2) + 2 * (n_pairs - 1) * (
            sum_p3 - sum_p2**2
        )
        return chi_squared_tail(
            (transitions - n_pairs * (1 - sum_p2)) ** 2 / variance, 1
        )

    def serial_test(self, string: str) -> float:
        """Test for serial correlation between the alphabet indices of adjacent symbols."""
        product_sum = sum(a * b for a, b in pairwise(map(self._value.get, string)))
        return chi_squared_tail(product_sum**2 / (len(string) - 1), 1)


# Ordered by ascending alphabet size.
ENCODINGS = (
    Encoding("hex", digits + "abcdef"),
    Encoding("upper hex", digits + "ABCDEF"),
    Encoding("base32", ascii_uppercase + "234567"),
    Encoding("base36", digits + ascii_lowercase),
    Encoding("upper base36", digits + ascii_uppercase),
    Encoding("base62", digits + ascii_letters),
    Encoding("base64", digits + ascii_letters + "+/"),
    Encoding("base64url", digits + ascii_letters + "-_"),
    Encoding("mixed base64", digits + ascii_letters + "+/-_"),
)


def infer_encoding(string: str) -> Encoding:
    """Return the smallest encoding that covers a string of letters, digits and ``+/-_``."""
    symbols = set(string)
    return next(encoding for encoding in ENCODINGS if symbols <= encoding.symbols)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Evaluate the chi-squared survival function at ``statistic`` using its finite series."""
    half = max(statistic, 0) / 2
    if dof % 2:
        tail = math.erfc(math.sqrt(half))
        term = 2 * math.sqrt(half / math.pi) * math.exp(-half)
    else:
        tail, term = 0.0, math.exp(-half)
    for k in range(2 + dof % 2, dof + 1, 2):
        tail += term
        term *= 2 * half / k
    return min(tail, 1.0)
