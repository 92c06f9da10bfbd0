"""The batch search finds the same terms as a test of each text for each term."""

import random

import pytest

from postpulse.functions import term_finder
from postpulse.functions.term_finder import TermFinder


@pytest.mark.parametrize("places", [3, term_finder.PLACES])
@pytest.mark.parametrize("letters", ["ab", "abc\u00e9 ", "a\0"])
def test_finds_what_a_plain_test_finds(monkeypatch, places, letters):
    monkeypatch.setattr(term_finder, "PLACES", places)
    rng = random.Random(5)

    def word(most):
        return "".join(rng.choice(letters) for _ in range(rng.randint(0, most))).encode()

    for _ in range(200):
        terms = {word(rng.choice([4, 14, 60])) for _ in range(rng.randint(0, 30))}
        texts = [rng.choice([None, word(5), word(40), word(200)]) for _ in range(rng.randint(1, 8))]
        # A text may hold a whole long term, alone or at its end.
        texts += [word(3) + term for term in terms]
        found = [set() for _ in texts]
        TermFinder((term, b"=" + term) for term in terms).add_labels(texts, found)
        assert found == [{b"=" + t for t in terms if text is not None and t in text} for text in texts]
