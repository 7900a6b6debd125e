"""Long words, long runs of white space and pairs at the threshold: nothing is cut off or lost."""

from __future__ import annotations

import numpy as np

from kestrel.llm.dedup import SAMPLES, SKETCH_WORDS, most_differing_bits
from kestrel.llm.personal_data import find_spans, tagger
from kestrel.llm.tokens import encoder, plain_encoder


def test_contacts_deep_inside_long_words():
    # made-up address behind the letters of a link
    for letters in (0, 60, 90, 150, 1000):
        text = "see " + "x" * letters + "/jo[at]host.org today"
        spans = find_spans([text], tagger())[0]
        at = text.index("[at]")
        assert any(kind == "likely_email" and start < at < end for kind, start, end in spans), letters


def test_long_runs_of_white_space(tokenizer):
    text = "a" + " " * 1_200_000 + "b"
    assert np.array_equal(encoder(tokenizer)(text), plain_encoder(tokenizer)(text))


def test_sketch_bound_misses_few_pairs():
    draw = np.random.default_rng(1)
    bits = []
    for differing in draw.binomial(SAMPLES, 0.2, 20_000):
        flips = np.bincount(draw.integers(0, SKETCH_WORDS * 64, 2 * differing), minlength=SKETCH_WORDS * 64)
        bits.append((flips % 2).sum())
    bits = np.array(bits)  # always even, as every sample flips two
    for missed in (0.5, 0.05, 0.005):
        bound, noise = most_differing_bits(0.8, missed), 4 * np.sqrt(missed / len(bits))
        assert (bits > bound).mean() <= missed + noise
        assert (bits > bound - 2).mean() >= missed - noise
