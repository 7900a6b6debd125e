"""A small table of labelled sentences for training the personal-data tagger.

All names, addresses and numbers are made up here from a fixed seed; they only
show the tagger how such data is written, and what merely looks like it.
"""

from __future__ import annotations

import random

KINDS = ("email", "ip", "card", "phone")


def _word(draw: random.Random) -> str:
    word = "".join(draw.choice(["an", "el", "ro", "ti", "mus", "ka", "den", "o"]) for _ in range(draw.randint(1, 3)))
    return draw.choice([word, word, word.capitalize()])


def _digits(draw: random.Random, n: int) -> str:
    return "".join(draw.choice("0123456789") for _ in range(n))


def _value(draw: random.Random, kind: str) -> str:
    def d(n: int) -> str:
        return _digits(draw, n)

    if kind == "email":
        name, host = f"{_word(draw)}{draw.choice(['', '.', '_'])}{d(draw.randint(0, 2))}", f"{_word(draw)}{draw.choice(['', d(1)])}"
        at, dot = draw.choice([("@", "."), ("@", "."), ("[at]", "."), ("(at)", "."), ("[at]", "[dot]"), (" [at] ", "."), (" (at) ", ".")])
        return f"{name}{at}{host}{dot}{draw.choice(['com', 'org', 'example.net'])}"
    if kind == "ip":
        return ".".join(str(draw.randint(1, 255)) for _ in range(4))
    if kind == "card":
        return draw.choice(["", " ", "-"]).join(d(4) for _ in range(4))
    return draw.choice([f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"+{d(2)} {d(3)} {d(7)}"])


def _other(draw: random.Random) -> str:
    def d(n: int) -> str:
        return _digits(draw, n)

    return draw.choice([d(draw.randint(1, 6)), f"{d(1)}.{d(1)}.", f"{d(1)}.{d(2)}.{d(1)}", f"{d(4)}-{d(2)}-{d(2)}", f"{d(2)}:{d(2)}",
                        f"{d(2)}%", f"[{d(1)}]", f"({d(4)})", f"{d(3)},{d(3)}", f"key={d(3)}ab{d(4)}cf{d(5)}", f"AX{d(3)}LM{d(2)}QP{d(3)}",
                        f'"{d(8)}e{d(3)}b{d(9)}"', f"@{_word(draw)}", f"({_word(draw)})", f"[{_word(draw)}]", f"{_word(draw)}{d(2)}", f"{d(2)}-{d(2)}"])


def labelled_sentences(count: int = 600) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Sentences with the kind, start and end of the personal data in them."""
    draw, table = random.Random(11), []
    for _ in range(count):
        text, spans = "", []
        for _ in range(draw.randint(1, 3)):
            text += " ".join(_word(draw) for _ in range(draw.randint(1, 4))) + " "
            if draw.random() < 0.5:
                kind = draw.choice(KINDS)
                value = _value(draw, kind)
                spans.append((kind, len(text), len(text) + len(value)))
                text += value
            else:
                text += _other(draw)
            text += draw.choice([" ", " ", ", ", ". "])
        table.append((text + _word(draw), spans))
    return table
