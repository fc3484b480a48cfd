"""Small made-up texts that the operators are tried on."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, spans string, anchor long"


def sentence(seed: int, n: int) -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 6))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, empty and null texts, a very long word and a very long text."""
    shared, long = sentence(1, 40), sentence(2, 120)
    near = long.split()
    near[60] = "changed"
    texts = [
        long, long, " ".join(near), long.upper(), f"{sentence(3, 30)}\n{shared} {sentence(4, 9)}", f"{shared}\t{sentence(5, 50)}", shared, None, "", " \n ",
        "one", "one two", "One  two", "x" * 5000, sentence(6, 13), sentence(6, 13), sentence(6, 12), " ".join(["the"] * 90), sentence(7, 30_000), f"{sentence(8, 20)} {sentence(8, 20)}",
    ]
    return [(i * 7, t, None if i % 5 == 0 else "en", "s", "clash", i) for i, t in enumerate(texts)]
