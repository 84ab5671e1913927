"""Small made-up documents for the tests, odd rows included."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, target string, epochs int, row string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """Random documents of some sources, with null, empty, blank, long and repeated ones, and columns that clash."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(1, 300)) for _ in range(n)]
    texts += [None, "", " \t\n", sentence(rng, 9000), "é ß 漢字   x\u001cy", texts[0], texts[0]]
    rows = [(i, t, "en", rng.choice(["a", "b", "c", "é", None]), len(t or ""), "t", 9, "r") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[4], None, None, None, None, None, None)]
