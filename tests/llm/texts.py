"""Texts that the tests make up from invented words."""

import functools
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@functools.lru_cache
def vocabulary(letters: str, size: int) -> list[str]:
    draw = random.Random(letters)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(size)]


def words(seed: int, n: int, letters: str = "abcdefghij", size: int = 5000) -> list[str]:
    """n words drawn from a vocabulary that the letters decide."""
    return random.Random(seed).choices(vocabulary(letters, size), k=n)


def documents(spark, rows):
    """``rows`` of (id, text) with optional language and source."""
    full = [(i, text, *rest, *[None] * (2 - len(rest)), None if text is None else len(text)) for i, text, *rest in rows]
    return spark.createDataFrame(full, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "two words"), (5, "long " * 200_000), (6, "ñandú 😀   end")]
