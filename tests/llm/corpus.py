"""Synthetic words and texts for the corpus tests."""

from __future__ import annotations

import random
import re

DOCUMENT = "doc_id bigint, text string"


def random_words(
    rng: random.Random,
    count: int,
    syllables=("ka", "lo", "mi", "ten", "ru", "sa", "vo", "né"),
):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int, **options) -> str:
    return " ".join(random_words(rng, count, **options))


def ascii_lower_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def uses_python_udf(plan: str) -> bool:
    return bool(re.search("Python|Pandas|InArrow", plan))
