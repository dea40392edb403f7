import random

import pytest
from pyspark.sql import Row

# Columns that an operator also makes, or uses inside, to show that extra columns do no harm.
CLASHING = {"n_tokens": "x", "component_id": -1, "kept": None, "size": 3, "length": 9, "_text": "y", "key": 1, "line": "z"}


def made_up_prose(rng: random.Random, words: int) -> str:
    """Invented words, for tests only."""
    return " ".join("".join(rng.choice(["ba", "ter", "lo", "min", "ség", "ru"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, very long, repeated, near copies, unusual characters."""
    rng = random.Random(5)
    prose = [made_up_prose(rng, n) for n in (3, 5, 8, 40, 120, 400)]
    words = prose[5].split()
    near = " ".join(words[:200] + ["changed"] + words[201:])
    return [None, "", " ", "\n\n", "one", "it's  two　 spaces \t ", "a\x00b \x1c c\x85d", "<|endoftext|> a<|endoftext|>",
            "日本語のテキスト。 123 ½", "🎉👩‍👩‍👧 é", *prose, prose[4], prose[4].upper(), near, made_up_prose(rng, 30_000),
            "x" * 50_000, "same line here\nother " + prose[1], "same line here\n" + prose[0], None]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [Row(doc_id=3 * i, text=t, lang=("en", "fr", None)[i % 3], **CLASHING) for i, t in enumerate(odd_texts)]
    types = ("doc_id long, text string, lang string, n_tokens string, component_id int, kept boolean, size int, length int, "
             "_text string, key int, line string")
    return spark.createDataFrame(rows, types).repartition(3)
