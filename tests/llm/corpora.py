"""Small test corpora. All text is synthetic, and the edge cases are intentional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termloom.sources.scratch import local_table

SYLLABLES = ("ka", "lo", "mi", "ren", "su", "té", "vo", "Zan", "qui", "bel", "or", "ül")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words ",
    "no break here\x85or\x1chere",
    "nul\x00inside 漢字 🙂 é",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block content digest draw group ids key label length line lines n_removed n_words other_0 rank row
    score size start""".split()


def random_words(rng: random.Random, n_words: int, syllables=SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def make_corpus_with_duplicates(
    seed: int, n_docs: int = 120
) -> list[tuple[int, str | None]]:
    """Generate edge cases followed by texts with exact duplicates, near-duplicates, copied passages and repetition.

    About a third of the texts share a boilerplate passage.
    """
    rng = random.Random(seed)
    boilerplate = random_words(rng, 30)
    word_lists = [random_words(rng, 90)]
    while len(word_lists) < n_docs:
        source = rng.choice(word_lists)
        start = rng.randrange(len(source) + 1)
        words = rng.choice(
            [
                random_words(rng, rng.randint(1, 120)),
                source,
                apply_random_edits(rng, source, rng.randint(1, 4)),
                random_words(rng, 5)
                + source[start : start + rng.randint(8, 70)]
                + random_words(rng, 5),
                random_words(rng, rng.randint(1, 3)) * rng.randint(2, 25),
            ]
        )
        word_lists.append(
            words[:150] + boilerplate + random_words(rng, 2)
            if len(word_lists) % 3 == 0
            else words
        )
    texts = EDGE_CASE_TEXTS + [
        rng.choice([" ", " ", " ", "\n", " \t"]).join(words) for words in word_lists
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns that collide with the operators' internal names."""
    df = local_table(spark, rows, "doc_id long, text string").repartition(n_partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
