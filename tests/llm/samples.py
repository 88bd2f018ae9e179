"""Synthetic test data: generated prose, low-quality text and edge cases."""

import random

import pyarrow as pa

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en".split(),
    "south": "ción ll rr ue as os ñ ado que ja mi".split(),
    "east": "sch ung ein keit ü ö tz pf ge ver".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "a",
    "?!",
    "12 34",
    "\x00",
    "a\x00b \x1f c",
    "İstanbul ΣΟΦΟΣ Straße",
    "😀 𝒳 é 中文 x y",
    "a" * 300,
    "ab " * 200,
]


def prose(seed, words: int = 80, language: str = "north") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in random_words
    )


def junk(seed, words: int = 80) -> str:
    base_words = prose(seed, words).split()
    variants = (
        " ".join([base_words[0]] * words),
        "!! ".join(base_words).upper(),
        " | ".join(base_words),
    )
    return random.Random(seed).choice(variants)


def perturb_text(text: str, num_changes: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{rng.random()}"
    return " ".join(words)


def table(spark, schema: str, rows):
    columns = [field.split()[0] for field in schema.split(", ")]
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(dict(zip(columns, map(list, zip(*rows))))), schema
    )


def make_documents(spark, texts):
    return table(spark, "doc_id long, text string", enumerate(texts))


def to_string_array(texts) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def collect_sorted(df, sort_key: str = "doc_id") -> list:
    return sorted(
        df.collect(), key=lambda row: (row[sort_key] is None, row[sort_key] or 0)
    )
