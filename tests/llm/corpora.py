"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "and", "st", "wh", "ea"],
    "bb": ["sch", "ung", "keit", "ü", "ver", "ein", "ch", "ö"],
    "cc": ["eau", "é", "que", "ment", "oi", "ç", "elle", "ai"],
    "dd": ["ción", "ñ", "ll", "os", "ado", "ue", "í", "rr"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "  two  spaces  ",
    "12345 67 !!!",
    "nul\x00byte and\x1ccontrol\x85characters",
    "no break and wide　spaces too",
    "é ́accents ÀÉÎ İstanbul ΟΔΟΣ ß ﬁ ½ ＡＢＣ",
    "🧪 👩‍🔬 漢字かな 한국어 עברית",
    "▁ literal ▁▁marks▁ ▁",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b it's they'LL",
    "w" * 5000,
]


def random_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language. Long n-grams are unlikely to repeat."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def documents(spark, texts, num_partitions: int = 3):
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return make_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(num_partitions)


def given(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
