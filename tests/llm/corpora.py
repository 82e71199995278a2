"""Small synthetic corpora and reference helpers shared across tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003em\x1cseparator \x85 next\u2028line",
    "naïve cafe\u0301 İstanbul İ. é, ×. ΟΔΟΣ ΟΔΟΣ. 東京 🙂🙂 ﬁ \u0301a",
    "nul\x00byte and a replacement \ufffd",
    "it's they'll  I'd   we've,'s .'t a, b. c,d.e\n\n\nend \n x\t",
    "<|endoftext|> a<|startoftext|>. <s> </s> <unk> ▁ ▁▁x",
    "line\nline\n\n \nline\r\nline\n",
    "x" * 5_000,
    "again " * 3_000,
]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_prose(rng: random.Random, num_words: int, vocab_size: int = 400) -> str:
    """Generate lines of synthetic words with a Zipf-like frequency distribution."""
    syllables = "ka lo mi nu pe ra si tö ve zü".split()
    ranks = rng.choices(
        range(vocab_size), [1 / (r + 3) for r in range(vocab_size)], k=num_words
    )
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return "".join(
        word + rng.choice([*" " * 14, ", ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_mixed_corpus(
    seed: int = 0, size: int = 60
) -> list[tuple[int, str | None]]:
    """Generate edge cases, prose, exact and near duplicates, and texts with shared passages.

    Each text is paired with a random unique ID.
    """
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.choice([5, 19, 20, 21, 80, 400])) for _ in range(size)
    ]
    passage = generate_prose(rng, 55)
    original = generate_prose(rng, 900)
    texts += [
        f"{generate_prose(rng, i)} {passage}\t{generate_prose(rng, 30 - i)}"
        for i in range(30)
    ]
    texts += [apply_random_edits(rng, original, i % 4) for i in range(16)]
    texts += [
        *texts[:8],
        *EDGE_CASE_TEXTS,
        f"{passage} {generate_prose(rng, 9)} {passage}",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def create_docs_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_by_id(df, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
