"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = tuple(
    "block bucket doc fingerprint host kept length measures n peers piece row rule spans _route".split()
)
_SYLLABLES = (
    "al an ar be con de el en er in is le ma ne on or ra re se ta te ti un ver".split()
)


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    vocab_rng = random.Random(0)
    vocab = [
        "".join(vocab_rng.choices(_SYLLABLES, k=min(1 + rank.bit_length() // 3, 4)))
        for rank in range(vocab_size)
    ]
    words = rng.choices(
        vocab, [1 / (rank + 3) for rank in range(vocab_size)], k=n_words
    )
    return " ".join(word + rng.choice(("",) * 12 + (",", ".")) for word in words)


def make_edge_case_documents() -> list[tuple[int, str | None]]:
    """Build documents with nulls, blanks, unusual whitespace and Unicode, very long input and a duplicate row."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One TWO",
        "a\xa0b\u2003c\x1cd\x00e \x85 f",
        "ÉCOLE école İstanbul ǅ ΣΑΣ ß e\u0301 \u0301x 𠀀𠀁 😀😀",
        "<|endoftext|> it's <|startoftext|>x 1234",
        "same " * 300,
        "x" * 30_000,
        generate_text(99, 30_000),
    ]
    duplicate_row = (2**63 - 1, generate_text(98, 60))
    return [*enumerate(texts, start=-5), duplicate_row, duplicate_row]


def make_documents_df(spark, records):
    """Create a multi-partition (doc_id, text) DataFrame, adding a row with a null ID and extra columns."""
    docs_df = make_df(
        spark, [*records, (None, "a text without an id")], "doc_id bigint, text string"
    )
    return docs_df.selectExpr(
        "*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
