"""Synthetic texts and brute-force reference helpers for the corpus operator tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

#: Synthetic texts covering edge cases in whitespace, Unicode scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    " leading and trailing  ",
    "two  spaces   three\n\nlines \n mixed\t\ttabs",
    "it's we'll THEY'RE 'quoted' ''s",
    "no  break　 wide \nem\u0085 next  ogham  math   end",
    "日本語のテキスト、句読点。 Ελληνικά İstanbul ß",
    "emoji 👩‍👩‍👧 🎉 and 𝔘𝔫𝔦𝔠𝔬𝔡𝔢",
    "nul\x00byte \x1c\x1d separators \x7f",
    "12345678901234567890 3.14 ١٢٣",
    "<|endoftext|> is only text here",
]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` words of two to four random syllables."""
    syllables = [consonant + vowel for consonant in "bdgkmrvzñ" for vowel in "aeiouü"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def add_typos(
    rng: random.Random, text: str, num_edits: int, letters: str = "xyzé"
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice(
            [(rng.choice(letters), 0), ("", 1), (rng.choice(letters), 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def edit_distances(pattern: str, text: str, anywhere: bool = False) -> list[int]:
    """Return the edit distance from ``pattern`` to each prefix of ``text``.

    If ``anywhere`` is true, a match may start at any offset, so each prefix is scored by its closest suffix.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def documents(spark, texts, partitions: int = 2):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(
        partitions
    )


def evaluate_column(spark, texts, column) -> list:
    """Evaluate a column expression on each text and return the values in input order."""
    return [
        row[1]
        for row in sorted(
            documents(spark, texts).select("doc_id", column).collect(),
            key=lambda r: r[0],
        )
    ]
