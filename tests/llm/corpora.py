"""Generators for small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """document document_key key serial size digest run features fingerprint component draw bucket leaf
    ticket tokens kind pattern node before offset _digest _slices _salt_0 odd.name""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiouü"]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed: int, count: int = 80) -> str:
    """Generate ``count`` random words, grouped into sentences of ten."""
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate one of four kinds of low-quality text, selected by the seed."""
    words = generate_words(seed, 60)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[0]} " * 60,
    ][seed % 4]


def build_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, a duplicate, and an ID collision."""
    duplicate_row = (5, generate_prose(5), "en", "src1", 1)
    return [
        (1, None, "en", "src1", None),
        (2, "", None, "src1", 0),
        (3, " \t\n", "de", None, 3),
        (4, generate_prose(4, 200_000), "en", "src9", 1),
        duplicate_row,
        duplicate_row,
        (6, generate_prose(6), "fr", "src12", 1),
        (6, generate_prose(7), "fr", "src12", 1),
        (None, generate_prose(8) + " 𝔘ñï 中文", "es", "src16", 1),
        (None, None, None, None, None),
    ]
