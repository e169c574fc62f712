"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row digest group key block before node bytes words rows x start label draw address total a.b".split()

SYLLABLES = {
    "en": "the and ing th er wh ble ly sh ou".split(),
    "de": "sch ung keit ü ß pf ein ach tz lich".split(),
    "el": "κα λη μέ ρα το σου νε".split(),
}


def generate_text(seed, num_words, lang="en"):
    """Generate sentences and lines of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÉCOLE École\N{NO-BREAK SPACE}école İ ΣΑΣ \N{GRINNING FACE} a\0b\x1cc\x85d",
    "a" * 9000,
    "ha " * 700,
    "same line\nsame line\r\n\n \n \nsame line",
    generate_text("very long", 30_000),
)


def documents(spark, rows):
    """Create a documents DataFrame from tuples. An omitted language or source defaults to null."""
    return create_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])


def add_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
