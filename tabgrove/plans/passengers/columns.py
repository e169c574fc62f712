"""Row-level column expressions for passenger records, and the lookup mappings they use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tabgrove.functions.categories import (
    indicator_flag,
    encode_first_char,
    bin_left_closed,
    map_codes,
    recode_values,
)
from tabgrove.functions.numbers import linear_combination
from tabgrove.functions.text import (
    composite_key,
    extract_pattern,
    remove_first,
    split_token,
    strip_pattern,
    extract_trailing_number,
)

# A passenger id is unique only within its split.
KEY = ("split", "passenger_id")
OUTCOMES = (0, 1)
# The largest cohort, and the one that most missing fares belong to.
THIRD_CLASS_FROM_S = "pclass = 3 AND embarked = 'S'"

# Ordinal codes. Ports are numbered by their distance from the start of the voyage.
SEX_CODES = {"female": 0, "male": 1}
PORT_CODES = {"C": 1, "S": 2, "Q": 3}
DECK_CODES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}
TITLE_CODES = {
    "Capt.": 1,
    "Col.": 2,
    "Major.": 2,
    "Rev.": 3,
    "Dr.": 3,
    "Mr.": 4,
    "Sir.": 4,
    "Don.": 4,
    "Jonkheer.": 4,
    "Master.": 5,
    "Miss.": 6,
    "Mlle.": 6,
    "Mme.": 6,
    "Ms.": 6,
    "Lady.": 6,
    "Mrs.": 7,
}
DEFAULT_PORT_CODE = 2
DEFAULT_TITLE_CODE = 5

# Patterns for names of the form "Surname, Title. Given".
DOTTED_TITLE_PATTERN = r", ([A-Z][^ ]*\.)"
NAME_SEPARATORS = ",."
TITLE_STRIP_PATTERN = r"(?s)^.*, |\..*"

# Two mappings for normalizing title synonyms and rare titles. Unmapped titles are left unchanged.
RARE_TITLES = (
    "Capt",
    "Col",
    "Don",
    "Dona",
    "Dr",
    "Jonkheer",
    "Lady",
    "Major",
    "Rev",
    "Sir",
    "the Countess",
)
COMMON_TITLES = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"} | dict.fromkeys(
    RARE_TITLES, "Rare"
)
MERGED_TITLES = {
    "Mme": "Mile",
    "Capt": "Sir",
    "Don": "Sir",
    "Major": "Sir",
    "Dona": "Lady",
    "Jonkheer": "Lady",
    "the Countess": "Lady",
}

# Inclusive lower bound on family size for each band.
FAMILY_BANDS = {"single": 1, "small": 2, "large": 5}
# Families whose size or row count is at most this threshold do not get their own id.
MAX_SMALL_FAMILY_SIZE = 3
YOUNG_CHILD_AGE = 8


def ticket_number() -> Column:
    """Extract the number after the ticket prefix, or -1 if there is none."""
    return extract_trailing_number("ticket")


def title_code() -> Column:
    """Return the ordinal code of the first title in the name."""
    return map_codes(
        extract_pattern("name", DOTTED_TITLE_PATTERN), TITLE_CODES, DEFAULT_TITLE_CODE
    )


def ordinal_codes() -> dict[str, Column]:
    """Return a numeric encoding of each string column, keyed by output column name."""
    return {
        "sex": map_codes("sex", SEX_CODES),
        "embarked": map_codes("embarked", PORT_CODES, DEFAULT_PORT_CODE),
        "cabin": encode_first_char("cabin", DECK_CODES),
        "ticket_number": ticket_number(),
        "title": title_code(),
    }


def surname() -> Column:
    """Extract the part of the name before the first comma or period."""
    return split_token("name", NAME_SEPARATORS, 0)


def merged_title() -> Column:
    """Extract the token after the surname, merging noble and military titles into Sir and Lady."""
    return recode_values(
        remove_first(split_token("name", NAME_SEPARATORS, 1), " "), MERGED_TITLES
    )


def common_title() -> Column:
    """Extract the title after the last comma, merging uncommon titles into Rare."""
    return recode_values(strip_pattern("name", TITLE_STRIP_PATTERN), COMMON_TITLES)


def family_size() -> Column:
    """Return the number of family members aboard, including the passenger."""
    return linear_combination({"sib_sp": 1, "parch": 1}, constant=1)


def family_band() -> Column:
    """Bin the family size into single, small or large."""
    return bin_left_closed(family_size(), FAMILY_BANDS)


def large_family_id() -> Column:
    """Concatenate family size and surname, e.g. ``4Doe``. Null for small families."""
    size = family_size()
    return when(size > MAX_SMALL_FAMILY_SIZE, composite_key([size, surname()]))


def is_young_child() -> Column:
    """Return 1 if the age is known and under 8, otherwise 0."""
    return indicator_flag(col("age") < YOUNG_CHILD_AGE)


def predict_survival_by_sex() -> Column:
    """Return the baseline prediction: 1 for female passengers, otherwise 0."""
    return indicator_flag(col("sex") == "female")
