"""Column expressions for review text.

All of them are built-in Spark SQL expressions (regular expressions, splits
and higher-order array functions), so they run inside the JVM and need no
Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the text steps define it: the characters Unicode (and
# Python's str.isspace) treats as white space, plus the separators
# U+001C to U+001F.
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as the inside of a Java regular-expression character class.
WS_CLASS = "".join(f"\\x{{{c:X}}}" for c in WHITESPACE_CODEPOINTS)

# The short stop list of the keyword tokenizer used for drivers and pain points.
KEYWORD_STOP_WORDS = (
    "the", "and", "is", "in", "to", "of", "a", "for", "with", "on",
    "at", "from", "by", "this", "that", "it", "its", "app", "bank", "banking",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space; inner runs stay; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def split_ws(c) -> Column:
    """Split text at runs of white space, dropping empty pieces."""
    return F.filter(F.split(_col(c), f"[{WS_CLASS}]+"), lambda t: t != F.lit(""))


def normalize_text(c) -> Column:
    """Theme-step normalisation: '' for null or blank text; otherwise lower case
    with every character other than a to z and white space replaced by one space."""
    text = _col(c)
    normalized = F.regexp_replace(F.lower(text), f"[^a-z{WS_CLASS}]", " ")
    return F.when(text.isNull() | (strip_ws(text) == ""), F.lit("")).otherwise(normalized)


def keep_long_tokens(tokens: Column, min_length: int = 3) -> Column:
    """Drop tokens shorter than ``min_length`` code points."""
    return F.filter(tokens, lambda t: F.length(t) >= min_length)


def keyword_tokens(c, stop_words=KEYWORD_STOP_WORDS) -> Column:
    """Keyword tokens for word counts: lower case, delete every character that
    is neither a word character (letter, number, '_') nor white space, split at
    white space, drop the stop list and tokens of at most 2 characters.
    Null text gives an empty list."""
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    kept = F.regexp_replace(text, f"[^\\p{{L}}\\p{{N}}_{WS_CLASS}]", "")
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(
        split_ws(kept),
        lambda t: (F.length(t) > 2) & ~F.array_contains(stop, t),
    )


def lexicon_tokens(c) -> Column:
    """Tokens for lexicon scoring: lower case, apostrophes (U+0027, U+2019)
    deleted, split at every character that is not a letter or number."""
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    text = F.regexp_replace(text, "['\\x{2019}]", "")
    return F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda t: t != F.lit(""))


def ngram_terms(tokens: Column) -> Column:
    """Unigrams followed by bigrams (adjacent tokens joined by one space).

    ``tokens`` is named once, as the item of an array, and used many times
    there; else Spark would work the tokens out anew for each use."""
    def terms(t: Column) -> Column:
        n = F.size(t)
        bigrams = F.when(
            n > 1,
            F.zip_with(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1),
                       lambda a, b: F.concat(a, F.lit(" "), b)),
        ).otherwise(F.array().cast("array<string>"))
        return F.concat(t, bigrams)

    return F.transform(F.array(tokens), terms)[0]


def file_slug(c) -> Column:
    """File-safe name: every character that is not a letter or digit becomes '_'."""
    return F.regexp_replace(_col(c), "[^\\p{L}\\p{N}]", "_")


# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_rating(c) -> Column:
    """Star rating from text: read as a decimal number (surrounding white space
    ignored) and truncated toward zero; anything unreadable, and null, gives 0."""
    text = strip_ws(_col(c).cast("string"))
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.coalesce(number.try_cast("int"), F.lit(0))
