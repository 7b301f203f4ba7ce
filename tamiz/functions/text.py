"""Text cleaning and tokenization for the classic, topic and neural models."""

import re
import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish words that invert the sentiment of what follows them.
NEGATIONS = ("no", "nunca", "ni", "sin", "tampoco", "jamás", "nada", "nadie")

# Listed explicitly because Java's regex engine matches this twice as fast as a range plus extra characters.
LETTERS = "abcdefghijklmnopqrstuvwxyzáéíóúüñ"

# Unicode White_Space and the four ASCII separators, as literal characters and as a regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_CHAR_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
_IRREGULAR_WHITESPACE_PATTERN = (
    f"[{_WHITESPACE_CHAR_CLASS}](?:[{_WHITESPACE_CHAR_CLASS}]++|(?<! ))"
)

# Printable Latin-1 text without '>' contains no tags and no whitespace other than plain spaces.
_PLAIN_TEXT_PATTERN = r"\A[ -=?-~\xa1-\xff]*\z"

# The second alternative consumes an unclosed '<', which keeps matching linear on texts with many of them.
_TAG_OR_UNCLOSED_TAG_PATTERN = "<[^>]++>|(<[^>]++)"

# Java lookbehind operates on whole code points only if the pattern itself contains one above U+FFFF.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"
# A lookahead on the first two letters rules out most positions at half the cost.
_NEGATION_PREFIX_PATTERN = "".join(
    f"[{''.join(word[index] for word in NEGATIONS)}]" for index in (0, 1)
)
_NEGATION_PATTERN = f"(?={_NEGATION_PREFIX_PATTERN})(?<!{_WORD_CHARACTER})(?:{'|'.join(NEGATIONS)})(?!{_WORD_CHARACTER})"

# Neural token delimiters besides the space: tab, line feed and all ASCII punctuation except the apostrophe.
NEURAL_FILTERS = string.punctuation.replace("'", "") + "\t\n"
_NEURAL_TOKEN_PATTERN = f"[^ {re.escape(NEURAL_FILTERS)}]+"


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or only whitespace. Null input returns null."""
    return ~F.rlike(text, F.lit(f"[^{_WHITESPACE_CHAR_CLASS}]"))


def has_content(text: Column | str) -> Column:
    """Return whether the text is neither null nor blank."""
    return F.isnotnull(text) & ~is_blank(text)


def may_contain_tag(text: Column | str) -> Column:
    """Return a cheap markup pre-check that may give false positives but no false negatives."""
    return F.contains(text, F.lit(">"))


def clean(text: Column | str) -> Column:
    """Replace tags with spaces, collapse whitespace and trim. All other characters are unchanged."""
    stripped = F.when(
        may_contain_tag(text),
        F.regexp_replace(text, _TAG_OR_UNCLOSED_TAG_PATTERN, "$1 "),
    )
    needs_cleaning = F.contains(text, F.lit("  ")) | ~F.rlike(
        text, F.lit(_PLAIN_TEXT_PATTERN)
    )
    collapsed = F.when(
        needs_cleaning,
        F.regexp_replace(
            F.coalesce(stripped, text), _IRREGULAR_WHITESPACE_PATTERN, " "
        ),
    )
    return F.trim(F.coalesce(collapsed, text))


def word_count(cleaned_text: Column | str) -> Column:
    """Count the words in a cleaned text. Words must be separated by single spaces."""
    n_bytes = F.octet_length(cleaned_text)
    return (
        n_bytes
        - F.octet_length(F.replace(cleaned_text, F.lit(" ")))
        + (n_bytes > 0).cast("int")
    )


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a fixed-size shuffle key."""
    return F.unhex(F.sha2(text, 256))


def hash64(text: Column | str) -> Column:
    """Return a 64-bit hash that is cheaper than `digest`. Expect a few collisions among billions of texts."""
    return F.when(F.isnotnull(text), F.xxhash64(text))


def _mark_negations(text: Column | str) -> Column:
    return F.regexp_replace(F.lower(text), _NEGATION_PATTERN, "_$0")


def classic_text(text: Column | str) -> Column:
    """Reduce the text to lowercase Spanish words, prefixing negations with '_' to make them distinct terms."""
    return F.trim(F.regexp_replace(_mark_negations(text), f"[^{LETTERS}_]+", " "))


def tokenize_classic(text: Column | str) -> Column:
    """Return the tokens of `classic_text` with two or more characters, or an empty array for null."""
    return _extract_matches(_mark_negations(text), f"[{LETTERS}_]{{2,}}")


def negation_count(text: Column | str) -> Column:
    """Count the classic tokens that are marked as negations."""
    negation_tokens = [f"_{word}" for word in NEGATIONS]
    return F.size(
        F.filter(tokenize_classic(text), lambda word: word.isin(negation_tokens))
    )


def tokenize_for_topics(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return the lowercase tokens of three or more letters in text order, excluding stop words."""
    pattern = f"[{LETTERS}]{{3,}}"
    words = _extract_matches(F.lower(text), pattern)
    # A single SQL string sends a list of any length to the JVM in one call, where Spark turns it into a hash set.
    stop_words_sql = ", ".join(
        f"'{word}'" for word in sorted(stop_words) if re.fullmatch(pattern, word)
    )
    return (
        F.call_function(
            "filter", words, F.expr(f"word -> word NOT IN ({stop_words_sql})")
        )
        if stop_words_sql
        else words
    )


def normalise_neural_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing whitespace."""
    return F.btrim(F.lower(text), F.lit(WHITE_SPACE))


def neural_tokens(text: Column | str) -> Column:
    """Tokenize for the neural models, keeping digits, emoji and '¿¡«»'. Null input returns an empty array."""
    return _extract_matches(normalise_neural_text(text), _NEURAL_TOKEN_PATTERN)


def build_bigrams(words: str) -> Column:
    """Return the space-joined bigrams of the array column `words`."""
    return F.expr(
        f"zip_with(slice({words}, 1, greatest(size({words}) - 1, 0)), slice({words}, 2, size({words})),"
        " (word, next) -> concat(word, ' ', next))"
    )


def build_unigrams_and_bigrams(words: str) -> Column:
    """Return the unigrams of the array column `words`, followed by its bigrams."""
    return F.concat(words, build_bigrams(words))
