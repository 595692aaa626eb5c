"""Text column expressions: tokenizing, stop-word removal and the review flag.

The tokenizer reproduces Spark ML's ``Tokenizer`` (lower-case, then split at
every single ASCII white-space character, keeping punctuation) with built-in
SQL functions, so it runs inside whole-stage code generation and, unlike the
ML transformer, accepts null text (giving null tokens).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerlens.functions.stopwords import ENGLISH_STOP_WORDS

# Space, tab, line feed, vertical tab, form feed and carriage return: the
# characters of Java's \s class that the tokenizer splits on.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case ``text`` and split it at single white-space characters.

    Empty tokens between two separators or before a leading separator are
    kept; empty tokens at the end are dropped.  Empty text gives one empty
    token, text made only of separators gives none, null text gives null.
    """
    text = _col(text)
    lowered = F.lower(text)
    # Trailing separators produce only trailing empty tokens, which are dropped.
    stripped = F.regexp_replace(lowered, WHITESPACE_CLASS + "+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


def remove_stop_words(tokens: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words (ignoring case) from a token array, keeping order and repeats."""
    words = [w.lower() for w in stop_words]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def placeholder_sentiment(features: Column | str) -> Column:
    """'positive' when a review has a feature vector, else 'neutral'.

    This is the placeholder rule of the daily job: it does not look at the
    words, only at whether features exist, which holds exactly when the review
    text is not null.
    """
    return F.when(_col(features).isNotNull(), F.lit("positive")).otherwise(F.lit("neutral"))


def positive_flag(sentiment: Column | str) -> Column:
    """True when the sentiment label is 'positive', false otherwise; never null."""
    return _col(sentiment).eqNullSafe(F.lit("positive"))


def has_text(text: Column | str = "review_str") -> Column:
    """The placeholder positive flag computed straight from the text.

    Equal to ``positive_flag(placeholder_sentiment(features))`` because the
    feature vector exists exactly when the text is not null; it lets jobs that
    only need the flag skip the text features.
    """
    return _col(text).isNotNull()
