"""Text jobs over string columns: pattern extraction, line splitting, name features, word counts.

All of it runs as native Spark expressions (Java regular expressions), so text is processed
where it lies, whole, without Python workers. Patterns use ``(?d)`` so that ``.`` excludes only
``\\n`` (as in Python), and Java's default ASCII ``\\w``/``\\d``/``\\s`` classes, so a letter such as
``ñ`` ends a word match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Extraction patterns for free-text contact lines; each unescaped dot stands for any character.
EMAIL_PATTERN = r"\w+@\w+.\w+"
PHONE_PATTERN = r"\W\d{2}\W.\d{3}.\d{2}.\d{2}"
TITLED_NAME_PATTERN = r"(Mr|Mrs)\.?\s[A-Z]\w*\s[A-Z]\w*"
URL_PATTERN = r"https?://(\w+.)?\w+.(com|org)"

# ASCII punctuation removed before counting words.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_PYTHON_DOT = "(?d)"


def usable_text(c: Column) -> Column:
    """True for text that carries content: not NULL, not empty and not the literal ``NULL``."""
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit("NULL"))


def regex_matches(df: DataFrame, key: str, text_col: str, pattern: str) -> DataFrame:
    """Every non-overlapping whole match of ``pattern``, left to right, numbered from 1."""
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(_PYTHON_DOT + pattern), 0)
    return (
        df.filter(usable_text(text))
        .select(key, F.posexplode(found).alias("pos", "match"))
        .select(key, (F.col("pos") + 1).cast("int").alias("match_no"), "match")
    )


def split_lines(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Lines of a text as a file reader sees them: breaks are ``\\n`` or ``\\r\\n``, not kept, and a
    final break does not open an empty last line."""
    text = F.col(text_col)
    body = F.regexp_replace(text, r"\r?\n\z", "")
    return (
        df.filter(text.isNotNull() & (text != F.lit("")))
        .select(key, F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
        .select(
            key,
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "line",
            F.char_length("line").cast("int").alias("n_chars"),
        )
    )


def name_features(students: DataFrame) -> DataFrame:
    """Full name, its length in code points, upper case, initials, count of a/A, same-initial flag."""
    first, last = F.col("first_name"), F.col("last_name")
    full = F.concat(first, F.lit(" "), last)
    return students.select(
        "student_id",
        full.alias("full_name"),
        F.char_length(full).cast("int").alias("n_chars"),
        F.upper(full).alias("upper_name"),
        F.concat(F.substring(first, 1, 1), F.substring(last, 1, 1)).alias("initials"),
        F.regexp_count(full, F.lit("[aA]")).cast("int").alias("a_count"),
        (F.lower(F.substring(first, 1, 1)) == F.lower(F.substring(last, 1, 1))).alias("starts_like_end"),
    )


def words(text: Column) -> Column:
    """Words of a text: ASCII punctuation deleted, split on white space, empty pieces dropped."""
    cleaned = F.translate(text, ASCII_PUNCTUATION, "")
    return F.filter(F.split(cleaned, r"\s+"), lambda w: w != F.lit(""))


def word_frequency(df: DataFrame, text_col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent case-sensitive words, ties by word in binary order.

    Word counts are a partial/final aggregation, so a very common word is combined map-side; the
    top k is a distributed top-N (each partition keeps its own k best before they are merged), so
    no task ever sorts the whole vocabulary.
    """
    from quarry.operators.relational import rank_rows

    counts = (
        df.select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )
    order = [F.col("quantity").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return rank_rows(top, order).select("rank", "word", "quantity")
