"""Clean texts line by line, then reject documents that lose too much.

Everything is a column expression, so it runs inside Spark without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Separators between the entries of a menu or a breadcrumb trail. Marks that begin a line, such as bullets and quote
# marks, separate nothing, nor does "||".
MENU_MARKS = r"[^\s|>»•·]\s*+(?:[»•·]|\|(?!\|)|(?<=\s)>(?=\s))"

# Marks repeated as decoration or shouting: behind a word, as in "now!!" and "word***", or on their own. Operators
# such as "==" and "===" stand on their own too and don't count.
REPEATED_MARKS = r"(?<=[^\s!?*#$%&=_~^+-])([!?*#$%&=_~^+-])\1+(?!\S)|(?<!\S)(?:!!+|([?*#$%&_~^+-])\2\2+)(?!\S)"

# What opens emphasis, as in "**word**", whose end looks like decoration.
EMPHASIS = r"(?<!\S)(?:\*\*|__|~~)(?=[^\s*_~])"

# A mark three times in a row, which makes a line without letters or digits decoration.
RULE = r"([!?*#%&=_~^+-])\1\1"

# Signs of program code, in which "|" and ">" are operators, and rows of a table.
CODE = r"[(){}\[\];=$\\]|\s--?[A-Za-z]|^\s*+\|.*\|\s*$"

# Phrases of notices that stand on many pages and say nothing of their own.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|licensed under the|terms of (?:use|service)|privacy policy|cookie policy|"
    r"we use cookies|accept (?:all )?cookies|subscribe to our newsletter|enable javascript|lorem ipsum)\b"
)


def words(text: Column) -> Column:
    """The text's words; only ASCII white space separates them."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def line_fails(line: Column) -> Column:
    """Whether a line is decoration, a menu or boilerplate.

    Punctuation: nothing but marks, or three repeated marks or more and one for
    every four words. Navigation: as many menu marks, in a line that isn't code
    or a table. Boilerplate: a phrase of the list, in a line of up to 20 words.
    Ends of emphasis and of quotations in « » don't count.
    """
    # A rule first needs one of its marks, which is quick to see, so most lines skip the counts.
    n_words = F.size(F.split(line, r"[\x20\x09-\x0D]+"))
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    dense = lambda marks, opening: count(marks) - count(opening) >= F.greatest(F.lit(3), n_words / 4)
    decoration = line.rlike(r"([!?*#$%&=_~^+-])\1") & (dense(REPEATED_MARKS, EMPHASIS) | (line.rlike(RULE) & ~line.rlike(r"[\p{L}\p{N}]")))
    menu = line.rlike("[|>»•·]") & dense(MENU_MARKS, "«") & ~line.rlike(CODE)
    return decoration | menu | (line.rlike(BOILERPLATE) & (n_words <= 20))


def clean_lines(text: Column) -> Column:
    """`text` without the lines that fail."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line_fails(line)), "\n")


def repeated_window_words(found: Column, size: int = 3) -> Column:
    """How many of the words lie in windows of `size` words that occur twice or more.

    Windows are compared by their hashes. Where some repeat, each becomes one
    number, with its hash in the high bits and its position in the low ones, so
    that equal windows stand side by side once sorted.
    """
    count = F.size(found)
    low = F.ceil(F.log2(count + 1)).cast("int")
    shift = lambda value: F.call_function("shiftleft", value, low)
    hashes = F.transform(F.sequence(F.lit(0), count - size), lambda i: F.xxhash64(*(F.get(found, i + j) for j in range(size))))

    def repeated(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: shift(h) + i))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(keys, covered)).otherwise(0)

    def covered(keys: Column) -> Column:
        pairs = neighbours(keys, lambda a, b: F.when(F.call_function("shiftright", a.bitwiseXOR(b), low) == 0, F.array(a, b)))
        at = F.flatten(F.filter(pairs, lambda p: p.isNotNull()))
        return let(F.sort_array(F.array_distinct(F.transform(at, lambda a: a.bitwiseAND(shift(F.lit(1).cast("long")) - 1)))), joined)

    def joined(starts: Column) -> Column:
        gaps = neighbours(starts, lambda a, b: F.least(b - a, F.lit(size)))
        return F.when(F.size(starts) > 0, F.aggregate(gaps, F.lit(size).cast("long"), lambda total, gap: total + gap)).otherwise(0)

    return F.when(count > size, let(hashes, repeated)).otherwise(0).cast("long")


def neighbours(values: Column, use) -> Column:
    """`use` of each value and the next."""
    return F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), use)


def running(values: Column, merge, start: int = 0, block: int = 512) -> Column:
    """`merge` of each whole number and all before it, as in running sums.

    Works in blocks, as every step copies the results so far.
    """
    kind = "array<int>"

    def along(values: Column) -> Column:
        step = lambda done, x: F.struct(merge(done["last"], x).alias("last"), F.array_append(done["all"], merge(done["last"], x)).alias("all"))
        return F.aggregate(values, F.struct(F.lit(start).alias("last"), F.array().cast(kind).alias("all")), step, lambda done: done["all"])

    def joined(blocks: Column) -> Column:
        before = F.array_prepend(along(F.transform(blocks, lambda b: F.element_at(b, -1))), F.lit(start))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, past: F.transform(b, lambda x: merge(past, x))))

    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda i: along(F.slice(values, i * block + 1, F.lit(block))))
    return F.when(F.size(values) <= block, along(values)).otherwise(let(cut, joined))


def let(value: Column, use) -> Column:
    """`use(value)` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def quality_signals(docs: DataFrame, most_lost: float = 0.5, text: str = "text") -> DataFrame:
    """`docs` with `text` cleaned, its signals before cleaning, and `kept`.

    Signals: `n_words`; `word_chars`, the characters in words; `n_symbols`;
    `n_dup_lines`, lines with a word that equal an earlier line;
    `n_repeat_words`, words in three-word windows found twice or more;
    `base_failed`, under 50 words or over half of them repeated so. A document
    is kept unless it fails these or cleaning takes more than `most_lost` of its
    word characters. A null or empty text has no words and fails; a very long one
    takes time in proportion to its length. Rows are judged one by one, repeated ones alike; columns of `docs` named like the signals are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    letters = lambda value: F.length(F.regexp_replace(value, r"[\x20\x09-\x0D]+", "")).cast("long")
    with_word = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    found = docs.withColumns({"_words": words(body), "_lines": with_word, "_clean": clean_lines(body)})
    counted = found.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": letters(body),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": let(F.col("_words"), lambda found: repeated_window_words(found)),
    })
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = letters(F.col("_clean")) < (1 - most_lost) * F.col("word_chars")
    return (
        counted.withColumns({"base_failed": failed, "kept": ~failed & ~lost})
        .withColumn(text, F.col("_clean"))
        .drop("_words", "_lines", "_clean")
    )
