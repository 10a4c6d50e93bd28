"""Line-first cleaning of web text, then rejecting documents that are no prose or lose too much.

Everything runs as DataFrame expressions inside the scan stage: no Python worker and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.llm.texts import quoted

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of the words, in three-word runs found twice or more
MIN_KEPT_PERCENT = 50  # of the characters in words that must survive the line rules
MAX_MARKED_PERCENT = 20  # marks per hundred space-separated words of a line

# A finished sentence: its end mark, closing quotes or brackets, then white space or the line's end.
SENTENCE_END = r"""[.!?:;…。！？：；؟।]["'”’»)\]]*(?:\s|$)"""
# Symbol runs, repeated exclamation or question marks, and separators that stand alone between
# the entries of a menu.
MARK = r"[#*$%&<>]+|[!?]{2,}|(?:^|\s)[|>»•·/]+(?=\s|$)"
BOILERPLATE_CHARS = 160
BOILERPLATE = (
    r"(?i)\b(?:cookies?|javascript|privacy policy|terms of (?:use|service)|all rights reserved|copyright|"
    r"licen[sc]ed under|released under|subscribe|newsletter|sign up|log ?in|click here|read more|share this)\b"
)


def _passes(line: Column) -> Column:
    """Whether a line is blank or passes the punctuation, navigation and boilerplate rules."""
    return ~line.rlike(WORD) | (
        line.rlike(SENTENCE_END)
        & (100 * F.regexp_count(line, F.lit(MARK)) <= MAX_MARKED_PERCENT * F.size(F.split(line, " ")))
        & ((F.length(line) > BOILERPLATE_CHARS) | ~line.rlike(BOILERPLATE))
    )


def _repeated_words() -> Column:
    """Words in three-word runs that occur twice or more.

    `_text_runs` holds each run's hash with its low bits (`_text_low`) replaced by its position,
    sorted, so equal runs are neighbours; the words themselves confirm each match.
    """
    word, run, low = F.col("_text_words"), F.col("_text_runs"), F.col("_text_low")

    def same(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        equal_words = (word[i] == word[j]) & (word[i + 1] == word[j + 1]) & (word[i + 2] == word[j + 2])
        return (a.bitwiseXOR(b) <= low) & (a.bitwiseXOR(b) >= 0) & equal_words

    found = F.filter(run, lambda x, k: ((k > 0) & same(x, run[k - 1])) | ((k < F.size(run) - 1) & same(x, run[k + 1])))
    covered = F.transform(found, lambda x: F.array(*(x.bitwiseAND(low) + i for i in range(3))))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Judge every line, drop the failing ones, and judge the document by what is left.

    A line fails if it holds no finished sentence, has many symbol runs or repeated
    exclamation marks, is a menu, or is a short boilerplate notice. A document is kept if it has
    at least MIN_WORDS words, at most MAX_REPEATED_PERCENT of them in repeated three-word runs,
    and MIN_KEPT_PERCENT of its characters in lines that pass.

    Returns the rows of `docs` and `cleaned_text` (null for a null text), `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed` and `kept`;
    columns of `docs` with these names are replaced. A null or empty text has no words and is
    not kept. No row is added or lost.
    """
    added = ["cleaned_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    own = [quoted(c) for c in docs.columns if c.lower() not in added]
    whole = F.coalesce(quoted(text), F.lit(""))
    split = docs.select(
        *own,
        F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("_text_words"),
        F.split(whole, "\n").alias("_text_lines"),
        F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    low = F.expr("shiftleft(1L, cast(ceil(log2(size(_text_words) + 1)) as int)) - 1")
    runs = F.expr(
        """case when size(_text_words) < 3 then array() else sort_array(transform(sequence(0, size(_text_words) - 3),
        i -> (xxhash64(_text_words[i], _text_words[i + 1], _text_words[i + 2]) & ~_text_low) | i)) end"""
    )
    judged = split.withColumn("_text_low", low).withColumn("_text_runs", runs)
    lines = F.filter("_text_lines", lambda line: line.rlike(WORD))
    counted = judged.withColumns(
        {
            "n_words": F.size("_text_words").cast("long"),
            "word_chars": F.length(F.array_join("_text_words", "")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": _repeated_words(),
            "cleaned_text": F.when(quoted(text).isNotNull(), F.array_join(F.filter("_text_lines", _passes), "\n")),
        }
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.length(F.regexp_replace(F.coalesce("cleaned_text", F.lit("")), r"[\x20\x09-\x0D]+", ""))
    verdicts = counted.withColumns({"base_failed": base_failed, "kept": ~base_failed & (100 * left >= MIN_KEPT_PERCENT * F.col("word_chars"))})
    # A one-row generator: a later filter on the verdict then reads it, where the optimizer would
    # otherwise repeat all of the above inside the filter.
    return verdicts.select(*own, F.inline(F.array(F.struct(*added))))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of line-first cleaning for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
