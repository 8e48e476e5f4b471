"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from taktline.llm.documents import WORD_PATTERN, let, text_or_empty

WINDOW_WORDS = 5
SYMBOL = r"[#*$%&|<>]"

# The most common function words of each supported language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from or an not have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "es": "de la que el en y a los del se las por un para con no una su al es lo como",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec ce il",
}


class QualityRule(NamedTuple):
    """Bounds on a ``measure``, enforced for texts with at least ``from_words`` words.

    If ``needs_word_list`` is set, the rule is skipped for languages without a stop word list.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    needs_word_list: bool = False


# Ratios are unreliable on short texts, so some rules require a minimum word count.
RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_words", "repeat_word_ratio", most=0.2),
    QualityRule("stutter", "echo_ratio", most=0.3),
    QualityRule("word_length", "mean_word_length", least=2, most=15),
    QualityRule("symbols", "symbol_ratio", most=0.1),
    QualityRule("shouting", "capital_ratio", most=0.4),
    QualityRule("few_letters", "letter_ratio", least=0.5),
    QualityRule(
        "few_stop_words",
        "stop_word_ratio",
        least=0.05,
        from_words=50,
        needs_word_list=True,
    ),
    QualityRule("duplicate_lines", "dup_line_ratio", most=0.5),
    QualityRule("bullet_lines", "bullet_line_ratio", most=0.9, from_words=50),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.5, from_words=50),
)

# Ratios that rules can reference, mapped to their (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "echo_ratio": ("n_echoes", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def assess_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, the counts used by the rules, ``failed_rules`` and ``kept``.

    No shuffle is needed, and duplicate rows each get a result. A null or empty text has zero for
    every count and ratio, and fails as too short. Bounds are inclusive. Only lines containing a
    word are counted, and ``n_echoes`` counts words that equal the previous word. Texts are never
    truncated, and empty input returns no rows. The language is read from the ``lang`` column. If it
    is missing, a stop word list is assumed to apply when most of the text's letters are Latin.
    """
    assessed = docs.select(
        "doc_id", _build_quality_column(docs, rules).alias("verdict")
    )
    return assessed.select(
        "doc_id", "verdict.counts.*", "verdict.failed_rules", "verdict.kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. See ``assess_quality``."""
    return docs.where(_build_quality_column(docs, rules).kept)


def _build_quality_column(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    language = col("lang") if "lang" in docs.columns else lit(None)
    return compile_rules(text_or_empty(), language.cast("string"), rules)


def compile_rules(
    text: Column, language: Column, rules: Sequence[QualityRule]
) -> Column:
    """Compile the rules into one struct expression of ``counts``, ``failed_rules`` and ``kept``."""

    def evaluate_rules(counts: Column) -> Column:
        is_latin = (
            2 * length(regexp_replace(text, r"\P{IsLatin}+", "")) >= counts.n_letters
        )
        has_word_list = coalesce(
            language.rlike(f"(?i)^({'|'.join(STOP_WORDS)})([-_]|$)"), is_latin
        )

        def get_name_if_violated(rule: QualityRule) -> Column:
            applies = has_word_list if rule.needs_word_list else lit(True)
            return when(
                _violates_rule(rule, counts).eqNullSafe(True) & applies, rule.name
            )

        failed_rules = concat_ws(",", *map(get_name_if_violated, rules))
        passed = (failed_rules == "").alias("kept")
        return struct(
            counts.alias("counts"), failed_rules.alias("failed_rules"), passed
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
        "lines"
    )
    return let(
        let(
            struct(words, lines),
            lambda tokenized: _counts(text, tokenized.words, tokenized.lines),
        ),
        evaluate_rules,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / greatest(counts[denominator], lit(1))
    else:
        value = counts[rule.measure]
    is_out_of_bounds = (value < lit(rule.least)) | (value > lit(rule.most))
    return (counts.n_words >= rule.from_words) & is_out_of_bounds


def _counts(text: Column, words: Column, lines: Column) -> Column:
    stop_word_text = " ".join(STOP_WORDS.values())
    stop_words = sorted(
        {
            *stop_word_text.split(),
            *stop_word_text.title().split(),
            *stop_word_text.upper().split(),
        }
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_echoes": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_letters": length(regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def build_window(start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return struct(text.alias("text"), start.alias("at"))

    def has_duplicate_window_hashes(word_hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            shifted = (
                shiftleft(word_hashes[start + offset], offset)
                for offset in range(WINDOW_WORDS)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted)

        num_distinct = size(array_distinct(transform(starts, hash_window)))
        return num_distinct <= size(words) - WINDOW_WORDS

    # Equal windows have equal hashes, so this check lets most texts skip building and sorting them.
    may_repeat = let(
        transform(words, lambda word: xxhash64(word)), has_duplicate_window_hashes
    )
    repeated_starts = let(
        sort_array(transform(starts, build_window)), _find_repeated_window_starts
    )
    is_long_enough = size(words) > WINDOW_WORDS
    return when(
        is_long_enough & may_repeat, let(repeated_starts, _count_covered_words)
    ).otherwise(0)


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the start offsets of duplicate windows, which are adjacent in the sorted input."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window.text.isin(get(ordered, i - 1).text, get(ordered, i + 1).text)

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(start - get(starts, i - 1), lit(WINDOW_WORDS))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda total, n: total + n
    )
