"""Quality filtering by weak supervision, using only Spark SQL expressions.

Each rule votes for a document, votes against it, or abstains. Expectation-maximisation estimates each rule's
reliability from their agreement, without labels (Dawid and Skene, 1979). A document is scored by its posterior
probability of being good, so a single negative vote from an unreliable rule does not filter it out.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    least,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    replace,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quizcrate.llm.frames import (
    WHITE_SPACE,
    let,
    normalize_whitespace,
    sanitize_text,
    with_struct_fields,
)

WINDOW_WORDS = 8
AGAINST, ABSTAIN, FOR = range(3)
# Texts that are too short to score or highly repetitive are always rejected.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """SQL predicates on the columns added by ``with_text_metrics``. The rule abstains when neither is true."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.against), AGAINST)
            .when(expr(self.in_favour), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words < 20"),
    Rule("repeated_windows", "n_repeat_words > 0.3 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.4 * n_lines"),
    Rule("vocabulary", "n_distinct_words < least(0.3 * n_words, 5 * sqrt(n_words))"),
    Rule("symbols_per_word", "n_symbols > 0.1 * n_words"),
    Rule("symbols_per_character", "n_symbols > 0.05 * word_chars"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("words_without_letters", "n_unlettered_words > 0.25 * n_words"),
    Rule("digits", "n_digits > 0.3 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * n_letters"),
    Rule("exclamations", "n_exclamations > 0.2 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("sentence_length", "n_stops NOT BETWEEN 0.005 * n_words AND 0.6 * n_words"),
    Rule("line_length", "n_words < 4 * n_lines"),
    Rule(
        "line_ends", "n_ended_lines < 0.25 * n_lines", "n_ended_lines > 0.95 * n_lines"
    ),
)


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed over the full text. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by any eight-word window
    that occurs more than once in the text.
    """
    return with_struct_fields(
        documents, let(sanitize_text(), lambda text: let(_split_text(text), _counts))
    )


def _split_text(text: Column) -> Column:
    def build_parts(padded: Column) -> Column:
        return struct(
            padded.alias("spaced"),
            array_remove(split(padded, " "), "").alias("words"),
            F.filter(
                split(text, "\n"), lambda line: ltrim(line, lit(WHITE_SPACE)) != ""
            ).alias("lines"),
            # Keep only uppercase letters, digits and punctuation, which are much cheaper to scan than the full text.
            regexp_replace(padded, r"[ a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias(
                "marks"
            ),
        )

    return let(concat(lit(" "), normalize_whitespace(text), lit(" ")), build_parts)


def _counts(parts: Column) -> Column:
    padded = parts["spaced"]
    words = parts["words"]
    lines = parts["lines"]

    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(parts["marks"], f"[^{char_class}]+", ""))

    def build_metrics(word_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_unlettered_words": regexp_count(padded, lit(r" [^ \p{L}\p{M}]++(?= )")),
            "n_lines": size(lines),
            "n_ended_lines": size(F.filter(lines, _ends_a_sentence)),
            "n_letters": word_chars - count_chars(r"\P{L}"),
            "n_capitals": count_chars(r"\p{L}"),
            "n_digits": count_chars(r"\p{Nd}"),
            "n_stops": count_chars(".!?。！？؟।"),
            "n_exclamations": count_chars("!！"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(F.length(replace(padded, lit(" "))), build_metrics)


def _ends_a_sentence(line: Column) -> Column:
    return right(line, lit(8)).rlike(r"""[.!?…:;。！？؟।]["'”’»)\s]*$""")


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows. Hashes cheaply rule out most windows; comparing the rest as text is exact."""

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated(hashes: Column) -> Column:
        # Pack the upper half of the hash and the window start into one long, which sorts much faster than a struct.
        packed = transform(
            hashes,
            lambda hash_value, i: shiftleft(shiftright(hash_value, 32), 32) + i + 1,
        )
        candidates = _filter_duplicates_by_key(
            packed, lambda value: shiftright(value, 32)
        )
        windows = transform(
            candidates,
            lambda value: build_window(value.bitwiseAND(0xFFFFFFFF).cast("int")),
        )
        starts = sort_array(
            _filter_duplicates_by_key(windows, lambda window: window["words"])["start"]
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(starts, count_covered)
        )

    return when(size(words) <= WINDOW_WORDS, 0).otherwise(
        let(_window_hashes(words), count_repeated)
    )


def _window_hashes(words: Column) -> Column:
    """Hash each word once, then combine pairs of span hashes into window hashes, up to doubling the span each step."""

    def extend(hashes: Column, step: int) -> Column:
        slices = (
            F.slice(hashes, start, size(hashes) - step) for start in (1, 1 + step)
        )
        return zip_with(
            *slices, lambda first, second: first.bitwiseXOR(shiftleft(second, step))
        )

    hashes, length = transform(words, lambda word: xxhash64(word.cast("binary"))), 1
    while step := min(length, WINDOW_WORDS - length):
        hashes, length = let(hashes, partial(extend, step=step)), length + step
    return hashes


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` occurs more than once. Sorting the elements must make equal keys adjacent."""

    def filter_sorted(ordered: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(get(ordered, i - 1))) | (
                key(value) == key(get(ordered, i + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(sort_array(values), filter_sorted)


@dataclass(frozen=True)
class VoteModel:
    """Label model in which ``evidence[rule][vote]`` is a vote's contribution to the log odds of a good document.

    ``accuracies`` holds the estimated accuracy of each rule that voted at least once.
    """

    rules: Sequence[Rule]
    prior_log_odds: float
    evidence: list[list[float]]
    accuracies: dict[str, float]

    def probability(self) -> Column:
        terms = [
            lit(weights)[rule.vote()]
            for rule, weights in zip(self.rules, self.evidence, strict=True)
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds))))


def fit_vote_model(
    metrics: DataFrame, rules: Sequence[Rule] = RULES, iterations: int = 200
) -> VoteModel:
    """Estimate each rule's reliability in a single pass over all documents.

    Only one count per vote pattern is collected. The number of patterns is bounded by the rules, not the corpus size.
    """
    patterns = sorted(
        metrics.groupBy(array(*[rule.vote() for rule in rules])).count().collect()
    )
    votes = np.array([pattern for pattern, _ in patterns], int).reshape(-1, len(rules))
    counts = np.array([count for _, count in patterns], float)
    one_hot = np.eye(3)[votes]

    p_good = 1 / (1 + 50.0 ** ((votes == AGAINST).sum(axis=1) - 1))
    for _ in range(iterations):
        n_good = np.tensordot(counts * p_good, one_hot, 1)
        n_bad = np.tensordot(counts * (1 - p_good), one_hot, 1)
        evidence = _smoothed_log_probabilities(n_good) - _smoothed_log_probabilities(
            n_bad
        )
        # Constrain the signs so votes cannot flip meaning and abstaining never counts against a document. Otherwise
        # a clean corpus would be split in two on some harmless feature, and one part labelled bad.
        evidence = np.clip(evidence, [-np.inf, 0, 0], [0, np.inf, np.inf])
        prior = max(np.log((counts @ p_good + 1) / (counts @ (1 - p_good) + 1)), 0.0)
        p_good = 1 / (1 + np.exp(-prior - np.tensordot(one_hot, evidence, 2)))

    correct = n_good[:, FOR] + n_bad[:, AGAINST]
    wrong = n_good[:, AGAINST] + n_bad[:, FOR]
    accuracies = {
        rule.name: float(hit / (hit + miss))
        for rule, hit, miss in zip(rules, correct, wrong)
        if hit + miss
    }
    return VoteModel(rules, float(prior), evidence.tolist(), accuracies)


def _smoothed_log_probabilities(
    counts: np.ndarray, smoothing: float = 0.1
) -> np.ndarray:
    return np.log(
        (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    )


def score_quality(
    metrics: DataFrame, model: VoteModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, the posterior ``quality``, and ``kept`` (not failed and ``quality >= min_probability``).

    Null and empty texts fail. Duplicate rows each count towards the model and get the same result.
    """
    scored = metrics.withColumns(
        {"base_failed": expr(BASE_FAILED), "quality": model.probability()}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )
