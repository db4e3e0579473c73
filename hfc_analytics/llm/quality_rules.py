"""Heuristic quality filters, applied as a cascade in descending order of rejections per unit of compute time."""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from hfc_analytics.llm.frames import Columns, add_text_columns, map_chunks, text_bytes

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5


class TextMetrics:
    """Metrics of one UTF-8 text for use in quality rules. Each metric is computed lazily and cached."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """Number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text.translate(None, _WHITE_SPACE).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        """Number of markup symbols."""
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of duplicate lines, excluding first occurrences."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        """Number of bytes in duplicate lines, excluding first occurrences."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated 5-grams, including first occurrences."""
        ngrams = list(
            zip(*(self.words[shift:] for shift in range(_REPEAT_WORDS)), strict=False)
        )
        if len(set(ngrams)) == len(ngrams):
            return 0
        is_repeated = (
            np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams)) > 1
        )
        return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WORDS, bool)))

    @cached_property
    def n_upper_words(self) -> int:
        """Number of words whose ASCII letters are all uppercase."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_letter_words(self) -> int:
        """Number of words containing an ASCII letter or any non-ASCII character."""
        non_letters = bytes(
            code
            for code in range(128)
            if not chr(code).isalpha() and code not in _WHITE_SPACE
        )
        return len(self.text.translate(None, non_letters).split())


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for one rule on a sample: texts evaluated, texts rejected and elapsed time."""

    rule: Rule
    seen: int = 0
    rejected: int = 0
    seconds: float = 0.0

    @property
    def rejection_per_cost(self) -> float:
        """Rejections per second. The count is smoothed by 0.5 so that rules with no rejections are ranked by cost."""
        return (self.rejected + 0.5) / max(self.seconds, 1e-9)


# Adapted from the Gopher quality filters (Rae et al., 2021), omitting the English-specific rules.
RULES = (
    Rule("too_few_words", lambda text: text.n_words < 10),
    Rule(
        "repeated_passages", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
    Rule(
        "repeated_lines", lambda text: 100 * text.dup_line_bytes > 30 * len(text.text)
    ),
    Rule("too_many_symbols", lambda text: 100 * text.n_symbols > 10 * text.n_words),
    Rule(
        "odd_word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule(
        "too_few_letter_words",
        lambda text: 100 * text.n_letter_words < 60 * text.n_words,
    ),
    Rule("mostly_capitals", lambda text: 100 * text.n_upper_words > 50 * text.n_words),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleProfile]:
    """Profile each rule in isolation on about ``sample_rows`` random texts and rank by rejections per second.

    Metrics in ``report`` are computed for every text anyway, so they are excluded from the timings. The input order
    is preserved for ties, and for all rules if the table is empty.
    """

    def profile_chunk(texts: list[bytes]) -> Columns:
        rejected = np.zeros(len(rules), np.int64)
        seconds = np.zeros(len(rules))
        for text in texts:
            report_metrics = TextMetrics(text)
            _get_metric_values(report_metrics, report)
            for rule_idx, rule in enumerate(rules):
                rule_metrics = TextMetrics(text)
                vars(rule_metrics).update(vars(report_metrics))
                start_time = time.perf_counter()
                is_rejected = rule.rejects(rule_metrics)
                seconds[rule_idx] += time.perf_counter() - start_time
                rejected[rule_idx] += is_rejected
        return range(len(rules)), [len(texts)] * len(rules), rejected, seconds

    sample = docs.select(text_bytes()).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    stats = map_chunks(
        sample, profile_chunk, "rule int, seen long, rejected long, seconds double"
    )
    totals = {
        rule_idx: sums
        for rule_idx, *sums in stats.groupBy("rule")
        .sum("seen", "rejected", "seconds")
        .collect()
    }
    profiles = (
        RuleProfile(rule, *totals.get(rule_idx, ()))
        for rule_idx, rule in enumerate(rules)
    )
    return sorted(profiles, key=lambda profile: -profile.rejection_per_cost)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], *, report: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the rules in order, stopping at the first rejection, and add ``failed_rule`` and ``kept`` columns.

    Also adds a column for each ``TextMetrics`` metric named in ``report``. All metrics are 0 for null or empty text.
    """

    def evaluate_chunk(texts: list[bytes]) -> Columns:
        rows = []
        for metrics in map(TextMetrics, texts):
            failed_rule = next(
                (rule.name for rule in rules if rule.rejects(metrics)), None
            )
            rows.append(
                (*_get_metric_values(metrics, report), failed_rule, failed_rule is None)
            )
        return list(zip(*rows, strict=True))

    metrics_schema = "".join(f"{name} long, " for name in report)
    return add_text_columns(
        docs, evaluate_chunk, f"{metrics_schema}failed_rule string, kept boolean"
    )


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Order the rules with ``profile_rules``, then run ``apply_rules`` on every row.

    Sampling only affects rule order, so it never changes ``kept``. It can change ``failed_rule`` if several rules fail.
    """
    profiles = profile_rules(docs, rules, report=report, sample_rows=sample_rows)
    return apply_rules(docs, [profile.rule for profile in profiles], report=report)


def _get_metric_values(metrics: TextMetrics, names: Sequence[str]) -> list[int]:
    return [getattr(metrics, name) for name in names]
