"""Detect licence notices by sentence matching, using only column expressions and no shuffle.

Each text is split into sentences, each sentence is normalised and mapped to the ids of the known
licence sentences it contains, and the id sequence is matched against ordered rules (based on
German, Manabe and Inoue, "A sentence-matching method for automatic license identification", 2010).
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import ConfigError
from tailwatch.frames import evaluate_once
from tailwatch.llm.corpus import Corpus, bind_once, text_or_empty
from tailwatch.llm.licence_rules import (
    CATEGORIES,
    CONTEXT_PATTERNS,
    LEGAL_WORDING_PATTERN,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

_UNKNOWN = "unknown"
_NON_LEGAL_SENTENCE_ID = "-"

# A single line break does not end a sentence, because notices are usually wrapped. Nor does `v.`.
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*+\n"
_NORMALISATIONS = (
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))v *+(?=\d)", " version "),
    (r"(?<=\d)\.0\b", ""),
    (r" +", " "),
)


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    legal_words: Sequence[str] | None = None,
    max_gap: int = 2,
) -> DataFrame:
    """Detect the licences in each text and add the following columns.

    - `licences`: the distinct licences whose rule matched, in order of appearance. Up to `max_gap`
      unrecognised sentences, such as list numbers, may separate consecutive sentences of a rule.
    - `category`: the most restrictive of their categories. If no rule matched, it is `unknown` for
      a text that has legal wording and `none` otherwise.
    - `sentence_ids`: the ids of the legal sentences in order, as evidence.
    - `n_unknown`: the number of those sentences that are unrecognised.

    `legal_words` is only a prefilter for speed: sentences without any of them are skipped, so every
    match of `sentence_patterns` must contain one. By default, only the built-in patterns use one.

    Null or empty text has the category `none`. Rows are processed independently, so null or
    duplicate ids and empty tables pass through.
    """
    for rule in rules:
        if missing := set(rule.sentences.replace("?", "").split()) - set(
            sentence_patterns
        ):
            raise ConfigError(
                f"the rule for {rule.licence} names unknown sentences: {missing}"
            )
        if rule.category not in CATEGORIES:
            raise ConfigError(
                f"the category of {rule.licence} must be one of {CATEGORIES}"
            )
    if legal_words is None:
        legal_words = LEGAL_KEYWORDS if sentence_patterns == SENTENCE_PATTERNS else ()
    corpus = Corpus(docs)
    ids = bind_once(
        F.lower(text_or_empty()),
        lambda text: _classify_sentences(text, sentence_patterns, legal_words),
    )
    rows = evaluate_once(corpus.rows, ids=ids)
    id_sequence = F.concat(F.lit(" "), F.array_join("ids", " "), F.lit(" "))
    matched = _matched_pattern_indices(
        id_sequence,
        [_build_rule_pattern(rule, max_gap) for rule in rules],
        "(?<= )",
        "",
    )
    rows = evaluate_once(
        rows,
        matched=matched,
        sentence_ids=F.array_remove("ids", _NON_LEGAL_SENTENCE_ID),
    )

    def lookup_matched(rule_values: list) -> Column:
        return F.transform("matched", lambda index: F.get(F.lit(rule_values), index))

    strictest_index = F.array_min(
        lookup_matched([CATEGORIES.index(rule.category) for rule in rules])
    )
    fallback_category = F.when(F.size("sentence_ids") > 0, _UNKNOWN).otherwise("none")
    rows = rows.withColumns(
        {
            "licences": F.array_distinct(
                lookup_matched([rule.licence for rule in rules])
            ),
            "category": F.coalesce(
                F.get(F.lit(list(CATEGORIES)), strictest_index), fallback_category
            ),
            "n_unknown": F.size(
                F.filter("sentence_ids", lambda sentence_id: sentence_id == _UNKNOWN)
            ),
        }
    )
    return corpus.result(rows, "licences", "category", "sentence_ids", "n_unknown")


def _classify_sentences(
    text: Column, sentence_patterns: Mapping[str, str], legal_words: Sequence[str]
) -> Column:
    """Return the sentence ids of a lower-cased text, or an empty array if it has no legal words."""

    def has_legal_word(segment: Column) -> Column:
        return (
            reduce(or_, map(segment.contains, legal_words))
            if legal_words
            else F.lit(True)
        )

    def matches_context(sentence_id: Column, sentence: Column) -> Column:
        return reduce(
            and_,
            [
                (sentence_id != key) | sentence.rlike(p)
                for key, p in CONTEXT_PATTERNS.items()
            ],
        )

    def classify_sentence(sentence: Column) -> Column:
        normalised = reduce(
            lambda s, rule: F.regexp_replace(s, *rule), _NORMALISATIONS, sentence
        )
        indices = _matched_pattern_indices(
            normalised, list(sentence_patterns.values()), r"(?<![^ ])", r"(?![^ ])"
        )
        candidate_ids = F.transform(
            indices, lambda index: F.get(F.lit(list(sentence_patterns)), index)
        )
        known_ids = F.filter(
            candidate_ids, lambda sentence_id: matches_context(sentence_id, sentence)
        )
        fallback_id = F.when(sentence.rlike(LEGAL_WORDING_PATTERN), _UNKNOWN).otherwise(
            _NON_LEGAL_SENTENCE_ID
        )
        ids = bind_once(
            known_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(fallback_id)),
        )
        return F.when(has_legal_word(sentence), ids).otherwise(
            F.lit([_NON_LEGAL_SENTENCE_ID])
        )

    sentence_ids = F.flatten(
        F.transform(F.split(text, _SENTENCE_BREAK_PATTERN), classify_sentence)
    )
    return F.when(has_legal_word(text), sentence_ids).otherwise(F.array())


def _matched_pattern_indices(
    text: Column, patterns: Sequence[str], prefix: str, suffix: str
) -> Column:
    """Return the pattern index for each leftmost match. Ties go to the earlier pattern."""
    matches = F.regexp_extract_all(
        text, F.lit(f"{prefix}(?:{'|'.join(patterns)}){suffix}"), 0
    )

    def find_pattern_index(match: Column) -> Column:
        cases = [
            F.when(match.rlike(f"^(?:{p})$"), index) for index, p in enumerate(patterns)
        ]
        return F.coalesce(*cases)

    return F.transform(matches, find_pattern_index)


def _build_rule_pattern(rule: LicenceRule, max_gap: int) -> str:
    """Build a regex that matches the rule in a sequence of space-terminated sentence ids."""
    first_id, *remaining_ids = rule.sentences.split()
    gap = f"(?:(?:{_NON_LEGAL_SENTENCE_ID}|{_UNKNOWN}) ){{0,{max_gap}}}"
    return f"{re.escape(first_id)} " + "".join(
        f"(?:{gap}{re.escape(sentence_id.rstrip('?'))} )"
        + "?" * sentence_id.endswith("?")
        for sentence_id in remaining_ids
    )
