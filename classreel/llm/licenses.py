"""Detect licenses in documents using ordered signature rules. Runs entirely in the JVM with no shuffle.

Each text is tokenized once. Rules are indexed by keyword and evaluated only on a short window of words starting at
each occurrence of their keyword, so hundreds of rules cost little more than one.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

import json
import re
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from classreel.llm.corpus import let, text_or_empty
from classreel.llm.license_rules import BASE_RULES, RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# No pattern may match more words than this.
MAX_MATCH_WORDS = 24

_RULE_SCHEMA = (
    "struct<rule_no: int, label: string, evidence: int, base: boolean, pattern: string>"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``base_matches``, sorted ``labels`` and ``score`` for each row.

    Each match has a ``label``, an ``evidence`` level and zero-based ``start`` and exclusive ``end`` word offsets.
    A match is suppressed by an overlapping match with higher evidence, or by a containing match with equal evidence.
    Ties on identical spans go to the earlier rule.

    ``detections`` holds the remaining labelled matches. ``base_matches`` holds every match of ``base_rules``, including
    suppressed ones. ``labels`` covers both, and ``score`` is their maximum evidence on a scale of 0 to 1. Null or empty
    text yields no words, no matches and a score of 0. Rows are processed independently.
    """
    rules_by_keyword = _index_rules_by_keyword([*base_rules, *rules], len(base_rules))
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )

    def scan_words(words: Column) -> Column:
        def build_result(match_groups: Column) -> Column:
            return struct(
                size(words).cast("long").alias("n_words"),
                _drop_suppressed_matches(match_groups).alias("detections"),
                F.filter(flatten(match_groups), lambda match: match["base"]).alias(
                    "base_matches"
                ),
            )

        return let(_matches_by_position(words, rules_by_keyword), build_result)

    matches_df = docs.select(
        "doc_id",
        inline(
            array(
                let(
                    regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0), scan_words
                )
            )
        ),
    )
    reported_matches = concat("detections", "base_matches")
    labels = sort_array(array_distinct(reported_matches["label"]))
    max_evidence = array_max(reported_matches["evidence"])
    return matches_df.withColumns(
        {"labels": labels, "score": coalesce(max_evidence / 100, lit(0.0))}
    )


def _index_rules_by_keyword(
    rules: Sequence[Rule], num_base_rules: int
) -> dict[str, list[dict]]:
    rules_by_keyword = defaultdict(list)
    for rule_no, rule in enumerate(rules):
        if not re.fullmatch(WORD_PATTERN, rule.keyword) or not re.match(
            r"$| |\( ", rule.pattern.removeprefix(rule.keyword)
        ):
            raise ValueError(
                f"a pattern must start with a plain lower-case word: {rule.pattern!r}"
            )
        fields = {
            "rule_no": rule_no,
            "base": rule_no < num_base_rules,
            "pattern": rf"\A(?:{rule.pattern})(?![^ ])",
        }
        rules_by_keyword[rule.keyword].append(rule._asdict() | fields)
    return rules_by_keyword


def _matches_by_position(
    words: Column, rules_by_keyword: dict[str, list[dict]]
) -> Column:
    """Return matches grouped by start position, in text order, omitting positions with no matches."""
    rule_map = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )

    def find_matches_at(start: Column) -> Column:
        def apply_rule(rule: Column, text: Column) -> Column:
            end = start + regexp_count(
                regexp_substr(text, rule["pattern"]), lit("[^ ]+")
            )
            return (
                rule.dropFields("pattern")
                .withField("start", start)
                .withField("end", end)
            )

        window_text = array_join(F.slice(words, start + 1, MAX_MATCH_WORDS), " ")
        candidates = let(
            window_text,
            lambda text: transform(
                rule_map[words[start]], lambda rule: apply_rule(rule, text)
            ),
        )
        return F.filter(candidates, lambda candidate: candidate["end"].isNotNull())

    keyword_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(list(rules_by_keyword)), pos))
    )
    return F.filter(
        transform(keyword_positions, find_matches_at), lambda matches: size(matches) > 0
    )


def _drop_suppressed_matches(match_groups: Column) -> Column:
    """Return labelled, unsuppressed matches. Only groups less than ``MAX_MATCH_WORDS`` apart can overlap."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        is_longer = other["end"] - other["start"] > match["end"] - match["start"]
        wins_tiebreak = (other["evidence"] == match["evidence"]) & (
            is_longer | (other["rule_no"] < match["rule_no"])
        )
        return (
            overlaps & (other["evidence"] > match["evidence"])
            | contains & wins_tiebreak
        )

    def filter_group(group: Column, index: Column) -> Column:
        def drop_suppressed(nearby_matches: Column) -> Column:
            labelled = F.filter(group, lambda match: match["label"].isNotNull())
            return F.filter(
                labelled,
                lambda match: ~exists(
                    nearby_matches, lambda other: suppresses(other, match)
                ),
            )

        nearby_groups = F.slice(
            match_groups,
            greatest(index + 2 - MAX_MATCH_WORDS, lit(1)),
            2 * MAX_MATCH_WORDS,
        )
        return let(flatten(nearby_groups), drop_suppressed)

    return flatten(transform(match_groups, filter_group))
