"""Labelling free text by ordered keyword rules."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE_RULE_LIMIT = 1000

_RULE_ARRAY_SCHEMA = "array<struct<rule_id: bigint, label: string, keyword: string>>"
_PREFIX_LENGTH = 3


class KeywordRules:
    """A table of rules: rule_id, rule_set, keyword and label. A lower `rule_id` takes precedence.

    Up to `inline_limit` rules are inlined in the query plan as a literal, so that labelling needs no
    shuffle. A larger table is joined instead, with the same results.
    """

    def __init__(self, rules: DataFrame, inline_limit: int = INLINE_RULE_LIMIT):
        self.table = rules
        collected_rules = rules.orderBy("rule_id").take(inline_limit + 1)
        self._inline = collected_rules if len(collected_rules) <= inline_limit else None

    def label(
        self,
        rows: DataFrame,
        key: str,
        terms: Column,
        rule_set: str,
        into: str,
        first_term_wins: bool = False,
        whole_term: bool = False,
    ) -> DataFrame:
        """Add the column `into` with each row's label from `rule_set`, or null if no rule matches.

        `key` identifies a row and `terms` is its array of lower-case strings. A rule matches a term
        that contains its keyword, or equals it if `whole_term` is set. The lowest `rule_id` matching
        any term is applied. With `first_term_wins`, only the first matching term is considered.
        """
        match_fn = F.equal_null if whole_term else F.contains
        if self._inline is None:
            rules = self.table.where(F.col("rule_set") == rule_set)
            exploded_terms = rows.select(
                key, F.posexplode(terms).alias("place", "term")
            )
            matches = exploded_terms.join(
                _best_rule_per_term(exploded_terms, rules, match_fn), "term"
            )
            best_match = F.min_by(
                "rule.label", "place" if first_term_wins else "rule.rule_id"
            )
            return rows.join(
                matches.groupBy(key).agg(best_match.alias(into)), key, "left"
            )

        selected_rules = [
            rule.asDict() for rule in self._inline if rule.rule_set == rule_set
        ]
        rules = F.from_json(F.lit(json.dumps(selected_rules)), _RULE_ARRAY_SCHEMA)

        def find_best_rule(term: Column) -> Column:
            return F.get(F.filter(rules, lambda rule: match_fn(term, rule.keyword)), 0)

        matches = F.array_compact(F.transform(terms, find_best_rule))
        best_match = F.get(matches, 0) if first_term_wins else F.array_min(matches)
        return rows.withColumn(into, best_match["label"])


def _best_rule_per_term(
    exploded_terms: DataFrame,
    rules: DataFrame,
    match_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Find the best rule for each distinct term, comparing only keywords whose prefix occurs in it."""
    ngrams = (
        exploded_terms.select("term")
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("term") + 1)))
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(_PREFIX_LENGTH))))
        .select("term", F.substr("term", "start", "length").alias("stem"))
    )
    return (
        ngrams.join(
            rules.withColumn("stem", F.substring("keyword", 1, _PREFIX_LENGTH)), "stem"
        )
        .where(match_fn(F.col("term"), F.col("keyword")))
        .groupBy("term")
        .agg(F.min(F.struct("rule_id", "label")).alias("rule"))
    )
