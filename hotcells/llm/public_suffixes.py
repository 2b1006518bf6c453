"""Extract the public suffix and registered domain of a hostname using a table of suffix rules.

Rules use Public Suffix List syntax: ``co.uk`` is a suffix, the wildcard ``*.ck`` makes every name
directly under ``ck`` a suffix, and ``!www.ck`` is an exception to that wildcard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.operators.lookup import lookup_join

# Second-level labels under which ccTLD registries commonly register domains.
SECOND_LEVEL_LABELS = "ac co com edu go gob gouv gov govt mil ne net or org sch".split()


def default_suffix_rules(spark: SparkSession) -> DataFrame:
    """Generate a ``rule`` for each of the ``SECOND_LEVEL_LABELS`` under every two-letter TLD."""
    label_col = F.explode(F.lit(SECOND_LEVEL_LABELS)).alias("label")
    country_code_expr = "chr(ascii('a') + id DIV 26), chr(ascii('a') + id % 26)"
    combinations = spark.range(26 * 26, numPartitions=1).select("id", label_col)
    return combinations.selectExpr(f"concat(label, '.', {country_code_expr}) AS rule")


def read_suffix_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``rule`` from the start of each line of a file, skipping blanks and ``//`` comments."""
    rules = spark.read.text(path).select(
        F.regexp_extract("value", r"^\S*", 0).alias("rule")
    )
    return rules.where("rule != '' AND NOT startswith(rule, '//')")


def with_suffix_and_domain(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suffix`` and ``domain`` columns for the hostname in ``site``. Rows must be distinct.

    Exception rules take precedence, followed by the rule with the most labels. If no rule matches,
    the last label is the suffix. A site that is itself a suffix is also its own domain. There is no
    IDNA normalization, so a Unicode rule does not match a Punycode hostname.
    """
    normalized_rules = rules.selectExpr("lower(rule) AS rule").dropna().distinct()
    parsed_rules = normalized_rules.selectExpr(
        r"regexp_replace(rule, r'^(!|\*\.)', '') AS ending",
        "startswith(rule, '!') AS is_exception",
        "size(split(rule, '[.]')) - int(is_exception) AS labels",
    )
    max_labels = (parsed_rules.agg(F.max("labels")).first()[0] or 0) + 1
    lengths_expr = f"sequence(1, least(size(split(site, '[.]')), {max_labels}))"
    suffixes_expr = f"explode(transform({lengths_expr}, n -> substring_index(site, '.', -n))) AS ending"
    return (
        lookup_join(df.selectExpr("*", suffixes_expr), parsed_rules, ["ending"], "left")
        .groupBy(*df.columns)
        .agg(
            F.expr(
                "coalesce(max(IF(is_exception, labels, NULL)), max(labels), 1) AS labels"
            )
        )
        .selectExpr(
            *df.columns,
            "substring_index(site, '.', -labels) AS suffix",
            "substring_index(site, '.', -labels - 1) AS domain",
        )
    )
