"""Match URLs against large rule sets, using an inverted index to avoid a cross join.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to the
index on their tokens, and regular expressions are evaluated only for the resulting candidates.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    struct,
    translate,
    when,
)

from canopygrid.joins import join_dimension, join_spatial_index
from canopygrid.llm.url_rules import TOKEN_SEPARATOR_PATTERN, Rule

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Index key for rules with no literal token. It is added to every URL's tokens.
_CATCH_ALL_TOKEN = ""

_RULE_SCHEMA = pa.schema(
    zip(
        Rule._fields,
        [pa.string(), pa.string(), pa.bool_(), pa.string(), pa.list_(pa.string())],
    )
)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], *, default: str = "allow"
) -> DataFrame:
    """Assign each ``url`` the verdict of the longest matching site rule.

    Falls back to the longest matching pattern rule, then to ``default``. Block rules win ties.
    A null URL, or one without "://", has an empty host and path.

    Returns every row, including duplicates and rows with a null id, with ``page_id``, ``url``,
    ``host``, ``path``, the winning site ``rule`` or ``pattern``, and the ``verdict``.
    """
    url = col("url").cast("string")
    url_or_empty = coalesce(url, lit(""))
    host, path, query = (
        regexp_extract(url_or_empty, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        concat(host, path, query).alias("address"),
        # Salt the key to avoid skew from duplicate or missing URLs.
        F.hash("page_id").alias("salt"),
    )
    tokens = parsed.select(
        "address", "salt", explode(_tokens(col("address"))).alias("token")
    )
    priority = struct("is_site", length("name"), "verdict", "name")
    best_matches = (
        join_spatial_index(tokens, build_rule_index(tokens, rules), ["token"])
        .filter(rlike(col("address"), col("regex")))
        .groupBy("address", "salt")
        .agg(F.max(priority).alias("best"))
    )
    return parsed.join(best_matches, ["address", "salt"], "left").select(
        *("page_id", "url", "host", "path"),
        when(col("best.is_site"), col("best.name")).alias("rule"),
        when(~col("best.is_site"), col("best.name")).alias("pattern"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def build_rule_index(tokens: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Index each rule by its least frequent ``token``, counted in that column of ``tokens``."""
    rules_table = pa.Table.from_pylist([rule._asdict() for rule in rules], _RULE_SCHEMA)
    rule_tokens = tokens.sparkSession.createDataFrame(rules_table)
    rule_tokens = rule_tokens.withColumn("token", explode_outer("tokens")).fillna(
        _CATCH_ALL_TOKEN, "token"
    )
    # Most tokens are numbers and names that appear in no rule, so drop them before the shuffle.
    matched_tokens = join_dimension(
        tokens.select("token"), rule_tokens.select("token"), "token", "left_semi"
    )
    frequency_key = struct(coalesce("count", lit(0)), "token")
    return (
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy("name", "verdict", "is_site", "regex")
        .agg(F.min(frequency_key)["token"].alias("token"))
    )


def _tokens(address: Column) -> Column:
    normalised = lower(regexp_replace(address, TOKEN_SEPARATOR_PATTERN, " "))
    return array_union(split(normalised, " "), array(lit(_CATCH_ALL_TOKEN)))
