"""Hash-based URL allowlist and blocklist matching, using only built-in Spark functions.

Each URL is expanded into match candidates, each a host suffix followed by a path prefix. The
candidates are equi-joined to the rules on the first four bytes of their SHA-256 digests. Matches
are then verified against the full digest, and the longest matching rule takes precedence.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows
from bazaargraph.llm.corpus import unused_column_name
from bazaargraph.operators.joins import broadcast_or_salted_join

ALLOW, BLOCK = "allow", "block"

# Number of leading hex digits of the digest used as the join key.
SHORT_HASH_DIGITS = 8

_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from one or more ``(verdict, host, path)`` rules."""
    rows = [dict(zip(("verdict", "host", "path"), map(F.lit, rule))) for rule in rules]
    return spark.range(0, 1, 1, 1).select(explode_rows(*rows))


def _string_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_digests(df: DataFrame, host_col: str, path_col: str) -> DataFrame:
    # Hosts never contain "#", so it separates the host from the path even without a leading slash.
    hashed = df.withColumn(
        "digest", F.sha2(F.concat(host_col, F.lit("#"), path_col), 256)
    )
    short_hash = F.conv(F.left("digest", F.lit(SHORT_HASH_DIGITS)), 16, 10).cast("long")
    return hashed.withColumns({"short_hash": short_hash, "digest": F.unhex("digest")})


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        valid_rules.select(
            _ascii_lower(F.col("host")),
            _string_or_empty("path"),
            F.col("verdict") == BLOCK,
        )
        .toDF("host", "path", "blocks")
        .groupBy("host", "path")
        .agg(F.max("blocks").alias("blocks"))
    )


def _with_match_candidates(
    urls: DataFrame, max_labels: int, max_slashes: int, path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into each host ``suffix`` and path ``prefix`` that could match a rule.

    Either column is null if it has no candidates. Paths are truncated after each of their first
    ``max_slashes`` slashes, and at the ``path_lengths`` of rules that do not end in a slash.
    """

    def segment_counts(
        text: str, delimiter: str, offset: int, max_count: int
    ) -> Column:
        n_delimiters = F.length(text) - F.length(F.replace(text, F.lit(delimiter)))
        return F.array_remove(
            F.sequence(F.lit(0), F.least(n_delimiters + offset, F.lit(max_count))), 0
        )

    def substring_index(text: str, delimiter: str, count: Column) -> Column:
        return F.call_function("substring_index", F.col(text), F.lit(delimiter), count)

    suffixes = F.transform(
        segment_counts("host", ".", 1, max_labels),
        lambda n: substring_index("host", ".", -n),
    )
    dir_prefixes = F.transform(
        segment_counts("path", "/", 0, max_slashes),
        lambda n: F.concat(substring_index("path", "/", n), F.lit("/")),
    )
    valid_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length("path")
    )
    prefixes = F.array_union(
        dir_prefixes, F.transform(valid_lengths, lambda n: F.left("path", n))
    )
    return urls.withColumn("prefix", F.explode_outer(prefixes)).withColumn(
        "suffix", F.explode_outer(suffixes)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, verdict)`` for each distinct ``(page_id, url)``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. Long URLs are not truncated, and other input columns are ignored.

    A ``(verdict, host, path)`` rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest ``rule`` (host plus path) takes precedence, with ties broken
    by the longer host. A rule listed with both verdicts blocks, and a null path is treated as
    empty. Rules with no host or an unknown verdict are ignored. If no rule matches, ``rule`` is
    null and the verdict is ``default``.
    """
    rules = _deduplicate_rules(rules)
    is_directory = F.col("path").endswith("/")
    n_rules, max_labels, max_slashes, path_lengths = rules.agg(
        F.count("*"),
        F.max(F.regexp_count("host", F.lit(r"\."))) + 1,
        F.max(F.when(is_directory, F.regexp_count("path", F.lit("/")))),
        F.collect_set(F.when(~is_directory, F.length("path"))),
    ).first()
    precedence = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        "blocks",
    )
    rule_index = _with_digests(rules, "host", "path").select(
        "short_hash", F.col("digest").alias("rule_digest"), precedence.alias("ranked")
    )

    urls = pages.select(
        "page_id",
        "url",
        _ascii_lower(
            F.regexp_extract(_string_or_empty("url"), _HOST_AND_PATH, 1)
        ).alias("host"),
        F.regexp_extract(_string_or_empty("url"), _HOST_AND_PATH, 2).alias("path"),
    )
    candidates = _with_match_candidates(
        urls, max_labels or 0, max_slashes or 0, sorted(path_lengths)
    )
    candidate_hashes = _with_digests(candidates, "suffix", "prefix").drop(
        "suffix", "prefix"
    )
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), F.col("ranked"))
    best_match = F.col("best")
    rule = F.concat(
        F.right("host", best_match["host_length"]),
        F.left("path", best_match["length"] - best_match["host_length"]),
    )
    verdict = (
        F.when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return (
        broadcast_or_salted_join(
            candidate_hashes,
            rule_index,
            n_rules,
            "short_hash",
            F.struct("page_id", "url"),
            "left",
        )
        .groupBy(*urls.columns)
        .agg(F.max(verified_match).alias("best"))
        .select(*urls.columns, rule.alias("rule"), verdict.alias("verdict"))
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Drop the rows of ``pages`` that ``classify_urls`` blocks, keeping all columns."""
    join_key = F.struct("page_id", "url")
    key_name = unused_column_name(pages, "page")
    blocked = classify_urls(pages, rules, default).filter(F.col("verdict") == BLOCK)
    return pages.join(
        blocked.select(join_key.alias(key_name)),
        join_key == F.col(key_name),
        "left_anti",
    )
