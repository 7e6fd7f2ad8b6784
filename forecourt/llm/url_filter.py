"""URL filtering against an arbitrarily large set of allow/block rules on host and path.

Hosts are reversed (``blog.example.com`` becomes ``com.example.blog.``) so that a rule's host is a
prefix of all its subdomains. One range join finds all rule hosts that match each URL, and a second
finds the longest matching rule path for each of them. Only built-in Spark functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.prefix_join import join_prefixes
from forecourt.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    broken by the longer host; a rule listed with both verdicts blocks. If no rule matches, ``rule``
    is null and the verdict is ``default``. Hosts are ASCII-lowercased; nothing else is normalised.

    A URL that is null or has no ``://`` gets an empty host and path; long URLs are never truncated.
    Duplicate rows and null ids are preserved. Rules without a host or verdict are skipped, and
    rules without a path match every path. Other columns are ignored, and either input may be
    empty.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    # Deduplicate per input partition, so that no single task has to re-expand all copies of a row.
    grouped = parsed.withColumn("split", F.spark_partition_id()).groupBy(
        *parsed.columns, "split"
    )
    urls = materialize(grouped.agg(F.count("*").alias("rows")))
    rules = _normalize_rules(rules)

    host_matches = join_prefixes(
        urls.select(
            _reverse_host(F.col("host")).alias("key"), F.struct("*").alias("probe")
        ),
        rules.select(
            F.col("site").alias("prefix"), F.col("site").alias("value")
        ).distinct(),
    )
    # Keep URLs with no matching rule host by giving them an empty site, which matches nothing.
    per_site = host_matches.select("probe", F.explode_outer("stack").alias("site"))
    site = F.coalesce("site", F.lit(""))
    path_matches = join_prefixes(
        materialize(
            per_site.select(_path_key(site, "probe.path").alias("key"), "probe")
        ),
        rules.select(
            _path_key(site, "path").alias("prefix"), F.col("ranked").alias("value")
        ),
    )

    longest_match = F.try_element_at("stack", F.lit(-1))
    classified = path_matches.groupBy("probe").agg(F.max(longest_match).alias("winner"))
    return classified.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "probe.rows"))
    ).select(
        "probe.page_id",
        "probe.host",
        "probe.path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one rule per ``site`` (reversed host) and ``path``; higher ``ranked`` has priority."""
    valid_rules = rules.filter((F.col("host") != "") & F.isnotnull("verdict")).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(
        F.min("verdict")
    )
    unique_rules = valid_rules.groupBy("host", "path").agg(verdict.alias("verdict"))
    rule = F.concat("host", "path")
    lengths = F.length(rule).alias("length"), F.length("host").alias("host_length")
    ranked = F.struct(*lengths, rule.alias("rule"), "verdict").alias("ranked")
    return unique_rules.select(
        _reverse_host(F.col("host")).alias("site"), "path", ranked
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    """Reverse the host's labels, ending each with a dot so that only whole labels match."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(site: Column, path: str) -> Column:
    # '#' is a safe separator because it can't appear in a URL's host or path.
    return F.concat(site, F.lit("#"), path)
