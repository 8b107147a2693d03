"""Allow or block URLs by host and path rules, with a sort-merge range join in plain Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains: ``net.example.`` and
``net.example.www.``. Keys that share a prefix form a contiguous interval in sort order, and these
intervals nest. One sweep finds the rule hosts that match each host, and a second finds the rule
paths that match each path. The rules table can be of any size.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from cardrisk.functions.times import floor_div
from cardrisk.operators.groups import join_salted
from cardrisk.operators.ordering import with_global_row_number
from cardrisk.workspace import materialize, settled

ALLOW, BLOCK = "allow", "block"

_ADDRESS = r"://([^/?#]*)([^?#]*)"
_EVENTS_PER_RUN = 128


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _ADDRESS, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _ADDRESS, 2)


def _host_key(host: Column) -> Column:
    reversed_host = concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
    return when(host != "", reversed_host).otherwise("")


def _path_key(host_key: Column | str) -> Column:
    return concat(host_key, lit("/"), "path")


def _advance_stack(stacks: Column, event: Column) -> Column:
    """Append the next stack state: pop ended intervals, then push ``event`` if it is a prefix."""
    active = F.filter(
        element_at(stacks, -1), lambda prefix: event["key"].startswith(prefix["key"])
    )
    stack = when(event["address"].isNull(), array_append(active, event))
    return array_append(stacks, stack.otherwise(active))


def _match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each point's ``address`` and the ``stack`` of prefixes of its ``key``, shortest first.

    Points and distinct prefixes are sorted together and swept in fixed-size runs, so a hot host
    does not cause skew. Each run is seeded with the prefixes that match its first key.
    """
    events = points.unionByName(prefixes, allowMissingColumns=True)
    row_index = col("position") - 1
    ordered = with_global_row_number(events, ["key", col("address").isNotNull()])
    ordered = ordered.withColumn("run", floor_div(row_index, _EVENTS_PER_RUN))
    max_prefix_length = prefixes.agg(F.max(length("key"))).first()[0] or 0
    lengths = sequence(lit(0), least(length("key"), lit(max_prefix_length)))
    first_key_prefixes = (
        ordered.filter(row_index % _EVENTS_PER_RUN == 0)
        .select("run", "key", explode(lengths).alias("length"))
        .select("run", left("key", "length").alias("key"))
    )
    seed_prefixes = join_salted(first_key_prefixes, prefixes, ["key"])
    sorted_events = sort_array(collect_list(struct("position", *events.columns))).alias(
        "event"
    )
    runs = (
        ordered.unionByName(seed_prefixes, allowMissingColumns=True)
        .groupBy("run")
        .agg(sorted_events)
    )
    stack_type = runs.schema["event"].dataType.simpleString()
    stacks = aggregate(
        "event", array(array()).cast(f"array<{stack_type}>"), _advance_stack
    )
    return (
        runs.select("event", F.slice(stacks, 2, size("event")).alias("stack"))
        .select(inline(arrays_zip("event", "stack")))
        .select("event.address", "stack")
        .filter(col("address").isNotNull() & (size("stack") > 0))
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, and build their join keys. Block overrides allow."""
    host, path = (coalesce(name, lit("")) for name in ("host", "path"))
    host_key = _host_key(col("host"))
    return (
        rules.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy(_ascii_lower(host).alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .select(
            host_key.alias("host_key"),
            _path_key(host_key).alias("key"),
            concat("host", "path").alias("rule"),
            "verdict",
        )
    )


@settled
def _find_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` per distinct matched ``host`` and ``path``."""
    rules = materialize(_build_rule_keys(rules))
    address = struct("host", "path").alias("address")
    hosts = addresses.distinct().select(_host_key(col("host")).alias("key"), address)
    paths = (
        _match_prefixes(hosts, rules.select(col("host_key").alias("key")).distinct())
        .select("address", "address.path", explode("stack.key").alias("host_key"))
        .select(_path_key("host_key").alias("key"), "address")
    )
    longest_match = element_at("stack", -1).alias("top")
    matches = (
        _match_prefixes(paths, rules)
        .select("address", longest_match)
        .select("address.*", "top.*")
    )
    best = F.max(struct(length("rule"), length("host_key"), "rule", "verdict")).alias(
        "best"
    )
    best_rules = matches.groupBy("host", "path").agg(best)
    return best_rules.select("host", "path", "best.rule", "best.verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule takes precedence,
    with ties broken by the longer host, then by block over allow. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A null or empty host or path in
    a rule is a wildcard, and rules with a verdict other than allow or block are ignored. Duplicate
    pages are preserved, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    url = col("url")
    added_columns = ("host", "path", "rule", "verdict")
    parsed = pages.drop(*added_columns).select(
        struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    best_rules = _find_best_rules(parsed.drop("row"), rules)
    joined = join_salted(parsed, best_rules, ["host", "path"], "left")
    return joined.fillna({"verdict": default}).select("row.*", *added_columns)
