"""URL lists as of the time of each capture.

A list changes over time: dated entries put a domain or a path on it or take it off again.  The
entries of a pattern become intervals in which it is listed, and an as-of join judges every
capture by the entries that held when it was fetched.

A pattern is a domain, which covers its subdomains, or a host with the first segments of a path.
Every capture is looked up under all patterns that could cover it, so the join is on equal keys;
captures of one busy host can be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Host and path, behind a scheme and a user's name and before a query; a backslash counts as a slash.
URL = r"^[A-Za-z][A-Za-z0-9+.-]*:[/\\]{2,}(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^/\\?#:]*)(?::[^/\\?#]*)?([^?#]*)"


def list_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, since, until) from (pattern, listed, dated): when each pattern was listed.

    ``until`` is exclusive, null if the pattern is still listed.  Entries of equal date apply in
    the order on, off.  Entries without a pattern, a date or a decision are ignored; an entry that repeats
    the one before it changes nothing but splits the interval.
    """
    line = Window.partitionBy("pattern").orderBy("since", F.col("listed").desc())
    known = entries.select(F.lower("pattern").alias("pattern"), "listed", F.col("dated").cast("timestamp").alias("since"))
    return known.dropna().distinct().withColumn("until", F.lead("since").over(line)).where(
        F.col("listed") & (F.col("until").isNull() | (F.col("until") > F.col("since")))).select("pattern", "since", "until")


def covering_patterns(url: Column, depth: int) -> Column:
    """All patterns that cover ``url``: its host's domains, and the host with each start of the path, of up to ``depth`` steps.

    URLs are cut as leniently as browsers do, which also follow those with characters that no URL should hold.
    """
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(F.trim(F.translate(url, "\t\r\n", "")), URL, group), F.lit(""))

    labels = F.split(F.lower(part(1)), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(part(2)), r"[/\\]"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(steps), F.lit(depth))), lambda i: F.concat_ws(
        "/", F.array_join(labels, "."), F.slice(steps, 1, i)))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched, listed, pattern, since) for every row of ``captures``.

    ``pattern`` is the longest one that covered the capture when it was fetched (ties: the first
    in order), with the start of its interval; both are null if none did.  A capture without
    a URL or a time is not listed.  Repeated rows return one row each; other columns are ignored.
    """
    # No pattern is deeper than this, so long paths cost no more than short ones.
    depth = max(entries.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0, 0)
    own = captures.select("page_id", "url", F.col("fetched").cast("timestamp").alias("fetched"))
    visits = own.select("url", "fetched").dropna().distinct().select(
        "url", "fetched", F.explode(covering_patterns(F.col("url"), depth)).alias("key"))
    active = list_intervals(entries)
    held = (visits["key"] == active["pattern"]) & (visits["fetched"] >= active["since"]) & (
        active["until"].isNull() | (visits["fetched"] < active["until"]))
    found = visits.join(active, held).groupBy(F.col("url").alias("of"), F.col("fetched").alias("at")).agg(
        F.min(F.struct((-F.length("pattern")).alias("rank"), "pattern", "since")).alias("best"))
    return own.join(found, (own["url"] == found["of"]) & (own["fetched"] == found["at"]), "left").select(
        "page_id", "url", "fetched", F.col("best").isNotNull().alias("listed"), "best.pattern", "best.since")
