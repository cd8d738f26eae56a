"""Judging page captures by the URL lists of their day.

URL lists change: a domain is listed, taken off and listed again. A crawl must be filtered by what the lists said when a
page was fetched, not by what they say today. List changes are therefore turned into validity intervals, and an as-of
join evaluates every capture against the entries that were active at its fetch time.

An entry is a domain, which covers its subdomains too, or a domain with the first folders of a path. All that could
cover a URL can be spelled out from the URL itself, so the join is an equality on the entry; and as intervals are laid
out by period, a capture meets only those of its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days of a period. A capture is compared with the intervals that touch its period.
PERIOD_DAYS = 30


def _period(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / (PERIOD_DAYS * 86400))


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; empty if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)", 1)
    return F.regexp_replace(host, r"\.$", "")


def covering_entries(url: Column, folders: int = 0) -> Column:
    """Every list entry that would cover a URL: its host, the domains above it, and the host with the first one to
    ``folders`` parts of the path, of which the last can be a page."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    if not folders:
        return domains
    path = F.regexp_extract(F.trim(url), r"^[^/?#]*//[^/?#]*/([^?#]*)", 1)
    parts = F.slice(F.filter(F.split(path, "/"), lambda x: x != ""), 1, folders)
    prefixes = F.transform(parts, lambda _, i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/")))
    return F.concat(domains, prefixes)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was active: ``list_name``, ``entry``, ``active_from`` and ``active_until`` (exclusive, null while
    it still is), from rows of ``list_name``, ``entry``, ``changed_at`` and ``listed``.

    A change holds until the entry's next one in that list. Of changes at the same time, a listing wins. Rows with a
    null have no effect. Hosts are compared without case, paths with it. An entry names a host, a folder or a page; a scheme
    before it and slashes after it make no difference. The next change is looked for within a period first and then among the first ones of later
    periods, so an entry that changes very often is spread over tasks.
    """
    place = F.regexp_replace(F.trim("entry"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//|/+$", "")
    host = F.substring_index(place, "/", 1)
    entry = F.concat(F.lower(host), F.substr(place, F.length(host) + 1))
    known = changes.select("list_name", entry.alias("entry"), "changed_at", "listed").dropna()
    known = known.groupBy("list_name", "entry", "changed_at").agg(F.max("listed").alias("listed"))
    known = known.withColumn("period", _period(F.col("changed_at")))
    keys = ["list_name", "entry"]
    firsts = known.groupBy(*keys, "period").agg(F.min("changed_at").alias("first_at"))
    later = firsts.select(*keys, "period", F.lead("first_at").over(
        Window.partitionBy(*keys).orderBy("period")).alias("later_at"))
    following = F.lead("changed_at").over(Window.partitionBy(*keys, "period").orderBy("changed_at"))
    return (known.withColumn("next_at", following).join(later, [*keys, "period"]).where("listed")
            .select(*keys, F.col("changed_at").alias("active_from"),
                    F.coalesce("next_at", "later_at").alias("active_until")))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at``, ``host``, ``blocked``, and the ``lists`` and ``entries`` that covered it.

    A URL without a host, a null URL and a capture without a fetch time are covered by nothing. Repeated captures are
    judged once. Without any entry, nothing is blocked.
    """
    intervals = validity_intervals(changes).checkpoint()
    bounds = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1), F.max("active_from")).first()
    folders = max(bounds[0] or 0, 0)
    newest = captures.agg(F.max("fetched_at")).first()[0]
    laid_out = intervals.where(F.col("active_from") <= F.lit(newest)).withColumn("period", F.explode(F.sequence(
        _period(F.col("active_from")),
        _period(F.least(F.coalesce("active_until", F.lit(newest)), F.lit(newest))))))
    asked = (captures.select("page_id", "url", "fetched_at")
             .withColumn("entry", F.explode_outer(F.array_distinct(covering_entries(F.col("url"), folders))))
             .withColumn("period", _period(F.col("fetched_at"))))
    active = ((F.col("fetched_at") >= F.col("active_from"))
              & (F.col("active_until").isNull() | (F.col("fetched_at") < F.col("active_until"))))
    met = asked.alias("a").join(laid_out.alias("i"), (F.col("a.entry") == F.col("i.entry"))
                                & (F.col("a.period") == F.col("i.period")) & active, "left")
    return (met.groupBy("page_id", "url", "fetched_at")
            .agg(F.sort_array(F.collect_set("list_name")).alias("lists"),
                 F.sort_array(F.collect_set("i.entry")).alias("entries"))
            .select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"),
                    (F.size("lists") > 0).alias("blocked"), "lists", "entries"))
