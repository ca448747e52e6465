"""URL filtering with block decisions that reach all aliases of a page.

Rules name a host and a path. Pages that a redirect or a canonical link joins are one
page under several addresses; if a rule blocks one address, the others are blocked
too, unless a rule allows them by name.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut
from ledgerflow.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Comments and elements whose content is text, and the tags that can name another address of the page.
_TAG = re.compile(r"""(?is)<!--.*?(?:-->|\Z)|<(script|style|template|textarea|title)\b.*?(?:</\1\s*>|\Z)|<(link|meta|base)\b((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_ATTRIBUTE = re.compile(r"""(?s)([^\s"'>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_REFRESH = re.compile(r"""(?i)\burl\s*=\s*["']?\s*([^"']+)""")


def link_targets(html: str | None, url: str | None) -> list[str]:
    """Where a page's canonical links and redirects lead, as whole URLs."""
    if not html or not url or "://" not in url:
        return []
    base, found = url, []
    for tag in _TAG.finditer(html):
        kind = (tag[2] or "").lower()
        held = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(tag[3] or "")}
        refresh = kind == "meta" and held.get("http-equiv", "").strip().lower() == "refresh" and _REFRESH.search(held.get("content", ""))
        if kind == "base" and base is url and "href" in held:
            base = _joined(url, held["href"]) or url
        elif kind == "link" and "canonical" in held.get("rel", "").lower().split():
            found.append(held.get("href", ""))
        elif refresh:
            found.append(refresh[1])
    return [target for link in found if link.strip() and (target := _joined(base, link))]


def _joined(base: str, link: str) -> str | None:
    """The URL a link leads to; None for one that is not well formed."""
    try:
        return urljoin(base, link.strip())
    except ValueError:
        return None


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains, to paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, query or fragment, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """A URL without what servers redirect away: scheme, ``www.`` or ``m.``, a closing slash, ``.html``, tracking and fragment."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^#?]*\?([^#]*)", 1), r"(^|&)(utm_[^&=]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", "")
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/|/index\.html?|\.html?)$", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(url.contains("://"), F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does. Of two equal ones, allow wins."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict on every page's URL.

    Takes ``page_id``, ``url`` and ``html``. Returns a row per input row: ``page_id``,
    ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict``, ``allow``
    or ``block``. A page that no rule names is blocked if one of its aliases is blocked by
    a rule. Aliases share an address, or redirects and canonical links join them over
    any number of steps; the target of a link is one even if it has no row. Links in comments
    and scripts do not count. A null URL, or one without ``://``, has no host and no aliases
    and is allowed; a null html has no links. Very long pages are searched whole, and repeated
    rows each get their verdict. Other columns are ignored; an empty table gives no rows.
    """
    url = F.col("url")
    # Only pages that seem to hold such a link are taken apart.
    linking = F.when(F.col("html").rlike("(?i)canonical|refresh"), F.col("html"))
    links = F.udf(link_targets, "array<string>", useArrow=True)(linking, url)
    judged = cut(
        pages.select(
            "page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"),
            F.transform(
                links,
                lambda link: F.struct(address(link).alias("address"), host_of(link).alias("host"), path_of(link).alias("path")),
            ).alias("links"),
        )
        .withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("leads_to_blocked", F.exists("links", lambda link: rule_for(link["host"], link["path"], rules)["verdict"].eqNullSafe("block")))
        .withColumn("links", F.col("links.address"))
    )
    aliases = connected_components(judged.select("address", F.explode("links").alias("link")))
    groups = judged.join(aliases, judged["address"] == aliases["node"], "left").withColumn("group", F.coalesce("component", "address"))
    blocked = groups.where("(found.verdict = 'block' or leads_to_blocked) and group is not null").select(F.col("group").alias("blocked")).distinct()
    return groups.join(blocked, F.col("group") == F.col("blocked"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )
