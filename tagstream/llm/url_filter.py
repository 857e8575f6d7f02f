"""Block or allow web pages by rules, and carry blocks over to a page's aliases.

Pages that redirect to each other, or name each other as canonical, are one resource
under several addresses. A rule written for one address therefore decides for all of
them: connected components over these links spread every block, unless a rule allows one
of the addresses explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tagstream.operators.components import connected_components
from tagstream.llm.text import ascii_lower

#: A rule: verdict, host (with all its subdomains), start of the path.
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, lower-cased; empty for a null or other text."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The part from the end of the host up to ``?`` or ``#``; empty for a null or other text."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """A path with its segments ``.`` and ``..`` resolved; ``..`` at the top leads nowhere."""
    parts = F.split(path, "/")
    is_dot = lambda part: part.isin(".", "..")
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    step = lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step)
    resolved = F.array_join(F.concat(kept, F.when(is_dot(F.get(parts, F.size(parts) - 1)), F.array(F.lit(""))).otherwise(F.array())), "/")
    return F.when(path.contains("/."), resolved).otherwise(path)


def plain_text(value: Column) -> Column:
    """An attribute's text with its entities decoded: numbers of ASCII characters, and the names that XML has."""
    entities = F.regexp_extract_all(value, F.lit(r"(?i)&#(?:0*[1-9]\d{1,2}|x0*[1-7][0-9a-f]);"), F.lit(0))

    def decode(text, entity):
        digits = F.regexp_extract(entity, r"(?i)&#x?([0-9a-f]+);", 1)
        code = F.when(F.lower(entity).startswith("&#x"), F.conv(digits, 16, 10)).otherwise(digits).cast("int")
        return F.when(code < 128, F.replace(text, entity, F.char(code))).otherwise(text)

    decoded = F.aggregate(F.array_distinct(entities), value, decode)
    for name, sign in {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "amp": "&"}.items():
        decoded = F.replace(decoded, F.lit(f"&{name};"), F.lit(sign))
    return decoded


def address_of(url: Column) -> Column:
    """What names a resource: host, path and query without scheme or fragment; null for no url."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    path = F.when(path_of(url) == "", "/").otherwise(without_dots(path_of(url)))
    return F.when(url.contains("://"), F.concat(host_of(url), path, query))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as struct ``verdict``, ``host``, ``path``; null for none.

    ``rules`` is a hand-kept list that travels inside the query plan.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    if not ranked:
        return F.lit(None).cast("struct<verdict:string,host:string,path:string>")
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), r)]) for r in ranked])
    dotted = F.concat(F.lit("."), host)
    fits = F.filter(table, lambda r: F.endswith(dotted, F.concat(F.lit("."), r["host"])) & F.startswith(path, r["path"]))
    return F.get(fits, F.lit(0))


def alias_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links stated in ``html``: addresses ``a`` (page) and ``b`` (target).

    References without a scheme are resolved against the page, and entities are decoded.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    stated = F.filter(tags, lambda t: t.rlike(r"""(?i)\brel\s*=\s*["']?canonical|http-equiv\s*=\s*["']?refresh"""))
    target = plain_text(F.regexp_extract("tag", r"""(?i)(?:\bhref\s*=|\burl\s*=)\s*["']?([^"'\s>]+)""", 1))
    site = F.concat(F.lit("http://"), host_of(F.col("url")))
    full = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.rlike("^[?#]"), F.concat(site, path_of(F.col("url")), target))
        .when(target != "", F.concat(site, F.regexp_replace(path_of(F.col("url")), "[^/]*$", ""), target))
    )
    found = pages.select("url", F.explode(stated).alias("tag")).select("url", full.alias("full"))
    return found.select(address_of(F.col("url")).alias("a"), address_of(F.col("full")).alias("b"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides. A page without one is blocked if it is linked,
    over any number of steps, with an address that a rule blocks and with none that a
    rule allows; all others are allowed, also those with a null or malformed url.
    ``links`` has addresses ``a`` and ``b``, as ``alias_links`` or a redirect log gives
    them. Repeated pages keep one row each; columns of ``pages`` with the new names are
    replaced.
    """
    nodes = connected_components(links)
    as_url = F.concat(F.lit("http://"), F.col("node"))
    verdict = longest_rule(rules, host_of(as_url), path_of(as_url))["verdict"]
    votes = nodes.withColumn("vote", verdict).groupBy("component").agg(
        F.coalesce(F.bool_or(F.col("vote") == "block"), F.lit(False)).alias("block"),
        F.coalesce(F.bool_or(F.col("vote") == "allow"), F.lit(False)).alias("allow"),
    )
    blocked = nodes.join(votes.where("block AND NOT allow"), "component").select(
        F.col("node").alias("_address"), F.lit("block").alias("_spread")
    )
    url = F.col("url")
    judged = pages.withColumns({"host": host_of(url), "path": path_of(url), "_address": address_of(url)})
    judged = judged.withColumn("_rule", longest_rule(rules, F.col("host"), F.col("path")))
    judged = judged.join(blocked, "_address", "left")
    return judged.withColumns({
        "rule": F.concat("_rule.host", "_rule.path"),
        "verdict": F.coalesce("_rule.verdict", "_spread", F.lit("allow")),
    }).drop("_address", "_rule", "_spread")
