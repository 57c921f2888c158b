"""URL filtering by a tree of path templates per host.

Paths of one host are read as a tree of segments. Segments that vary from page to page
(numbers, ids, mostly different names) become wildcards, and siblings whose labels are
statistically alike are merged, so that a few templates describe a whole site. A template
is rejected when most of its labelled urls are unwanted; with few labels the share leans
towards that of its branch, its host and the whole table, in this order.

Explicit rules on hosts and path beginnings come first. They also supply labels, as do
telling words in the host's name and the text of the pages themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import bind, words
from tidemark.llm.quality import line_fails

ALLOW, BLOCK = "allow", "block"


#: Words in a host's name by which its pages are labelled as unwanted.
UNWANTED_WORDS = (
    "ads", "adult", "bet", "bets", "casino", "cheap", "clickbait", "gambling", "pills", "poker",
    "porn", "sex", "spam", "tracker", "viagra", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, from a path beginning on."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    #: Segments that take part in a template; what follows them is one last wildcard.
    depth: int = 4
    #: A level becomes a wildcard if it has at least this many different segments ...
    varied_from: int = 20
    #: ... and they are more than this share of the urls that pass it.
    varied_share: float = 0.2
    #: Siblings are merged if their shares of unwanted urls differ by fewer standard errors.
    alike_within: float = 1.0
    #: Labels that the wider share counts for in the share of a host, branch or template.
    prior_labels: float = 5.0
    #: A template with a larger smoothed share of unwanted urls is rejected.
    reject_above: float = 0.5
    #: A page with fewer words, or with a larger share of failing text, is labelled as unwanted.
    least_words: int = 20
    most_failing: float = 0.5


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, as a struct of two nulls if none does."""
    fitting = F.struct(
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")
    )
    for rule in sorted(rules, key=lambda r: len(r.name)):
        under_host = (host == rule.host) | host.endswith("." + rule.host)
        fits = under_host & path.startswith(rule.path)
        fitting = F.when(
            fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        ).otherwise(fitting)
    return fitting


def _segment(segment: Column) -> Column:
    """Wildcards for segments that look like numbers or ids; other segments as they are."""
    number = segment.rlike(r"^[0-9]+(\.[A-Za-z0-9]{1,5})?$")
    hexadecimal = segment.rlike(r"^(?=.*[0-9])[0-9a-fA-F-]{8,}(\.[A-Za-z0-9]{1,5})?$")
    return F.when(number, "<number>").when(hexadecimal, "<id>").otherwise(segment)


def page_label(host: Column, html: Column | None, settings: TreeSettings = TreeSettings()) -> Column:
    """1 for an unwanted page, 0 for a wanted one, null where nothing tells.

    A telling word in the host's name decides first, then the page's text: too short, or
    mostly lines that fail the rules for clean text.
    """
    named = F.arrays_overlap(F.split(host, "[^a-z0-9]+"), F.array(*(F.lit(w) for w in UNWANTED_WORDS)))
    if html is None:
        return F.when(named, 1)
    text = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"(?i)</?(p|br|div|li|ul|ol|h[1-6]|tr|table|title|article|section)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", " ")

    def poor(lines: Column) -> Column:
        length = F.aggregate(lines, F.lit(0), lambda n, line: n + F.length(line))
        failing = F.aggregate(F.filter(lines, lambda line: line_fails(line)), F.lit(0), lambda n, line: n + F.length(line))
        n_words = F.aggregate(lines, F.lit(0), lambda n, line: n + F.size(words(line)))
        return (n_words < settings.least_words) | (failing > settings.most_failing * length)

    return F.when(named, 1).when(F.trim(html) != "", bind(F.split(text, "\n"), poor).cast("int"))


def _shape(path: Column, depth: int) -> Column:
    """The first segments of a path, joined by ``/``; ``**`` stands for all that follow."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    first = F.array_join(F.transform(F.slice(segments, 1, depth), _segment), "/")
    return F.when(F.size(segments) > depth, F.concat(first, F.lit("/**"))).otherwise(first)


def _templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Adds ``template`` to rows of host, shape and urls: the shape with wildcards for varying segments.

    Level by level, since whether a segment varies depends on the branch it is in.
    """
    rows = shapes.withColumn("template", F.lit(""))
    segments = F.filter(F.split("shape", "/"), lambda s: s != "")
    for level in range(settings.depth + 1):
        here = F.get(segments, F.lit(level))
        if level == settings.depth:
            varied = F.lit(False)
        else:
            branches = (
                rows.where(here.isNotNull())
                .groupBy(F.col("host").alias("at_host"), F.col("template").alias("at_template"))
                .agg(F.approx_count_distinct(here).alias("different"), F.sum("urls").alias("passing"))
            )
            branches = branches.where(
                (F.col("different") >= settings.varied_from)
                & (F.col("different") > settings.varied_share * F.col("passing"))
            ).select("at_host", "at_template")
            same = (F.col("host") == F.col("at_host")) & (F.col("template") == F.col("at_template"))
            rows = rows.join(branches, same, "left")
            varied = F.col("at_host").isNotNull()
        longer = F.concat("template", F.lit("/"), F.when(varied, "*").otherwise(here))
        rows = rows.withColumn(
            "template", F.when(here.isNull(), F.col("template")).otherwise(longer)
        ).drop("at_host", "at_template")
    return rows


def _judged(counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Share of unwanted urls and verdict of each host and template with its urls, labels and unwanted."""
    k = settings.prior_labels
    counts = counts.withColumn("branch", F.regexp_replace("template", r"/[^/]*$", ""))
    branches = counts.groupBy("host", "branch").agg(
        F.sum("labels").alias("branch_labels"), F.sum("unwanted").alias("branch_unwanted")
    )
    hosts = branches.groupBy("host").agg(
        F.sum("branch_labels").alias("host_labels"), F.sum("branch_unwanted").alias("host_unwanted")
    )
    overall = hosts.agg(
        (F.sum("host_unwanted") / F.greatest(F.sum("host_labels"), F.lit(1))).alias("share")
    )
    # The general share alone rejects nothing: a host must have labels against it.
    general = F.least(F.coalesce("share", F.lit(0.0)), F.lit(settings.reject_above))
    host = (F.col("host_unwanted") + k * general) / (F.col("host_labels") + k)
    branch = (F.col("branch_unwanted") + k * host) / (F.col("branch_labels") + k)
    own = F.col("unwanted") / F.greatest("labels", F.lit(1))
    error = F.sqrt(branch * (1 - branch) / F.greatest("labels", F.lit(1)))
    # Siblings that their labels do not tell apart are one branch, and share its verdict.
    alike = (F.col("labels") == 0) | (F.abs(own - branch) <= settings.alike_within * error)
    smoothed = F.when(alike, branch).otherwise((F.col("unwanted") + k * branch) / (F.col("labels") + k))
    wider = branches.join(hosts, "host").join(F.broadcast(overall))  # one row
    return counts.join(wider, ["host", "branch"]).select(
        "host", "template", "urls", "labels", smoothed.alias("unwanted_share"),
        F.when(smoothed > settings.reject_above, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def template_verdicts(labelled: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """One row per host and template with its smoothed share of unwanted urls and verdict.

    ``labelled`` has host, template and label (1 unwanted, 0 wanted, null unknown).
    Siblings, the templates of one host that differ in their last segment, are judged
    together where their own shares do not tell them apart or no label is known.
    """
    counts = labelled.groupBy("host", "template").agg(
        F.count("*").alias("urls"),
        F.count("label").alias("labels"),
        F.coalesce(F.sum("label"), F.lit(0)).alias("unwanted"),
    )
    return _judged(counts, settings)


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """A verdict on every url.

    Returns page_id, host, path, rule (the name of the longest rule that fits, else
    null), verdict (the rule's, else the template's) and template. A page's text takes part
    where the table has a column ``html``. A null url or one without ``://`` has an empty
    host and path and is allowed unless a rule fits. Repeated rows are judged alike, each in
    a row of its own.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    html = [F.col("html")] if "html" in pages.columns else []
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), *html)
    parsed = parsed.withColumn("shape", _shape(F.col("path"), settings.depth)).withColumn(
        "fit", match_rule(F.col("host"), F.col("path"), rules)
    )
    ruled = F.when(F.col("fit.verdict").isNotNull(), (F.col("fit.verdict") == BLOCK).cast("int"))
    label = F.coalesce(ruled, page_label(F.col("host"), *(html or [None]), settings))
    # The tree needs each shape of a path once, with its counts.
    shapes = parsed.select("host", "shape", label.alias("label")).groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("label").alias("labels"),
        F.coalesce(F.sum("label"), F.lit(0)).alias("unwanted"),
    ).checkpoint()
    placed = _templates(shapes, settings).checkpoint()
    counts = placed.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("urls", "labels", "unwanted")))
    learned = placed.select("host", "shape", "template").join(
        _judged(counts, settings).select("host", "template", F.col("verdict").alias("learned")), ["host", "template"]
    )
    # Urls without a host belong to no site that could be judged.
    verdict = F.when(F.col("host") == "", ALLOW).otherwise(F.col("learned"))
    return parsed.drop("html").join(learned, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", verdict).alias("verdict"), "template",
    )
