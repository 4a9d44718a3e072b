"""Secrets in texts, judged by who owns a value across the whole corpus.

Patterns find candidates: assigned passwords and keys, access keys, long
hexadecimal strings, and opaque tokens of mixed characters.  A value that only
one owner has, in few places, looks like a live credential; one that many
owners have is a widely copied example.  Both are reported, and copies of one
text say nothing about a value: they count once.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metrolake.llm.scratch import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    # Twenty or more characters with a digit and letters of both cases.
    "opaque": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{20,}",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
ASSIGNED_LENGTH = 6


def _found(text: Column) -> Column:
    """For every kind with matches: the text lengths before each match, and the matches."""
    return F.array_compact(F.array(*[
        F.when(text.rlike(pattern), F.struct(
            F.lit(number).alias("order"), F.lit(kind).alias("kind"),
            F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches")))
        for number, (kind, pattern) in enumerate(PATTERNS.items())]))


def _spans(rows: DataFrame) -> DataFrame:
    """One row a valid match with its place in the text, in characters."""
    each = (rows.select("row", "owner", "repository", "copy", F.explode("found").alias("of"))
            .select("row", "owner", "repository", "copy", "of.order", "of.kind",
                    F.posexplode(F.arrays_zip(F.slice("of.gaps", 1, F.size("of.matches")).alias("gap"), F.col("of.matches").alias("match"))))
            .select("*", "col.gap", "col.match"))
    before = Window.partitionBy("row", "order").orderBy("pos")
    placed = (each.withColumn("stop", F.sum(F.col("gap") + F.length("match")).over(before))
              .withColumn("start", F.col("stop") - F.length("match")))
    value = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match"))
    valid = placed.withColumn("value", value).where((F.col("kind") != "assign") | (F.length("value") >= ASSIGNED_LENGTH))
    # An opaque token inside another finding says nothing new.
    so_far = Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("kind") != "opaque", F.col("stop"))).over(so_far), F.lit(0))
    return (valid.withColumn("covered", covered).where((F.col("kind") != "opaque") | (F.col("covered") < F.col("stop")))
            .withColumn("hash", F.sha2("value", 256))
            .select("row", "owner", "repository", "copy", "order", "kind", "start", "stop", "match", "hash"))


def ownership(spans: DataFrame) -> DataFrame:
    """For every value's hash: the distinct owners and the distinct repositories that have it.

    Copies of a text count once, for the owner that has the most texts with the
    value.  So a value has one owner if a single one has all its texts.
    """
    copies = spans.select("hash", "copy", "owner", "repository").distinct()
    texts = copies.groupBy("hash", "owner").agg(F.count_distinct("copy").alias("texts"))
    origin = copies.join(texts, ["hash", "owner"]).groupBy("hash", "copy").agg(F.max(F.struct("texts", "owner", "repository")).alias("of"))
    places = origin.select("hash", "of.owner", "of.repository").distinct()
    by_owner = places.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan(rows: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """Findings of each ``row`` that has any, from stored rows with their candidates."""
    spans = _spans(rows).checkpoint()
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = spans.join(ownership(spans), "hash").withColumn("live", live)
    details = F.struct("start", "order", "stop", "kind", "live", "owners", "repositories", "match")
    return judged.groupBy("row").agg(F.array_sort(F.collect_list(details)).alias("findings"))


def _candidates(docs: DataFrame, text: str, owner: str, repository: str, *kept: Column) -> DataFrame:
    known = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    return docs.select(*kept, F.monotonically_increasing_id().alias("row"), known(owner).alias("owner"),
                       known(repository).alias("repository"), F.xxhash64(F.col(f"`{text}`")).alias("copy"), _found(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("found"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", max_owners: int = 1, max_repositories: int = 10) -> DataFrame:
    """One row a document: ``doc_id`` and ``findings`` in text order.

    A finding has ``start`` and ``stop`` in characters (end exclusive), ``kind``,
    the matched text, the number of ``owners`` and ``repositories`` that have the
    value (copies of a text count once), and ``live``.  Null and empty texts have no findings; a null owner
    counts as an owner of its own; repeated rows are reported each.
    """
    rows = stored(_candidates(docs, text, owner, repository, F.col(f"`{doc_id}`").alias("doc_id")))
    found = scan(rows, max_owners, max_repositories)
    none = F.array().cast(found.schema["findings"].dataType)
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def redact_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                   max_owners: int = 1, max_repositories: int = 10) -> DataFrame:
    """The documents with every finding cut out of the text.

    Live-looking secrets become ``[SECRET]`` and widely copied ones ``[EXAMPLE]``;
    findings that overlap go together under the mark of the first.  Rows, other
    columns and texts without findings stay as they are.
    """
    whole = stored(_candidates(docs, text, owner, repository, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")))
    found = scan(whole.select("row", "owner", "repository", "copy", "found"), max_owners, max_repositories)
    joined = whole.where(F.size("found") > 0).join(found, "row", "left")
    original = F.col(f"doc.`{text}`")
    clean = F.when(F.col("findings").isNull(), original).otherwise(_without(original, F.col("findings")))
    columns = [(clean if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    return whole.where(F.size("found") == 0).select("doc.*").unionByName(joined.select(*columns))


def _without(text: Column, findings: Column) -> Column:
    """The text with a mark in place of each finding; they come in order of their start and may overlap."""
    start = F.struct(F.lit("").alias("done"), text.alias("rest"), F.lit(0).alias("at"))

    def cut(so_far: Column, finding: Column) -> Column:
        rest, at = so_far["rest"], so_far["at"]
        mark = F.when(finding["live"], "[SECRET]").otherwise("[EXAMPLE]")
        before = F.when(finding["start"] >= at, F.concat(F.substring(rest, F.lit(1), finding["start"].cast("int") - at), mark)).otherwise("")
        stop = F.greatest(finding["stop"].cast("int"), at)
        return F.struct(F.concat(so_far["done"], before).alias("done"), F.substring(rest, stop - at + 1, F.length(rest)).alias("rest"), stop.alias("at"))

    return F.aggregate(findings, start, cut, lambda end: F.concat(end["done"], end["rest"]))
