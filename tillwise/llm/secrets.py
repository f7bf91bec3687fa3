"""Secrets in texts, told apart by who else has them.

A documentation example is copied by many owners; a live credential stays with
one.  Candidates are hashed and counted over distinct repositories and owners
of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.common import documents, stored

# kind: (pattern, group that holds the value, characters the value needs)
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
}
# Other long strings of letters and digits count only if hardly anyone else has them.
OTHER_KIND = "token"
OTHER_PATTERN = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"
#: Owners from which on a string is a widely copied example.
EXAMPLE_OWNERS = 3


_MATCHES = "array<struct<rank:int,kind:string,at:int,gap:int,size:int,value:string>>"


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int) -> Column:
    """Array of one pattern's leftmost matches, each with the length of the text since the match before."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(matches.alias("match"), F.slice(between, 1, F.size(matches)).alias("gap"))
    found = F.transform(pieces, lambda piece, i: F.struct(
        F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), i.alias("at"), F.length(piece["gap"]).alias("gap"),
        F.length(piece["match"]).alias("size"),
        (F.regexp_extract(piece["match"], pattern, group) if group else piece["match"]).alias("value")))
    # Most texts have no match, and one scan settles that.
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_MATCHES))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _row_key(docs: DataFrame, owner: str, repository: str) -> Column:
    """Equal for equal rows."""
    return F.xxhash64("doc_id", "text", F.col(owner), F.col(repository)).alias("row_key")


def find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """One row for each base secret and other candidate of every distinct row of ``docs``.

    Places are running sums over a row's matches, so a text with a million
    matches takes no longer for each than one with few.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [*((kind, *rule) for kind, rule in BASE_KINDS.items()), (OTHER_KIND, OTHER_PATTERN, 0, 20)]
    # The matches are found before they become rows, so that no row carries the text along.
    matched = docs.select(
        _row_key(docs, owner, repository), F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.concat(*(_matches(text, rank, *rule[:3]) for rank, rule in enumerate(kinds))).alias("matches"))
    found = matched.select("row_key", "owner", "repository", F.inline("matches")).distinct()
    so_far = Window.partitionBy("row_key", "rank").orderBy("at")
    spans = found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).withColumn(
        "start", F.col("end") - F.col("size"))
    least = F.element_at(F.array(*(F.lit(rule[3]) for rule in kinds)), F.col("rank") + 1)
    is_base = F.col("rank") < len(BASE_KINDS)
    # A string that overlaps a base secret is part of it, whether that starts before or after.
    beside = Window.partitionBy("row_key").orderBy("start", "rank")
    before = F.max(F.when(is_base, F.col("end"))).over(beside.rowsBetween(Window.unboundedPreceding, -1))
    # Running backwards: a window up to the last row would be added up anew for every row.
    backwards = Window.partitionBy("row_key").orderBy(F.desc("start"), F.desc("rank"))
    after = F.min(F.when(is_base, F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return (spans.where(F.length("value") >= least).withColumn("apart", is_base | apart)
            .where(F.col("apart") & (is_base | mixed))
            .select("row_key", "owner", "repository", F.struct("start", "rank", "end", "kind", "value").alias("span"),
                    F.sha2("value", 256).alias("secret")))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate hash, counted after distributed de-duplication."""
    per_owner = (candidates.select("secret", "owner", "repository").distinct()
                 .groupBy("secret", "owner").agg(F.count("*").alias("repositories")))
    return per_owner.groupBy("secret").agg(F.count("*").alias("owners"),
                                           F.sum("repositories").alias("repositories"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Each document's secret spans, and how many look live or copied.

    Returns doc_id, ``base`` and ``added`` spans (start, end, kind, value) and
    the counts ``n_live`` and ``n_example``.  Base spans are always reported;
    other strings are added only when a single owner has them.  Null texts
    count as empty and have no spans; a missing owner or repository counts as
    one of its own; repeated rows get equal results.
    """
    candidates = stored(find_candidates(docs, owner, repository), "secret-candidates")
    # Stored, so that the join has plain shuffles on both sides and Spark can split a widely copied secret.
    owned = stored(ownership(candidates), "secret-owners")
    live, is_base = F.col("owners") == 1, F.col("span.rank") < len(BASE_KINDS)
    judged = (candidates.join(owned, "secret").groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.when(is_base, F.col("span")))).alias("base"),
        F.array_sort(F.collect_list(F.when(live & ~is_base, F.col("span")))).alias("added"),
        F.count(F.when(live, 1)).alias("n_live"),
        F.count(F.when(F.col("owners") >= EXAMPLE_OWNERS, 1)).alias("n_example")))
    none = F.array().cast(judged.schema["base"].dataType)
    return (docs.select("doc_id", _row_key(docs, owner, repository)).join(judged, "row_key", "left")
            .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"),
                    F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
                    F.coalesce("n_example", F.lit(0)).cast("long").alias("n_example")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of the base spans, and the list of all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(documents(spark, folder)).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"), "n_live", "n_example")
