"""Secrets in texts, told apart from widely copied examples by who else has them.

A password from a manual stands in the repositories of many owners; a live
credential stands in those of one.  Every candidate's digest is therefore
counted over the whole corpus by distinct owners and repositories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import free_name, staged, text_of
from airshed.llm.spans import find_matches, no_matches


@dataclass(frozen=True)
class Kind:
    """A kind of secret: a sign every text with a match holds, its pattern and the least length of its value."""

    name: str
    sign: str
    pattern: str
    least: int


# Looking at one character first spares trying every alternative everywhere.
_NAMES = "(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)"
_ISSUED = "(?=[gxrsA])(?:gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza)"
KINDS = (
    Kind("assign", r"""[DdTtNnYy]["']?\x20*+[:=]""", rf"""{_NAMES}["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 6),
    Kind("access", "AKIA", "(AKIA[A-Z0-9]++)", 20),
    Kind("hex", "[0-9a-f]{24}", "([0-9a-f]++)", 24),
    # Tokens with a prefix that their issuer publishes.
    Kind("issued", _ISSUED, rf"((?<![A-Za-z0-9]){_ISSUED}[A-Za-z0-9_-]++)", 20),
)
FOUND = "array<struct<first:int,order:int,last:int,kind:string,digest:binary,varied:boolean>>"


def _candidates(text: Column, kind: Kind, order: int) -> Column:
    def span(m: Column) -> Column:
        value = F.regexp_extract(m["match"], kind.pattern, 1)
        return F.struct(
            m["first"].alias("first"),
            F.lit(order).alias("order"),
            m["last"].alias("last"),
            F.lit(kind.name).alias("kind"),
            F.when(F.length(value) >= kind.least, F.unhex(F.sha2(value, 256))).alias("digest"),
            (F.size(F.array_distinct(F.split(value, ""))) >= 8).alias("varied"),
        )

    matches = F.when(F.regexp_like(text, F.lit(kind.sign)), find_matches(text, kind.pattern)).otherwise(no_matches())
    return F.filter(F.transform(matches, span), lambda s: s["digest"].isNotNull())


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    carry: tuple[str, ...] = ("doc_id",),
    example_owners: int = 5,
) -> DataFrame:
    """One row per document: the ``carry`` columns and ``secrets``, an array of spans.

    A span has ``first`` and ``last`` (code points, end exclusive), ``kind``,
    ``digest`` (SHA-256 of the value, which itself is not kept), ``owners`` and
    ``repositories`` (how many hold the same value anywhere in the corpus; a
    repository belongs to its owner), ``verdict``: ``example`` for a value that
    at least ``example_owners`` owners hold, ``live`` for any other value of a
    single owner, else ``shared``, and ``varied``: whether the value has at least
    eight different characters.  No span is dropped for its verdict.

    Null and empty texts have no spans; null owners count as one owner, null
    repositories as one repository of their owner.  Repeated rows each give a
    row and count once.  ``carry`` names columns of ``docs`` other than
    ``secrets``; other columns are not read.
    """
    row = free_name(docs, "row")
    text = text_of(text_col)
    found = F.concat(*[_candidates(text, kind, order) for order, kind in enumerate(KINDS)])
    # Spans are small; writing them once spares a second pass over the texts.
    spans = staged(
        docs.select(
            F.monotonically_increasing_id().alias(row),
            *carry,
            F.col(owner_col).cast("string").alias(f"{row}_owner"),
            F.col(repository_col).cast("string").alias(f"{row}_repository"),
            F.sort_array(found).cast(FOUND).alias(f"{row}_spans"),
        ),
        "secrets",
    )
    single = spans.select(
        row,
        F.col(f"{row}_owner").alias("owner"),
        F.col(f"{row}_repository").alias("repository"),
        F.explode(f"{row}_spans").alias("span"),
    ).withColumn("digest", F.col("span.digest"))
    # Distinct (value, owner, repository) first: a value in a third of all
    # documents reaches its own count as one row per owner.
    holders = single.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = holders.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    verdict = (
        F.when(F.col("owners") >= example_owners, "example")
        .when(F.col("owners") == 1, "live")
        .otherwise("shared")
    )
    judged = single.join(spread, "digest").select(
        row,
        F.struct(
            "span.first", "span.order", "span.last", "span.kind", "digest", "owners", "repositories",
            verdict.alias("verdict"), "span.varied",
        ).alias("span"),
    )
    # One array per document, as long as the document's own list of spans.
    per_row = judged.groupBy(row).agg(F.sort_array(F.collect_list("span")).alias("secrets"))
    none = F.array().cast(per_row.schema["secrets"].dataType)
    return spans.join(per_row, row, "left").select(*carry, F.coalesce("secrets", none).alias("secrets"))
