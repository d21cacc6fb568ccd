"""Stored province names that an unknown census name most likely misspells.

The candidates lie in a fixed number of groups.  A name is compared with a whole
group at once and keeps only the group's best, so the rows that are sorted and
moved grow with the names, not with the pairs of names and candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import strip_ws
from airshed.plans import dimensions

# Groups of candidates; each gives every name at most as many rows as suggestions are wanted.
GROUPS = 64


def _plain(name: str) -> Column:
    """Lower case, stripped, with single spaces inside."""
    return F.regexp_replace(strip_ws(F.lower(name)), r"(?U)\s+", " ")


def closest_names(names: DataFrame, candidates: DataFrame, most: int = 3) -> DataFrame:
    """``name, suggestion, candidate, edits``: the ``most`` candidates with the fewest edits for each name.

    An edit inserts, deletes or replaces one character; case and the amount of
    white space don't count.  Ties go to the candidate that sorts first.  Nulls
    take no part and repeated names count once.
    """
    # Few names take long to compare: a given number of partitions spreads them over all cores.
    tasks = names.sparkSession.sparkContext.defaultParallelism
    names = names.select("name").distinct().where("name is not null").repartition(tasks, "name").withColumn("plain", _plain("name"))
    candidates = candidates.select("candidate").distinct().where("candidate is not null").withColumn("stored", _plain("candidate"))
    groups = (
        candidates.withColumn("group", F.pmod(F.xxhash64("candidate"), F.lit(GROUPS))).repartition(tasks, "group")
        .groupBy("group").agg(F.collect_list(F.struct("candidate", "stored")).alias("members"))
    )
    compared = F.transform(
        "members", lambda m: F.struct(F.levenshtein("plain", m["stored"]).alias("edits"), m["candidate"].alias("candidate"))
    )
    best = names.crossJoin(groups).select("name", F.inline(F.slice(F.sort_array(compared), 1, most)))
    order = F.row_number().over(Window.partitionBy("name").orderBy("edits", "candidate"))
    return best.withColumn("suggestion", order).where(F.col("suggestion") <= most).select("name", "suggestion", "candidate", "edits")


def census_name_suggestions(census: DataFrame, province: DataFrame) -> DataFrame:
    """For each census name without a province id the three stored names it most likely misspells.

    ``has_census_row`` tells whether the census has a row for the stored name
    too, which makes a misspelling less likely.
    """
    names = dimensions.unmatched_census_names(census, province).select(F.col("province_name").alias("name"))
    close = closest_names(names, province.select(F.col("province_name").alias("candidate")))
    counted = dimensions.census_province_rows(census).select(F.col("province_name").alias("counted")).distinct()
    return close.join(counted, close["candidate"] == counted["counted"], "left").select(
        F.col("name").alias("census_name"), "suggestion", F.col("candidate").alias("province_name"), "edits",
        F.col("counted").isNotNull().alias("has_census_row"),
    )


# Statement stating the suggestions by comparing all names (DuckDB dialect).
_PLAIN = r"regexp_replace(regexp_replace(lower({}), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"
CENSUS_NAME_SUGGESTIONS_SQL = f"""
with pairs as (
  select u.province_name as census_name, p.province_name,
         levenshtein({_PLAIN.format("u.province_name")}, {_PLAIN.format("p.province_name")}) as edits
  from ({dimensions.UNMATCHED_CENSUS_NAMES_SQL}) u,
       (select distinct province_name from province where province_name is not null) p
), ranked as (
  select *, row_number() over (partition by census_name order by edits, province_name) as suggestion from pairs
)
select census_name, suggestion, province_name, edits,
       province_name in (select clean_name from ({dimensions.CENSUS_KEPT_SQL}) k where age_group = 'Total') as has_census_row
from ranked where suggestion <= 3
"""
