"""Province and population dimensions built from the raw gazetteer and census sheet.

The gazetteer has one line per sub-district; the province dimension keeps one
row per (stripped, case-sensitive) province name with the point of its first
line.  The census sheet is wide, one column per census year; the population
table keeps the ``Total`` rows of real provinces, one row per year.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import MISSING_TOKENS, null_tokens, strip_ws
from airshed.operators.nearest import nearest_point
from airshed.operators.numbering import number_by
from airshed.operators.ordering import first_by

GAZETTEER_TEXT = ("tambon_e", "amphoe_e", "changwat_e", "lat", "long")
CENSUS_ID_COLUMNS = ("row_no", "region", "province", "age_group")
# Text removed from census province labels before matching names.
PROVINCE_SUFFIX = " Province"
# Age group label of the all-ages row.
TOTAL_AGE_GROUP = "Total"
# A census column whose name contains a digit is a year column.
YEAR_COLUMN = re.compile(r"\d")


def gazetteer_scan(gazetteer: DataFrame, tokens=MISSING_TOKENS, key=("line_no",)) -> DataFrame:
    """Gazetteer lines with missing-value tokens as null and coordinates as numbers.

    Tokens are matched exactly (case-sensitive, no trimming); other text is
    kept verbatim.  ``key`` names the columns that number the lines.
    """
    return gazetteer.select(
        *key,
        *[null_tokens(c, tokens).alias(c) for c in ("tambon_e", "amphoe_e", "changwat_e")],
        *[null_tokens(c, tokens).try_cast("double").alias(c) for c in ("lat", "long")],
    )


def _named_lines(gazetteer: DataFrame) -> DataFrame:
    scanned = gazetteer_scan(gazetteer)
    blank = F.coalesce(*[F.col(c).cast("string") for c in GAZETTEER_TEXT]).isNull()
    named = scanned.filter(~blank).withColumn("province_name", strip_ws("changwat_e"))
    return named.filter(F.col("province_name").isNotNull() & (F.col("province_name") != ""))


def province_dimension(gazetteer: DataFrame, location: str = "first") -> DataFrame:
    """One row per province name: id by order of first appearance, and a point.

    ``location="first"`` keeps the point of the name's first line (null when
    that line lacks it); ``location="centroid"`` uses the mean point of the
    name's lines that have both coordinates.  The first line per name is found
    with a partially aggregated ``min_by``, so a province with very many lines
    costs one record per task.  Ids are then numbered over the per-province
    rows in line-number ranges, never in a single partition.
    """
    if location not in ("first", "centroid"):
        raise ValueError(f"location must be 'first' or 'centroid', not {location!r}")
    firsts = first_by(
        _named_lines(gazetteer).select("province_name", "line_no", "lat", "long"),
        ["province_name"],
        ["line_no"],
    )
    if location == "centroid":
        centre = province_centroids(gazetteer).select("province_name", "lat", "long")
        firsts = firsts.drop("lat", "long").join(centre, "province_name", "inner")
    numbered = number_by(firsts, "line_no", "province_id")
    return numbered.select("province_id", "province_name", "lat", "long")


def province_centroids(gazetteer: DataFrame) -> DataFrame:
    """Mean point of each province name's lines that have both coordinates."""
    lines = _named_lines(gazetteer)
    both = F.col("lat").isNotNull() & F.col("long").isNotNull()
    return lines.groupBy("province_name").agg(
        F.avg(F.when(both, F.col("lat"))).alias("lat"),
        F.avg(F.when(both, F.col("long"))).alias("long"),
        F.count(F.when(both, 1)).alias("n_points"),
    )


def _located(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("lat").between(-90, 90) & F.col("long").between(-180, 180))


def locate_gazetteer_records(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The province of each exported record by its nearest gazetteer line, beside the one it states.

    ``records`` are those of the CSV import.  Records and lines without a point
    on the globe are left out, as are lines that name no province.  With no line
    left, the nearest one is null.
    """
    name = strip_ws("changwat_e")
    name = F.when(name != "", name)
    lines = _located(gazetteer_scan(gazetteer)).select("line_no", "lat", "long", name.alias("nearest_province"))
    lines = lines.where("nearest_province is not null")
    records = _located(records).select("file_id", "record_no", "lat", "long", name.alias("stated_province"))
    key = ("file_id", "record_no")
    nearest = nearest_point(records.drop("stated_province"), lines, key, "line_no")
    nearest = nearest.join(lines.select("line_no", "nearest_province"), "line_no")
    return records.join(nearest, list(key), "left").select(
        *key, "stated_province", F.col("line_no").alias("nearest_line_no"), "nearest_province", "distance_km"
    )


def year_columns(census: DataFrame, pattern: re.Pattern = YEAR_COLUMN) -> list[str]:
    """Census columns taken as years: every column whose name matches ``pattern``."""
    return [c for c in census.columns if c not in CENSUS_ID_COLUMNS and pattern.search(c)]


def _non_blank_census(census: DataFrame) -> DataFrame:
    cells = [F.col(c).cast("string") for c in ("region", "province", "age_group", *year_columns(census))]
    return census.filter(F.coalesce(*cells).isNotNull())


def unpivot_census_years(census: DataFrame) -> DataFrame:
    """One row per non-blank sheet row and year column, null cells kept."""
    years = year_columns(census)
    wide = _non_blank_census(census).select(
        *CENSUS_ID_COLUMNS,
        *[F.col(c).cast("double").alias("".join(re.findall(r"\d", c))) for c in years],
    )
    long = wide.unpivot(list(CENSUS_ID_COLUMNS), [str(i) for i in wide.columns[4:]], "year", "num_population")
    return long.select(*CENSUS_ID_COLUMNS, F.col("year").cast("int"), "num_population")


def distinct_region_labels(census: DataFrame) -> DataFrame:
    """Distinct region labels, compared exactly, null included."""
    return census.select("region").distinct()


def census_province_rows(census: DataFrame, total_only: bool = True) -> DataFrame:
    """Census rows of real provinces: not blank, not a subtotal, with a cleaned name.

    A subtotal row is one whose raw province label equals any region label of
    the sheet (compared before cleaning, case-sensitive).  The region labels
    are a short distinct list; Spark broadcasts it when its measured size is
    under the broadcast threshold and sort-merges otherwise.
    """
    rows = _non_blank_census(census).filter(F.col("province").isNotNull())
    if total_only:
        rows = rows.filter(F.col("age_group") == TOTAL_AGE_GROUP)
    regions = census.filter(F.col("region").isNotNull()).select(F.col("region").alias("label")).distinct()
    rows = rows.join(regions, rows["province"] == regions["label"], "left_anti")
    cleaned = strip_ws(F.replace(F.col("province"), F.lit(PROVINCE_SUFFIX), F.lit("")))
    return rows.withColumn("province_name", cleaned)


def _lookup_ids(rows: DataFrame, province: DataFrame) -> DataFrame:
    names = province.select(F.col("province_name").alias("_name"), "province_id")
    return rows.join(names, rows["province_name"] == names["_name"], "left").drop("_name")


def _unpivot_years(rows: DataFrame, census_columns: list[str], ids: list[str]) -> DataFrame:
    years = [c for c in census_columns if c not in CENSUS_ID_COLUMNS and YEAR_COLUMN.search(c)]
    wide = rows.select(*ids, *[F.col(c).cast("double").alias("".join(re.findall(r"\d", c))) for c in years])
    value_cols = [c for c in wide.columns if c not in ids]
    return wide.unpivot(ids, value_cols, "year", "num_population").withColumn("year", F.col("year").cast("int"))


def population_table(census: DataFrame, province: DataFrame, keep_row_no: bool = False) -> DataFrame:
    """Yearly population totals keyed by province id (null id when the name is unknown).

    A name on two province rows gives two rows; repeated census rows give
    repeated output rows.
    """
    rows = _lookup_ids(census_province_rows(census), province)
    ids = ["province_id", "row_no"] if keep_row_no else ["province_id"]
    out = _unpivot_years(rows, census.columns, ids)
    cols = ["province_id", "year", "num_population"] + (["row_no"] if keep_row_no else [])
    return out.select(*cols)


def population_by_age_group(census: DataFrame, province: DataFrame) -> DataFrame:
    """Population per province, age group (stripped) and year, subtotals removed."""
    rows = census_province_rows(census, total_only=False).withColumn("age_group", strip_ws("age_group"))
    rows = _lookup_ids(rows, province)
    out = _unpivot_years(rows, census.columns, ["province_id", "age_group"])
    return out.select("province_id", "age_group", "year", "num_population")


def unmatched_census_names(census: DataFrame, province: DataFrame) -> DataFrame:
    """Cleaned census names that match no province name, with how many kept rows carry them."""
    rows = census_province_rows(census)
    names = province.select(F.col("province_name").alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    missing = rows.join(names, rows["province_name"] == names["_name"], "left_anti")
    return missing.groupBy("province_name").agg(F.count(F.lit(1)).alias("census_rows"))


def province_dimension_diff(gazetteer: DataFrame, province: DataFrame) -> DataFrame:
    """Stored province rows against a fresh build: new, missing and moved names."""
    fresh = province_dimension(gazetteer).select(
        F.col("province_name").alias("fresh_name"),
        F.col("lat").alias("fresh_lat"),
        F.col("long").alias("fresh_long"),
    )
    stored = province.select(
        F.col("province_name").alias("stored_name"),
        F.col("province_id").alias("stored_id"),
        F.col("lat").alias("stored_lat"),
        F.col("long").alias("stored_long"),
    )
    j = stored.join(fresh, stored["stored_name"] == fresh["fresh_name"], "full_outer")
    change = (
        F.when(F.col("stored_id").isNull(), F.lit("new"))
        .when(F.col("fresh_name").isNull(), F.lit("missing"))
        .when(
            ~F.col("stored_lat").eqNullSafe(F.col("fresh_lat")) | ~F.col("stored_long").eqNullSafe(F.col("fresh_long")),
            F.lit("moved"),
        )
    )
    return (
        j.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            F.coalesce("stored_name", "fresh_name").alias("province_name"),
            "change",
            "stored_id",
            "stored_lat",
            "stored_long",
            "fresh_lat",
            "fresh_long",
        )
    )


def province_key_integrity(province: DataFrame) -> DataFrame:
    """One row per stored province row and issue: repeated id, point or name, or a missing name."""
    def repeated(*cols):
        return F.count(F.lit(1)).over(Window.partitionBy(*cols)) > 1

    flagged = province.select(
        "province_id",
        "province_name",
        "lat",
        "long",
        F.array_compact(
            F.array(
                F.when(repeated("province_id"), F.lit("duplicate_id")),
                F.when(repeated("lat", "long"), F.lit("duplicate_point")),
                F.when(F.col("province_name").isNotNull() & repeated("province_name"), F.lit("duplicate_name")),
                F.when(F.col("province_name").isNull(), F.lit("null_name")),
            )
        ).alias("issues"),
    )
    return flagged.select("province_id", "province_name", "lat", "long", F.explode("issues").alias("issue"))


def population_checks(population: DataFrame, province: DataFrame) -> DataFrame:
    """One row per stored population row and issue: null count, negative count, unknown province."""
    known = province.select("province_id").distinct().withColumn("_known", F.lit(True))
    p = population.join(known, "province_id", "left")
    flagged = p.select(
        "province_id",
        "year",
        "num_population",
        F.array_compact(
            F.array(
                F.when(F.col("num_population").isNull(), F.lit("null_count")),
                F.when(F.col("num_population") < 0, F.lit("negative_count")),
                F.when(F.col("_known").isNull(), F.lit("unknown_province")),
            )
        ).alias("issues"),
    )
    return flagged.select("province_id", "year", "num_population", F.explode("issues").alias("issue"))


def population_growth(population: DataFrame) -> DataFrame:
    """Year-over-year change of each province's stored population."""
    prev = population.select(
        "province_id", (F.col("year") + 1).alias("year"), F.col("num_population").alias("prev_population")
    )
    j = population.join(prev, ["province_id", "year"], "left")
    change = F.col("num_population") - F.col("prev_population")
    return j.select(
        "province_id",
        "year",
        "num_population",
        "prev_population",
        change.alias("change"),
        F.when(F.col("prev_population") != 0, change / F.col("prev_population")).alias("growth_rate"),
    )


# Statements stating the dimension jobs' results (DuckDB dialect).
_SCANNED_GAZETTEER = """
  select line_no,
    case when tambon_e in ('', 'NA', 'N/A', 'null', 'NaN', 'nan') then null else tambon_e end as tambon_e,
    case when amphoe_e in ('', 'NA', 'N/A', 'null', 'NaN', 'nan') then null else amphoe_e end as amphoe_e,
    case when changwat_e in ('', 'NA', 'N/A', 'null', 'NaN', 'nan') then null else changwat_e end as changwat_e,
    try_cast(case when lat in ('', 'NA', 'N/A', 'null', 'NaN', 'nan') then null else lat end as double) as lat,
    try_cast(case when long in ('', 'NA', 'N/A', 'null', 'NaN', 'nan') then null else long end as double) as long
  from gazetteer"""

GAZETTEER_SCAN_SQL = _SCANNED_GAZETTEER

_NAMED_LINES = f"""
  select *, regexp_replace(changwat_e, '^\\s+|\\s+$', '', 'g') as province_name
  from ({_SCANNED_GAZETTEER}) g
  where coalesce(tambon_e, amphoe_e, changwat_e, cast(lat as varchar), cast(long as varchar)) is not null"""

PROVINCE_DIMENSION_SQL = f"""
with n as (select * from ({_NAMED_LINES}) x where province_name is not null and province_name <> ''),
f as (select *, row_number() over (partition by province_name order by line_no) as rn from n)
select cast(row_number() over (order by line_no) as bigint) as province_id, province_name, lat, long
from f where rn = 1
"""

PROVINCE_CENTROIDS_SQL = f"""
select province_name,
       avg(case when lat is not null and long is not null then lat end) as lat,
       avg(case when lat is not null and long is not null then long end) as long,
       count(case when lat is not null and long is not null then 1 end) as n_points
from ({_NAMED_LINES}) x
where province_name is not null and province_name <> ''
group by province_name
"""

_CENSUS_LONG = """
  select row_no, region, province, age_group,
         cast(regexp_replace(y, '\\D', '', 'g') as int) as year, cast(v as double) as num_population
  from (from census_sheet unpivot include nulls (v for y in (columns('\\d')))) u"""

_CENSUS_NON_BLANK = f"""
  select l.* from ({_CENSUS_LONG}) l
  where l.row_no in (
    select row_no from ({_CENSUS_LONG}) b
    group by row_no, region, province, age_group
    having region is not null or province is not null or age_group is not null or count(num_population) > 0)"""

UNPIVOT_CENSUS_YEARS_SQL = _CENSUS_NON_BLANK

DISTINCT_REGION_LABELS_SQL = "select distinct region from census_sheet"

CENSUS_KEPT_SQL = f"""
  select c.*, regexp_replace(replace(c.province, ' Province', ''), '^\\s+|\\s+$', '', 'g') as clean_name
  from ({_CENSUS_NON_BLANK}) c
  where c.province is not null
    and not exists (select 1 from census_sheet r where r.region is not null and r.region = c.province)"""

POPULATION_TABLE_SQL = f"""
select p.province_id, k.year, k.num_population
from ({CENSUS_KEPT_SQL}) k left join province p on p.province_name = k.clean_name
where k.age_group = 'Total'
"""

POPULATION_BY_AGE_GROUP_SQL = f"""
select p.province_id, regexp_replace(k.age_group, '^\\s+|\\s+$', '', 'g') as age_group, k.year, k.num_population
from ({CENSUS_KEPT_SQL}) k left join province p on p.province_name = k.clean_name
"""

UNMATCHED_CENSUS_NAMES_SQL = f"""
select clean_name as province_name, count(distinct row_no) as census_rows
from ({CENSUS_KEPT_SQL}) k
where age_group = 'Total' and not exists (select 1 from province p where p.province_name = k.clean_name)
group by clean_name
"""

PROVINCE_DIMENSION_DIFF_SQL = f"""
with fresh as ({PROVINCE_DIMENSION_SQL})
select coalesce(s.province_name, f.province_name) as province_name,
       case when s.province_id is null then 'new' when f.province_name is null then 'missing' else 'moved' end as change,
       s.province_id as stored_id, s.lat as stored_lat, s.long as stored_long, f.lat as fresh_lat, f.long as fresh_long
from province s full outer join fresh f on s.province_name = f.province_name
where s.province_id is null or f.province_name is null
   or s.lat is distinct from f.lat or s.long is distinct from f.long
"""

PROVINCE_KEY_INTEGRITY_SQL = """
with p as (
  select *, count(*) over (partition by province_id) as n_id, count(*) over (partition by lat, long) as n_pt,
         count(*) over (partition by province_name) as n_name
  from province
)
select province_id, province_name, lat, long, 'duplicate_id' as issue from p where n_id > 1
union all select province_id, province_name, lat, long, 'duplicate_point' from p where n_pt > 1
union all select province_id, province_name, lat, long, 'duplicate_name' from p where province_name is not null and n_name > 1
union all select province_id, province_name, lat, long, 'null_name' from p where province_name is null
"""

POPULATION_CHECKS_SQL = """
select province_id, year, num_population, 'null_count' as issue from population where num_population is null
union all select province_id, year, num_population, 'negative_count' from population where num_population < 0
union all select province_id, year, num_population, 'unknown_province' from population
  where province_id not in (select province_id from province)
"""

POPULATION_GROWTH_SQL = """
select c.province_id, c.year, c.num_population, p.num_population as prev_population,
       c.num_population - p.num_population as change,
       case when p.num_population <> 0 then (c.num_population - p.num_population) / p.num_population end as growth_rate
from population c left join population p on p.province_id = c.province_id and p.year = c.year - 1
"""
