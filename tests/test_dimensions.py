"""Province and population dimensions from raw inputs written by the tests."""

from __future__ import annotations

import os

import pytest

from airshed.plans import dimensions
from airshed.schemas import PROVINCE
from airshed.sources.files import read_gazetteer_csv

# A made-up gazetteer export: quoted commas, doubled quotes, a quoted newline,
# a line of missing-value tokens and padded province names.
GAZETTEER_CSV = (
    "TAMBON_E,AMPHOE_E,CHANGWAT_E,LAT,LONG\n"
    '"T ""1"", a",D1,"Beta ",14.0,100.0\n'
    '"T2\nsecond line",D1,"Beta ",16.0,102.0\n'
    "NA,,N/A,null,NaN\n"
    "T3,D2,Alpha,18.0,99.0\n"
    "T4,D3,Beta,9.0,101.0\n"
    "T5,D4,Nan,7.0,98.0\n"
    "T6,D4,\tAlpha\t,NA,98.5\n"
)


@pytest.fixture()
def gazetteer(spark, tmp_path):
    path = os.path.join(tmp_path, "provinces.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(GAZETTEER_CSV)
    return read_gazetteer_csv(spark, path)


def test_csv_reads_quotes_and_newlines(gazetteer):
    rows = sorted(gazetteer.collect(), key=lambda r: r.line_no)
    assert len(rows) == 7
    assert rows[0].tambon_e == 'T "1", a'
    assert rows[1].tambon_e == "T2\nsecond line"


def test_province_dimension_follows_first_lines(gazetteer):
    got = [tuple(r) for r in dimensions.province_dimension(gazetteer).orderBy("province_id").collect()]
    assert got == [(1, "Beta", 14.0, 100.0), (2, "Alpha", 18.0, 99.0), (3, "Nan", 7.0, 98.0)]


def test_order_of_lines_does_not_matter(spark, gazetteer):
    shuffled = gazetteer.repartition(5)
    a = sorted(tuple(r) for r in dimensions.province_dimension(gazetteer).collect())
    b = sorted(tuple(r) for r in dimensions.province_dimension(shuffled).collect())
    assert a == b


def test_centroids(gazetteer):
    got = {r.province_name: (r.lat, r.long, r.n_points) for r in dimensions.province_centroids(gazetteer).collect()}
    assert got["Beta"] == (13.0, 101.0, 3)
    assert got["Alpha"] == (18.0, 99.0, 1)


CENSUS = [
    (1, "North", "North", "Total", 1307.0, 1008.0),
    (2, "North", "Alpha Province", "Total", 900.0, 1000.0),
    (3, "North", "Alpha Province", "0-4", 90.0, 100.0),
    (4, None, None, None, None, None),
    (5, None, " Beta Province ", "Total", 400.0, None),
    (6, "North", "Delta Province", "Total", 7.0, 8.0),
    (7, "Note: made-up footer", None, None, None, None),
]


@pytest.fixture()
def census(spark):
    return spark.createDataFrame(CENSUS, "row_no bigint, region string, province string, age_group string, y2021 double, y2022 double")


@pytest.fixture()
def province(spark):
    return spark.createDataFrame([(1, "Beta", 14.0, 100.0), (2, "Alpha", 18.0, 99.0)], PROVINCE)


def test_population_table(census, province):
    got = sorted(dimensions.population_table(census, province).collect(), key=lambda r: (str(r.province_id), r.year))
    assert [tuple(r) for r in got] == [
        (1, 2021, 400.0), (1, 2022, None), (2, 2021, 900.0), (2, 2022, 1000.0), (None, 2021, 7.0), (None, 2022, 8.0)
    ]


def test_unmatched_names(census, province):
    assert [tuple(r) for r in dimensions.unmatched_census_names(census, province).collect()] == [("Delta", 1)]


def test_unpivot_keeps_null_cells_and_all_age_groups(census):
    rows = dimensions.unpivot_census_years(census).collect()
    assert len(rows) == 12
    assert any(r.row_no == 5 and r.year == 2022 and r.num_population is None for r in rows)


def test_subtotal_label_equal_to_region_is_dropped(spark, province):
    sheet = spark.createDataFrame(
        [(1, "Alpha", "Alpha", "Total", 1.0), (2, "Beta", "Beta Province", "Total", 2.0)],
        "row_no bigint, region string, province string, age_group string, y2022 double",
    )
    got = [tuple(r) for r in dimensions.population_table(sheet, province).collect()]
    assert got == [(1, 2022, 2.0)]


def test_dimension_invariants_on_sample(spark, sample_dir):
    from airshed import jobs

    prov = jobs.province_dimension(spark, sample_dir)
    assert prov.columns == ["province_id", "province_name", "lat", "long"]
    ids = [r.province_id for r in prov.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    pop = jobs.population_table(spark, sample_dir)
    assert pop.count() > 0
    assert pop.filter("num_population < 0").count() == 0


def test_centroid_location_option(gazetteer):
    got = {r.province_name: (r.province_id, r.lat, r.long)
           for r in dimensions.province_dimension(gazetteer, location="centroid").collect()}
    assert got["Beta"] == (1, 13.0, 101.0)


def test_seventy_seven_provinces(spark):
    # a made-up gazetteer: 77 provinces, several sub-districts each, some padded names and blank lines
    lines = []
    n = 0
    for p in range(77):
        for t in range(1 + p % 4):
            n += 1
            name = f"Province {p:02d}" + (" " if t == 1 else "")
            lines.append((n, f"T{n}", f"D{p}", name, str(5 + p / 10), str(97 + t / 10), None))
        n += 1
        lines.append((n, None, None, None, None, None, None))
    gaz = spark.createDataFrame(lines, "line_no bigint, tambon_e string, amphoe_e string, changwat_e string, "
                                       "lat string, long string, geo_code string")
    prov = dimensions.province_dimension(gaz)
    assert prov.columns == ["province_id", "province_name", "lat", "long"]
    assert prov.count() == 77
    years = ", ".join(f"y{y} double" for y in range(2012, 2023))
    census = spark.createDataFrame(
        [(i, "Central", f"Province {i:02d} Province", "Total", *[float(1000 + i + y) for y in range(11)]) for i in range(77)],
        f"row_no bigint, region string, province string, age_group string, {years}",
    )
    pop = dimensions.population_table(census, prov)
    assert set(pop.columns) == {"province_id", "num_population", "year"}
    assert pop.count() == 77 * 11
    assert pop.filter("num_population < 0 or num_population is null").count() == 0
    known = {r.province_id for r in prov.collect()}
    assert {r.province_id for r in pop.collect()} <= known


def test_numbering_matches_a_plain_rank(spark):
    from airshed.operators.numbering import number_by

    df = spark.createDataFrame([(k * k % 1009, f"r{k}") for k in range(1, 400)], "o long, v string").dropDuplicates(["o"])
    got = sorted((r.o, r.n) for r in number_by(df, "o", "n", buckets=7).collect())
    assert [n for _, n in got] == list(range(1, len(got) + 1))


def test_names_lose_non_breaking_spaces(spark):
    from airshed.functions.columns import strip_ws

    rows = spark.createDataFrame([(" Alpha  ",), ("\tBeta Gamma\n",)], "name string")
    assert [r[0] for r in rows.select(strip_ws("name")).collect()] == ["Alpha", "Beta Gamma"]
